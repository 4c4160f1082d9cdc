"""Date and time expressions.  Text dates are parsed once, leniently: a value
that does not parse gives NULL instead of failing the job under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.text import ColumnOrName, _col

# Upper-case three-letter English month names, January first, used in labels
# such as 'JAN 2024'.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "MM")


def week_start(c: ColumnOrName) -> Column:
    """The Monday on or before the date of ``c``."""
    return F.to_date(F.date_trunc("week", F.to_date(_col(c)).cast("timestamp_ntz")))


def month_label(c: ColumnOrName) -> Column:
    """'JAN 2024' style label of a date; NULL for NULL.

    Built from the month number rather than a locale-dependent pattern.
    """
    d = F.to_date(_col(c))
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.when(
        d.isNotNull(),
        F.concat(F.element_at(names, F.month(d)), F.lit(" "), F.lpad(F.year(d).cast("string"), 4, "0")),
    )


def iso_week_label(c: ColumnOrName, style: str = "yyyyww") -> Column:
    """ISO week label: 'yyyyww' (2024-12-30 gives '202501') or 'ww/yyyy' ('01/2025').

    The year is the ISO week-based year, so the label never pairs an ISO week
    with the calendar year of a date near the turn of the year.
    """
    d = F.to_date(_col(c))
    iso_year = F.extract(F.lit("YEAROFWEEK"), d).cast("string")
    week = F.lpad(F.weekofyear(d).cast("string"), 2, "0")
    if style == "yyyyww":
        return F.concat(iso_year, week)
    if style == "ww/yyyy":
        return F.concat(week, F.lit("/"), iso_year)
    raise ValueError(f"unknown week style {style!r}")


def normalize_time(c: ColumnOrName) -> Column:
    """'HHmmss' to 'HH:mm:ss', unless the third character already is a colon."""
    t = F.trim(_col(c))
    return F.when(
        F.substring(t, 3, 1) == ":", t
    ).otherwise(
        F.concat(F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2), F.lit(":"), F.substring(t, 5, 2))
    )


def combine_date_time(date_col: ColumnOrName, time_col: ColumnOrName) -> Column:
    """Day-first date text ('dd/MM/yyyy') plus time text to a timestamp without
    time zone.

    A missing or blank time means midnight; values that do not form a real
    date and time give NULL.  The fields are assembled directly into a
    zone-less timestamp, so the result does not depend on the session time
    zone (no daylight-saving gap can shift it).
    """
    d = F.trim(_col(date_col))
    t = F.trim(_col(time_col))
    time_part = F.when(t.isNull() | (t == ""), F.lit("00:00:00")).otherwise(normalize_time(t))
    date_ok = d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    time_ok = time_part.rlike(r"^[0-9]{2}:[0-9]{2}:[0-5][0-9]$")

    def field(text: Column, start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        date_ok & time_ok,
        F.try_make_timestamp_ntz(
            field(d, 7, 4), field(d, 4, 2), field(d, 1, 2),
            field(time_part, 1, 2), field(time_part, 4, 2), field(time_part, 7, 2),
        ),
    )


def days_between(end_col: ColumnOrName, start_col: ColumnOrName) -> Column:
    """Signed whole days from start to end."""
    return F.datediff(_col(end_col), _col(start_col))


def audit_stamp(as_of) -> Column:
    """The run time as a UTC timestamp without time zone.

    Pass the run's clock (a ``datetime`` in UTC) explicitly so that reruns are
    reproducible; a report never reads the wall clock itself.  The fields are
    assembled into a zone-less timestamp, independent of the session time zone.
    """
    seconds = as_of.second + as_of.microsecond / 1_000_000
    return F.make_timestamp_ntz(
        F.lit(as_of.year), F.lit(as_of.month), F.lit(as_of.day), F.lit(as_of.hour), F.lit(as_of.minute),
        F.lit(seconds).cast("decimal(16,6)"),
    )
