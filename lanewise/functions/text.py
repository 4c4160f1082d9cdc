"""Identifier and text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnOrName) -> Column:
    """Leading and trailing spaces removed."""
    return F.trim(_col(c))


def upper_trimmed(c: ColumnOrName) -> Column:
    return F.upper(F.trim(_col(c)))


def is_missing(c: ColumnOrName) -> Column:
    """True when text is NULL, empty, only spaces, or the word NULL in any case."""
    t = F.trim(_col(c))
    return F.coalesce((t == F.lit("")) | (F.upper(t) == F.lit("NULL")), F.lit(True))


def clean_text(c: ColumnOrName) -> Column:
    """Trim white space (spaces, tabs, line breaks); empty or NULL-word becomes NULL.

    Case, inner spaces and non-ASCII letters are kept.
    """
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when((t == "") | (F.upper(t) == "NULL"), F.lit(None).cast("string")).otherwise(t)


def normalize_id(c: ColumnOrName, mode: str = "strip_all") -> Column:
    """Normalize a load or order id.

    ``strip_all`` removes every leading zero, ``strip_one`` removes a single
    leading zero and ``last9`` keeps the last nine characters.  Reporting
    tables join on ``strip_all`` so that ``0300001234``, ``00300001234`` and
    ``300001234`` are the same load.
    """
    t = F.trim(_col(c))
    if mode == "strip_all":
        return F.regexp_replace(t, r"^0+", "")
    if mode == "strip_one":
        return F.regexp_replace(t, r"^0", "")
    if mode == "last9":
        return F.when(F.length(t) > 9, F.substring(t, -9, 9)).otherwise(t)
    raise ValueError(f"unknown id mode {mode!r}")


def load_key(c: ColumnOrName) -> Column:
    """The load key used across all reports: trimmed, all leading zeros removed."""
    return normalize_id(c, "strip_all")


def is_present_id(c: ColumnOrName) -> Column:
    """A usable id has at least two characters after trimming."""
    return F.coalesce(F.length(F.trim(_col(c))) >= 2, F.lit(False))


def pad_id(c: ColumnOrName, width: int = 10) -> Column:
    """Zero-pad to ``width`` only when the id has 6 to ``width - 1`` characters.

    A bare ``lpad`` would truncate longer ids, so longer and shorter ones are
    returned unchanged.
    """
    col = _col(c)
    n = F.length(col)
    return F.when((n >= 6) & (n < width), F.lpad(col, width, "0")).otherwise(col)


def compose_key(cols: list[ColumnOrName], sep: str = "") -> Column:
    """Concatenate key parts; NULL when any part is NULL (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def strip_parenthesised(c: ColumnOrName) -> Column:
    """Remove everything from the first '(' to the last ')' without trimming."""
    return F.regexp_replace(_col(c), r"\(.*\)", "")


def strip_postal(c: ColumnOrName) -> Column:
    """Remove spaces and hyphens from a postal code."""
    return F.translate(_col(c), " -", "")


def canonical_name(c: ColumnOrName) -> Column:
    """A name in one canonical form: trimmed, inner white space collapsed to one
    space, upper case, so that names typed with changing case and spacing compare equal."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
