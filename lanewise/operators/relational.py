"""Projection, cleaning, filtering, unpivot and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lanewise.functions.text import clean_text


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """One ``select``: output name → source column name or expression."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def derive_columns(df: DataFrame, layers: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Ordered derived columns.  Each layer may read columns of earlier layers;
    one ``withColumns`` per layer keeps the analyzed plan small."""
    for layer in layers:
        df = df.withColumns(dict(layer))
    return df


def affix_columns(df: DataFrame, prefix: str | None = None, suffix: str | None = None,
                  keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column except ``keep`` to ``prefix_name`` and/or ``name_suffix``.

    The affixes are lower-cased; values, types and row count are unchanged.
    """
    kept = set(keep)
    renames = {}
    for c in df.columns:
        if c in kept:
            continue
        new = c
        if prefix:
            new = f"{prefix.lower()}_{new}"
        if suffix:
            new = f"{new}_{suffix.lower()}"
        renames[c] = new
    return df.withColumnsRenamed(renames)


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim every string column; empty or NULL-word values become NULL.

    Other columns are unchanged, the row count is kept, and the step is idempotent.
    """
    return df.select(*[
        clean_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def coalesce_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Fill the first column of each pair from the second where it is NULL."""
    return df.withColumns({a: F.coalesce(F.col(a), F.col(b)) for a, b in pairs})


def filter_present(df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = ()) -> DataFrame:
    """Reject rows where any of ``cols`` is NULL, blank, one character long or a sentinel."""
    cond = F.lit(True)
    for c in cols:
        t = F.trim(F.col(c))
        cond = cond & (F.length(t) > 1)
        if sentinels:
            cond = cond & ~t.isin(list(sentinels))
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_trailing_days(df: DataFrame, date_col: str, days: int, as_of: date | str) -> DataFrame:
    """Rows at most ``days`` old on ``as_of``; future dates pass, NULL does not."""
    return df.where(F.col(date_col) >= F.date_sub(F.lit(str(as_of)).cast("date"), days))


def unpivot_columns(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                    key: str = "key", value: str = "val") -> DataFrame:
    """Same-typed columns to ``key``/``value`` rows; NULL values are kept."""
    return df.unpivot(list(ids), list(values), key, value)


def row_print(df: DataFrame) -> Column:
    """96 bits that tell the rows of ``df`` apart; equal rows share them, NULLs included."""
    values = [F.col(f"`{name}`") for name in df.columns]
    missing = [value.isNull() for value in values]
    return F.struct(F.xxhash64(*values, *missing), F.hash(*missing, *values))


def distinct_rows(df: DataFrame, **columns: str | Column) -> DataFrame:
    """The named columns of each distinct row of ``df``; only they and a fingerprint are shuffled, not whole rows."""
    kept = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    return df.select(*kept, row_print(df).alias("_print")).distinct().drop("_print")


def date_spine(bounds: DataFrame, start: str = "start", stop: str = "stop", name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``stop``, both included, for each row of
    ``bounds``; no rows when stop is before start or either is NULL.

    The days are generated on the executors from the bounds, never listed on
    the driver.
    """
    ok = bounds.where(F.col(start).isNotNull() & F.col(stop).isNotNull() & (F.col(stop) >= F.col(start)))
    return ok.select(F.explode(F.sequence(F.col(start), F.col(stop), F.expr("INTERVAL 1 DAY"))).alias(name))
