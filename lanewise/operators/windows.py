"""Ranking operators: newest / oldest row per key, all rows at a group's extreme,
first and last markers, and the newest N periods present in the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column], descending: bool, nulls_first: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        if descending:
            out.append(col.desc_nulls_first() if nulls_first else col.desc_nulls_last())
        else:
            out.append(col.asc_nulls_first() if nulls_first else col.asc_nulls_last())
    return out


# Holds the columns that :func:`pack_columns` put together.
PACKED = "_row"


def pack_columns(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Put all columns but ``keep`` into one, so that the sorts and windows that follow copy one value instead of each.

    On wide rows this takes less time and memory; :func:`unpack_columns` restores the columns.
    """
    return df.select(*keep, F.struct(*[c for c in df.columns if c not in keep]).alias(PACKED))


def unpack_columns(df: DataFrame) -> DataFrame:
    """The columns that :func:`pack_columns` put together, and those that came since."""
    return df.select(f"{PACKED}.*", *[c for c in df.columns if c != PACKED])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   tie_breakers: Sequence[str | Column] = ()) -> DataFrame:
    """Exactly one newest row per key; NULL order values sort last.

    ``tie_breakers`` (also descending) make the choice deterministic; Spark
    plans the rank-and-filter as a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(list(order) + list(tie_breakers), True, False))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     tie_breakers: Sequence[str | Column] = ()) -> DataFrame:
    """Exactly one oldest row per key; NULL order values sort first."""
    w = Window.partitionBy(*keys).orderBy(*_order(list(order), False, True), *_order(list(tie_breakers), False, True))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def rows_at_extreme(df: DataFrame, keys: Sequence[str], order: str | Column, greatest: bool = True) -> DataFrame:
    """All rows at each group's greatest (or least) value of ``order``.

    Ties are all kept and NULL order values never match.
    """
    col = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*keys)
    ext = F.max(col).over(w) if greatest else F.min(col).over(w)
    return df.withColumn("_ext", ext).where(col == F.col("_ext")).drop("_ext")


def mark_ends(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              among: Column | None = None, first: str = "is_first", last: str = "is_last") -> DataFrame:
    """Flag the first and last row per key (optionally only among rows where
    ``among`` holds; other rows get false).  Drops nothing."""
    part = list(keys)
    out = df
    if among is not None:
        out = out.withColumn("_among", F.coalesce(among, F.lit(False)))
        part = part + ["_among"]
    asc = Window.partitionBy(*part).orderBy(*_order(order, False, False))
    desc = Window.partitionBy(*part).orderBy(*_order(order, True, False))
    out = out.withColumn(first, F.row_number().over(asc) == 1).withColumn(last, F.row_number().over(desc) == 1)
    if among is not None:
        out = out.withColumn(first, F.col(first) & F.col("_among")).withColumn(last, F.col(last) & F.col("_among")).drop("_among")
    return out


def last_n_periods(df: DataFrame, period: str, n: int) -> DataFrame:
    """The ``n`` greatest distinct values of ``period`` present in ``df``.

    The distinct periods are bounded by the calendar, not by the data volume,
    and the top-N is computed per partition before a single small merge.
    """
    return df.select(period).where(F.col(period).isNotNull()).distinct().orderBy(F.col(period).desc()).limit(n)


def dense_count(df: DataFrame, keys: Sequence[str], value: str, alias: str = "stop_count") -> DataFrame:
    """Distinct values of ``value`` per key, where NULL counts as one value."""
    return df.groupBy(*keys).agg(
        (F.count_distinct(F.col(value)) + F.max(F.col(value).isNull().cast("int"))).cast("int").alias(alias)
    )
