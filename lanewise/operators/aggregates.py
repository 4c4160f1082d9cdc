"""Aggregation building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key with the maximum of each column separately.

    The result can mix values of different source rows; that is the intent.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def max_then_sum(df: DataFrame, inner: Sequence[str], outer: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Remove repeats by the maximum at a fine grain, then sum to a coarse grain.

    Sums are NULL when every input is NULL.
    """
    fine = df.groupBy(*inner).agg(*[F.max(c).alias(c) for c in cols])
    return fine.groupBy(*outer).agg(*[F.sum(c).alias(c) for c in cols])


def first_last_value(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Value on the earliest and on the latest row per key, even when that value is NULL.

    ``min_by``/``max_by`` run as a hash aggregate with partial combining.
    """
    holder = F.struct(F.col(value).alias("v"))
    return df.groupBy(*keys).agg(
        F.min_by(holder, F.col(order)).getField("v").alias(f"first_{value}"),
        F.max_by(holder, F.col(order)).getField("v").alias(f"last_{value}"),
    )
