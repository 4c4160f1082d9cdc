"""Numeric expressions that keep NULL semantics explicit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.text import ColumnOrName, _col


def lenient_cast(c: ColumnOrName, dtype: str) -> Column:
    """Text to a number; text that does not parse gives NULL."""
    return F.trim(_col(c)).try_cast(dtype)


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Division where a zero or NULL divisor gives NULL."""
    return F.try_divide(_col(num), F.when(_col(den) != 0, _col(den)))


def clamp_min(c: ColumnOrName, floor: float = 0.0) -> Column:
    """Lower bound that keeps NULL (``greatest`` would replace it)."""
    col = _col(c)
    return F.when(col < floor, F.lit(floor)).otherwise(col)


def annualize(value: ColumnOrName, period: ColumnOrName) -> Column:
    """Weekly × 52, daily × 365 (period text trimmed, case ignored), else NULL."""
    p = F.upper(F.trim(_col(period)))
    v = _col(value)
    return F.when(p == "WEEKLY", v * 52).when(p == "DAILY", v * 365)


def bin_values(c: ColumnOrName, edges: Sequence[float] = (250, 500, 1000)) -> Column:
    """Band number 1..len(edges)+1 with exclusive upper edges; NULL stays NULL."""
    col = _col(c)
    expr = None
    for i, edge in enumerate(edges, start=1):
        expr = F.when(col < edge, F.lit(i)) if expr is None else expr.when(col < edge, F.lit(i))
    return expr.when(col.isNotNull(), F.lit(len(edges) + 1))
