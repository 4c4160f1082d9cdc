"""Join building blocks.

Joins to lookups are written as plain equi-joins: with adaptive execution on,
Spark measures the materialized lookup at runtime and switches to a broadcast
hash join only when it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
falling back to a sort-merge join otherwise.  An explicit broadcast hint is
only added by :func:`broadcast_if_small`, after counting the side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows that an explicit broadcast hint may ship to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side has at most ``max_rows`` rows.

    The count runs a job over ``df``; use it for dimension-sized inputs only.
    Above the bound the frame is returned unhinted and Spark plans a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_null_key(key: Column, *spread: Column) -> Column:
    """A left-join key whose NULLs never match and do not pile up in one task.

    Hash partitioning sends every NULL key to the same partition, so a left
    join on a key that is often NULL (an order id missing on a third of the
    lines, say) would give one task all of those rows.  NULLs are replaced by
    a value no real key has (a control character followed by a hash of
    ``spread`` columns), which keeps them unmatched and spreads them evenly;
    the hash is deterministic, so retried tasks route rows the same way.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0001"), F.xxhash64(*spread).cast("string")))


def join_right(a: DataFrame, b: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Keep every row of ``b`` with the matching rows of ``a`` (NULLs where none)."""
    return a.join(b, on, "right")


def join_membership_flag(a: DataFrame, members: DataFrame, on: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` that is true where ``a[on]`` occurs in ``members[on]``, which is unique."""
    m = members.select(on).withColumn(flag, F.lit(True))
    return a.join(m, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_hits(rows: DataFrame, keys: Sequence[str], lookup: DataFrame, lookup_key: str,
               probes: Sequence[Column], attrs: Sequence[str]) -> DataFrame:
    """Probe one lookup with several keys in order; each attribute takes its own first non-NULL hit.

    ``rows`` are distinct in ``keys``; the result has one row for each of them
    that any probe finds.  All probes go through one join: a row is sent once
    per probe with nothing but its keys, and its hits are combined afterwards,
    so wide rows stay where they are.
    """
    tried = rows.select(*keys, F.posexplode(F.array(*probes)).alias("_rank", "_probe")).where("_probe IS NOT NULL")
    found = tried.join(lookup.select(F.col(lookup_key).alias("_probe"), *attrs), "_probe")
    first = [F.min(F.when(F.col(a).isNotNull(), F.struct("_rank", F.col(a).alias("v"))))["v"].alias(a) for a in attrs]
    return found.groupBy(*keys).agg(*first)


def join_cascade(fact: DataFrame, keys: Sequence[str], lookup: DataFrame, lookup_key: str,
                 probes: Sequence[Column], attrs: Sequence[str]) -> DataFrame:
    """``fact``, which is distinct in ``keys``, with the attributes that :func:`first_hits` finds; a NULL key is a value like any other."""
    hits = first_hits(fact, keys, lookup, lookup_key, probes, attrs).withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return fact.join(hits, same, "left").drop(*(f"_{key}" for key in keys))


def join_fallback(left: DataFrame, right: DataFrame, key_sets: Sequence[Mapping[str, str]],
                  how_last: str = "left") -> DataFrame:
    """Match ``left`` rows on precise keys first, retry the leftovers on coarser keys.

    Each entry of ``key_sets`` maps a left column to a right column.  A left row
    is emitted by the first key set that matches it, and only once; rows that
    never match are kept with NULL right columns when ``how_last`` is 'left'.
    Right columns come back prefixed with ``r_``.  ``right`` must be unique on
    each key set, so no left row is multiplied.
    """
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    out: DataFrame | None = None
    rest = left
    for keys in key_sets:
        cond = [F.col(lk) == F.col(f"r_{rk}") for lk, rk in keys.items()]
        matched = rest.join(r, cond, "inner")
        out = matched if out is None else out.unionByName(matched)
        probe = r.select(*[F.col(f"r_{rk}").alias(f"_k{i}") for i, rk in enumerate(keys.values())]).distinct()
        rest = rest.join(probe, [F.col(lk) == F.col(f"_k{i}") for i, lk in enumerate(keys)], "left_anti")
    if how_last == "left":
        unmatched = rest.select(*rest.columns, *[F.lit(None).cast(f.dataType).alias(f"r_{f.name}") for f in right.schema.fields])
        out = unmatched if out is None else out.unionByName(unmatched)
    return out


def attach_group_total(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Put group aggregates on every detail row.

    Aggregates with partial (map-side) combining and joins the small result
    back, which stays balanced under a hot key better than a window would.
    """
    totals = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    return df.join(totals, list(keys), "left")
