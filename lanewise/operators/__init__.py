"""Reusable relational operators over DataFrames."""

from lanewise.operators.aggregates import (
    collapse_max,
    first_last_value,
    max_then_sum,
)
from lanewise.operators.joins import (
    attach_group_total,
    broadcast_if_small,
    join_cascade,
    join_fallback,
    join_membership_flag,
    join_right,
    spread_null_key,
)
from lanewise.operators.relational import (
    affix_columns,
    clean_strings,
    coalesce_pairs,
    date_spine,
    derive_columns,
    distinct_rows,
    filter_present,
    filter_trailing_days,
    project_rename,
    unpivot_columns,
)
from lanewise.operators.windows import (
    dense_count,
    earliest_per_key,
    last_n_periods,
    latest_per_key,
    mark_ends,
    rows_at_extreme,
)

__all__ = [
    "affix_columns", "attach_group_total", "broadcast_if_small", "clean_strings", "coalesce_pairs",
    "collapse_max", "date_spine", "dense_count", "derive_columns", "distinct_rows",     "earliest_per_key", "filter_present", "filter_trailing_days", "first_last_value",     "join_cascade", "join_fallback", "join_membership_flag", "join_right", "last_n_periods",
    "latest_per_key", "mark_ends", "max_then_sum", "project_rename", "rows_at_extreme",
    "spread_null_key", "unpivot_columns",
]
