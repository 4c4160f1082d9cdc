"""Column expressions.  Every function returns a :class:`pyspark.sql.Column`
built from built-in Spark functions, so it stays inside whole-stage codegen."""

from lanewise.functions.text import (
    canonical_name,
    clean_text,
    compose_key,
    is_missing,
    is_present_id,
    load_key,
    normalize_id,
    pad_id,
    strip_parenthesised,
    strip_postal,
    trimmed,
    upper_trimmed,
)
from lanewise.functions.dates import (
    audit_stamp,
    combine_date_time,
    days_between,
    iso_week_label,
    month_label,
    month_start,
    normalize_time,
    week_start,
)
from lanewise.functions.numbers import (
    annualize,
    bin_values,
    clamp_min,
    lenient_cast,
    safe_divide,
)
from lanewise.functions.rules import (
    classify_by_rules,
    decode_codes,
    fill_default,
    flag_when,
    pick_column,
)

__all__ = [
    "canonical_name",
    "audit_stamp",
    "annualize",
    "bin_values",
    "clamp_min",
    "classify_by_rules",
    "clean_text",
    "combine_date_time",
    "compose_key",
    "days_between",
    "decode_codes",
    "fill_default",
    "flag_when",
    "is_missing",
    "is_present_id",
    "iso_week_label",
    "lenient_cast",
    "load_key",
    "month_label",
    "month_start",
    "normalize_id",
    "normalize_time",
    "pad_id",
    "pick_column",
        "safe_divide",
    "strip_parenthesised",
    "strip_postal",
    "trimmed",
    "upper_trimmed",
    "week_start",
    ]
