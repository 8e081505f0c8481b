"""Column expressions shared by the jobs, all built from Spark's built-in functions."""

from playmart.functions.columns import (
    OPEN_END,
    clean_name,
    coalesce_text,
    hour_key,
    null_safe_differs,
    platform,
    round6,
    row_digest,
    surrogate_key,
    time_parts,
    utc_date,
)

__all__ = [
    "OPEN_END",
    "clean_name",
    "coalesce_text",
    "hour_key",
    "null_safe_differs",
    "platform",
    "round6",
    "row_digest",
    "surrogate_key",
    "time_parts",
    "utc_date",
]
