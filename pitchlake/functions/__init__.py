"""Scalar column functions."""

from pitchlake.functions.scalar import (
    STATUS_NAMES,
    SURROGATE_KEY_NULL,
    audit_timestamp,
    build_time,
    datetime_now_utc,
    decode_codes,
    fill_defaults,
    indicator,
    json_extract_typed,
    parse_history,
    parse_history_numbers,
    pick_by_flag,
    rank_difference,
    round_metrics,
    scale_units,
    surrogate_key,
)

__all__ = [
    "STATUS_NAMES",
    "SURROGATE_KEY_NULL",
    "audit_timestamp",
    "build_time",
    "datetime_now_utc",
    "decode_codes",
    "fill_defaults",
    "indicator",
    "json_extract_typed",
    "parse_history",
    "parse_history_numbers",
    "pick_by_flag",
    "rank_difference",
    "round_metrics",
    "scale_units",
    "surrogate_key",
]
