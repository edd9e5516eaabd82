"""Reusable DataFrame operators."""

from pitchlake.operators.relational import (
    extend_columns,
    filter_finished,
    flatten_json_array,
    group_sum,
    join_filter,
    join_inner_composite,
    join_inner_lookup,
    join_left_composite,
    join_left_lookup,
    join_role_features,
    join_role_lookup,
    mirror_sides,
    project_rename,
)
from pitchlake.operators.windows import (
    latest_per_key,
    previous_value,
    prior_count,
    trailing_avg,
    trailing_rate,
    value_periods,
)

__all__ = [
    "extend_columns",
    "filter_finished",
    "flatten_json_array",
    "group_sum",
    "join_filter",
    "join_inner_composite",
    "join_inner_lookup",
    "join_left_composite",
    "join_left_lookup",
    "join_role_features",
    "join_role_lookup",
    "latest_per_key",
    "mirror_sides",
    "previous_value",
    "prior_count",
    "project_rename",
    "trailing_avg",
    "trailing_rate",
    "value_periods",
]
