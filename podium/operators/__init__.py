"""DataFrame operators shared by the batch lake, the stream and the reports."""

from podium.operators.aggregates import (
    dedup_rows,
    group_count,
    grouped_mean,
    mean_of_means,
    mean_of_partials,
    row_count,
)
from podium.operators.changelog import pick_by_order, redelivered_groups
from podium.operators.columns import (
    clean_string_columns,
    coerce_numeric,
    map_string_columns,
    project_columns,
    stamp_time,
)
from podium.operators.filters import failed_measures, filter_present_measures, filter_valid_measures
from podium.operators.joins import join_dimension, left_join_spread_nulls
from podium.operators.ranking import preview_rows, sort_by_count, sort_limit, top_k_by_count

__all__ = [
    "clean_string_columns",
    "coerce_numeric",
    "dedup_rows",
    "failed_measures",
    "filter_present_measures",
    "filter_valid_measures",
    "group_count",
    "grouped_mean",
    "mean_of_partials",
    "join_dimension",
    "left_join_spread_nulls",
    "map_string_columns",
    "mean_of_means",
    "pick_by_order",
    "preview_rows",
    "project_columns",
    "redelivered_groups",
    "row_count",
    "sort_by_count",
    "sort_limit",
    "stamp_time",
    "top_k_by_count",
]
