"""Named queries over a data folder holding the athlete tables as Parquet.

Each entry takes (spark, data folder) and returns a DataFrame; the command
line runs them by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from podium.plans import diagnostics, enrich, features, medals, ratings, recovery, reports, sinks
from podium.streaming import jobs, landing, waiting

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "results_per_sport": reports.results_per_sport,
    "top_sports_by_results": reports.top_sports_by_results,
    "top_countries_by_results": reports.top_countries_by_results,
    "changelog_sports_by_count": reports.changelog_sports_by_count,
    "medal_counts": reports.medal_counts,
    "first_changelog_rows": reports.first_changelog_rows,
    "preview_results": reports.preview_results,
    "approx_distinct_athletes_by_sport": reports.approx_distinct_athletes_by_sport,
    "approx_top_message_keys": reports.approx_top_message_keys,
    "mean_of_means_by_sport": reports.mean_of_means_by_sport,
    "gold_report": reports.gold_report,
    "database_report": reports.database_report,
    "topic_report": reports.topic_report,
    "coerce_measures": enrich.coerce_measures,
    "present_measure_filter": enrich.present_measure_filter,
    "default_medal_label": enrich.default_medal_label,
    "clean_text_columns": enrich.clean_text_columns,
    "dedup_results": enrich.dedup_results,
    "valid_bio_dimension": enrich.valid_bio_dimension,
    "results_bio_join": enrich.results_bio_join,
    "results_stats_uncleaned": enrich.results_stats_uncleaned,
    "invalid_bio_rows": diagnostics.invalid_bio_rows,
    "unmatched_results": diagnostics.unmatched_results,
    "conflicting_bio_ids": diagnostics.conflicting_bio_ids,
    "cleaning_collisions": diagnostics.cleaning_collisions,
    "cleaning_measure_shifts": diagnostics.cleaning_measure_shifts,
    "topic_offsets": diagnostics.topic_offsets,
    "dropped_messages": diagnostics.dropped_messages,
    "decode_stats_messages": sinks.decode_stats_messages,
    "decode_result_messages": sinks.decode_result_messages,
    "read_result_topic": sinks.read_result_topic,
    "latest_stats_per_group": sinks.latest_stats_per_group,
    "latest_stats_from_topic": sinks.latest_stats_from_topic,
    "sink_divergence": sinks.sink_divergence,
    "changelog_redeliveries": sinks.changelog_redeliveries,
    "dedup_changelog": sinks.dedup_changelog,
    "stats_reconciliation": sinks.stats_reconciliation,
    "results_to_topic": jobs.results_to_topic,
    "stream_static_join": jobs.stream_static_join,
    "stream_enriched_stats": jobs.stream_enriched_stats,
    "replay_and_stream_stats": jobs.replay_and_stream_stats,
    "stream_progress": jobs.stream_progress,
    "stream_topic_to_lake": landing.topic_to_lake,
    "stream_late_athletes": waiting.stream_late_athletes,
    "medal_table": medals.medal_table,
    "result_features": features.result_features,
    "medal_chances": features.medal_chances,
    "athlete_ratings": ratings.athlete_ratings,
    "typical_build": features.typical_build,
    "map_text_function": enrich.fold_text_columns,
    "recover_unmatched_results": recovery.recover_unmatched_results,
    "stats_as_of_message": recovery.stats_as_of_message,
}
