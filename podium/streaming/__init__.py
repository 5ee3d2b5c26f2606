"""The streaming side: replay a table into a topic, enrich the stream with a
static dimension, keep running means and deliver them to a topic and a table."""

from podium.streaming.pipeline import (
    StreamSinks,
    deliver_batch,
    enriched_stream,
    latest_delivered,
    snapshot_dimension,
    snapshot_partials,
    start_stats_stream,
    stats_stream,
)
from podium.streaming.replay import publish_once, table_to_topic

__all__ = [
    "StreamSinks",
    "deliver_batch",
    "enriched_stream",
    "latest_delivered",
    "publish_once",
    "snapshot_dimension",
    "snapshot_partials",
    "start_stats_stream",
    "stats_stream",
    "table_to_topic",
]
