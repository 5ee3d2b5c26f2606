"""Replay a table into a topic as keyed JSON messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from podium.functions.messages import encode_message
from podium.sources.files import ensure_parallelism, path_exists
from podium.sources.topics import TopicRef, publish

log = logging.getLogger(__name__)


class UnfinishedPublish(RuntimeError):
    """A publish was started before and has left no record of its end."""


def table_to_topic(df: DataFrame, topic: TopicRef, key: str) -> DataFrame:
    """Publish every row of ``df`` as a message keyed by ``key`` whose value
    is the whole row as JSON; returns the messages that were published.

    A table read as fewer splits than the cluster has cores is spread first,
    so encoding and producing run on every core."""
    messages = encode_message(ensure_parallelism(df), key)
    publish(messages, topic)
    return messages


def publish_once(spark: SparkSession, df: DataFrame, topic: TopicRef, key: str, marker: str) -> bool:
    """Publish ``df`` unless the ``marker`` folder records an earlier publish.

    Starting or restarting a stream never publishes; this separate step does,
    at most once per marker. Returns whether it published. The start is
    recorded too, beside the marker: if an earlier publish stopped halfway,
    :class:`UnfinishedPublish` is raised, since publishing again would repeat
    the messages already sent."""
    if path_exists(spark, marker):
        log.info("topic %s already replayed (marker %s)", topic.name, marker)
        return False
    started = f"{marker.rstrip('/')}-started"
    if path_exists(spark, started):
        raise UnfinishedPublish(
            f"an earlier publish to {topic.name} did not finish: empty the topic and name a new marker, or keep what it holds"
        )
    record = spark.createDataFrame([(topic.name,)], "topic string")
    record.write.parquet(started)
    table_to_topic(df, topic, key)
    record.write.parquet(marker)
    return True
