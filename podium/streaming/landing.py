"""Landing a topic in the lake: every message once, as typed rows.

A message is known by its key and value. The stream keeps a digest of each message it has seen
for good, so a copy is recognised however late it comes. Each micro-batch replaces folders of
its own, so that one repeated after a failure leaves no second copy of its rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.messages import is_object, json_field, with_parsed_json
from podium.operators.aggregates import row_digest
from podium.operators.columns import stamp_time
from podium.plans import athletes
from podium.plans.lake import Lake
from podium.session import fresh_folder
from podium.sources.files import path_exists
from podium.sources.topics import TopicRef, read_topic_stream

log = logging.getLogger(__name__)

SCHEMA = athletes.RESULTS_SCHEMA
PLACE = ["topic", "partition", "offset"]


def _land(lake: Lake, table: str, preview: int):
    """The function that writes one micro-batch: readable messages to bronze, others to
    quarantine with their place in the topic."""

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_json(batch, "value", keep=["key", "value", *PLACE]).withColumn("_readable", is_object("_json"))
        parsed = parsed.persist()
        try:
            rows = parsed.where("_readable").select(*[json_field("_json", f.name, f.dataType).alias(f.name) for f in SCHEMA])
            rows = stamp_time(rows, "load_timestamp")
            rows.write.mode("overwrite").parquet(f"{lake.path('bronze', table)}/batch_id={batch_id}")
            unreadable = parsed.where("NOT _readable").select("key", "value", *PLACE)
            unreadable.write.mode("overwrite").parquet(f"{lake.path('quarantine', table)}/batch_id={batch_id}")
            if log.isEnabledFor(logging.INFO):
                log.info("micro-batch %d: %d messages", batch_id, parsed.count())
                for row in rows.limit(preview).collect():
                    log.info("micro-batch %d: %s", batch_id, row)
        finally:
            parsed.unpersist()

    return land


def start_landing(
    spark: SparkSession,
    source: TopicRef,
    lake: Lake,
    checkpoint: str,
    table: str = athletes.RESULTS,
    available_now: bool = False,
    interval: str = "30 seconds",
    max_per_trigger: int | None = None,
    preview: int = 10,
) -> StreamingQuery:
    """Start landing a topic of results in bronze; ``checkpoint`` is a folder on which a restart
    resumes. Messages whose value is not one JSON object go to the quarantine layer.

    The state holds one digest for each different message and never expires; for large topics
    use the RocksDB state store, which keeps it on disk."""
    messages = read_topic_stream(spark, source, max_per_trigger=max_per_trigger)
    once = messages.withColumn("_message", row_digest(["key", "value"])).dropDuplicates(["_message"])
    writer = once.writeStream.foreachBatch(_land(lake, table, preview)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def landed_results(spark: SparkSession, lake: Lake, table: str = athletes.RESULTS) -> DataFrame:
    """The rows landed so far, without the number of their micro-batch."""
    path = lake.path("bronze", table)
    if not path_exists(spark, path):
        return stamp_time(spark.createDataFrame([], SCHEMA), "load_timestamp")
    return spark.read.parquet(path).drop("batch_id")


def topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fact topic, landed as typed results, each message once."""
    root = fresh_folder(spark, "topic-lake")
    lake = Lake(f"{root}/lake")
    start_landing(spark, athletes.fact_topic(data_dir), lake, f"{root}/checkpoint", available_now=True).awaitTermination()
    return landed_results(spark, lake)
