"""Streaming jobs over a data folder: the fact topic is the folder's
``result_messages`` table (records with Kafka's columns) and the dimension
its ``athlete_bio`` table. Sinks, checkpoints and snapshots go to a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from podium.functions.messages import STATS_MESSAGE_SCHEMA
from podium.plans import athletes
from podium.plans.enrich import STREAM_DIM_CTE, TOPIC_STREAM_MEANS_SQL
from podium.plans.sql_parts import DECODED_RESULTS
from podium.plans.stats import STREAM_SPEC
from podium.session import fresh_folder
from podium.sources.files import path_exists
from podium.sources.tables import TableRef, read_table
from podium.sources.topics import TopicRef
from podium.streaming.pipeline import (
    StreamSinks,
    enriched_stream,
    latest_delivered,
    snapshot_dimension,
    snapshot_partials,
    start_stats_stream,
)
from podium.streaming.replay import publish_once


def fact_topic_of(data_dir: str) -> TopicRef:
    """The fact topic stored as the data folder's ``result_messages`` table."""
    return athletes.fact_topic(data_dir)


@dataclass(frozen=True)
class StreamRun:
    """Folders of one streaming run."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def dimension(self) -> str:
        return f"{self.root}/dimension"

    @property
    def sinks(self) -> StreamSinks:
        return StreamSinks(
            topic=TopicRef(name=athletes.STATS_TOPIC, path=f"{self.root}/{athletes.STATS_TOPIC}"),
            table=TableRef(path=f"{self.root}/{athletes.STATS_TABLE}"),
        )


def run_stats(
    spark: SparkSession,
    source: TopicRef,
    bio: DataFrame,
    run: StreamRun,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Snapshot the dimension, stream what the topic holds to both sinks, and
    return the current answer: the latest delivered row per group.

    The groups are few however long the topic is, so their state has a partition
    per core at most: each one costs every trigger a state file and two output files."""
    partials = snapshot_partials(spark, bio, run.dimension)
    query = start_stats_stream(
        spark,
        source,
        partials,
        run.sinks,
        run.checkpoint,
        available_now=True,
        max_per_trigger=max_per_trigger,
        state_partitions=min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    query.awaitTermination()
    return delivered_stats(spark, run)


def delivered_stats(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The latest delivered row per group; no rows if the topic held no record."""
    path = run.sinks.table.path
    if not path_exists(spark, path):
        return spark.createDataFrame([], STATS_MESSAGE_SCHEMA).select(*STREAM_SPEC.output_columns)
    return latest_delivered(spark.read.parquet(path))


def stream_enriched_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics stream over the whole fact topic: the final running
    means per sport, medal status, sex and country."""
    run = StreamRun(fresh_folder(spark, "stream-stats"))
    bio = read_table(spark, athletes.table_of(data_dir, athletes.BIO))
    return run_stats(spark, fact_topic_of(data_dir), bio, run)


def stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact record joined to the dimension rows of its athlete, as
    streamed into an exactly-once file sink."""
    root = fresh_folder(spark, "stream-join")
    dim = snapshot_dimension(spark, read_table(spark, athletes.table_of(data_dir, athletes.BIO)), f"{root}/dimension")
    enriched = enriched_stream(spark, fact_topic_of(data_dir), dim)
    query = (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/enriched")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/enriched").select(
        "athlete_id", "sport", "medal", "country_noc", "event", "year", "sex", "height", "weight"
    )


def results_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results table into an empty fact topic, keyed by athlete
    id; returns the published messages as text."""
    root = fresh_folder(spark, "replay")
    topic = TopicRef(name=athletes.FACT_TOPIC, path=f"{root}/{athletes.FACT_TOPIC}")
    publish_once(spark, athletes.load(spark, data_dir, athletes.RESULTS), topic, "athlete_id", f"{root}/published")
    return spark.read.parquet(topic.path).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def replay_and_stream_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming entry end to end: snapshot the dimension, replay the
    results table into an empty topic once, then stream running statistics
    from its earliest offset."""
    run = StreamRun(fresh_folder(spark, "replay-stream"))
    topic = TopicRef(name=athletes.FACT_TOPIC, path=f"{run.root}/{athletes.FACT_TOPIC}")
    bio = read_table(spark, athletes.table_of(data_dir, athletes.BIO))
    partials = snapshot_partials(spark, bio, run.dimension)
    publish_once(spark, athletes.load(spark, data_dir, athletes.RESULTS), topic, "athlete_id", f"{run.root}/published")
    query = start_stats_stream(spark, topic, partials, run.sinks, run.checkpoint, available_now=True)
    query.awaitTermination()
    return delivered_stats(spark, run)


STREAM_STATIC_JOIN_SQL = f"""
WITH {STREAM_DIM_CTE}
SELECT r.athlete_id, r.sport, r.medal, r.country_noc, r.event, r.year, dim.sex, dim.height, dim.weight
FROM {DECODED_RESULTS} r JOIN dim ON r.athlete_id = dim.athlete_id
"""

# Expected result in SQL: the stream's final means over the fact topic, without the
# processing time.
STREAM_MESSAGE_MEANS_SQL = TOPIC_STREAM_MEANS_SQL


PROGRESS_SCHEMA = (
    "batch_id bigint, input_records bigint, trigger_ms bigint, state_rows bigint, "
    "state_rows_updated bigint, state_partitions int"
)


class ProgressLog(StreamingQueryListener):
    """Keeps the report of every trigger of a session's streams, one small row
    each; a query itself remembers only its latest ones."""

    def __init__(self) -> None:
        self._rows: dict[str, list[tuple]] = {}
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        state = p.stateOperators[0] if p.stateOperators else None
        sizes = (state.numRowsTotal, state.numRowsUpdated, state.numShufflePartitions) if state else (None, None, None)
        with self._news:
            rows = self._rows.setdefault(str(p.runId), [])
            rows.append((p.batchId, p.numInputRows, p.durationMs.get("triggerExecution"), *sizes))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def of(self, spark: SparkSession, query: StreamingQuery, timeout: float = 60) -> DataFrame:
        """One row per trigger of a finished query: batch id, input records,
        trigger duration, and the state's total and updated rows and its
        partition count. Reports arrive a moment after the query's end."""
        run = str(query.runId)
        with self._news:
            if not self._news.wait_for(lambda: run in self._ended, timeout):
                raise TimeoutError(f"the reports of stream {run} are incomplete")
            return spark.createDataFrame(self._rows.get(run, []), PROGRESS_SCHEMA)


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics stream over the whole fact topic, reported per
    trigger: what each micro-batch read, how long it took and how much state
    the running means hold."""
    run = StreamRun(fresh_folder(spark, "stream-progress"))
    bio = read_table(spark, athletes.table_of(data_dir, athletes.BIO))
    partials = snapshot_partials(spark, bio, run.dimension)
    reports = ProgressLog()
    spark.streams.addListener(reports)
    try:
        query = start_stats_stream(
            spark, fact_topic_of(data_dir), partials, run.sinks, run.checkpoint, available_now=True
        )
        query.awaitTermination()
        return reports.of(spark, query).filter(F.col("input_records") > 0)
    finally:
        spark.streams.removeListener(reports)
