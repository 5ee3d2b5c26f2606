"""Running statistics over a stream of result messages.

Records are decoded with a fixed schema and inner-joined to a snapshot of the
valid dimension, reduced to partial sums per athlete (a stream-static join
holds no state, so an unmatched record is never retried). A streaming
aggregation keeps the sums and counts per group in checkpointed state and, in
update mode, emits only the groups each trigger changed. Each micro-batch goes to the result topic first
and then to the result table.

Restarting with the same checkpoint folder resumes the read positions and
the per-group sums. Kafka and JDBC sinks are at-least-once: a batch may be
delivered twice if a stop falls between its writes, which leaves the latest
row per group unchanged. A file table is exactly-once, because each batch
replaces its own folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.messages import encode_message
from podium.operators.changelog import pick_by_order
from podium.operators.joins import join_dimension
from podium.plans.enrich import valid_dimension
from podium.plans.sinks import decode_results
from podium.plans.stats import (
    STREAM_SPEC,
    StatsSpec,
    dimension_partials,
    finish,
    join_partials,
    means_of,
    single_facts,
)
from podium.sources.files import path_exists
from podium.sources.tables import TableRef, append_table
from podium.sources.topics import TopicRef, publish, read_topic_stream

log = logging.getLogger(__name__)

BATCH_ID = "batch_id"
DEFAULT_TRIGGER = "30 seconds"


@dataclass(frozen=True)
class StreamSinks:
    """Where each micro-batch goes: a topic (keyed by ``key``), then a table."""

    topic: TopicRef
    table: TableRef
    key: str = "sport"


def _write_once(spark: SparkSession, snapshot: DataFrame, path: str) -> None:
    """Write ``snapshot`` unless a finished one is there. Its end is recorded
    beside it, as not every committer leaves a ``_SUCCESS`` file."""
    done = f"{path.rstrip('/')}-complete"
    if not path_exists(spark, done) and not path_exists(spark, f"{path}/_SUCCESS"):
        snapshot.write.mode("overwrite").parquet(path)
        spark.range(1).write.mode("overwrite").parquet(done)


def snapshot_dimension(spark: SparkSession, bio: DataFrame, path: str) -> DataFrame:
    """Write the valid dimension once and read that snapshot back.

    The stream joins this one snapshot for its whole life, restarts
    included: a completed snapshot at ``path`` is reused, never refreshed,
    and a lost executor re-reads the snapshot, not the source."""
    _write_once(spark, valid_dimension(bio), path)
    return spark.read.parquet(path)


def snapshot_partials(spark: SparkSession, bio: DataFrame, path: str, spec: StatsSpec = STREAM_SPEC) -> DataFrame:
    """The valid dimension reduced once to partial sums per athlete and sex,
    written as the stream's snapshot and read back for joining.

    Like :func:`snapshot_dimension`, a completed snapshot is reused on
    restart and never refreshed, so no trigger re-reads the source or
    re-aggregates it. The join is a plain one: Spark sees the snapshot's size
    and broadcasts it or not."""
    _write_once(spark, dimension_partials(valid_dimension(bio), spec), path)
    return spark.read.parquet(path)


def decoded_stream(
    spark: SparkSession, source: TopicRef, starting_offsets: str = "earliest", max_per_trigger: int | None = None
) -> DataFrame:
    """Fact records from the topic, parsed with the fixed schema."""
    return decode_results(read_topic_stream(spark, source, starting_offsets, max_per_trigger))


def enriched_stream(
    spark: SparkSession,
    source: TopicRef,
    dim: DataFrame,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Each decoded record joined to every dimension row with its athlete id."""
    facts = decoded_stream(spark, source, starting_offsets, max_per_trigger)
    return join_dimension(facts, dim, ["athlete_id"], ["sex", "height", "weight"])


def stats_stream(
    spark: SparkSession,
    source: TopicRef,
    partials: DataFrame,
    spec: StatsSpec = STREAM_SPEC,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Running means per group over the stream, stamped with the trigger's
    processing time. Uncleaned: records count as often as they arrive.
    ``partials`` is the dimension snapshot of :func:`snapshot_partials`."""
    facts = decoded_stream(spark, source, starting_offsets, max_per_trigger)
    joined = join_partials(single_facts(facts, spec), partials, spec)
    return finish(means_of(joined, spec), spec)


def deliver_batch(sinks: StreamSinks):
    """The ``foreachBatch`` function: publish the changed groups as JSON keyed
    by sport, then append them to the table, and log the batch id, the row
    count and ten of the rows.

    The batch is persisted so that the two writes compute it once; the row
    count is observed during the first write rather than by a job of its
    own. An error in either write fails the query; the next start retries
    the batch."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = Observation(f"batch_{batch_id}")
            observed = batch.observe(rows, F.count(F.lit(1)).alias("rows"))
            publish(encode_message(observed, sinks.key), sinks.topic)
            if log.isEnabledFor(logging.INFO):
                log.info("micro-batch %d: %d changed groups", batch_id, rows.get.get("rows", 0))
                for row in batch.limit(10).collect():
                    log.info("micro-batch %d: %s", batch_id, row)
            if sinks.table.path is not None:
                rows = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
                rows.write.mode("overwrite").parquet(f"{sinks.table.path}/{BATCH_ID}={batch_id}")
            else:
                append_table(batch, sinks.table)
        finally:
            batch.unpersist()

    return deliver


def start_stats_stream(
    spark: SparkSession,
    source: TopicRef,
    partials: DataFrame,
    sinks: StreamSinks,
    checkpoint: str,
    spec: StatsSpec = STREAM_SPEC,
    available_now: bool = False,
    interval: str = DEFAULT_TRIGGER,
    max_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the statistics stream, checkpointed in ``checkpoint``, joining
    the dimension snapshot ``partials`` (see :func:`snapshot_partials`).

    Without a checkpoint it starts at ``starting_offsets``; with one it
    resumes. It triggers every ``interval``, or with ``available_now``
    processes what is available (in as many triggers as ``max_per_trigger``
    needs) and stops.

    The state holds one entry per group, so it stays small however much data
    flows; ``state_partitions`` sizes it independently of the batch shuffle
    setting, which the join keeps, as its rows grow with the data. The count is
    recorded in a new checkpoint and kept on restart; the session's own setting
    is left as it was."""
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions is not None:
        partials = partials.repartition(int(previous), *spec.join_keys)
    stats = stats_stream(spark, source, partials, spec, starting_offsets, max_per_trigger)
    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(deliver_batch(sinks))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    if state_partitions is None:
        return writer.start()
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def latest_delivered(changelog: DataFrame, spec: StatsSpec = STREAM_SPEC) -> DataFrame:
    """The current answer in a file table: each group's row of the latest
    batch that changed it."""
    values = [*[f"avg_{m}" for m in spec.measures], spec.time_column]
    latest = pick_by_order(changelog, list(spec.group_keys), [BATCH_ID], values)
    return latest.select(*spec.output_columns)
