"""Results that wait for their athlete.

Results and athletes both arrive as streams. Whichever of a pair comes first is kept in the
join's state until the other one arrives, so neither is dropped for being early. Nothing in the
state expires: an athlete may be registered long after the result. The state grows with both
tables, so it is kept on disk, in RocksDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.plans import athletes
from podium.plans.enrich import valid_dimension
from podium.session import fresh_folder
from podium.sources.topics import TopicRef
from podium.streaming.pipeline import decoded_stream

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

COLUMNS = ["athlete_id", "sport", "medal", "country_noc", "event", "year", "sex", "height", "weight"]


def bio_stream(spark: SparkSession, folder: str, pattern: str = "*", max_per_trigger: int | None = None) -> DataFrame:
    """Athlete rows from the Parquet files of a folder whose names fit ``pattern``, as they arrive."""
    reader = spark.readStream.schema(athletes.BIO_SCHEMA).option("pathGlobFilter", pattern)
    return (reader.option("maxFilesPerTrigger", max_per_trigger) if max_per_trigger else reader).parquet(folder)


def start_waiting_join(
    spark: SparkSession,
    source: TopicRef,
    bio: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "30 seconds",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Join each fact record to every valid row of its athlete, in whatever order they arrive, and
    write the pairs to a Parquet table, each once. A restart on ``checkpoint`` resumes, with the
    kind of state store that it began with. The session's own setting is left as it was."""
    facts = decoded_stream(spark, source, max_per_trigger=max_per_trigger).where("athlete_id IS NOT NULL")
    pairs = facts.join(valid_dimension(bio).where("athlete_id IS NOT NULL"), "athlete_id").select(*COLUMNS)
    writer = pairs.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    previous = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, previous)


def stream_late_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact record with the bio rows of its athlete, both read as streams."""
    root = fresh_folder(spark, "waiting-join")
    bio = bio_stream(spark, athletes.stream_path(data_dir, athletes.BIO))
    query = start_waiting_join(spark, athletes.fact_topic(data_dir), bio, f"{root}/pairs", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/pairs").select(*COLUMNS)
