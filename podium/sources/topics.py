"""Message topics: Kafka, or a folder of Parquet files with the same columns.

A topic record has the columns Spark's Kafka source gives: ``key`` and
``value`` (bytes), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``. A file topic holds those columns in Parquet files and is
read with Spark's file source, which tracks processed files in the stream's
checkpoint instead of offsets. Kafka needs the ``spark-sql-kafka`` connector
on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)


@dataclass(frozen=True)
class TopicRef:
    """A topic named ``name``: on Kafka at ``bootstrap_servers``, or stored as
    Parquet files under ``path`` (``file_pattern`` selects files there)."""

    name: str
    bootstrap_servers: str | None = None
    path: str | None = None
    file_pattern: str | None = None
    kafka_options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def __post_init__(self) -> None:
        if (self.bootstrap_servers is None) == (self.path is None):
            raise ValueError("a topic is either on Kafka or in a folder")


def _file_reader(reader, topic: TopicRef):
    if topic.file_pattern:
        reader = reader.option("pathGlobFilter", topic.file_pattern)
    return reader


def read_topic(spark: SparkSession, topic: TopicRef) -> DataFrame:
    """The whole topic as a bounded table, from the earliest to the latest
    offset."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**topic.kafka_options)
            .load()
        )
    return _file_reader(spark.read.schema(RECORD_SCHEMA), topic).parquet(topic.path)


def read_topic_stream(
    spark: SparkSession,
    topic: TopicRef,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic. Without a checkpoint the stream starts at
    ``starting_offsets``; with one it resumes where it stopped.

    ``max_per_trigger`` caps one micro-batch: Kafka offsets, or files for a
    file topic."""
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", starting_offsets)
            .options(**topic.kafka_options)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = _file_reader(spark.readStream.schema(RECORD_SCHEMA), topic)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(topic.path)


def publish(messages: DataFrame, topic: TopicRef) -> None:
    """Publish keyed messages (``key`` and ``value`` columns, text or bytes).

    Kafka assigns partitions from the key and offsets itself. A file topic
    gets the same record columns with the write time; partition and offset are
    the broker's to give and stay NULL."""
    kv = messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    if topic.is_kafka:
        (
            kv.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .options(**topic.kafka_options)
            .save()
        )
        return
    records = kv.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.mode("append").parquet(topic.path)
