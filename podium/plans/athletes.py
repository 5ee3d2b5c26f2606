"""The athlete tables: names, declared schemas and required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from podium.sources.tables import TableRef
from podium.sources.topics import TopicRef, read_topic

BIO = "athlete_bio"
RESULTS = "athlete_event_results"
RESULT_MESSAGES = "result_messages"
STATS_CHANGELOG = "stats_changelog"
STATS_MESSAGES = "stats_messages"

FACT_TOPIC = "athlete_event_results"
STATS_TOPIC = "enriched_athlete_data"
STATS_TABLE = "enriched_athlete_stats"
GOLD_TABLE = "avg_stats"

BIO_SCHEMA = StructType(
    [StructField("athlete_id", LongType())]
    + [
        StructField(c, StringType())
        for c in ("name", "sex", "born", "height", "weight", "country", "country_noc", "description", "special_notes")
    ]
)

RESULTS_SCHEMA = StructType(
    [
        StructField("result_id", LongType()),
        StructField("athlete_id", LongType()),
        StructField("athlete", StringType()),
        StructField("edition", StringType()),
        StructField("edition_id", IntegerType()),
        StructField("year", IntegerType()),
        StructField("country_noc", StringType()),
        StructField("sport", StringType()),
        StructField("event", StringType()),
        StructField("pos", StringType()),
        StructField("medal", StringType()),
        StructField("is_team_sport", BooleanType()),
    ]
)

SCHEMAS = {BIO: BIO_SCHEMA, RESULTS: RESULTS_SCHEMA}

# Columns each input must have before the lake runs (names only, compared
# case-sensitively).
REQUIRED_COLUMNS = {
    BIO: ("athlete_id", "height", "weight", "sex"),
    RESULTS: ("athlete_id", "sport", "country_noc"),
}

MEASURES = ("height", "weight")


def table_path(data_dir: str, name: str) -> str:
    """Where a table of a data folder is stored: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def table_of(data_dir: str, name: str) -> TableRef:
    """A table of a data folder as a table reference; a database table is the
    same reference with a ``JdbcTable``."""
    return TableRef(path=table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A table's path as a pattern that fits nothing else. A stream reads the table by it
    whether it is one file or a folder of files; a plain path may only be a folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def topic_of(data_dir: str, name: str, topic: str) -> TopicRef:
    """A topic stored as one table of a data folder (records with Kafka's
    columns), such as ``result_messages`` for the fact topic."""
    return TopicRef(name=topic, path=stream_path(data_dir, name))


def fact_topic(data_dir: str) -> TopicRef:
    return topic_of(data_dir, RESULT_MESSAGES, FACT_TOPIC)


def stats_topic(data_dir: str) -> TopicRef:
    return topic_of(data_dir, STATS_MESSAGES, STATS_TOPIC)


def load_topic(spark: SparkSession, topic: TopicRef) -> DataFrame:
    """The whole topic, earliest to latest, as a bounded table."""
    return read_topic(spark, topic)
