"""Landing a topic in the lake. Messages are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from podium.functions.messages import decode_fields
from podium.plans import athletes
from podium.sources.topics import RECORD_SCHEMA
from podium.streaming import landing
from tests.conftest import spark_rows


def send(spark, topic, values, offset):
    rows = [(None if v is None else b"k", None if v is None else v.encode(), "t", 0, offset + n, None, 0) for n, v in enumerate(values)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic.path)


def test_the_whole_topic_lands_once(spark, odd_dir):
    messages = athletes.load(spark, odd_dir, athletes.RESULT_MESSAGES).select("key", "value").distinct()
    text = F.trim(F.col("value").cast("string"))
    whole = messages.where(text.startswith("{") & F.try_parse_json(text).isNotNull())
    expected = decode_fields(whole, "value", athletes.RESULTS_SCHEMA)
    assert spark_rows(landing.topic_to_lake(spark, odd_dir), ("load_timestamp",)) == spark_rows(expected)
