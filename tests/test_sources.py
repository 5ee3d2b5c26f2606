"""Topic and table sources on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.functions.messages import encode_message
from podium.sources import TableRef, TopicRef, append_table, publish, read_table, read_topic, read_topic_stream
from podium.sources.jdbc import JdbcTable


def test_file_topic_publish_and_bounded_read(spark, tmp_path):
    topic = TopicRef(name="facts", path=str(tmp_path / "topic"))
    rows = spark.createDataFrame([(1, "Judo"), (2, "Rowing"), (None, "Épée")], "athlete_id bigint, sport string")
    publish(encode_message(rows, "athlete_id"), topic)
    publish(encode_message(rows.limit(1), "athlete_id"), topic)
    records = read_topic(spark, topic)
    assert records.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    got = sorted((r.k, r.v) for r in records.select(F.col("key").cast("string").alias("k"),
                                                     F.col("value").cast("string").alias("v")).collect()
                 if r.k is not None)
    assert got[0] == ("1", '{"athlete_id":1,"sport":"Judo"}') and len(got) == 3
    assert records.filter("partition IS NOT NULL OR offset IS NOT NULL").count() == 0
    assert {r.topic for r in records.select("topic").distinct().collect()} == {"facts"}


def test_file_topic_stream_reads_each_file_once(spark, tmp_path):
    topic = TopicRef(name="facts", path=str(tmp_path / "topic"))
    for n in range(3):
        publish(encode_message(spark.createDataFrame([(n, "x")], "athlete_id bigint, sport string"), "athlete_id"), topic)
    stream = read_topic_stream(spark, topic, max_per_trigger=1)
    query = (
        stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3


def test_parquet_table_appends_without_merging(spark, tmp_path):
    table = TableRef(path=str(tmp_path / "table"))
    rows = spark.createDataFrame([("Judo", 1)], "sport string, n int")
    append_table(rows, table)
    append_table(rows, table)
    assert read_table(spark, table).count() == 2


def test_references_must_name_one_place():
    with pytest.raises(ValueError):
        TopicRef(name="t")
    with pytest.raises(ValueError):
        TopicRef(name="t", bootstrap_servers="broker:9092", path="/tmp/x")
    with pytest.raises(ValueError):
        TableRef()
    with pytest.raises(ValueError):
        TableRef(jdbc=JdbcTable("jdbc:mysql://db/x", "t"), path="/tmp/x")
    assert TopicRef(name="t", bootstrap_servers="broker:9092").is_kafka
