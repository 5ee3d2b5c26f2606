"""The statistics stream on a short message sequence, with a restart from
the checkpoint before the last batch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from podium.sources.tables import TableRef
from podium.sources.topics import RECORD_SCHEMA, TopicRef
from podium.streaming import StreamSinks, latest_delivered, snapshot_dimension, snapshot_partials, start_stats_stream
from podium.streaming.jobs import StreamRun, run_stats

BATCHES = [
    [
        '{"athlete_id":1,"sport":"Rowing","medal":"Gold","country_noc":"NZL"}',
        '{"athlete_id":3,"sport":"Ski Jumping","country_noc":"NOR"}',
    ],
    [
        '{"athlete_id":2,"sport":"Rowing","medal":"Gold","country_noc":"NZL","extra":true}',
        '{"athlete_id":"1","sport":"Rowing","medal":"Gold","country_noc":"NZL"}',
        '{"athlete_id":99,"sport":"Rowing","medal":"Gold","country_noc":"NZL"}',
        "not json",
    ],
    ['{"athlete_id":1,"sport":"Rowing","medal":"Gold","country_noc":"NZL"}'],
]

EXPECTED = {
    0: {
        ("Rowing", "Gold", "M", "NZL", Decimal("180.00"), Decimal("75.00")),
        ("Ski Jumping", "No Medal", "F", "NOR", Decimal("165.00"), Decimal("55.00")),
    },
    1: {("Rowing", "Gold", "M", "NZL", Decimal("182.50"), Decimal("77.50"))},
    2: {("Rowing", "Gold", "M", "NZL", Decimal("181.67"), Decimal("76.67"))},
}


def write_batch(spark, path, number, values):
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        (None, v.encode(), "athlete_event_results", 0, number * 10 + i, now, 0) for i, v in enumerate(values)
    ]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def run(spark, topic, dim, sinks, checkpoint):
    query = start_stats_stream(spark, topic, dim, sinks, checkpoint, available_now=True)
    query.awaitTermination()


def test_running_means_across_restart(spark, tmp_path):
    bio = spark.createDataFrame(
        [(1, "M", "180", "75"), (2, "M", "185", "80"), (3, "F", "165", "55")],
        "athlete_id bigint, sex string, height string, weight string",
    )
    dim = snapshot_partials(spark, bio, str(tmp_path / "dim"))
    topic = TopicRef(name="athlete_event_results", path=str(tmp_path / "topic"))
    sinks = StreamSinks(
        topic=TopicRef(name="enriched_athlete_data", path=str(tmp_path / "out_topic")),
        table=TableRef(path=str(tmp_path / "out_table")),
    )
    checkpoint = str(tmp_path / "checkpoint")
    for number in (0, 1):
        write_batch(spark, topic.path, number, BATCHES[number])
        run(spark, topic, dim, sinks, checkpoint)
    write_batch(spark, topic.path, 2, BATCHES[2])
    run(spark, topic, dim, sinks, checkpoint)

    table = spark.read.parquet(sinks.table.path)
    got = {}
    for r in table.collect():
        got.setdefault(r.batch_id, set()).add(
            (r.sport, r.medal_status, r.sex, r.country_noc, r.avg_height, r.avg_weight)
        )
    assert got == EXPECTED
    assert table.filter(F.col("timestamp").isNull()).count() == 0

    published = spark.read.parquet(sinks.topic.path)
    assert published.count() == 4
    keys = sorted(r.k for r in published.select(F.col("key").cast("string").alias("k")).collect())
    assert keys == ["Rowing", "Rowing", "Rowing", "Ski Jumping"]
    latest = {
        (r.sport, r.avg_height) for r in latest_delivered(table).collect()
    }
    assert latest == {("Rowing", Decimal("181.67")), ("Ski Jumping", Decimal("165.00"))}


def test_failed_table_write_is_retried_after_restart(spark, tmp_path):
    import os

    import pytest

    bio = spark.createDataFrame([(1, "M", "180", "75")], "athlete_id bigint, sex string, height string, weight string")
    dim = snapshot_partials(spark, bio, str(tmp_path / "dim"))
    topic = TopicRef(name="athlete_event_results", path=str(tmp_path / "topic"))
    table_path = tmp_path / "out_table"
    sinks = StreamSinks(
        topic=TopicRef(name="enriched_athlete_data", path=str(tmp_path / "out_topic")),
        table=TableRef(path=str(table_path)),
    )
    checkpoint = str(tmp_path / "checkpoint")
    write_batch(spark, topic.path, 0, BATCHES[0][:1])
    # A plain file where the table folder belongs makes the table write fail.
    table_path.write_text("not a folder")
    with pytest.raises(Exception):
        run(spark, topic, dim, sinks, checkpoint)
    assert spark.read.parquet(sinks.topic.path).count() == 1
    os.remove(table_path)
    run(spark, topic, dim, sinks, checkpoint)
    table = spark.read.parquet(sinks.table.path)
    assert [(r.batch_id, r.sport, r.avg_height) for r in table.collect()] == [(0, "Rowing", Decimal("180.00"))]
    assert spark.read.parquet(sinks.topic.path).count() == 2


def test_state_partitions_leave_session_setting(spark, tmp_path):
    bio = spark.createDataFrame([(1, "M", "180", "75")], "athlete_id bigint, sex string, height string, weight string")
    dim = snapshot_partials(spark, bio, str(tmp_path / "dim"))
    topic = TopicRef(name="athlete_event_results", path=str(tmp_path / "topic"))
    write_batch(spark, topic.path, 0, BATCHES[0][:1])
    sinks = StreamSinks(
        topic=TopicRef(name="enriched_athlete_data", path=str(tmp_path / "out_topic")),
        table=TableRef(path=str(tmp_path / "out_table")),
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = start_stats_stream(spark, topic, dim, sinks, str(tmp_path / "cp"), available_now=True, state_partitions=2)
    query.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == 1
    assert state["numShufflePartitions"] == 2
    assert spark.read.parquet(sinks.table.path).count() == 1


def test_state_has_a_partition_per_core_at_most(spark, tmp_path):
    bio = spark.createDataFrame([(1, "M", "180", "75")], "athlete_id bigint, sex string, height string, weight string")
    topic = TopicRef(name="athlete_event_results", path=str(tmp_path / "topic"))
    write_batch(spark, topic.path, 0, BATCHES[0])
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 3))
    try:
        assert [r.sport for r in run_stats(spark, topic, bio, StreamRun(str(tmp_path / "run"))).collect()] == ["Rowing"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list((tmp_path / "run/checkpoint/state/0").glob("[0-9]*"))) == cores


def test_snapshot_is_reused_after_restart(spark, tmp_path):
    first = spark.createDataFrame([(1, "M", "180", "75")], "athlete_id bigint, sex string, height string, weight string")
    later = spark.createDataFrame([(2, "F", "165", "55")], "athlete_id bigint, sex string, height string, weight string")
    path = str(tmp_path / "dim")
    assert [r.athlete_id for r in snapshot_dimension(spark, first, path).collect()] == [1]
    assert [r.athlete_id for r in snapshot_dimension(spark, later, path).collect()] == [1]


def test_table_is_published_once_or_reported_as_unfinished(spark, tmp_path):
    import pytest

    from podium.streaming.replay import UnfinishedPublish, publish_once

    table = spark.createDataFrame([(1, "Rowing")], "athlete_id bigint, sport string")
    topic = TopicRef(name="facts", path=str(tmp_path / "topic"))
    marker = str(tmp_path / "marker")
    assert publish_once(spark, table, topic, "athlete_id", marker)
    assert not publish_once(spark, table, topic, "athlete_id", marker)
    assert spark.read.parquet(topic.path).count() == 1

    # A publish that fails halfway is not repeated by the next start.
    blocked = tmp_path / "blocked"
    blocked.write_text("not a folder")
    with pytest.raises(Exception):
        publish_once(spark, table, TopicRef(name="facts", path=str(blocked)), "athlete_id", f"{marker}2")
    with pytest.raises(UnfinishedPublish):
        publish_once(spark, table, topic, "athlete_id", f"{marker}2")
    assert spark.read.parquet(topic.path).count() == 1


def test_every_trigger_is_reported_and_an_empty_topic_gives_no_rows(spark, tmp_path):
    from podium.streaming.jobs import ProgressLog, StreamRun, run_stats

    bio = spark.createDataFrame([(1, "M", "180", "75")], "athlete_id bigint, sex string, height string, weight string")
    topic = TopicRef(name="athlete_event_results", path=str(tmp_path / "topic"))
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(topic.path)
    empty = run_stats(spark, topic, bio, StreamRun(str(tmp_path / "empty")))
    assert empty.count() == 0 and "avg_height" in empty.columns

    for number in range(3):
        write_batch(spark, topic.path, number, BATCHES[0][:1])
    run_folder = StreamRun(str(tmp_path / "run"))
    dim = snapshot_partials(spark, bio, run_folder.dimension)
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, "1")
    reports = ProgressLog()
    spark.streams.addListener(reports)
    try:
        query = start_stats_stream(
            spark, topic, dim, run_folder.sinks, run_folder.checkpoint, available_now=True, max_per_trigger=1
        )
        query.awaitTermination()
        rows = reports.of(spark, query).where("input_records > 0").collect()
    finally:
        spark.streams.removeListener(reports)
        spark.conf.unset(kept)
    assert len(rows) == 3 and all(r.input_records == 1 for r in rows)
