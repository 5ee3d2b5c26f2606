"""The command line runs queries and the lake in the current session."""

from __future__ import annotations

import os

from podium.__main__ import main
from tests.test_lake import RESULTS_CSV


def test_lake_command_fails_on_invalid_input(spark, tmp_path):
    bio = tmp_path / "bio.csv"
    bio.write_text("athlete_id,height\n1,180\n", encoding="utf-8")
    results = tmp_path / "results.csv"
    results.write_text(RESULTS_CSV, encoding="utf-8")
    assert main(["lake", "--bio", str(bio), "--results", str(results), "--lake", str(tmp_path / "lake")]) == 1
    assert not os.path.exists(tmp_path / "lake" / "gold")


def test_stream_command_over_file_topics(spark, small_dir, tmp_path):
    table = str(tmp_path / "table")
    args = [
        "stream", "--fact-path", small_dir, "--fact-pattern", "result_messages.parquet",
        "--stats-path", str(tmp_path / "topic"), "--table-path", table,
        "--checkpoint", str(tmp_path / "checkpoint"), "--bio-parquet", f"{small_dir}/athlete_bio.parquet",
        "--available-now",
    ]
    assert main(args) == 0
    assert spark.read.parquet(table).count() > 0
    assert main(["stream", "--checkpoint", str(tmp_path / "cp2"), "--fact-path", small_dir]) == 2


def test_stream_command_with_rocksdb_state(spark, small_dir, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    args = [
        "stream", "--fact-path", small_dir, "--fact-pattern", "result_messages.parquet",
        "--stats-path", str(tmp_path / "topic"), "--table-path", str(tmp_path / "table"),
        "--checkpoint", str(tmp_path / "checkpoint"), "--bio-parquet", f"{small_dir}/athlete_bio.parquet",
        "--available-now", "--rocksdb-state", "--state-partitions", "2",
    ]
    try:
        assert main(args) == 0
    finally:
        spark.conf.set(key, previous)
    assert spark.read.parquet(str(tmp_path / "table")).count() > 0
    state = tmp_path / "checkpoint" / "state" / "0"
    assert sorted(n for n in os.listdir(state) if n.isdigit()) == ["0", "1"]
    assert any(name.endswith(".zip") for name in os.listdir(state / "0"))


def test_replay_and_report_commands(spark, small_dir, tmp_path):
    topic = str(tmp_path / "topic")
    args = ["replay", "--table", f"{small_dir}/athlete_event_results.parquet", "--topic-path", topic, "--marker", str(tmp_path / "done")]
    assert main(args) == 0 and main(args) == 0
    assert spark.read.parquet(topic).count() == spark.read.parquet(f"{small_dir}/athlete_event_results.parquet").count()
    assert main(["report", "topic", "--path", topic]) == 0
    assert main(["report", "table", "--path", f"{small_dir}/stats_changelog.parquet"]) == 0
    assert main(["report", "table"]) == 2
