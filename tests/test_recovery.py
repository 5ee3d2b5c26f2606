"""Restored statistics, recovered results, linked athletes and joins over time. Many rows are made
up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from podium.functions.text import name_key
from podium.operators.joins import join_latest
from podium.plans import athletes, recovery
from podium.plans.sinks import STATS_COLUMNS
from podium.session import fresh_folder
from podium.sources.tables import TableRef, read_table
from podium.sources.topics import TopicRef
from podium.streaming import jobs, waiting
from tests.conftest import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_restored_rows_match_sql_and_a_second_run_finds_none(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = TableRef(path=fresh_folder(spark, "table"))
    athletes.load(spark, data_dir, athletes.STATS_CHANGELOG).select(*STATS_COLUMNS).write.parquet(table.path)
    before = spark_rows(read_table(spark, table))[1]
    messages = athletes.load_topic(spark, athletes.stats_topic(data_dir))
    restored = recovery.restore_table(spark, messages, table)
    assert_same(restored, data_dir, recovery.MISSING_STATISTICS_SQL)
    assert spark_rows(read_table(spark, table))[1] == before + spark_rows(restored)[1]
    assert recovery.restore_table(spark, messages, table).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_statistics_known_at_each_message_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(recovery.stats_as_of_message(spark, data_dir), data_dir, recovery.STATS_AS_OF_MESSAGE_SQL)


def test_latest_values_match_a_search_through_all_changes(spark):
    rng, start = random.Random(4), dt.datetime(2026, 3, 2)
    at = [start + dt.timedelta(minutes=rng.randrange(600)) for _ in range(400)]
    facts = [(i, rng.choice("ab") if i % 9 else None, t) for i, t in enumerate(at[:150])]
    changes = [(rng.choice("abc"), t, i, rng.choice([None, i])) for i, t in enumerate(at[150:])]
    found = join_latest(
        spark.createDataFrame(facts, "n int, key string, at timestamp"),
        spark.createDataFrame(changes, "key string, at timestamp, id int, value int"), ["key"], "at", "id", ["value"],
    )
    expected = [
        (n, max(((t, i, v) for k, t, i, v in changes if k == key and t <= when and v is not None), default=(None,))[-1])
        for n, key, when in facts
    ]
    assert sorted((r.n, r.value) for r in found.collect()) == expected


def test_results_go_to_the_one_athlete_they_name(spark):
    bio = spark.createDataFrame(
        [(1, "Lé Šiőra", "FRA"), (1, "le siora", "FRA"), (2, "Ana", "ESP"), (3, "ana", "POR"), (4, "Bo", "USA"), (5, "Bo", "USA"), (6, None, "USA")],
        "athlete_id long, name string, country_noc string",
    ).withColumns({"height": F.lit("0"), "weight": F.lit("x")})
    rows = [(None, "LE SIORA ", "GER"), (99, "ANA", "por"), (99, "Ana", "FRA"), (99, "Ana", None), (None, "Bo", "USA"), (99, None, "USA"), (None, " ", None), (1, "Ana", "ESP")]
    results = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "result_id int, athlete_id long, athlete string, country_noc string")
    found = {r.result_id: (r.reason, r.found_id) for r in recovery.recovered_results(results, bio).collect()}
    assert found == {
        0: ("null_id", 1), 1: ("unknown_id", 3), 2: ("unknown_id", None), 3: ("unknown_id", None),
        4: ("null_id", None), 5: ("unknown_id", None), 6: ("null_id", None),
    }


def test_recovered_results_keep_every_lost_row(spark, odd_dir):
    from podium.plans.diagnostics import unmatched_results

    lost = unmatched_results(spark, odd_dir).where("reason != 'invalid_measures'")
    found = recovery.recover_unmatched_results(spark, odd_dir)
    assert spark_rows(found, ("found_id",)) == spark_rows(lost)
    assert found.where("found_id IS NOT NULL").count() > 0


def differ_by_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return a == b
    n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[n + (len(a) >= len(b)):] == b[n + (len(b) >= len(a)):]


def test_linked_athletes_match_all_pairs(spark):
    rng = random.Random(6)
    rows = [("n1", None, "Male", "1990"), ("n2", " ", "Male", "1990"), ("n3", "Aab", None, "1990"), ("n4", "Aab", " F", "c. 12345")]
    for n in range(220):
        name = "".join(rng.choices("abÁ ", k=rng.randrange(1, 12)))
        rows.append((f"a{n // 2 if n % 10 == 0 else n}", name, rng.choice(["Male", " m", "F", "female"]), rng.choice(["4 May 1990", "1990", "1889-1991"])))
    key = [(a, name_key(n), (s or "").strip()[:1].lower(), b[-4:] if "c." not in b else "") for a, n, s, b in rows]
    person = {a: a for a, *_ in rows}
    for a, n, s, b in key:
        for c, m, t, d in key:
            if n and m and s and b and (s, b) == (t, d) and differ_by_one(n, m) and person[a] != person[c]:
                low, high = sorted((person[a], person[c]))
                person = {x: low if p == high else p for x, p in person.items()}
    table = spark.createDataFrame(rows, "athlete string, name string, sex string, born string")
    assert {tuple(r) for r in recovery.athletes_as_persons(table).collect()} == set(person.items())
    assert 20 < len(set(person.values())) < len(person) - 20


def test_results_wait_for_athletes_who_arrive_later(spark, odd_dir):
    root = fresh_folder(spark, "waiting")
    topic, bio = TopicRef("t", path=f"{root}/topic"), f"{root}/bio"

    def arrive(table, path, part):
        rows = athletes.load(spark, odd_dir, table)
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(path)

    def run():
        stream = waiting.bio_stream(spark, bio, max_per_trigger=1)
        waiting.start_waiting_join(spark, topic, stream, f"{root}/pairs", f"{root}/state", available_now=True).awaitTermination()

    arrive(athletes.RESULT_MESSAGES, topic.path, 0)
    arrive(athletes.BIO, bio, 0)
    run()
    arrive(athletes.BIO, bio, 1)
    run()
    arrive(athletes.RESULT_MESSAGES, topic.path, 1)
    run()
    assert_same(spark.read.parquet(f"{root}/pairs").select(*waiting.COLUMNS), odd_dir, jobs.STREAM_STATIC_JOIN_SQL)


@pytest.mark.parametrize("query", [jobs.stream_static_join, waiting.stream_late_athletes])
def test_tables_of_several_files_are_streamed_whole(spark, small_dir, query):
    root = fresh_folder(spark, "split-tables")
    for table in (athletes.RESULT_MESSAGES, athletes.BIO):
        athletes.load(spark, small_dir, table).repartition(3).write.parquet(athletes.table_path(root, table))
    joined = spark_rows(query(spark, root))
    assert joined[1] and joined == spark_rows(query(spark, small_dir))
