"""Laws of the queries without a fixed SQL answer: stamps, sketches, samples,
quarantines, round trips and the stream against its batch form."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from podium.functions.messages import RESULT_MESSAGE_SCHEMA, decode_json
from podium.operators.joins import join_dimension
from podium.plans import athletes, diagnostics, enrich, reports, sinks
from podium.streaming import jobs
from tests.conftest import spark_rows


def test_preview_rows_come_from_input(spark, odd_dir):
    preview = reports.preview_results(spark, odd_dir)
    raw = Counter(tuple(r) for r in athletes.load(spark, odd_dir, athletes.RESULTS).collect())
    got = Counter(tuple(r) for r in preview.collect())
    assert sum(got.values()) == 20
    assert all(raw[row] >= n for row, n in got.items())


def test_approx_distinct_within_bounds(spark, odd_dir):
    approx = {r.sport: r.athletes for r in reports.approx_distinct_athletes_by_sport(spark, odd_dir).collect()}
    exact = {
        r.sport: r.n
        for r in athletes.load(spark, odd_dir, athletes.RESULTS)
        .groupBy("sport").agg(F.count_distinct("athlete_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for sport, n in exact.items():
        assert abs(approx[sport] - n) <= 0.15 * n
        if n == 0:
            assert approx[sport] == 0


def test_approx_top_keys(spark, odd_dir):
    top = {r.key: r.records for r in reports.approx_top_message_keys(spark, odd_dir).collect()}
    counts = Counter(
        r.k for r in athletes.load(spark, odd_dir, athletes.RESULT_MESSAGES)
        .select(F.col("key").cast("string").alias("k")).collect() if r.k is not None
    )
    total = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    assert len(top) == 10
    for key, n in top.items():
        assert abs(n - counts[key]) <= 0.001 * total
        assert counts[key] >= c10 - 0.002 * total
    for key, n in counts.items():
        if n >= c10 + 0.002 * total:
            assert key in top


def test_invalid_and_valid_bio_cover_every_row(spark, odd_dir):
    invalid = diagnostics.invalid_bio_rows(spark, odd_dir).count()
    valid = enrich.valid_bio_dimension(spark, odd_dir).count()
    assert invalid + valid == athletes.load(spark, odd_dir, athletes.BIO).count()


def test_unmatched_and_joined_cover_every_result(spark, odd_dir):
    unmatched = diagnostics.unmatched_results(spark, odd_dir).count()
    joined_ids = enrich.results_bio_join(spark, odd_dir).select("athlete_id").distinct()
    results = athletes.load(spark, odd_dir, athletes.RESULTS)
    matched_rows = results.join(joined_ids, "athlete_id", "left_semi").count()
    assert unmatched + matched_rows == results.count()


def test_dropped_and_joined_messages_cover_every_record(spark, odd_dir):
    messages = athletes.load(spark, odd_dir, athletes.RESULT_MESSAGES)
    dropped = diagnostics.dropped_messages(spark, odd_dir)
    ids = messages.select(decode_json("value", RESULT_MESSAGE_SCHEMA).getField("athlete_id").alias("athlete_id"))
    valid_ids = enrich.valid_bio_dimension(spark, odd_dir).select("athlete_id").distinct()
    joining = ids.join(valid_ids, "athlete_id", "left_semi").count()
    assert joining + dropped.count() == messages.count()
    assert {r.reason for r in dropped.select("reason").distinct().collect()} <= {
        "unparsed", "no_athlete_id", "no_valid_bio"
    }


def test_results_to_topic_round_trip(spark, small_dir):
    published = jobs.results_to_topic(spark, small_dir)
    results = athletes.load(spark, small_dir, athletes.RESULTS)
    assert published.count() == results.count()
    back = published.select(F.from_json("value", results.schema).alias("r")).select("r.*")
    assert spark_rows(back)[1] == spark_rows(results)[1]
    for r in published.limit(50).collect():
        value = json.loads(r.value)
        assert r.key == (str(value["athlete_id"]) if "athlete_id" in value else None)
        assert None not in value.values()


def test_read_and_decode_result_topic(spark, small_dir):
    read = sinks.read_result_topic(spark, small_dir)
    decoded = sinks.decode_result_messages(spark, small_dir)
    assert read.count() == decoded.count() == athletes.load(spark, small_dir, athletes.RESULT_MESSAGES).count()
    assert decoded.columns == ["athlete_id", "sport", "medal", "country_noc", "event", "year"]


def test_stream_equals_batch(spark, small_dir):
    messages = athletes.load(spark, small_dir, athletes.RESULT_MESSAGES)
    bio = athletes.load(spark, small_dir, athletes.BIO)
    batch = enrich.uncleaned_stats(sinks.decode_results(messages), bio)
    streamed = jobs.stream_enriched_stats(spark, small_dir)
    assert spark_rows(streamed, ("timestamp",)) == spark_rows(batch, ("timestamp",))
    joined = join_dimension(
        sinks.decode_results(messages), enrich.valid_dimension(bio), ["athlete_id"], ["sex", "height", "weight"]
    )
    assert spark_rows(jobs.stream_static_join(spark, small_dir)) == spark_rows(joined)


def test_replay_equals_batch_stats(spark, small_dir):
    replayed = jobs.replay_and_stream_stats(spark, small_dir)
    batch = enrich.results_stats_uncleaned(spark, small_dir)
    assert spark_rows(replayed, ("timestamp",)) == spark_rows(batch, ("timestamp",))


def test_sink_divergence_is_symmetric_difference(spark, small_dir):
    table = {tuple(r[:4]): r for r in sinks.latest_stats_per_group(spark, small_dir).collect()}
    topic = {tuple(r[:4]): r for r in sinks.latest_stats_from_topic(spark, small_dir).collect()}
    diverged = {tuple(r[:4]) for r in sinks.sink_divergence(spark, small_dir).collect()}
    expected = set(table) ^ set(topic)
    for k in set(table) & set(topic):
        a, b = table[k], topic[k]
        if (a.avg_height, a.avg_weight, a.timestamp.replace(microsecond=0)) != (
            b.avg_height, b.avg_weight, b.timestamp.replace(microsecond=0)
        ):
            expected.add(k)
    assert diverged == expected


def test_stream_progress_accounts_for_every_record(spark, small_dir):
    progress = jobs.stream_progress(spark, small_dir).collect()
    assert sum(r.input_records for r in progress) == athletes.load_topic(spark, athletes.fact_topic(small_dir)).count()
    assert all(r.state_rows is not None and r.state_rows > 0 for r in progress)
