"""Plan shapes that keep the jobs fast at scale: no Python in the lake,
pruned and filtered scans, map-side combining and distributed top-k."""

from __future__ import annotations

import contextlib
import io
import re

from podium.operators.aggregates import dedup_rows
from podium.operators.columns import clean_string_columns, map_string_columns
from podium.plans import athletes, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_is_distributed(spark, small_dir):
    text = plan_text(reports.top_sports_by_results(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text


def test_python_string_function_matches_native_cleaning(spark, small_dir):
    import re

    def clean(text):
        return None if text is None else re.sub(r"[^a-zA-Z0-9,.\"']", "", text)

    results = athletes.load(spark, small_dir, athletes.RESULTS)
    by_python = map_string_columns(results, clean)
    assert any(node in plan_text(by_python) for node in PYTHON_NODES)
    native = clean_string_columns(results)
    assert sorted(map(tuple, by_python.collect()), key=str) == sorted(map(tuple, native.collect()), key=str)


def parses(plan: str) -> int:
    return len(re.findall(r"parse_?json\(", plan, re.IGNORECASE))


def test_messages_are_parsed_once_whatever_is_asked_of_them(spark, small_dir):
    from podium.plans import sinks
    from podium.plans.recovery import stats_as_of_message

    for query in (sinks.latest_stats_from_topic, sinks.sink_divergence, stats_as_of_message):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            query(spark, small_dir).explain()
        # The time join reads its facts twice: for their rows, and for the hours they fall in.
        assert parses(out.getvalue()) == (2 if query is stats_as_of_message else 1), query


def test_stream_broadcasts_a_small_snapshot_and_parses_once(spark, small_dir, tmp_path):
    from podium.sources.tables import TableRef
    from podium.sources.topics import TopicRef
    from podium.streaming import StreamSinks, snapshot_partials, start_stats_stream

    partials = snapshot_partials(spark, athletes.load(spark, small_dir, athletes.BIO), str(tmp_path / "dim"))
    topic = TopicRef(name="facts", path=small_dir, file_pattern="result_messages.parquet")
    sinks = StreamSinks(TopicRef(name="out", path=str(tmp_path / "out")), TableRef(path=str(tmp_path / "table")))
    query = start_stats_stream(spark, topic, partials, sinks, str(tmp_path / "cp"), available_now=True)
    query.awaitTermination()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query.explain()
    text = out.getvalue()
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning(athlete_id" not in text
    assert parses(text) == 1


def test_dedup_combines_map_side_and_diagnostics_scan_once(spark, small_dir):
    from podium.plans import diagnostics

    results = athletes.load(spark, small_dir, athletes.RESULTS)
    silver = plan_text(dedup_rows(clean_string_columns(results)))
    assert silver.count("HashAggregate") >= 2
    unmatched = plan_text(diagnostics.unmatched_results(spark, small_dir))
    assert unmatched.count("athlete_event_results.parquet") == 1


def test_linking_collects_no_names_for_a_broadcast(spark, small_dir):
    from podium.plans import recovery

    bio = athletes.load(spark, small_dir, athletes.BIO).withColumnRenamed("athlete_id", "athlete")
    assert "Broadcast" not in plan_text(recovery.athletes_as_persons(bio))


def test_recovery_joins_all_results_only_once(spark, small_dir):
    from podium.plans import recovery

    results, bio = (athletes.load(spark, small_dir, table) for table in (athletes.RESULTS, athletes.BIO))
    assert "athlete_event_results.parquet" not in plan_text(recovery.recovered_results(results, bio))
