"""DataFrame operators on small rows built here, with NULL keys, ties and
repeated keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from podium.operators import (
    clean_string_columns,
    failed_measures,
    filter_present_measures,
    grouped_mean,
    join_dimension,
    left_join_spread_nulls,
    mean_of_partials,
    pick_by_order,
    sort_by_count,
    top_k_by_count,
)
from podium.functions.measures import exact_decimal, parse_measure


def test_left_join_spread_nulls_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (2, "c"), (3, "d")], "k bigint, v string")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], "k bigint, w string")
    got = sorted(map(tuple, left_join_spread_nulls(left, right, "k").select("k", "v", "w").collect()), key=str)
    want = sorted(map(tuple, left.join(right, "k", "left").select("k", "v", "w").collect()), key=str)
    assert got == want
    anti = left_join_spread_nulls(left, right, "k", "left_anti").select("k", "v").collect()
    assert sorted(map(tuple, anti), key=str) == sorted([(None, "b"), (None, "b"), (3, "d")], key=str)


def test_pick_by_order_latest_and_first(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, "x"), ("a", 2, 5, "y"), ("a", 2, 7, "z"), ("b", 1, 1, "w"), (None, 3, 3, "n")],
        "g string, ts int, id int, v string",
    )
    latest = {r.g: (r.ts, r.v) for r in pick_by_order(df, ["g"], ["ts", "id"], ["ts", "v"]).collect()}
    assert latest == {"a": (2, "z"), "b": (1, "w"), None: (3, "n")}
    first = {r.g: r.id for r in pick_by_order(df, ["g"], ["id"], ["id"], latest=False).collect()}
    assert first == {"a": 5, "b": 1, None: 3}


def test_top_k_ties_go_to_smaller_key_null_first(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "b", "a", "a", None, None, "c"]], "k string")
    top = [(r.rank, r.k, r["count"]) for r in top_k_by_count(df, "k", 2).orderBy("rank").collect()]
    assert top == [(1, None, 2), (2, "a", 2)]
    ranks = {r.k: r.rank for r in sort_by_count(df, "k").collect()}
    assert ranks == {None: 1, "a": 2, "b": 3, "c": 4}


def test_mean_of_partials_is_exact(spark):
    df = spark.createDataFrame(
        [("g", Decimal("0.01"), 1), ("g", Decimal("0.00"), 1), ("h", Decimal("300.015"), 3)],
        "g string, s decimal(30,6), n bigint",
    )
    got = {r.g: r.m for r in mean_of_partials(df, ["g"], {"m": F.col("s")}, F.col("n"), 5).collect()}
    assert got == {"g": Decimal("0.01"), "h": Decimal("100.01")}


def test_grouped_mean_exact_and_weighted(spark):
    df = spark.createDataFrame([("g", "1.005", 1), ("g", "1.005", 3), ("h", None, 2)], "g string, m string, w bigint")
    parsed = df.withColumn("m", parse_measure("m"))
    plain = {r.g: r.avg_m for r in grouped_mean(parsed, ["g"], ["m"], 10).collect()}
    weighted = {r.g: r.avg_m for r in grouped_mean(parsed, ["g"], ["m"], 10, weight="w").collect()}
    assert plain == {"g": Decimal("1.01"), "h": None} and weighted == plain
    assert parsed.select(exact_decimal("m")).first()[0] == Decimal("1.005000")


def test_join_dimension_fact_columns_win(spark):
    facts = spark.createDataFrame([(1, "USA"), (None, "FRA"), (2, "JPN")], "id bigint, country string")
    dim = spark.createDataFrame([(1, "M", "GBR"), (1, "M", "GBR"), (2, "F", "NOR")], "id bigint, sex string, country string")
    joined = join_dimension(facts, dim, ["id"])
    assert joined.columns == ["id", "country", "sex"]
    assert sorted(map(tuple, joined.collect())) == [(1, "USA", "M"), (1, "USA", "M"), (2, "JPN", "F")]


def test_present_measures_and_failures(spark):
    bio = spark.createDataFrame(
        [(1, "180", "75"), (2, "x", "0"), (3, "170", "NaN"), (4, None, "60")], "id bigint, height string, weight string"
    )
    kept = filter_present_measures(bio, ["weight", "Height", "missing"])
    assert sorted((r.id, r.height, r.weight) for r in kept.collect()) == [(1, "180", 75.0), (4, None, 60.0)]
    assert filter_present_measures(bio, []).count() == 4
    parsed = bio.withColumns({"h": parse_measure("height"), "w": parse_measure("weight")})
    failed = {r.id: r.f for r in parsed.select("id", failed_measures("h", "w").alias("f")).collect()}
    assert failed == {1: None, 2: "both", 3: "w", 4: "h"}


def test_clean_string_columns_leaves_other_types(spark):
    df = spark.createDataFrame([(1, "a b", "x-y", True)], "n bigint, s string, load_timestamp string, b boolean")
    row = clean_string_columns(df).first()
    assert tuple(row) == (1, "ab", "x-y", True)


def test_grouped_mean_double_arithmetic_option(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", None)], "g string, m double")
    got = grouped_mean(df, ["g"], ["m"], precision=10, exact=False).first().avg_m
    assert got == Decimal("1.50")


def test_ensure_parallelism_spreads_only_small_inputs(spark):
    from podium.sources.files import ensure_parallelism

    one = spark.range(100).coalesce(1)
    assert ensure_parallelism(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert ensure_parallelism(many, 4) is many


def test_ranks_by_count_run_over_several_partitions(spark):
    rows = [(f"k{n % 97}" if n % 13 else None,) for n in range(1000)]
    ranked = sort_by_count(spark.createDataFrame(rows, "k string"), "k").collect()
    order = sorted(ranked, key=lambda r: (-r["count"], r.k is not None, r.k))
    assert [r["rank"] for r in order] == list(range(1, len(ranked) + 1)) and len(ranked) == 98
