"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from podium.functions import default_label, parse_measure, strip_characters
from podium.functions.messages import RESULT_MESSAGE_SCHEMA, STATS_MESSAGE_SCHEMA, decode_fields, decode_json, encode_message, is_json_object


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_characters_examples(spark):
    cases = {
        "Water Polo": "WaterPolo",
        "Water-Polo": "WaterPolo",
        "Water Polo ": "WaterPolo",
        "water polo": "waterpolo",
        "No Medal": "NoMedal",
        "--": "",
        "=5": "5",
        "Épée": "pe",
        "Lé Ørka": "Lrka",
        "64-69": "6469",
        " 182 ": "182",
        "71, 70": "71,70",
        "1,500 metres, Men": "1,500metres,Men",
        "Ralo Ålanlé": "Ralolanl",
        'a"b\'c.d\\e': 'a"b\'c.de',
        "emoji 🙂 tab\tend": "emojitabend",
    }
    df = one_column(spark, list(cases) + [None])
    got = {r.v: r.c for r in df.select("v", strip_characters("v").alias("c")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_strip_is_idempotent_and_ascii(spark):
    df = one_column(spark, ["Šiwen Dakléyx", "  x--y  ", "ok", "", None])
    once = df.select(strip_characters("v").alias("v"))
    twice = once.select(strip_characters("v").alias("v"))
    assert once.collect() == twice.collect()
    assert all(r.v is None or r.v.isascii() for r in once.collect())


def test_parse_measure(spark):
    cases = {"182": 182.0, " 182 ": 182.0, "75.5": 75.5, "-70": -70.0, "+3": 3.0, "0": 0.0, ".5": 0.5,
             "5.": 5.0, "": None, "64-69": None, "71, 70": None, "1e3": None, "75d": None, "abc": None,
             "Infinity": None}
    df = one_column(spark, list(cases) + ["NaN", " NaN ", None])
    got = {r.v: r.p for r in df.select("v", parse_measure("v").alias("p")).collect()}
    assert math.isnan(got.pop("NaN")) and math.isnan(got.pop(" NaN "))
    assert got.pop(None) is None
    assert got == cases


def test_default_label_keeps_other_values(spark):
    values = [None, "", "Gold", " Gold", "gold", "--", "No Medal"]
    df = one_column(spark, values)
    got = [r.l for r in df.select(default_label("v").alias("l")).collect()]
    assert got == ["No Medal", "No Medal", "Gold", " Gold", "gold", "--", "No Medal"]


def test_decode_result_message(spark):
    values = [
        '{"athlete_id":1,"sport":"Rowing","medal":"Gold","country_noc":"NZL","year":2000}',
        '{"athlete_id":"123","sport":"Rowing"}',
        '{"athlete_id":2,"sport":"Ro',
        "not json",
        None,
        '{"athlete_id":5000000000,"Sport":"x","extra":true}',
        '{"athlete_id":1.5,"sport":7,"year":99999999999}',
        "[1, 2]",
    ]
    df = one_column(spark, values)
    rows = df.select(decode_json("v", RESULT_MESSAGE_SCHEMA).alias("m"), is_json_object("v").alias("o")).collect()
    ids = [r.m.athlete_id if r.m else None for r in rows]
    sports = [r.m.sport if r.m else None for r in rows]
    assert ids == [1, None, None, None, None, 5000000000, None, None]
    assert sports == ["Rowing", "Rowing", None, None, None, None, None, None]
    assert [r.m.year for r in rows] == [2000, None, None, None, None, None, None, None]
    assert [r.o for r in rows] == [True, True, False, False, False, True, True, False]


def test_only_one_whole_json_object_is_decoded(spark):
    good = ['{"athlete_id":1}', ' {"athlete_id":1} ']
    bad = [
        '{"athlete_id":1} trailing', '{"athlete_id":1}{"athlete_id":2}', '{"athlete_id":1},{"athlete_id":2}',
        '{"athlete_id":1}] rest', "{'athlete_id':1}", '{"athlete_id":1,"year":NaN}', '{"athlete_id":1,"athlete_id":1}', "",
    ]
    df = one_column(spark, good + bad)
    decoded = [r.athlete_id for r in decode_fields(df, "v", RESULT_MESSAGE_SCHEMA).collect()]
    assert decoded == [1] * len(good) + [None] * len(bad)
    assert [r.o for r in df.select(is_json_object("v").alias("o")).collect()] == [True] * len(good) + [False] * len(bad)


def test_decode_stats_message_decimals_and_time(spark):
    values = [
        '{"sport":"Judo","avg_height":181.666,"avg_weight":1000.0,"timestamp":"2026-03-02T10:00:00.123Z"}',
        '{"sport":"Judo","avg_height":"12.5","avg_weight":80,"timestamp":1700000000}',
        '{"sport":5,"avg_height":true,"avg_weight":1e2,"timestamp":"not a time"}',
    ]
    df = one_column(spark, values)
    rows = df.select(decode_json("v", STATS_MESSAGE_SCHEMA).alias("m")).select("m.*").collect()
    assert rows[0].avg_height == Decimal("181.67")
    assert rows[0].avg_weight is None
    assert rows[0].timestamp is not None
    assert (rows[1].sport, rows[1].avg_height, rows[1].avg_weight, rows[1].timestamp) == (
        "Judo", None, Decimal("80.00"), None
    )
    assert (rows[2].sport, rows[2].avg_height, rows[2].avg_weight, rows[2].timestamp) == (
        None, None, Decimal("100.00"), None
    )


def test_encode_message_round_trip(spark):
    df = spark.createDataFrame(
        [(1, "Épée, Men", None, True), (None, 'say "hi"', 2000, False)],
        "athlete_id bigint, event string, year int, is_team_sport boolean",
    )
    msgs = encode_message(df, "athlete_id")
    got = msgs.collect()
    assert got[0].key == "1" and got[1].key is None
    assert '"year"' not in got[0].value
    schema = df.schema
    back = msgs.select(F.from_json("value", schema).alias("r")).select("r.*")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_encode_message_writes_utc_times(spark):
    import datetime as dt

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2026, 3, 2, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([("Judo", ts)], "sport string, timestamp timestamp")
        value = encode_message(df, "sport").first().value
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert value == '{"sport":"Judo","timestamp":"2026-03-02T10:00:00.123Z"}'
