"""The batch lake on small CSV inputs written here, with the edge cases the
jobs must keep: cleaning before deduplication, ranges fused by cleaning,
lost minus signs, rewritten labels and NULL keys."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from podium.plans import athletes

BIO_CSV = """athlete_id,sex,height,weight
1,M,180,75
2,M,185,80
2,M,185,80
3,F,165,55
4,F,,60
5,M,170,"70,5"
6,F,160,60-65
7,M,0,70
8,M,175,-70
9,F,168,NaN
"""

RESULTS_CSV = """athlete_id,sport,medal,country_noc,event,year
1,Water Polo,Gold,USA,e1,2000
1,Water-Polo,Gold,USA,e1,2000
1,Water Polo,Gold,USA,e2,2004
2,Water Polo,Gold,USA,e1,2000
3,Épée,,FRA,e3,2000
3,Épée,--,FRA,e4,2004
4,Judo,Bronze,JPN,e5,2000
5,Judo,Bronze,JPN,e5,2000
6,Judo,Silver,JPN,e5,2000
7,Judo,Bronze,JPN,e5,2000
8,Judo,No Medal,,e5,2000
9,Judo,Bronze,JPN,e5,2000
99,Judo,Gold,JPN,e5,2000
,Judo,Gold,JPN,e5,2000
"""

EXPECTED_GOLD = {
    ("WaterPolo", "Gold", "M", "USA", Decimal("76.67"), Decimal("181.67")),
    ("pe", "No Medal", "F", "FRA", Decimal("55.00"), Decimal("165.00")),
    ("Judo", "Silver", "F", "JPN", Decimal("6065.00"), Decimal("160.00")),
    ("Judo", "NoMedal", "M", None, Decimal("70.00"), Decimal("175.00")),
}


@pytest.fixture()
def landing(tmp_path):
    paths = {}
    for name, text in (("athlete_bio", BIO_CSV), ("athlete_event_results", RESULTS_CSV)):
        folder = tmp_path / "landing" / name
        os.makedirs(folder)
        (folder / "part.csv").write_text(text, encoding="utf-8")
        paths[name] = str(folder)
    return paths


def gold_rows(df):
    return {
        (r.sport, r.medal, r.sex, r.country_noc, r.avg_weight, r.avg_height)
        for r in df.select("sport", "medal", "sex", "country_noc", "avg_weight", "avg_height").collect()
    }


def test_csv_keeps_null_empty_and_spaces(spark, tmp_path):
    from podium.sources.files import csv_scan, write_csv

    df = spark.createDataFrame(
        [(1, None, "", " padded ", 'quote "x", comma'), (None, "é", "a", None, "")],
        "id bigint, a string, b string, c string, d string",
    )
    path = str(tmp_path / "csv")
    write_csv(df.coalesce(1), path)
    back = csv_scan(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_gold_report_on_a_missing_table(spark, tmp_path):
    from podium.plans.reports import gold_report_of

    rows = gold_report_of(spark, str(tmp_path / "no-gold")).collect()
    assert [(r.section, r["count"]) for r in rows] == [("missing_table", None)]
