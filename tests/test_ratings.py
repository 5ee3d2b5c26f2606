"""Ratings against a plain calculation. Some rows are made up here."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from podium.plans import athletes, ratings
from podium.session import fresh_folder

COLUMNS = "result_id long, athlete_id long, year int, pos string, is_team_sport boolean"


def rated_plainly(rows) -> dict:
    fields = defaultdict(dict)
    for r in rows:
        place = re.sub("[^a-zA-Z0-9,.\"']", "", r.pos or "")
        if r.athlete_id is not None and r.year is not None and not r.is_team_sport and re.fullmatch("[0-9]{1,9}", place):
            field = fields[r.year, r.result_id]
            field[r.athlete_id] = min(int(place), field.get(r.athlete_id, 10**9))
    now, found = {}, {}
    for year in sorted({y for y, _ in fields}):
        changes = defaultdict(list)
        for field in (f for (y, _), f in fields.items() if y == year and len(f) > 1):
            for one, place in field.items():
                others = [a for a in field if a != one]
                score = sum(1 if field[a] > place else 0.5 if field[a] == place else 0 for a in others) / len(others)
                mean = sum(now.get(a, 1500) for a in others) / len(others)
                changes[one].append(32 * (score - 1 / (1 + 10 ** ((mean - now.get(one, 1500)) / 400))))
        before = {a: now.get(a, 1500) for a in changes}
        for a, change in changes.items():
            now[a] = before[a] + sum(change)
            found[a, year] = (len(change), before[a], now[a])
    return found


def rated(results) -> dict:
    rows = ratings.rate_years(results, fresh_folder(results.sparkSession, "test-ratings")).collect()
    found = {(r.athlete_id, r.year): (r.fields, r.before, r.after) for r in rows}
    assert len(found) == len(rows)
    return found


def assert_close(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-6), key


def test_ratings_equal_a_plain_calculation(spark, odd_dir):
    results = athletes.load(spark, odd_dir, athletes.RESULTS)
    expected = rated_plainly(results.collect())
    assert len(expected) > 1000
    assert_close(rated(results), expected)


def test_ties_repeats_and_rows_without_a_place(spark):
    rows = [
        (1, 1, 2000, "1", False), (1, 2, 2000, "=2", None), (1, 3, 2000, "2", False), (1, 3, 2000, "9", False),
        (1, 4, 2000, "DNF", False), (1, None, 2000, "1", False), (1, 5, None, "1", False), (1, 6, 2000, "1", True),
        (2, 1, 2000, "1", False),  # alone
        (3, 1, 2004, "2", False), (3, 7, 2004, "1", False), (4, 3, 2008, "1", False), (4, 1, 2008, "1234567890", False), (4, 7, 2008, None, False),
        (5, 3, 2012, "1", False), (5, 1, 2012, "1", False),
    ]
    found = rated(spark.createDataFrame(rows, COLUMNS))
    assert found[1, 2000] == (1, 1500, 1516) and found[2, 2000] == found[3, 2000] == (1, 1500, 1492)
    assert found[1, 2004][1] == 1516 and found[3, 2012][1] == 1492
    assert_close(found, rated_plainly(spark.createDataFrame(rows, COLUMNS).collect()))
    assert rated(spark.createDataFrame([], COLUMNS)) == {}


def test_later_years_change_no_earlier_rating(spark, small_dir):
    results = athletes.load(spark, small_dir, athletes.RESULTS)
    until = rated(results.where("year <= 1960"))
    changed = results.withColumn("pos", F.when(F.col("year") > 1960, F.lit("1")).otherwise(F.col("pos")))
    assert_close({key: values for key, values in rated(changed).items() if key[1] <= 1960}, until)
