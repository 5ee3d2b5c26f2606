"""Medal tables, features, the model and the stored summaries. Some rows are made up here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from podium.functions.text import fold_accents, name_key
from podium.plans import athletes, enrich, features, medals
from podium.session import fresh_folder
from tests.conftest import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_medal_table_and_features_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(medals.medal_table(spark, data_dir), data_dir, medals.MEDAL_TABLE_SQL)
    assert_same(features.result_features(spark, data_dir), data_dir, features.RESULT_FEATURES_SQL)


def test_medals_of_teams_ties_and_missing_values(spark):
    rows = [
        (1, 7, "A", 1, "abc", "Gold", True), (1, 8, "B", 1, "ABC ", " gold", True),  # one team
        (2, 7, "A", 1, "ABC", "Gold", None), (2, 9, "C", 1, "DEF", "Gold", False), (3, 9, "C", 1, "DEF", "GOLD", False),
        (4, None, None, 1, None, "Bronze", False), (4, None, None, 1, None, "Bronze", False),
        (5, 1, "A", None, "X", "Silver", True), (5, 1, "A", None, "X", "No Medal", True),
    ]
    results = spark.createDataFrame(rows, "result_id long, athlete_id long, athlete string, edition_id int, country_noc string, medal string, is_team_sport boolean")
    assert {tuple(r) for r in medals.medal_table_of(results).collect()} == {
        (1, "ABC", 2, 0, 0, 1), (1, "DEF", 2, 0, 0, 1), (1, None, 0, 0, 1, 3), (None, "X", 0, 1, 0, 1)
    }


def test_medals_of_a_year_change_only_later_features(spark, odd_dir):
    results, bio = (athletes.load(spark, odd_dir, t) for t in (athletes.RESULTS, athletes.BIO))
    changed = results.withColumn("medal", F.when(F.col("year") == 2000, F.lit("Gold")).otherwise(F.col("medal")))
    until = [spark_rows(features.features_of(r, bio).where("year <= 2000"), ("won",)) for r in (results, changed)]
    assert until[0] == until[1]
    later = [spark_rows(features.features_of(r, bio).where("year > 2000")) for r in (results, changed)]
    assert later[0] != later[1]


def test_chances_beat_their_bounds(spark, test_data_root):
    data_dir, losses = f"{test_data_root}/sf0.01", []
    results, bio = (athletes.load(spark, data_dir, t) for t in (athletes.RESULTS, athletes.BIO))
    tall = enrich.valid_dimension(bio).groupBy("athlete_id").agg((F.min(F.struct("weight", "height"))["height"] >= 180).alias("tall"))
    by_height = results.join(tall, "athlete_id", "left").withColumn("medal", F.when(F.col("tall"), "Gold")).select(*results.columns)
    for table in (results, by_height):
        made, path = features.features_of(table, bio).cache(), fresh_folder(spark, "chances")
        features.train_chances(made, path)
        scored = features.score_chances(made, path)
        assert scored.count() == made.where("year >= 2012").count() == scored.where("chance > 0 AND chance < 1").count()
        losses.append(features.log_losses(made, scored))
    assert losses[0][0] <= 1.05 * losses[0][1] and losses[1][0] <= 0.8 * losses[1][1]


def test_accents_fold_alike_in_both_spellings(spark, odd_dir):
    assert fold_accents("Épée") == fold_accents("Épée") == "Epee" and fold_accents("Lé Šiőra") == "Le Siora"
    assert fold_accents("øı ß\t!") == "øı ß\t!" and fold_accents(None) is None and fold_accents("") == ""
    assert name_key(" Lé Šiőra ") == "lesiora" and name_key(" ") is name_key(None) is None
    folded = enrich.fold_text_columns(spark, odd_dir)
    bio = athletes.load(spark, odd_dir, athletes.BIO)
    assert folded.schema == bio.schema
    expected = [tuple(fold_accents(v) if isinstance(v, str) else v for v in row) for row in bio.collect()]
    assert sorted(map(tuple, folded.collect()), key=str) == sorted(expected, key=str)
