"""Ratings of athletes, year by year, from who finished ahead of whom.

Ratings follow Elo's rule: an athlete gains by beating more of a field than their rating lets
expect. A year is rated from the ratings before it, so the years run one after another; all
fields of a year are rated at once. Each rating is stored under the year in which its athlete
starts next, and that year reads only what was left for it, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.text import strip_characters
from podium.plans import athletes
from podium.session import fresh_folder
from podium.sources.files import parquet_overwrite

FIRST_RATING = 1500.0
#: The most that one field can change a rating by.
STEP = 32.0
#: With so many points more than the field's mean, ten times as many wins as losses are expected.
SCALE = 400.0

_FIELD = ["result_id", "year"]
_RATINGS = "athlete_id long, year int, fields long, before double, after double, next_year int"


def field_scores(results: DataFrame) -> DataFrame:
    """Each athlete of each field with ``others``, the number of other athletes in it, and
    ``score``, the share of them placed behind, equal places counting half.

    A field holds the athletes with one result id and year. Team results, and rows without an
    athlete, a year or a place in digits, are left out. An athlete listed repeatedly has their
    best place; a field of one athlete has no score."""
    place = strip_characters("pos")
    placed = (
        results.where("athlete_id IS NOT NULL AND year IS NOT NULL AND result_id IS NOT NULL AND is_team_sport IS NOT TRUE")
        .where(place.rlike("^[0-9]{1,9}$"))
        .groupBy(*_FIELD, "athlete_id")
        .agg(F.min(place.cast("int")).alias("place"))
    )
    # Places are counted first, so that the window sees one row per place, not per athlete.
    field = Window.partitionBy(*_FIELD)
    places = placed.groupBy(*_FIELD, "place").agg(F.count(F.lit(1)).alias("level")).select(
        *_FIELD, "place", "level", F.sum("level").over(field).alias("n"), F.sum("level").over(field.orderBy("place")).alias("until")
    )
    others = F.col("n") - 1
    behind = F.col("n") - F.col("until") + (F.col("level") - 1) / 2
    scores = places.where("n > 1").select(*_FIELD, "place", others.alias("others"), (behind / others).alias("score"))
    return placed.join(scores, [*_FIELD, "place"]).select(*_FIELD, "athlete_id", "others", "score")


def _rated(scores: DataFrame, ratings: DataFrame, year: int) -> DataFrame:
    """The ratings of one year's athletes before and after it."""
    left_for_it = ratings.where(F.col("next_year") == year).select("athlete_id", F.col("after").alias("before"))
    starts = (
        scores.where(F.col("year") == year)
        .join(left_for_it, "athlete_id", "left")
        .withColumn("before", F.coalesce("before", F.lit(FIRST_RATING)))
    )
    fields = starts.groupBy("result_id").agg(F.sum("before").alias("total"))
    rivals = (F.col("total") - F.col("before")) / F.col("others")
    expected = 1 / (1 + F.pow(F.lit(10.0), (rivals - F.col("before")) / SCALE))
    return (
        starts.join(fields, "result_id")
        .groupBy("athlete_id", "year", "before", "next_year")
        .agg(F.count(F.lit(1)).alias("fields"), F.sum(STEP * (F.col("score") - expected)).alias("change"))
        .select("athlete_id", "year", "fields", "before", (F.col("before") + F.col("change")).alias("after"), "next_year")
    )


def rate_years(results: DataFrame, folder: str) -> DataFrame:
    """One row per athlete and year with a field: the number of fields, and the rating before
    and after that year. ``folder`` must be new; the ratings are stored in it."""
    spark = results.sparkSession
    scores = field_scores(results)
    careers = scores.select("athlete_id", "year").distinct()
    next_year = F.lead("year").over(Window.partitionBy("athlete_id").orderBy("year"))
    careers = careers.withColumn("next_year", next_year)
    parquet_overwrite(scores.join(careers, ["athlete_id", "year"]), f"{folder}/scores", partition_by=["year"])
    scores = spark.read.schema("result_id long, athlete_id long, others long, score double, next_year int, year int").parquet(f"{folder}/scores")

    stored, ratings = f"{folder}/ratings", spark.createDataFrame([], _RATINGS)
    for (year,) in scores.select("year").distinct().orderBy("year").collect():
        _rated(scores, ratings, year).write.mode("append").partitionBy("next_year").parquet(stored)
        ratings = spark.read.schema(_RATINGS).parquet(stored)
    return ratings.drop("next_year")


def athlete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every athlete's rating before and after each year in which they met others."""
    return rate_years(athletes.load(spark, data_dir, athletes.RESULTS), fresh_folder(spark, "ratings"))
