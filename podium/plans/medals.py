"""Medals: who won what, and the medal table of every edition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.text import strip_characters
from podium.plans import athletes
from podium.plans.sql_parts import clean

KINDS = ("gold", "silver", "bronze")


def medal_kind(medal: Column | str) -> Column:
    """``gold``, ``silver`` or ``bronze`` from a medal in any spelling that cleaning and case
    allow; NULL for anything else."""
    kind = F.lower(strip_characters(medal))
    return F.when(kind.isin(*KINDS), kind)


def medal_table_of(results: DataFrame) -> DataFrame:
    """Medals of each kind per edition and country, and the country's rank there by gold, then
    silver, then bronze. Equal countries share a rank.

    A team's medal counts once, however many athletes share it, and so does a repeated row.
    NULL is a value of its own in every column."""
    team = F.coalesce("is_team_sport", F.lit(False))
    won = results.withColumn("kind", medal_kind("medal")).where("kind IS NOT NULL")
    medals = won.select(
        "edition_id",
        F.upper(strip_characters("country_noc")).alias("country_noc"),
        "kind",
        "result_id",
        team.alias("team"),
        F.when(~team, F.col("athlete_id")).alias("athlete_id"),
        F.when(~team, strip_characters("athlete")).alias("athlete"),
    ).distinct()
    table = medals.groupBy("edition_id", "country_noc").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS])
    order = Window.partitionBy("edition_id").orderBy(*[F.col(kind).desc() for kind in KINDS])
    return table.withColumn("rank", F.rank().over(order))


def medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The medal table of every edition; a team's medal counts once."""
    return medal_table_of(athletes.load(spark, data_dir, athletes.RESULTS))


MEDAL_TABLE_SQL = f"""
WITH won AS (
  SELECT DISTINCT edition_id, upper({clean('country_noc')}) AS country_noc, lower({clean('medal')}) AS kind, result_id,
         coalesce(is_team_sport, false) AS team,
         CASE WHEN NOT coalesce(is_team_sport, false) THEN athlete_id END AS athlete_id,
         CASE WHEN NOT coalesce(is_team_sport, false) THEN {clean('athlete')} END AS athlete
  FROM athlete_event_results WHERE lower({clean('medal')}) IN ('gold', 'silver', 'bronze')),
medals AS (
  SELECT edition_id, country_noc, count(*) FILTER (kind = 'gold') AS gold, count(*) FILTER (kind = 'silver') AS silver,
         count(*) FILTER (kind = 'bronze') AS bronze
  FROM won GROUP BY edition_id, country_noc)
SELECT *, (SELECT 1 + count(*) FROM medals o WHERE o.edition_id IS NOT DISTINCT FROM m.edition_id
           AND (o.gold, o.silver, o.bronze) > (m.gold, m.silver, m.bronze)) AS rank
FROM medals m
"""
