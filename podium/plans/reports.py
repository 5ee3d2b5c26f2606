"""Summary reports: counts, top lists and means over the inputs and the
outputs of both pipelines.

Every report is a DataFrame. Stacked reports hold one row per
(section, key); fields a section does not use are NULL.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from podium.functions.labels import default_label
from podium.operators.aggregates import group_count, mean_of_means
from podium.operators.ranking import preview_rows, sort_by_count, sort_limit, top_k_by_count
from podium.plans import athletes, lake
from podium.plans.quality import log_sample
from podium.plans.sinks import decode_stats
from podium.plans.sql_parts import default_label as label_sql
from podium.sources.files import path_exists
from podium.sources.tables import TableRef, read_table
from podium.sources.topics import TopicRef

log = logging.getLogger(__name__)


def results_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results per sport value as stored; NULL is a value of its own."""
    results = athletes.load(spark, data_dir, athletes.RESULTS)
    return group_count(results, "sport", "results")


RESULTS_PER_SPORT_SQL = "SELECT sport, COUNT(*) AS results FROM athlete_event_results GROUP BY sport"


def _top(df: DataFrame, key: str, k: int, count_name: str) -> DataFrame:
    return top_k_by_count(df, key, k, count_name).select(
        F.col("rank").cast("int").alias("rank"), key, count_name
    )


def top_sports_by_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sport values with the most results, ranked."""
    return _top(athletes.load(spark, data_dir, athletes.RESULTS), "sport", 10, "results")


def top_countries_by_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten country codes with the most results, ranked."""
    return _top(athletes.load(spark, data_dir, athletes.RESULTS), "country_noc", 10, "results")


def _top_sql(key: str, table: str, k: int, count_name: str) -> str:
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {count_name} DESC, {key} ASC NULLS FIRST) AS INTEGER) AS rank,
       {key}, {count_name}
FROM (SELECT {key}, COUNT(*) AS {count_name} FROM {table} GROUP BY {key})
ORDER BY {count_name} DESC, {key} ASC NULLS FIRST LIMIT {k}
"""


TOP_SPORTS_BY_RESULTS_SQL = _top_sql("sport", "athlete_event_results", 10, "results")
TOP_COUNTRIES_BY_RESULTS_SQL = _top_sql("country_noc", "athlete_event_results", 10, "results")


def changelog_sports_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sport of the result table with its row count and rank."""
    changelog = athletes.load(spark, data_dir, athletes.STATS_CHANGELOG)
    return sort_by_count(changelog, "sport", "count").select(
        "sport", "count", F.col("rank").cast("int").alias("rank")
    )


CHANGELOG_SPORTS_BY_COUNT_SQL = """
SELECT sport, count, CAST(ROW_NUMBER() OVER (ORDER BY count DESC, sport ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT sport, COUNT(*) AS count FROM stats_changelog GROUP BY sport)
"""


def medal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results per medal status after the default label."""
    results = athletes.load(spark, data_dir, athletes.RESULTS)
    labelled = results.select(default_label("medal").alias("medal_status"))
    return group_count(labelled, "medal_status", "results")


MEDAL_COUNTS_SQL = f"""
SELECT {label_sql('medal')} AS medal_status, COUNT(*) AS results FROM athlete_event_results GROUP BY 1
"""


def first_changelog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten result-table rows by sport (NULL first), then id."""
    changelog = athletes.load(spark, data_dir, athletes.STATS_CHANGELOG)
    return sort_limit(changelog, 10, F.col("sport").asc_nulls_first(), F.col("id").asc())


FIRST_CHANGELOG_ROWS_SQL = """
SELECT * FROM stats_changelog ORDER BY sport ASC NULLS FIRST, id ASC LIMIT 10
"""


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any twenty results rows."""
    return preview_rows(athletes.load(spark, data_dir, athletes.RESULTS), 20)


# Relative standard deviation asked of the distinct-count sketch. 1% keeps
# nearly every estimate within a few percent; each group's sketch then holds
# 2^14 registers.
DISTINCT_RSD = 0.01


def approx_distinct_athletes_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL athlete ids per sport value.

    A HyperLogLog++ sketch per sport is merged across partitions, so the
    memory per group is fixed however many athletes a sport has."""
    results = athletes.load(spark, data_dir, athletes.RESULTS)
    return results.groupBy("sport").agg(
        F.approx_count_distinct("athlete_id", rsd=DISTINCT_RSD).cast("bigint").alias("athletes")
    )


def approx_top_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest keys of the fact topic with their record counts.

    Counting per key with map-side partial aggregation followed by a
    distributed top-k gives exact counts at the cost of one shuffle of
    (key, partial count) pairs; exact counts are within any error bound."""
    messages = athletes.load_topic(spark, athletes.fact_topic(data_dir))
    keyed = messages.filter(F.col("key").isNotNull()).select(F.col("key").cast("string").alias("key"))
    return top_k_by_count(keyed, "key", 10, "records").select("key", "records")


# Expected result in SQL: the exact ten heaviest keys (ties to the smaller
# key), which the job returns; any estimate within the error bounds is right.
APPROX_TOP_MESSAGE_KEYS_SQL = """
SELECT decode(key) AS key, COUNT(*) AS records FROM result_messages WHERE key IS NOT NULL
GROUP BY 1 ORDER BY records DESC, key ASC LIMIT 10
"""


def _gold_means(gold: DataFrame) -> DataFrame:
    return mean_of_means(gold, "sport", ["avg_height", "avg_weight"], "groups").select(
        "sport",
        "groups",
        F.col("mean_height").cast(DecimalType(14, 6)).alias("mean_height"),
        F.col("mean_weight").cast(DecimalType(14, 6)).alias("mean_weight"),
    )


def mean_of_means_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sport, the unweighted mean of the gold table's rounded means."""
    return _gold_means(lake.gold_stats(spark, data_dir))


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _section_top(df: DataFrame, section: str, key: str, k: int) -> DataFrame:
    return top_k_by_count(df, key, k, "count").select(
        F.lit(section).alias("section"), F.col(key).cast("string").alias("key"), "count"
    )


def _section_all(df: DataFrame, section: str, key: str) -> DataFrame:
    return group_count(df, key, "count").select(
        F.lit(section).alias("section"), F.col(key).cast("string").alias("key"), "count"
    )


def _section_total(df: DataFrame, section: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(section).alias("section"), F.lit(None).cast("string").alias("key"), "count"
    )


def gold_report_of(spark: SparkSession, gold_path: str) -> DataFrame:
    """Report over a gold table: group count, top 15 sports and countries,
    medal counts and means for the first ten sports. Counts count gold rows
    (groups). A missing gold table gives one 'missing_table' row."""
    empty_means = [F.lit(None).cast(DecimalType(14, 6)).alias(c) for c in ("mean_height", "mean_weight")]
    if not path_exists(spark, gold_path):
        log.warning("gold table %s is missing", gold_path)
        return spark.createDataFrame(
            [("missing_table", gold_path, None, None, None)],
            "section string, key string, count bigint, mean_height decimal(14,6), mean_weight decimal(14,6)",
        )
    gold = spark.read.parquet(gold_path)
    log_sample(gold, "gold", 20)
    means = sort_limit(_gold_means(gold), 10, F.col("sport").asc_nulls_first()).select(
        F.lit("sport_means").alias("section"), F.col("sport").alias("key"),
        F.col("groups").alias("count"), "mean_height", "mean_weight",
    )
    counts = _stack(
        [
            _section_total(gold, "row_count"),
            _section_top(gold, "top_sports", "sport", 15),
            _section_top(gold, "top_countries", "country_noc", 15),
            _section_all(gold, "medal_counts", "medal"),
        ]
    ).select("section", "key", "count", *empty_means)
    return counts.unionByName(means)


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked report over the gold table built from the athlete tables:
    group count, top 15 sports and countries, medal counts and per-sport
    means for the first ten sports."""
    return gold_report_of(spark, lake.build_gold(spark, data_dir))


def database_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`database_report_of` the result table of a data folder."""
    return database_report_of(spark, athletes.table_of(data_dir, athletes.STATS_CHANGELOG))


def database_report_of(spark: SparkSession, source: TableRef) -> DataFrame:
    """Report over a result table, in a database or a folder: row count, top
    ten sports and countries, and rows per medal status. Counts count
    changelog rows."""
    table = read_table(spark, source)
    log_sample(table, athletes.STATS_TABLE, 20)
    return _stack(
        [
            _section_total(table, "row_count"),
            _section_top(table, "top_sports", "sport", 10),
            _section_top(table, "top_countries", "country_noc", 10),
            _section_all(table, "medal_counts", "medal_status"),
        ]
    )


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`topic_report_of` the result topic of a data folder."""
    return topic_report_of(spark, athletes.stats_topic(data_dir))


def topic_report_of(spark: SparkSession, topic: TopicRef) -> DataFrame:
    """Report over a result topic, in Kafka or a folder: message count and the
    ten most frequent keys, decoded from UTF-8."""
    messages = athletes.load_topic(spark, topic)
    log_sample(decode_stats(messages).drop("partition", "offset"), athletes.STATS_TOPIC, 10)
    keys = messages.select(F.col("key").cast("string").alias("key"))
    return _stack([_section_total(messages, "message_count"), _section_top(keys, "top_keys", "key", 10)])


def _top_section_sql(section: str, key: str, table: str, k: int) -> str:
    return f"""
SELECT * FROM (SELECT '{section}' AS section, CAST({key} AS VARCHAR) AS key, COUNT(*) AS count
FROM {table} GROUP BY {key} ORDER BY count DESC, {key} ASC NULLS FIRST LIMIT {k})"""


DATABASE_REPORT_SQL = f"""
SELECT 'row_count' AS section, CAST(NULL AS VARCHAR) AS key, COUNT(*) AS count FROM stats_changelog
UNION ALL {_top_section_sql('top_sports', 'sport', 'stats_changelog', 10)}
UNION ALL {_top_section_sql('top_countries', 'country_noc', 'stats_changelog', 10)}
UNION ALL SELECT 'medal_counts', medal_status, COUNT(*) FROM stats_changelog GROUP BY medal_status
"""

TOPIC_REPORT_SQL = f"""
SELECT 'message_count' AS section, CAST(NULL AS VARCHAR) AS key, COUNT(*) AS count FROM stats_messages
UNION ALL SELECT * FROM (SELECT 'top_keys', decode(key) AS k, COUNT(*) AS c FROM stats_messages
  GROUP BY k ORDER BY c DESC, k ASC NULLS FIRST LIMIT 10)
"""

MEAN_OF_MEANS_BY_SPORT_SQL = f"""
WITH gold AS ({lake.GOLD_MEANS_SQL})
SELECT sport, COUNT(*) AS groups,
  CAST(((2 * SUM(CAST(avg_height * 100 AS HUGEINT)) * 10000 + COUNT(*)) // (2 * COUNT(*))) * 0.000001 AS DECIMAL(14,6)) AS mean_height,
  CAST(((2 * SUM(CAST(avg_weight * 100 AS HUGEINT)) * 10000 + COUNT(*)) // (2 * COUNT(*))) * 0.000001 AS DECIMAL(14,6)) AS mean_weight
FROM gold GROUP BY sport
"""

GOLD_REPORT_SQL = f"""
WITH gold AS ({lake.GOLD_MEANS_SQL}), means AS ({MEAN_OF_MEANS_BY_SPORT_SQL.replace(f'WITH gold AS ({lake.GOLD_MEANS_SQL})', '')})
SELECT 'row_count' AS section, CAST(NULL AS VARCHAR) AS key, COUNT(*) AS count,
       CAST(NULL AS DECIMAL(14,6)) AS mean_height, CAST(NULL AS DECIMAL(14,6)) AS mean_weight FROM gold
UNION ALL SELECT *, NULL, NULL FROM ({_top_section_sql('top_sports', 'sport', 'gold', 15)})
UNION ALL SELECT *, NULL, NULL FROM ({_top_section_sql('top_countries', 'country_noc', 'gold', 15)})
UNION ALL SELECT 'medal_counts', medal, COUNT(*), NULL, NULL FROM gold GROUP BY medal
UNION ALL SELECT * FROM (SELECT 'sport_means', sport, groups, mean_height, mean_weight FROM means
  ORDER BY sport ASC NULLS FIRST LIMIT 10)
"""
