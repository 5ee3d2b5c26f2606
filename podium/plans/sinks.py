"""Queries over the delivered statistics: the result table (a changelog with
one row per group per delivered trigger) and the result topic.

The current answer of a sink is the latest row of each group. Both sinks are
at-least-once, so redelivered triggers are found and removed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.messages import RESULT_MESSAGE_SCHEMA, STATS_MESSAGE_SCHEMA, decode_fields
from podium.operators.changelog import pick_by_order, redelivered_groups
from podium.plans import athletes
from podium.plans.enrich import TOPIC_STREAM_MEANS_SQL, uncleaned_stats
from podium.plans.sql_parts import DECODED_RESULTS, DECODED_STATS

GROUP_KEYS = ["sport", "medal_status", "sex", "country_noc"]
CHANGELOG_COLUMNS = ["id", *GROUP_KEYS, "avg_height", "avg_weight", "timestamp", "created_at"]
STATS_COLUMNS = [*GROUP_KEYS, "avg_height", "avg_weight", "timestamp"]


def decode_stats(messages: DataFrame) -> DataFrame:
    """Result-topic records as typed statistics rows with the key, record
    time, partition and offset."""
    decoded = decode_fields(
        messages,
        "value",
        STATS_MESSAGE_SCHEMA,
        keep=[F.col("key").cast("string").alias("key"), F.col("timestamp").alias("kafka_timestamp"),
              "partition", "offset"],
    )
    return decoded.select("key", "kafka_timestamp", *STATS_MESSAGE_SCHEMA.fieldNames(), "partition", "offset")


def decode_stats_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each result-topic record decoded: key, record time and statistics."""
    return decode_stats(athletes.load_topic(spark, athletes.stats_topic(data_dir))).drop("partition", "offset")


def latest_from_table(changelog: DataFrame) -> DataFrame:
    """Latest row per group: greatest timestamp, then greatest id."""
    return pick_by_order(changelog, GROUP_KEYS, ["timestamp", "id"], ["avg_height", "avg_weight", "timestamp"])


def latest_stats_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current answer held in the result table."""
    return latest_from_table(athletes.load(spark, data_dir, athletes.STATS_CHANGELOG)).select(*STATS_COLUMNS)


LATEST_STATS_PER_GROUP_SQL = """
SELECT sport, medal_status, sex, country_noc, avg_height, avg_weight, timestamp FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sport, medal_status, sex, country_noc ORDER BY timestamp DESC, id DESC) AS rn
  FROM stats_changelog) WHERE rn = 1
"""


def latest_from_topic(messages: DataFrame) -> DataFrame:
    """Latest decoded record per group: greatest JSON timestamp, then record
    time, partition and offset. Records whose keys or timestamp do not
    decode are ignored."""
    decoded = decode_stats(messages)
    usable = F.col("timestamp").isNotNull()
    for k in GROUP_KEYS:
        usable = usable & F.col(k).isNotNull()
    return pick_by_order(
        decoded.filter(usable),
        GROUP_KEYS,
        ["timestamp", "kafka_timestamp", "partition", "offset"],
        ["avg_height", "avg_weight", "timestamp"],
    )


def latest_stats_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current answer held in the result topic."""
    return latest_from_topic(athletes.load_topic(spark, athletes.stats_topic(data_dir))).select(*STATS_COLUMNS)


def divergence(table_latest: DataFrame, topic_latest: DataFrame) -> DataFrame:
    """Groups whose current answers differ between two sinks, or that only
    one sink holds. Timestamps compare at whole seconds.

    Both sides hold one row per group, so the full outer join is one-to-one."""
    t = table_latest.select(
        *GROUP_KEYS,
        F.col("timestamp").alias("table_timestamp"),
        F.col("avg_height").alias("table_avg_height"),
        F.col("avg_weight").alias("_table_w"),
        F.lit(True).alias("_in_table"),
    )
    p = topic_latest.select(
        *[F.col(k).alias(f"_p_{k}") for k in GROUP_KEYS],
        F.date_trunc("second", F.col("timestamp")).alias("topic_timestamp"),
        F.col("avg_height").alias("topic_avg_height"),
        F.col("avg_weight").alias("_topic_w"),
        F.lit(True).alias("_in_topic"),
    )
    cond = None
    for k in GROUP_KEYS:
        c = t[k].eqNullSafe(p[f"_p_{k}"])
        cond = c if cond is None else cond & c
    joined = t.join(p, cond, "full_outer")
    differs = (
        F.col("_in_table").isNull()
        | F.col("_in_topic").isNull()
        | ~F.col("table_timestamp").eqNullSafe(F.col("topic_timestamp"))
        | ~F.col("table_avg_height").eqNullSafe(F.col("topic_avg_height"))
        | ~F.col("_table_w").eqNullSafe(F.col("_topic_w"))
    )
    return joined.filter(differs).select(
        *[F.coalesce(F.col(k), F.col(f"_p_{k}")).alias(k) for k in GROUP_KEYS],
        "table_timestamp", "topic_timestamp", "table_avg_height", "topic_avg_height",
    )


def sink_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups whose current answer differs between the result topic and the
    result table."""
    return divergence(
        latest_from_table(athletes.load(spark, data_dir, athletes.STATS_CHANGELOG)),
        latest_from_topic(athletes.load_topic(spark, athletes.stats_topic(data_dir))),
    )


def changelog_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triggers delivered more than once to the result table."""
    changelog = athletes.load(spark, data_dir, athletes.STATS_CHANGELOG)
    return redelivered_groups(changelog, [*GROUP_KEYS, "timestamp"], "id", ["avg_height", "avg_weight"])


CHANGELOG_REDELIVERIES_SQL = """
SELECT sport, medal_status, sex, country_noc, timestamp, COUNT(*) AS copies, MIN(id) AS first_id,
       COUNT(DISTINCT (avg_height, avg_weight)) AS distinct_values
FROM stats_changelog GROUP BY sport, medal_status, sex, country_noc, timestamp HAVING COUNT(*) > 1
"""


def dedup_deliveries(changelog: DataFrame) -> DataFrame:
    """One row per group and trigger time: the one with the smallest id."""
    first = pick_by_order(
        changelog, [*GROUP_KEYS, "timestamp"], ["id"], ["id", "avg_height", "avg_weight", "created_at"], latest=False
    )
    return first.select(*CHANGELOG_COLUMNS)


def dedup_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result table without redelivered triggers."""
    return dedup_deliveries(athletes.load(spark, data_dir, athletes.STATS_CHANGELOG))


DEDUP_CHANGELOG_SQL = """
SELECT id, sport, medal_status, sex, country_noc, avg_height, avg_weight, timestamp, created_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sport, medal_status, sex, country_noc, timestamp ORDER BY id) AS rn
  FROM stats_changelog) WHERE rn = 1
"""


def read_result_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact topic as a bounded table, key and value as text."""
    messages = athletes.load_topic(spark, athletes.fact_topic(data_dir))
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def decode_results(messages: DataFrame) -> DataFrame:
    """Fact-topic records parsed with the stream's fixed schema."""
    return decode_fields(messages, "value", RESULT_MESSAGE_SCHEMA)


def decode_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact message's JSON value as typed columns."""
    return decode_results(athletes.load_topic(spark, athletes.fact_topic(data_dir)))


READ_RESULT_TOPIC_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset", timestamp FROM result_messages
"""

DECODE_RESULT_MESSAGES_SQL = f"""
SELECT athlete_id, sport, medal, country_noc, event, year FROM {DECODED_RESULTS}
"""

DECODE_STATS_MESSAGES_SQL = f"""
SELECT key, kafka_timestamp, sport, medal_status, sex, country_noc, avg_height, avg_weight, timestamp
FROM {DECODED_STATS}
"""

LATEST_STATS_FROM_TOPIC_SQL = f"""
SELECT sport, medal_status, sex, country_noc, avg_height, avg_weight, timestamp FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sport, medal_status, sex, country_noc
                               ORDER BY timestamp DESC, kafka_timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM {DECODED_STATS}
  WHERE sport IS NOT NULL AND medal_status IS NOT NULL AND sex IS NOT NULL AND country_noc IS NOT NULL
    AND timestamp IS NOT NULL) WHERE rn = 1
"""

SINK_DIVERGENCE_SQL = f"""
WITH t AS ({LATEST_STATS_PER_GROUP_SQL}), p AS ({LATEST_STATS_FROM_TOPIC_SQL})
SELECT COALESCE(t.sport, p.sport) AS sport, COALESCE(t.medal_status, p.medal_status) AS medal_status,
       COALESCE(t.sex, p.sex) AS sex, COALESCE(t.country_noc, p.country_noc) AS country_noc,
       t.timestamp AS table_timestamp, date_trunc('second', p.timestamp) AS topic_timestamp,
       t.avg_height AS table_avg_height, p.avg_height AS topic_avg_height
FROM t FULL OUTER JOIN p
  ON t.sport IS NOT DISTINCT FROM p.sport AND t.medal_status IS NOT DISTINCT FROM p.medal_status
 AND t.sex IS NOT DISTINCT FROM p.sex AND t.country_noc IS NOT DISTINCT FROM p.country_noc
WHERE t.sport IS NULL AND t.medal_status IS NULL AND t.sex IS NULL AND t.country_noc IS NULL
   OR p.sport IS NULL AND p.medal_status IS NULL AND p.sex IS NULL AND p.country_noc IS NULL
   OR t.timestamp IS DISTINCT FROM date_trunc('second', p.timestamp)
   OR t.avg_height IS DISTINCT FROM p.avg_height OR t.avg_weight IS DISTINCT FROM p.avg_weight
"""


def reconcile(table_latest: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Groups whose delivered answer differs from a recomputation: present
    on one side only, or with different means. Both sides hold one row per
    group, so the full outer join is one-to-one."""
    t = table_latest.select(
        *GROUP_KEYS,
        F.col("avg_height").alias("table_avg_height"),
        F.col("avg_weight").alias("table_avg_weight"),
        F.lit(True).alias("_in_table"),
    )
    b = recomputed.select(
        *[F.col(k).alias(f"_b_{k}") for k in GROUP_KEYS],
        F.col("avg_height").alias("batch_avg_height"),
        F.col("avg_weight").alias("batch_avg_weight"),
        F.lit(True).alias("_in_batch"),
    )
    cond = None
    for k in GROUP_KEYS:
        c = t[k].eqNullSafe(b[f"_b_{k}"])
        cond = c if cond is None else cond & c
    status = (
        F.when(F.col("_in_batch").isNull(), F.lit("only_table"))
        .when(F.col("_in_table").isNull(), F.lit("only_batch"))
        .when(
            ~F.col("table_avg_height").eqNullSafe(F.col("batch_avg_height"))
            | ~F.col("table_avg_weight").eqNullSafe(F.col("batch_avg_weight")),
            F.lit("differs"),
        )
    )
    return (
        t.join(b, cond, "full_outer")
        .withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(
            *[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in GROUP_KEYS],
            "table_avg_height", "batch_avg_height", "table_avg_weight", "batch_avg_weight", "status",
        )
    )


def stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups whose current answer in the result table differs from the
    stream's statistics recomputed in batch over the whole fact topic."""
    messages = athletes.load_topic(spark, athletes.fact_topic(data_dir))
    recomputed = uncleaned_stats(decode_results(messages), athletes.load(spark, data_dir, athletes.BIO))
    changelog = athletes.load(spark, data_dir, athletes.STATS_CHANGELOG)
    return reconcile(latest_from_table(changelog), recomputed)


STATS_RECONCILIATION_SQL = f"""
WITH t AS (SELECT *, TRUE AS present FROM ({LATEST_STATS_PER_GROUP_SQL})),
b AS (SELECT *, TRUE AS present FROM ({TOPIC_STREAM_MEANS_SQL}))
SELECT * FROM (
  SELECT COALESCE(t.sport, b.sport) AS sport, COALESCE(t.medal_status, b.medal_status) AS medal_status,
         COALESCE(t.sex, b.sex) AS sex, COALESCE(t.country_noc, b.country_noc) AS country_noc,
         t.avg_height AS table_avg_height, b.avg_height AS batch_avg_height,
         t.avg_weight AS table_avg_weight, b.avg_weight AS batch_avg_weight,
         CASE WHEN b.present IS NULL THEN 'only_table'
              WHEN t.present IS NULL THEN 'only_batch'
              WHEN t.avg_height IS DISTINCT FROM b.avg_height OR t.avg_weight IS DISTINCT FROM b.avg_weight THEN 'differs'
         END AS status
  FROM t FULL OUTER JOIN b
    ON t.sport IS NOT DISTINCT FROM b.sport AND t.medal_status IS NOT DISTINCT FROM b.medal_status
   AND t.sex IS NOT DISTINCT FROM b.sex AND t.country_noc IS NOT DISTINCT FROM b.country_noc)
WHERE status IS NOT NULL
"""
