"""Diagnostics: rows the pipelines reject or silently change, with reasons.

Quarantine queries write the rejected rows to a folder and return what they
wrote, so the reasons can be inspected after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.measures import is_valid_measure, parse_measure
from podium.functions.messages import RESULT_MESSAGE_SCHEMA, json_field, with_parsed_json
from podium.functions.text import strip_characters
from podium.operators.aggregates import row_digest
from podium.operators.filters import failed_measures
from podium.operators.joins import left_join_spread_nulls
from podium.plans import athletes
from podium.plans.enrich import valid_dimension
from podium.plans.enrich import VALID_BIO_DIMENSION_SQL
from podium.plans.sql_parts import BIO_COLUMNS, DECODED_RESULTS, RESULT_COLUMNS, clean, parse, valid
from podium.session import fresh_folder


def quarantine(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write rejected rows to a fresh quarantine folder and read them back."""
    path = fresh_folder(spark, f"quarantine-{purpose}")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def invalid_bio(bio: DataFrame) -> DataFrame:
    """Bio rows the dimension rejects, as stored, with the failed measure."""
    parsed = bio.withColumns({"_h": parse_measure("height"), "_w": parse_measure("weight")})
    failed = failed_measures("_h", "_w")
    return (
        parsed.withColumn("failed", F.when(failed == "_h", "height").when(failed == "_w", "weight").otherwise(failed))
        .filter(F.col("failed").isNotNull())
        .select(*bio.columns, "failed")
    )


def invalid_bio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of bio rows with a missing, unparseable, NaN or
    non-positive height or weight."""
    return quarantine(spark, invalid_bio(athletes.load(spark, data_dir, athletes.BIO)), "bio")


INVALID_BIO_ROWS_SQL = f"""
SELECT {', '.join(BIO_COLUMNS)},
  CASE WHEN NOT {valid('h')} AND NOT {valid('w')} THEN 'both' WHEN NOT {valid('h')} THEN 'height' ELSE 'weight' END AS failed
FROM (SELECT *, {parse('height')} AS h, {parse('weight')} AS w FROM athlete_bio)
WHERE NOT ({valid('h')} AND {valid('w')})
"""


def unmatched(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Results without a valid bio partner, with the reason.

    The bio side is reduced to one row per id (does any valid row exist), so
    the left join neither multiplies nor drops results; NULL ids are spread
    instead of piling into one join partition."""
    status = (
        bio.filter(F.col("athlete_id").isNotNull())
        .select("athlete_id", (is_valid_measure(parse_measure("height"))
                               & is_valid_measure(parse_measure("weight"))).cast("int").alias("_valid"))
        .groupBy("athlete_id")
        .agg(F.max("_valid").alias("_any_valid"))
    )
    joined = left_join_spread_nulls(results, status, "athlete_id")
    reason = (
        F.when(F.col("athlete_id").isNull(), F.lit("null_id"))
        .when(F.col("_any_valid").isNull(), F.lit("unknown_id"))
        .when(F.col("_any_valid") == 0, F.lit("invalid_measures"))
    )
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*results.columns, "reason")


def unmatched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results the join drops: NULL id, unknown id, or no valid bio row."""
    return unmatched(
        athletes.load(spark, data_dir, athletes.RESULTS), athletes.load(spark, data_dir, athletes.BIO)
    )


UNMATCHED_RESULTS_SQL = f"""
WITH status AS (
  SELECT athlete_id, MAX(CASE WHEN {valid('h')} AND {valid('w')} THEN 1 ELSE 0 END) AS any_valid
  FROM (SELECT athlete_id, {parse('height')} AS h, {parse('weight')} AS w FROM athlete_bio) GROUP BY athlete_id)
SELECT {', '.join('r.' + c for c in RESULT_COLUMNS)},
  CASE WHEN r.athlete_id IS NULL THEN 'null_id' WHEN s.any_valid IS NULL THEN 'unknown_id' ELSE 'invalid_measures' END AS reason
FROM athlete_event_results r LEFT JOIN status s ON r.athlete_id = s.athlete_id
WHERE r.athlete_id IS NULL OR s.any_valid IS NULL OR s.any_valid = 0
"""


def conflicting_ids(bio: DataFrame) -> DataFrame:
    """Ids with at least two distinct bio rows: how many versions and rows.

    The table is scanned once. Rows are told apart by a SHA-256 digest of
    all their columns, so no long text crosses the network."""
    per_version = bio.groupBy("athlete_id", row_digest(bio.columns).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_version.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
    return per_id.filter(F.col("versions") >= 2)


def conflicting_bio_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete ids whose bio rows disagree."""
    return conflicting_ids(athletes.load(spark, data_dir, athletes.BIO))


CONFLICTING_BIO_IDS_SQL = f"""
SELECT athlete_id, COUNT(*) AS versions, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT {', '.join(BIO_COLUMNS)}, COUNT(*) AS n FROM athlete_bio GROUP BY ALL)
GROUP BY athlete_id HAVING COUNT(*) >= 2
"""

COLLISION_COLUMNS = ("sport", "country_noc", "medal")


def collisions(results: DataFrame, columns=COLLISION_COLUMNS) -> DataFrame:
    """Cleaned values reached by two or more distinct raw values.

    Raw values are counted first (partial aggregation keeps the hot country
    code cheap), then grouped by their cleaned form."""
    stacked = results.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])).alias("s")
    ).select("s.column_name", "s.raw").filter(F.col("raw").isNotNull())
    per_raw = stacked.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_raw.withColumn("cleaned", strip_characters("raw"))
        .groupBy("column_name", "cleaned")
        .agg(F.count(F.lit(1)).alias("raw_values"), F.sum("_n").alias("results"))
        .filter(F.col("raw_values") >= 2)
    )


def cleaning_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sport, country and medal values that cleaning merges."""
    return collisions(athletes.load(spark, data_dir, athletes.RESULTS))


CLEANING_COLLISIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, cleaned, COUNT(*) AS raw_values, CAST(SUM(n) AS BIGINT) AS results FROM (
  SELECT {clean(c)} AS cleaned, COUNT(*) AS n FROM athlete_event_results WHERE {c} IS NOT NULL GROUP BY {c})
  GROUP BY cleaned HAVING COUNT(*) >= 2"""
    for c in COLLISION_COLUMNS
)


def measure_shifts(bio: DataFrame, measures=athletes.MEASURES) -> DataFrame:
    """(row, measure) pairs whose number changes when cleaning runs before
    parsing; NaN equals NaN."""
    stacked = bio.select(
        "athlete_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("text")) for m in measures])).alias("s"),
    ).select("athlete_id", "s.measure", "s.text").filter(F.col("text").isNotNull())
    shifted = stacked.withColumns(
        {"raw_value": parse_measure("text"), "cleaned_value": parse_measure(strip_characters("text"))}
    )
    return shifted.filter(~F.col("raw_value").eqNullSafe(F.col("cleaned_value")))


def cleaning_measure_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bio measures whose parsed value differs with and without cleaning."""
    return measure_shifts(athletes.load(spark, data_dir, athletes.BIO))


CLEANING_MEASURE_SHIFTS_SQL = " UNION ALL ".join(
    f"""SELECT athlete_id, '{m}' AS measure, {m} AS text, {parse(m)} AS raw_value, {parse(clean(m))} AS cleaned_value
FROM athlete_bio WHERE {m} IS NOT NULL AND {parse(m)} IS DISTINCT FROM {parse(clean(m))}"""
    for m in athletes.MEASURES
)


def offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record and distinct-offset counts,
    and the time span."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"),
        F.max("offset").alias("latest_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a bounded read or restart of the fact topic covers."""
    return offsets(athletes.load_topic(spark, athletes.fact_topic(data_dir)))


TOPIC_OFFSETS_SQL = """
SELECT topic, partition, MIN("offset") AS earliest_offset, MAX("offset") AS latest_offset, COUNT(*) AS records,
       COUNT(DISTINCT "offset") AS distinct_offsets, MIN(timestamp) AS first_time, MAX(timestamp) AS last_time
FROM result_messages GROUP BY topic, partition
"""


def dropped(messages: DataFrame, bio: DataFrame) -> DataFrame:
    """Fact messages that never reach the aggregation, with the first reason
    that applies: 'unparsed', 'no_athlete_id' or 'no_valid_bio'.

    The valid ids are reduced to one row each before the left join, so every
    message appears once; messages without an id are spread, not piled into
    one join partition."""
    parsed = with_parsed_json(messages, "value", ["topic", "partition", "offset"])
    decoded = parsed.select(
        "topic", "partition", "offset",
        F.coalesce(F.schema_of_variant("_json").startswith("OBJECT"), F.lit(False)).alias("_object"),
        json_field("_json", "athlete_id", RESULT_MESSAGE_SCHEMA["athlete_id"].dataType).alias("athlete_id"),
    )
    valid_ids = valid_dimension(bio).select("athlete_id").distinct().withColumn("_known", F.lit(True))
    joined = left_join_spread_nulls(decoded, valid_ids, "athlete_id")
    reason = (
        F.when(~F.col("_object"), F.lit("unparsed"))
        .when(F.col("athlete_id").isNull(), F.lit("no_athlete_id"))
        .when(F.col("_known").isNull(), F.lit("no_valid_bio"))
    )
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason"
    )


def dropped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the fact messages the stream silently drops."""
    rows = dropped(
        athletes.load_topic(spark, athletes.fact_topic(data_dir)), athletes.load(spark, data_dir, athletes.BIO)
    )
    return quarantine(spark, rows, "messages")


DROPPED_MESSAGES_SQL = f"""
SELECT topic, partition, "offset",
  CASE WHEN o IS NULL THEN 'unparsed' WHEN athlete_id IS NULL THEN 'no_athlete_id' ELSE 'no_valid_bio' END AS reason
FROM {DECODED_RESULTS}
WHERE o IS NULL OR athlete_id IS NULL OR athlete_id NOT IN (SELECT athlete_id FROM ({VALID_BIO_DIMENSION_SQL}))
"""
