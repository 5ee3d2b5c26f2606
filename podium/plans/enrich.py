"""Row-level queries over the raw athlete tables: parsing, labels, cleaning,
deduplication, the valid dimension and the fact-dimension join.

Nothing here cleans unless it says so: these are the stream's semantics,
applied to bounded tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.functions.labels import default_label
from podium.functions.measures import parse_measure
from podium.functions.text import fold_accents
from podium.operators.aggregates import dedup_rows
from podium.operators.columns import clean_string_columns, map_string_columns
from podium.operators.filters import filter_present_measures, filter_valid_measures
from podium.operators.joins import join_dimension
from podium.plans import athletes
from podium.plans.sql_parts import (
    DECODED_RESULTS,
    RESULT_COLUMNS,
    RESULT_TEXT,
    cents_mean,
    cleaned_select,
    default_label as label_sql,
    micro,
    parse,
    valid,
)
from podium.plans.stats import STREAM_SPEC, StatsSpec, enriched_means, finish
from podium.sources.files import ensure_parallelism


def coerce_measures_of(bio: DataFrame) -> DataFrame:
    """Height and weight parsed as numbers; nothing filtered."""
    return bio.select("athlete_id", parse_measure("height").alias("height"), parse_measure("weight").alias("weight"))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bio measures as numbers: a decimal number gives its value, NaN gives
    NaN, anything else NULL."""
    return coerce_measures_of(athletes.load(spark, data_dir, athletes.BIO))


COERCE_MEASURES_SQL = f"""
SELECT athlete_id, {parse('height')} AS height, {parse('weight')} AS weight FROM athlete_bio
"""

# Measures the present-measure query checks: 'Height' does not name a column
# (names are case-sensitive), so only weight is checked.
PRESENT_MEASURES = ("weight", "Height")


def present_measure_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bio rows whose listed measures that exist are valid; the checked
    measures come back parsed."""
    return filter_present_measures(athletes.load(spark, data_dir, athletes.BIO), list(PRESENT_MEASURES))


PRESENT_MEASURE_FILTER_SQL = f"""
SELECT athlete_id, name, sex, born, height, w AS weight, country, country_noc, description, special_notes
FROM (SELECT *, {parse('weight')} AS w FROM athlete_bio) WHERE {valid('w')}
"""


def default_medal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each result's medal with its status: 'No Medal' for NULL or empty."""
    results = athletes.load(spark, data_dir, athletes.RESULTS)
    return results.select("result_id", "athlete_id", "medal", default_label("medal").alias("medal_status"))


DEFAULT_MEDAL_LABEL_SQL = f"""
SELECT result_id, athlete_id, medal, {label_sql('medal')} AS medal_status FROM athlete_event_results
"""


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of the results stripped to ASCII letters, digits and
    basic punctuation; no deduplication."""
    return clean_string_columns(athletes.load(spark, data_dir, athletes.RESULTS))


CLEAN_TEXT_COLUMNS_SQL = f"""
SELECT {cleaned_select(RESULT_COLUMNS, RESULT_TEXT)} FROM athlete_event_results
"""


def fold_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of the bio table with accented letters turned into plain ones: a
    function of the user's own, applied to all text columns."""
    return map_string_columns(ensure_parallelism(athletes.load(spark, data_dir, athletes.BIO)), fold_accents)


def dedup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results with whole-row repeats removed, text compared exactly."""
    return dedup_rows(athletes.load(spark, data_dir, athletes.RESULTS))


DEDUP_RESULTS_SQL = "SELECT DISTINCT * FROM athlete_event_results"


def valid_dimension(bio: DataFrame) -> DataFrame:
    """The stream's dimension: bio rows as stored whose height and weight
    both parse to valid numbers; id, sex and the parsed measures."""
    parsed = bio.select(
        "athlete_id", "sex", parse_measure("height").alias("height"), parse_measure("weight").alias("weight")
    )
    return filter_valid_measures(parsed, athletes.MEASURES)


def valid_bio_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bio rows, uncleaned and not deduplicated, measures parsed."""
    return valid_dimension(athletes.load(spark, data_dir, athletes.BIO))


VALID_BIO_DIMENSION_SQL = f"""
SELECT athlete_id, sex, h AS height, w AS weight
FROM (SELECT athlete_id, sex, {parse('height')} AS h, {parse('weight')} AS w FROM athlete_bio)
WHERE {valid('h')} AND {valid('w')}
"""


def results_bio_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results joined to the valid dimension on athlete id; the result's
    country code wins, and a result matching k bio rows appears k times."""
    results = athletes.load(spark, data_dir, athletes.RESULTS)
    dim = valid_bio_dimension(spark, data_dir)
    joined = join_dimension(results, dim, ["athlete_id"], ["sex", "height", "weight"])
    return joined.select(*RESULT_COLUMNS, "sex", "height", "weight")


STREAM_DIM_CTE = f"""dim AS (
  SELECT athlete_id, sex, h AS height, w AS weight, h6, w6 FROM (
    SELECT athlete_id, sex, {parse('height')} AS h, {parse('weight')} AS w,
           {micro('height')} AS h6, {micro('weight')} AS w6 FROM athlete_bio)
  WHERE {valid('h')} AND {valid('w')})"""

RESULTS_BIO_JOIN_SQL = f"""
WITH {STREAM_DIM_CTE}
SELECT r.*, dim.sex, dim.height, dim.weight FROM athlete_event_results r JOIN dim USING (athlete_id)
"""


def uncleaned_stats(results: DataFrame, bio: DataFrame, spec: StatsSpec = STREAM_SPEC) -> DataFrame:
    """The stream's statistics over bounded tables: no cleaning, the valid
    dimension, means per sport, medal status, sex and country."""
    return finish(enriched_means(results, valid_dimension(bio), spec), spec)


def results_stats_uncleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the stream's running statistics over the whole table."""
    return uncleaned_stats(
        athletes.load(spark, data_dir, athletes.RESULTS), athletes.load(spark, data_dir, athletes.BIO)
    )


# Expected result in SQL: the stream's final means, without the processing time.
STREAM_MEANS_SQL = f"""
WITH {STREAM_DIM_CTE}
SELECT sport, {label_sql('medal')} AS medal_status, sex, country_noc,
       {cents_mean('SUM(h6)', 'COUNT(*)', 5)} AS avg_height,
       {cents_mean('SUM(w6)', 'COUNT(*)', 5)} AS avg_weight
FROM athlete_event_results JOIN dim USING (athlete_id)
GROUP BY ALL
"""



# Expected result in SQL: the stream's final means over the fact topic (records
# decoded with the fixed schema), without the processing time.
TOPIC_STREAM_MEANS_SQL = f"""
WITH {STREAM_DIM_CTE}
SELECT r.sport, {label_sql('r.medal')} AS medal_status, dim.sex, r.country_noc,
       {cents_mean('SUM(dim.h6)', 'COUNT(*)', 5)} AS avg_height,
       {cents_mean('SUM(dim.w6)', 'COUNT(*)', 5)} AS avg_weight
FROM {DECODED_RESULTS} r JOIN dim ON r.athlete_id = dim.athlete_id
GROUP BY ALL
"""
