"""Features of starts for models that predict medals, and such a model.

A start is one result of one athlete. Its features come from earlier years only: counts and
sums per year are added up over the years before, so that no raw row meets another one.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.measures import exact_decimal
from podium.plans import athletes
from podium.plans.enrich import STREAM_DIM_CTE, valid_dimension
from podium.plans.lake import Lake, new_lake, refined, valid_measures
from podium.plans.medals import medal_kind
from podium.plans.sql_parts import RESULT_COLUMNS, RESULT_TEXT, cleaned_select
from podium.session import fresh_folder
from podium.sources.files import ensure_parallelism, parquet_overwrite

log = logging.getLogger(__name__)

STARTS = ["result_id", "athlete_id", "year", "sport", "country_noc"]
#: Starts before this year teach the model; those from it on are scored.
FIRST_SCORED_YEAR = 2012


def _before(by_year: DataFrame, keys: list[str], totals: dict[str, str]) -> DataFrame:
    """Per key and year, the sums of some columns over all earlier years. ``by_year`` holds one
    row per key and year, so a window never sees more rows than there are years."""
    earlier = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return by_year.select(*keys, "year", *[F.sum(column).over(earlier).alias(name) for name, column in totals.items()])


def features_of(results: DataFrame, bio: DataFrame) -> DataFrame:
    """One row per refined result with its features.

    ``won`` is the label. ``sex``, ``height`` and ``weight`` are those of the athlete's valid
    bio row (the lightest of several, then the shortest). ``past_starts`` and ``past_medals``
    count the athlete's results of earlier years. ``medalist_height`` and ``medalist_weight``
    are the mean build of earlier winners in the sport among athletes of the same sex. A start
    without a year has no earlier years and counts in no other start's features."""
    build = F.min(F.struct("weight", "height", "sex"))
    bio = valid_dimension(bio).where("athlete_id IS NOT NULL").groupBy("athlete_id").agg(build.alias("bio"))
    starts = refined(results, [*STARTS, "medal"]).select(*STARTS, medal_kind("medal").isNotNull().alias("won")).join(bio, "athlete_id", "left")

    dated = starts.where("year IS NOT NULL")
    careers = dated.where("athlete_id IS NOT NULL").groupBy("athlete_id", "year").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if("won").alias("medals")
    )
    careers = _before(careers, ["athlete_id"], {"past_starts": "starts", "past_medals": "medals"})

    # Every sport, sex and year with a start, so that each start finds the sums before its year.
    sexed = dated.where("bio IS NOT NULL").withColumn("sex", F.col("bio.sex"))
    height, weight = (exact_decimal(F.when(F.col("won"), F.col(f"bio.{m}"))) for m in ("height", "weight"))
    winners = sexed.groupBy("sport", "sex", "year").agg(
        F.sum(height).alias("height"), F.sum(weight).alias("weight"), F.count_if("won").alias("n")
    )
    winners = _before(winners, ["sport", "sex"], {"sum_height": "height", "sum_weight": "weight", "n": "n"}).select(
        F.struct("sport", "sex", "year").alias("group"),
        *[(F.col(f"sum_{m}").cast("double") / F.when(F.col("n") > 0, F.col("n"))).alias(f"medalist_{m}") for m in ("height", "weight")],
    )

    group = F.when(F.col("bio").isNotNull(), F.struct("sport", F.col("bio.sex").alias("sex"), "year"))
    return (
        starts.withColumn("group", group)
        .join(careers, ["athlete_id", "year"], "left")
        .join(winners, "group", "left")
        .select(
            *STARTS,
            "won",
            *[F.col(f"bio.{c}").alias(c) for c in ("sex", "height", "weight")],
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("past_starts", "past_medals")],
            "medalist_height",
            "medalist_weight",
        )
    )


def write_features(results: DataFrame, bio: DataFrame, lake: Lake) -> DataFrame:
    """The feature table in the lake's gold layer, replaced whole."""
    path = lake.path("gold", "result_features")
    parquet_overwrite(features_of(results, bio), path)
    return results.sparkSession.read.parquet(path)


def result_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each start with the athlete's build and past form and the build of earlier winners."""
    results, bio = (athletes.load(spark, data_dir, table) for table in (athletes.RESULTS, athletes.BIO))
    return write_features(ensure_parallelism(results), bio, new_lake(spark, "features"))


RESULT_FEATURES_SQL = f"""
WITH {STREAM_DIM_CTE},
bio AS (
  SELECT athlete_id, sex, height, weight FROM dim WHERE athlete_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY weight, height, sex NULLS FIRST) = 1),
starts AS (
  SELECT r.*, coalesce(lower(medal) IN ('gold', 'silver', 'bronze'), false) AS won, b.sex, b.height, b.weight, b.athlete_id AS bio_id
  FROM (SELECT DISTINCT {cleaned_select(RESULT_COLUMNS, RESULT_TEXT)} FROM athlete_event_results) r LEFT JOIN bio b USING (athlete_id)),
careers AS (
  SELECT y.athlete_id, y.year, count(*) AS starts, count(*) FILTER (p.won) AS medals
  FROM (SELECT DISTINCT athlete_id, year FROM starts) y JOIN starts p ON p.athlete_id = y.athlete_id AND p.year < y.year GROUP BY ALL),
winners AS (
  SELECT y.sport, y.sex, y.year, avg(p.height) AS height, avg(p.weight) AS weight
  FROM (SELECT DISTINCT sport, sex, year FROM starts WHERE bio_id IS NOT NULL) y
  JOIN starts p ON p.won AND p.bio_id IS NOT NULL AND p.year < y.year AND p.sport IS NOT DISTINCT FROM y.sport AND p.sex IS NOT DISTINCT FROM y.sex
  GROUP BY ALL)
SELECT s.result_id, s.athlete_id, s.year, s.sport, s.country_noc, s.won, s.sex, s.height, s.weight,
       coalesce(c.starts, 0) AS past_starts, coalesce(c.medals, 0) AS past_medals,
       w.height AS medalist_height, w.weight AS medalist_weight
FROM starts s LEFT JOIN careers c ON c.athlete_id = s.athlete_id AND c.year = s.year
LEFT JOIN winners w ON s.bio_id IS NOT NULL AND w.year = s.year AND w.sport IS NOT DISTINCT FROM s.sport AND w.sex IS NOT DISTINCT FROM s.sex
"""

# What the model sees of a start: its measures where known, and whether they are.
_INPUTS = {
    "has_build": "CAST(height IS NOT NULL AS DOUBLE)",
    "tall": "coalesce(least(height, 300) - 175, 0D)",
    "heavy": "coalesce(least(weight, 300) - 70, 0D)",
    "unlike_height": "coalesce(abs(least(height, 300) - medalist_height), 0D)",
    "unlike_weight": "coalesce(abs(least(weight, 300) - medalist_weight), 0D)",
    "experience": "ln(1D + past_starts)",
    "success": "ln(1D + past_medals)",
    "success_rate": "(past_medals + 0.1D) / (past_starts + 1D)",
}


def train_chances(features: DataFrame, path: str, before: int = FIRST_SCORED_YEAR) -> None:
    """Learn from all starts before a year how likely one is to win, and save the model."""
    inputs = SQLTransformer(statement=f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in _INPUTS.items())} FROM __THIS__")
    assembled = VectorAssembler(inputCols=list(_INPUTS), outputCol="inputs")
    model = LogisticRegression(featuresCol="inputs", labelCol="label", regParam=1e-5, maxIter=50)
    learned_from = features.where(F.col("year") < before).withColumn("label", F.col("won").cast("double"))
    Pipeline(stages=[inputs, assembled, model]).fit(learned_from).write().save(path)


def score_chances(features: DataFrame, path: str, since: int = FIRST_SCORED_YEAR) -> DataFrame:
    """The chance of each start from a year on, by a saved model."""
    scored = PipelineModel.load(path).transform(features.where(F.col("year") >= since))
    chance = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    return scored.select("result_id", "athlete_id", "year", "won", chance.alias("chance"))


def log_losses(features: DataFrame, scored: DataFrame, before: int = FIRST_SCORED_YEAR) -> tuple[float, float]:
    """The mean log loss over the scored starts: of their chances, and of giving each the share
    of winners among the starts learned from."""
    share = features.where(F.col("year") < before).agg(F.avg(F.col("won").cast("int"))).first()[0]

    def loss(chance: Column) -> Column:
        return F.avg(-F.log(F.when(F.col("won"), chance).otherwise(1 - chance)))

    return tuple(scored.agg(loss(F.col("chance")), loss(F.lit(float(share)))).first())


def medal_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each start since 2012 was to win a medal, learned from earlier years."""
    features, path = result_features(spark, data_dir), fresh_folder(spark, "chance-model")
    train_chances(features, path)
    scored = score_chances(features, path)
    log.info("mean log loss: model %s, baseline %s", *log_losses(features, scored))
    return scored


#: Accuracy of the stored summaries: their error in rank stays well below one hundredth.
SUMMARY_SIZE = 800
SHARES = {"low": 0.25, "mid": 0.5, "high": 0.75}


def build_summaries(results: DataFrame, bio: DataFrame) -> DataFrame:
    """One small summary of heights and weights per sport, sex and year, over refined results
    joined to valid refined bio rows. Summaries can be merged; a new year only adds rows."""
    results = refined(results, ["athlete_id", "sport", "year"]).where("year IS NOT NULL AND athlete_id IS NOT NULL")
    bio = valid_measures(refined(bio, ["athlete_id", "sex", *athletes.MEASURES]))
    return results.join(bio, "athlete_id").groupBy("sport", "sex", "year").agg(
        F.count(F.lit(1)).alias("starts"), *[F.kll_sketch_agg_double(m, SUMMARY_SIZE).alias(m) for m in athletes.MEASURES]
    )


def builds_until(summaries: DataFrame) -> DataFrame:
    """The quartiles of height and weight per sport and sex up to each year, from summaries alone."""
    until = Window.partitionBy("sport", "sex").orderBy("year")
    merged = summaries.select(
        "sport", "sex", "year", F.sum("starts").over(until).alias("starts"),
        *[F.kll_merge_agg_double(m, SUMMARY_SIZE).over(until).alias(m) for m in athletes.MEASURES],
    )
    return merged.select(
        "sport", "sex", "year", "starts",
        *[F.kll_sketch_get_quantile_double(m, F.lit(p)).alias(f"{m}_{name}") for m in athletes.MEASURES for name, p in SHARES.items()],
    )


def typical_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical height and weight per sport and sex up to any year."""
    results, bio = (athletes.load(spark, data_dir, table) for table in (athletes.RESULTS, athletes.BIO))
    path = new_lake(spark, "builds").path("gold", "build_summaries")
    parquet_overwrite(build_summaries(ensure_parallelism(results), bio), path)
    return builds_until(spark.read.parquet(path))
