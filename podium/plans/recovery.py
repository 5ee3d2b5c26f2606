"""Giving back what was lost: statistics that never reached their table, results without a
known athlete, and athletes registered under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import name_key
from podium.operators.changelog import pick_by_order
from podium.operators.components import connected_components
from podium.operators.joins import join_latest, join_dimension
from podium.functions.messages import RESULT_MESSAGE_SCHEMA, decode_fields
from podium.plans import athletes
from podium.plans.diagnostics import unmatched
from podium.plans.enrich import STREAM_DIM_CTE, valid_dimension
from podium.plans.sinks import GROUP_KEYS, STATS_COLUMNS, decode_stats
from podium.plans.sql_parts import DECODED_RESULTS, DECODED_STATS
from podium.session import fresh_folder
from podium.sources.files import ensure_parallelism
from podium.sources.tables import TableRef, append_table, read_table


def missing_statistics(messages: DataFrame, table: DataFrame) -> DataFrame:
    """The statistics that a result topic holds and a result table lacks, by group and second.

    Records with a missing value are ignored, as the table takes none. Of a delivery that was
    sent again, the last record counts. One that the table holds with other means is not
    missing."""
    keys = [*GROUP_KEYS, "timestamp"]
    sent = decode_stats(messages).dropna(subset=STATS_COLUMNS).withColumn("timestamp", F.date_trunc("second", "timestamp"))
    sent = pick_by_order(sent, keys, ["kafka_timestamp", "partition", "offset"], ["avg_height", "avg_weight"])
    return sent.join(table.select(*keys), keys, "left_anti").select(*STATS_COLUMNS)


def restore_table(spark: SparkSession, messages: DataFrame, table: TableRef) -> DataFrame:
    """Append to a result table what the topic holds and it lacks, and return those rows. A
    second run finds nothing more to append."""
    path = fresh_folder(spark, "restored-statistics")
    missing_statistics(messages, read_table(spark, table)).write.parquet(path)
    restored = spark.read.parquet(path)
    append_table(restored, table)
    return restored


MISSING_STATISTICS_SQL = f"""
SELECT sport, medal_status, sex, country_noc, avg_height, avg_weight, timestamp FROM (
  SELECT * REPLACE (date_trunc('second', timestamp) AS timestamp) FROM {DECODED_STATS}
  WHERE sport IS NOT NULL AND medal_status IS NOT NULL AND sex IS NOT NULL AND country_noc IS NOT NULL
    AND avg_height IS NOT NULL AND avg_weight IS NOT NULL AND timestamp IS NOT NULL) m
WHERE NOT EXISTS (SELECT 1 FROM stats_changelog t WHERE t.sport = m.sport AND t.medal_status = m.medal_status
                  AND t.sex = m.sex AND t.country_noc = m.country_noc AND t.timestamp = m.timestamp)
QUALIFY row_number() OVER (PARTITION BY sport, medal_status, sex, country_noc, timestamp
                           ORDER BY kafka_timestamp DESC, partition DESC, "offset" DESC) = 1
"""


def _compared(column: str) -> Column:
    """A text as names are compared."""
    return F.udf(name_key, "string", useArrow=True)(F.col(column))


def recovered_results(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Results whose athlete id is missing or unknown, with the ``reason`` and ``found_id``, the
    one athlete of that name.

    If several athletes have the name, it is the only one of them with the result's country;
    otherwise nobody is found. Names and countries are compared without accents, case and
    white space. The lost results are needed three times, so they are written to the shared
    folder first: all results are joined to the athletes once only."""
    lost = unmatched(results, bio).where(F.col("reason").isin("null_id", "unknown_id"))
    lost = lost.withColumns({"_name": _compared("athlete"), "_country": _compared("country_noc")})
    folder = fresh_folder(results.sparkSession, "unmatched-results")
    lost.write.parquet(folder)
    lost = results.sparkSession.read.schema(lost.schema).parquet(folder)
    named = bio.select("athlete_id", _compared("name").alias("_name"), _compared("country_noc").alias("_country"))
    named = named.join(lost.select("_name").distinct(), "_name", "left_semi").distinct()

    def only(*keys: str) -> DataFrame:
        ids = named.dropna(subset=["athlete_id", *keys]).groupBy(*keys).agg(F.min("athlete_id").alias("one"), F.max("athlete_id").alias("other"))
        return ids.select(*keys, F.when(F.col("one") == F.col("other"), F.col("one")).alias(f"_by{keys[-1]}"))

    found = lost.select("_name", "_country").distinct().join(only("_name"), "_name").join(only("_name", "_country"), ["_name", "_country"], "left")
    found = found.select(
        F.col("_name").alias("name"), F.col("_country").alias("country"), F.coalesce("_by_name", "_by_country").alias("found_id")
    )
    same = (F.col("_name") == F.col("name")) & F.col("_country").eqNullSafe(F.col("country"))
    return lost.join(found, same, "left").select(*results.columns, "reason", "found_id")


def recover_unmatched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results without a known athlete, and the athlete they name. Those found are also written
    as facts with that athlete's id."""
    results, bio = (athletes.load(spark, data_dir, table) for table in (athletes.RESULTS, athletes.BIO))
    root = fresh_folder(spark, "recovered-results")
    recovered_results(results, ensure_parallelism(bio)).write.parquet(f"{root}/lost")
    lost = spark.read.parquet(f"{root}/lost")
    facts = lost.where("found_id IS NOT NULL").withColumn("athlete_id", F.col("found_id"))
    facts.select(*results.columns).write.parquet(f"{root}/facts")
    return lost


def athletes_as_persons(rows: DataFrame) -> DataFrame:
    """``athlete`` and ``person``, the smallest id of all athletes that are the same person.

    ``rows`` holds ``athlete``, ``name``, ``sex`` and ``born``; an athlete may have several. Two
    rows match if birth year and first letter of sex are equal and the compared names differ by
    at most one inserted, deleted or replaced character. Matches connect athletes through others.

    No two names are ever compared. A name meets those that lack one of its characters, and
    names that differ in one character are the same once it is left out at its place. So every
    name sends its versions with one character left out, and equal versions are linked by a star.

    The joins ask for a merge: a stored register is much smaller than its rows in memory, so
    Spark would collect millions of names in its driver."""
    year = F.regexp_extract("born", r"(?s)^(?:.*[^0-9])?([0-9]{4})(?:[^0-9].*)?$", 1)
    sex = F.lower(F.substring(F.regexp_replace("sex", r"^\s+", ""), 1, 1))
    known = rows.select("athlete", _compared("name").alias("name"), sex.alias("sex"), year.alias("year"))
    known = known.where("name != '' AND sex != '' AND year != ''")
    names = known.groupBy("name", "sex", "year").agg(F.min("athlete").alias("first"))
    places = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")
    shorter = names.select("sex", "year", "first", "name", places).withColumn(
        "name", F.concat(F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)"))
    )
    replaced = shorter.groupBy("name", "sex", "year", "place").agg(F.min("first").alias("b"))
    keys = ["name", "sex", "year"]
    links = (
        known.join(names.hint("merge"), keys).select(F.col("athlete").alias("a"), F.col("first").alias("b"))
        .unionByName(shorter.join(replaced.hint("merge"), [*keys, "place"]).select(F.col("first").alias("a"), "b"))
        .unionByName(replaced.join(names.hint("merge"), keys).select(F.col("b").alias("a"), F.col("first").alias("b")))
    )
    persons = connected_components(links).withColumnRenamed("id", "athlete")
    return rows.select("athlete").distinct().join(persons.hint("merge"), "athlete", "left").select("athlete", F.coalesce("component", "athlete").alias("person"))


def messages_with_known_statistics(messages: DataFrame, bio: DataFrame, table: DataFrame) -> DataFrame:
    """Each fact record joined to its athlete's valid bio rows, with the group means that the
    result table held when the record was sent: of gold medalists, and of those without one."""
    facts = decode_fields(messages, "value", RESULT_MESSAGE_SCHEMA, keep=[F.col("timestamp").alias("sent")])
    facts = join_dimension(facts, valid_dimension(bio), ["athlete_id"], ["sex", "height", "weight"])
    means = F.struct("avg_height", "avg_weight")
    status = {"gold": "Gold", "other": "No Medal"}
    held = table.select(
        "sport", "sex", "country_noc", F.col("timestamp").alias("sent"), "id",
        *[F.when(F.col("medal_status") == label, means).alias(name) for name, label in status.items()],
    )
    held = held.where("gold IS NOT NULL OR other IS NOT NULL")
    return join_latest(facts, held, ["sport", "sex", "country_noc"], "sent", "id", list(status)).select(
        "athlete_id", "sport", "country_noc", "medal", "sex", "height", "weight", "sent",
        *[F.col(f"{name}.avg_{m}").alias(f"{name}_{m}") for name in status for m in ("height", "weight")],
    )


def stats_as_of_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each result message with the group means that were known when it was sent."""
    messages = athletes.load_topic(spark, athletes.fact_topic(data_dir))
    return messages_with_known_statistics(
        messages, athletes.load(spark, data_dir, athletes.BIO), athletes.load(spark, data_dir, athletes.STATS_CHANGELOG)
    )


def _held_sql(name: str, status: str) -> str:
    return f"""{name} AS (SELECT sport, sex, country_noc, timestamp, arg_max(avg_height, id) AS h, arg_max(avg_weight, id) AS w
  FROM stats_changelog WHERE medal_status = '{status}' GROUP BY ALL)"""


STATS_AS_OF_MESSAGE_SQL = f"""
WITH {STREAM_DIM_CTE}, {_held_sql('gold', 'Gold')}, {_held_sql('other', 'No Medal')},
facts AS (SELECT r.athlete_id, r.sport, r.country_noc, r.medal, dim.sex, dim.height, dim.weight, r.timestamp AS sent
          FROM {DECODED_RESULTS} r JOIN dim ON r.athlete_id = dim.athlete_id)
SELECT f.*, g.h AS gold_height, g.w AS gold_weight, o.h AS other_height, o.w AS other_weight
FROM facts f
ASOF LEFT JOIN gold g ON g.sport = f.sport AND g.sex = f.sex AND g.country_noc = f.country_noc AND g.timestamp <= f.sent
ASOF LEFT JOIN other o ON o.sport = f.sport AND o.sex = f.sex AND o.country_noc = f.country_noc AND o.timestamp <= f.sent
"""
