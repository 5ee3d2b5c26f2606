"""Exact deduplication of texts, safe for texts that are copied very often.

Texts count as equal when they are identical after white space is deleted.
Equal texts are combined in three steps, each of which groups by the whole
normalised text and not only by its digest:

1. every task reduces the copies it has read itself (map-side aggregation),
2. those are merged per digest and salt, so that the copies of one very common
   text meet in many tasks,
3. the winners of the salts, a bounded number per text, are merged per digest, and
   each result travels back to the rows by digest and salt.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import at_each_salt, read_table, rows_with_ids, salt, salts_seen, with_row_keys

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the row that stays
    for this text), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.

    Of equal texts the one with the most characters before normalisation stays,
    then the smallest id. A null text counts as empty. Rows with a null id are
    counted but not kept here. Rows that repeat
    an id and text are all returned. Other columns of ``docs`` are ignored. An
    empty table gives an empty result. Two different texts with one SHA-256
    digest stop the job instead of being merged."""
    return _grouped(docs, id_col, text_col).drop("length")


def _grouped(docs: DataFrame, id_col: str, text_col: str, also: tuple[str, ...] = ()) -> DataFrame:
    """``duplicate_groups`` with the ``length`` of each original text and the
    columns ``also`` of ``docs``."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("original"), *also).select(
        *also,
        "doc_id",
        F.length("original").alias("length"),
        F.regexp_replace("original", WHITE_SPACE, "").alias("text"),
    )
    texts = texts.withColumns({"digest": F.unhex(F.sha2(F.col("text").cast("binary"), 256)), "salt": salt(F.col("doc_id"))})
    by_salt = (
        texts.groupBy("digest", "salt", "text", "length")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"))
    )
    by_text = (
        by_salt.repartition("digest")
        .groupBy("digest", "text", "length")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("rows").alias("rows"), salts_seen("salt").alias("salts"))
        .groupBy("digest", "text")
        .agg(
            F.max_by("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("length"))).alias("keep_id"),
            F.sum("rows").alias("rows"),
            F.bit_or("salts").alias("salts"),
        )
    )
    winners = by_text.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("rows").alias("group_size"),
        F.count(F.lit(1)).alias("texts"),
        F.bit_or("salts").alias("salts"),
    )
    winners = winners.select(
        "digest",
        "salts",
        "keep_id",
        F.when(F.col("texts") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))
        .alias("group_size"),
    )
    rows = texts.select("doc_id", "digest", "salt", "length", *also)
    return rows.join(at_each_salt(winners, "salts", "salt"), ["digest", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "length",
        *also,
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: the row that
    ``duplicate_groups`` keeps. Of several with its id, or if no copy has an id, the
    one with the longest original stays."""
    rows = with_row_keys(docs)
    groups = _grouped(rows, id_col, text_col, also=("_row",)).where("kept OR keep_id IS NULL")
    first = groups.groupBy("text_sha256", "length").agg(F.min("_row").alias("_row"))
    longest = first.groupBy("text_sha256").agg(F.max_by("_row", "length").alias("_row"))
    return rows_with_ids(rows, longest.select("_row"), "_row").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy groups of every document."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


# Expected result in SQL: the copy groups of documents.
DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS kept,
       sha256(content) AS text_sha256
FROM texts
"""
