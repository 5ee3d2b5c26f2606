"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and works on all that the stage before
kept. ``run`` writes the result of every stage to the session's shared folder and
reads it back for the next one, so that a lost executor never repeats a finished
stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm import exact_dedup, near_dedup, packing, text_quality, toxicity
from podium.llm._tables import read_table, vocabulary_path, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as good text."""
    return text_quality.of_good_quality(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 in runs of five words."""
    return near_dedup.one_of_each_group(docs, words=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents left, packed into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
