"""Fitting small models on bounded samples, inside one task of the cluster."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def labelled_sample(rows: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each non-null label, or all if there are
    fewer, with ``weight``, the number of rows each stands for. The choice
    depends only on the id, so a repeated run takes the same rows."""
    rows = rows.where(F.col(label_col).isNotNull())
    shares = rows.groupBy(F.col(label_col).alias("_label")).agg(
        F.greatest(F.lit(1.0), F.count(F.lit(1)) / F.lit(float(per_label))).alias("weight")
    )
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(_STEPS)) / F.lit(float(_STEPS))
    return rows.join(shares, F.col(label_col) == F.col("_label")).where(place * F.col("weight") < 1).drop("_label")


def sampled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The columns of ``sample`` with ``text``, one row for each ``doc_id``. Of documents that
    repeat an id the last text in order is taken, so that they cannot outgrow the bound."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    return texts.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def texts_with_labels(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``weight`` of a bounded sample of
    labelled documents. Only the sample's ids are sent to the documents; there
    are at most about two times ``per_label``, as labels are 0 or 1."""
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)").dropDuplicates(["doc_id"])
    return sampled_texts(docs, labelled_sample(known, "label", per_label))


def fitted(sample: DataFrame, fit: Callable[[pd.DataFrame], bytes]) -> bytes | None:
    """The model that ``fit`` makes of a bounded sample, in one task; None if
    the sample is empty."""

    def task(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable", ignore_index=True)
        return pd.DataFrame({"model": [fit(rows)]})

    models = sample.withColumn("part", F.lit(0)).groupBy("part").applyInPandas(task, "model binary").collect()
    return bytes(models[0]["model"]) if models else None


def fold(id_col: str, parts: int):
    """The part of a document when its ids are dealt by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts
