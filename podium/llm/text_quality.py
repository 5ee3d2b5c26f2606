"""Text quality: logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, which keep a
learning rate for each weight and leave weights of rare n-grams at exactly zero.
Words are runs of letters or of symbols, so that marks glued to a word count on
their own; a word that repeats the one before becomes a common placeholder, which
makes any stuttering text look alike. A text is scored as one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import read_table
from podium.llm._training import fitted, fold, texts_with_labels
from podium.llm._words import LETTERS_AND_SYMBOLS, mixed, word_hashes

#: Most texts of each label that a model learns from.
SAMPLE_PER_LABEL = 4000
BUCKETS = 1 << 20
CONSTANT = 0.3
#: Updates made at least, over as many whole passes as that takes.
UPDATES = 20_000
RATE, SMOOTHING, L1, L2 = 0.1, 1.0, 0.5, 1.0
_REPEATED = np.uint64(0x5EED)


def sparse_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's one- and two-word n-grams, and their values, scaled to
    unit length; behind them the constant that every text has."""
    words = word_hashes(text, LETTERS_AND_SYMBOLS)
    if not len(words):
        return np.array([BUCKETS]), np.array([CONSTANT])
    words[1:][words[1:] == words[:-1]] = _REPEATED
    grams = np.concatenate([words, mixed(words[1:] + words[:-1] * np.uint64(3))]) % np.uint64(BUCKETS)
    buckets, counts = np.unique(grams.astype(np.int64), return_counts=True)
    return np.r_[buckets, BUCKETS], np.r_[np.sqrt(counts / counts.sum()), CONSTANT]


def fit(sample: pd.DataFrame) -> bytes:
    """Weights (32-bit floats) learned from ``text`` and ``label``. Both labels
    have the same say, however many texts each has."""
    z, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * L1 - z
        return np.where(np.abs(z) <= L1, 0.0, shrunk / ((SMOOTHING + np.sqrt(squares)) / RATE + L2))

    texts = [sparse_counts(text) for text in sample["text"]]
    labels = sample["label"].to_numpy(float)
    good = labels.mean()
    say = np.where(labels == 1, 0.5 / max(good, 1e-9), 0.5 / max(1 - good, 1e-9))
    for order in (np.random.default_rng(n).permutation(len(texts)) for n in range(UPDATES // len(texts) + 1)):
        for at in order:
            buckets, values = texts[at]
            now = weights(z[buckets], squares[buckets])
            slope = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - labels[at]) * say[at] * values
            step = (np.sqrt(squares[buckets] + slope**2) - np.sqrt(squares[buckets])) / RATE
            z[buckets] += slope - step * now
            squares[buckets] += slope**2
    return weights(z, squares).astype("<f4").tobytes()


def score_column(spark: SparkSession, model: bytes | None, text: Column) -> Column:
    """The score of a text column; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.frombuffer(shared.value, "<f4")
        for batch in batches:
            z = [float(weights[buckets] @ values) for buckets, values in map(sparse_counts, batch)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(z, float), -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def score_texts(docs: DataFrame, model: bytes | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every whole text.
    A null or empty text has no n-gram and is scored by the constant alone. Every text
    scores 0.5 without a model. Repeated rows are all scored; other columns of ``docs`` are ignored."""
    score = score_column(docs.sparkSession, model, F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), score.alias("score"))


def learned(docs: DataFrame, labels: DataFrame, held_out: int = 1, parts: int = 3) -> bytes | None:
    """The model learned from the labelled documents of all parts but one."""
    known = labels.where(fold("doc_id", parts) != held_out)
    return fitted(texts_with_labels(docs, known, "quality", SAMPLE_PER_LABEL), fit)


def of_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score as low quality."""
    return docs.where(score_column(docs.sparkSession, learned(docs, labels), F.col("text")) >= 0.5)


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: int = 1, parts: int = 3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.
    The model learns from labelled documents of all other parts only."""
    scores = score_texts(docs, learned(docs, labels, held_out, parts))
    return scores.select(
        "doc_id",
        F.coalesce(fold("doc_id", parts) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
