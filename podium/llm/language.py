"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text in lower case is cut into all runs of one to three characters, which are
hashed into buckets. The matrix of log-probabilities, one row per bucket and one
column per language, is broadcast; a text is scored by its sparse counts times
that matrix.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import read_table
from podium.llm._training import fitted, fold, labelled_sample, sampled_texts

#: Most texts of each language that a model learns from.
SAMPLE_PER_LANGUAGE = 2000
BUCKETS = 1 << 16
LONGEST = 3
#: Characters handled at once; longer texts are counted in parts.
PART = 1 << 20
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def bucket_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's character n-grams and how often each occurs."""
    total, text = None, text.lower()
    for start in range(0, len(text), PART):
        # A part reaches into the next one, but counts only what begins in it.
        part = text[start : start + PART + LONGEST - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4")
        grams, sizes = np.zeros(len(codes), np.uint32), []
        for size in range(LONGEST):
            grams = (grams[: len(codes) - size] + codes[size:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            sizes.append(grams[:PART] >> np.uint32(16))
            grams = grams[: max(0, len(grams) - 1)]
        counts = np.bincount(np.concatenate(sizes), minlength=BUCKETS)
        total = counts if total is None else total + counts
    if total is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    buckets = np.flatnonzero(total)
    return buckets, total[buckets]


def fit(sample: pd.DataFrame) -> bytes:
    """Languages and log-probabilities learned from ``text`` and ``lang``."""
    languages = np.array(sorted(sample["lang"].unique()))
    counts = np.ones((BUCKETS, len(languages)))
    for text, lang in zip(sample["text"], sample["lang"]):
        buckets, times = bucket_counts(text)
        counts[buckets, np.searchsorted(languages, lang)] += times
    out = io.BytesIO()
    np.savez(out, languages=languages, logs=np.log(counts / counts.sum(axis=0)).astype(np.float32))
    return out.getvalue()


def predict_texts(docs: DataFrame, model: bytes | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability, 0 to 1) of every
    whole text. A text that is null or has no letter gets ``und`` and score 0, as
    does every text without a model. Equally likely languages go by alphabet.
    Repeated rows are all predicted; other columns of ``docs`` are ignored."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with np.load(io.BytesIO(shared.value)) as parts:
            languages, logs = parts["languages"], parts["logs"]
        for batch in batches:
            rows = []
            for text in batch:
                if not _LETTER.search(text):
                    rows.append((UNDETERMINED, 0.0))
                    continue
                buckets, times = bucket_counts(text)
                likelihood = times @ logs[buckets].astype(float)
                best = int(np.argmax(likelihood))
                rows.append((str(languages[best]), float(1 / np.exp(likelihood - likelihood[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return texts.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")


def identify_languages(docs: DataFrame, held_out: int = 2, parts: int = 4) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.
    The model learns from the ``text`` and ``lang`` of all other parts only."""
    known = docs.where(fold("doc_id", parts) != held_out).where("text IS NOT NULL")
    sample = labelled_sample(known.select("doc_id", "lang"), "lang", SAMPLE_PER_LANGUAGE).dropDuplicates(["doc_id"])
    predictions = predict_texts(docs, fitted(sampled_texts(docs.where("text IS NOT NULL"), sample), fit))
    held = F.coalesce(fold("doc_id", parts) == held_out, F.lit(False))
    return predictions.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))
