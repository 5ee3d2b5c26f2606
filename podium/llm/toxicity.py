"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the words that
set toxic text apart. A text is read in windows of a few words; each window is compressed
once with the ordinary dictionary alone and once with the toxic one in front of it. A
window that the toxic dictionary shortens by several bytes repeats toxic wording. The
savings of all windows give a calibrated probability. Words are compressed as codes of one
size, so that syllables which toxic and harmless words share do not count.

Toxic words are found without any list: a word sets toxic text apart when it follows many
different words there, and few in ordinary text. Counting distinct contexts keeps copied
documents from voting many times.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import read_table
from podium.llm._training import fitted, fold, texts_with_labels

#: Most texts of each label that a model learns from.
SAMPLE_PER_LABEL = 3000
WINDOW_WORDS = 12
ORDINARY_BYTES = 32_768
TOXIC_BYTES = 8_192
#: How much worse it is to call an ordinary text toxic than to miss a toxic one.
ALARM_COST = 15
FEATURES = 6


def words_of(text: str) -> list[str]:
    """The words of the whole text in lower case, without punctuation around them."""
    return [word.strip(".,;:!?") for word in text.lower().split()]


def coded(words: list[str]) -> bytes:
    """Words as codes of eight bytes, so that a match covers whole words."""
    return b"".join(xxhash.xxh64_digest(word) for word in words)


def windows(text: str) -> list[bytes]:
    """The coded words of the whole text, a few at a time."""
    codes, size = coded(words_of(text)), 8 * WINDOW_WORDS
    return [codes[at : at + size] for at in range(0, len(codes), size)]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor for tiny frames that may refer to ``content``."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        window_log=17,
        hash_log=17,
        chain_log=17,
        search_log=5,
        target_length=32,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class Distance:
    """How much shorter the toxic dictionary makes the windows of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.plain, self.both = compressor(ordinary), compressor(toxic + ordinary)

    def features(self, text: str) -> list[float]:
        plain, both = self.plain.compress, self.both.compress
        saved = np.array([len(plain(w)) - len(both(w)) for w in windows(text)] or [0])
        slight, clear = np.maximum(saved - 1, 0).sum(), np.maximum(saved - 2, 0).sum()
        return [1.0, slight / (len(saved) + 3), clear / (len(saved) + 5), max(saved.max(), 0) / 8, np.log1p(clear), np.log1p(len(saved))]


def telling_words(toxic: list[str], ordinary: list[str]) -> set[str]:
    """Words that follow many more different words in toxic than in ordinary
    text, by three standard deviations and at least four times."""

    def contexts(texts: list[str]) -> tuple[Counter, int]:
        pairs = set()
        for text in texts:
            words = words_of(text)
            pairs.update(zip(["", *words], words))
        return Counter(word for _, word in pairs), len(pairs) or 1

    (inside, n_inside), (outside, n_outside) = contexts(toxic), contexts(ordinary)
    return {w for w, n in inside.items() if len(w) > 3 and n - 3 * n**0.5 > 4 * (outside[w] + 1) * n_inside / n_outside}


def _dictionary(size: int, samples: list[bytes], segment: int) -> bytes:
    """A trained dictionary; with too little text to train on, the text itself."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=8 if segment > 32 else 6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def dictionaries(texts: pd.Series, toxic: pd.Series) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary learned from labelled texts."""
    ordinary, toxic = texts[~toxic].tolist(), texts[toxic].tolist()
    telling = telling_words(toxic, ordinary)
    passages = [coded([word for word in words_of(text) if word in telling]) for text in toxic]
    passages = [passage for passage in passages if passage]
    plain = _dictionary(ORDINARY_BYTES, [window for text in ordinary for window in windows(text)], 64) or b" " * 8
    return plain, _dictionary(TOXIC_BYTES, passages, 32)


def calibrated(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The coefficients of a ridge logistic regression, shifted so that a score of 0.5 is
    where the share of toxic rows found exceeds ``ALARM_COST`` times that of ordinary ones by
    the most."""
    beta = np.zeros(x.shape[1])
    weight = weight / weight.mean()
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.01 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(beta))
        beta -= np.linalg.solve(curve, slope)
    if 0 < y.sum() < len(y):
        z = x @ beta
        order = np.argsort(-z, kind="stable")
        gain = np.cumsum(np.where(y == 1, 1 / y.sum(), -ALARM_COST / (len(y) - y.sum()))[order])
        gain[:-1][np.diff(z[order]) == 0] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] > 0:
            beta[0] -= z[order][best : best + 2].mean()
    return beta


def fit(sample: pd.DataFrame) -> bytes:
    """Dictionaries from a sample of ``text``, ``label`` and ``weight``, and the calibration
    of their distances. It is learned by cross-fitting: each half of the sample is measured
    with dictionaries from the other half."""
    toxic, half = sample["label"] == 1, np.arange(len(sample)) % 2 == 0
    x = np.zeros((len(sample), FEATURES))
    for part in (half, ~half):
        distance = Distance(*dictionaries(sample["text"][~part], toxic[~part]))
        x[part] = np.array([distance.features(text) for text in sample["text"][part]]).reshape(-1, FEATURES)
    beta = calibrated(x, toxic.to_numpy(float), sample["weight"].to_numpy(float))
    plain, special = dictionaries(sample["text"], toxic)
    return json.dumps({"plain": plain.hex(), "toxic": special.hex(), "beta": beta.tolist()}).encode()


def score_column(spark: SparkSession, model: bytes | None, text: Column) -> Column:
    """The score of a text column; 0.0 without a model."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parts = json.loads(shared.value)
        distance, beta = Distance(bytes.fromhex(parts["plain"]), bytes.fromhex(parts["toxic"])), np.array(parts["beta"])
        for batch in batches:
            z = np.array([distance.features(text) for text in batch]).reshape(-1, len(beta)) @ beta
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def score_texts(docs: DataFrame, model: bytes | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) of every whole
    text. Null counts as empty, and empty texts get the score of a text without
    toxic wording. Without a model every score is 0. Repeated rows are all
    scored; other columns of ``docs`` are ignored."""
    score = score_column(docs.sparkSession, model, F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), score.alias("score"))


def learned(docs: DataFrame, labels: DataFrame, held_out: int = 0, parts: int = 5) -> bytes | None:
    """The model learned from the labelled documents of all parts but one."""
    known = labels.where(fold("doc_id", parts) != held_out)
    return fitted(texts_with_labels(docs, known, "toxic", SAMPLE_PER_LABEL), fit)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score as toxic."""
    return docs.where(score_column(docs.sparkSession, learned(docs, labels), F.col("text")) < 0.5)


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: int = 0, parts: int = 5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.
    The model learns from labelled documents of all other parts only."""
    scores = score_texts(docs, learned(docs, labels, held_out, parts))
    return scores.select(
        "doc_id",
        F.coalesce(fold("doc_id", parts) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
