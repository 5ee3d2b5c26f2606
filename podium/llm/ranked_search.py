"""Ranked lexical search: the best documents for each of a set of queries.

Documents are indexed in shards. A shard holds, for every term of the queries, the list of
its documents that contain it. Each query first adds up its short lists, term at a time, in
one accumulator per document. From then on the accumulators count as a single list with a
bound of their own, beside the long lists of common terms. These are read document at a
time, a block of documents after the other: a block is skipped when the bounds of its lists
show that none of its documents can enter the query's best ones.

Queries are worked through in groups of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm._tables import read_table, written

#: Queries that are answered in one pass over the documents: most items and characters.
GROUP_ITEMS, GROUP_CHARACTERS = 2000, 10_000_000
#: Documents of a block, and the share of a shard's documents that a long list holds.
BLOCK, LONG = 64, 1 / 8
#: Of 100, how much a document's length counts, and the scales of weights and scores.
LENGTH_SHARE, WEIGHT_SCALE, SCORE_SCALE = 75, 1000, 1_000_000_000

# Terms hold ASCII letters, digits and any other character from U+0080 on.
_LOWERED = bytes(
    ord(" ") if b < 0x80 and not chr(b).isalnum() else b + 32 if chr(b).isalpha() and b < ord("a") else b for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; A-Z count as a-z."""
    return (text or b"").translate(_LOWERED).split()


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per shard: ``ids`` and ``lengths`` of its documents (64-bit integers), and
    its postings sorted by term: ``terms`` (32-bit), ``places`` of the documents (32-bit) and
    ``counts`` (32-bit). Documents without terms are left out. ``length``, ``n_docs`` and
    ``frequencies`` (one number per listed term) serve the statistics."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                words = terms_of(text)
                lengths.append(len(words))
                found.append(np.fromiter(filter(None, map(number, words)), np.int64))
            lengths = np.array(lengths, np.int64)
            kept = lengths > 0
            places = np.repeat(np.cumsum(kept) - 1, [len(f) for f in found])
            postings, counts = np.unique(np.concatenate([*found, np.empty(0, np.int64)]) << 32 | places, return_counts=True)
            terms = (postings >> 32).astype(np.int32)
            listed, frequencies = np.unique(terms, return_counts=True)
            columns = {
                "ids": batch["id"].to_numpy(np.int64)[kept],
                "named": batch["named"].to_numpy(bool)[kept],
                "lengths": lengths[kept],
                "terms": terms,
                "places": postings.astype(np.int32),
                "counts": counts.astype(np.int32),
            }
            row = {name: [values.tobytes()] for name, values in columns.items()}
            yield pd.DataFrame(row | {"n_docs": kept.sum(), "length": lengths.sum(), "listed": [listed], "frequencies": [frequencies]})

    # Rows without an id count in the statistics but cannot be named as results.
    rows = docs.select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNotNull().alias("named"), F.col("text").cast("binary").alias("text"))
    binary = "ids binary, named binary, lengths binary, terms binary, places binary, counts binary"
    return rows.mapInPandas(index, f"{binary}, n_docs long, length long, listed array<int>, frequencies array<long>")


class Shard:
    """The lists of one shard, with the impact of every posting and bounds for the long ones."""

    def __init__(self, row, n_docs: int, length: int):
        read = {"ids": np.int64, "named": bool, "lengths": np.int64, "terms": np.int32, "places": np.int32, "counts": np.int32}
        self.ids, self.named, lengths, terms, self.places, counts = (np.frombuffer(getattr(row, c), t) for c, t in read.items())
        scale = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_docs // length
        counts = counts.astype(np.int64)
        self.impacts = SCORE_SCALE * counts // (1000 * counts + 8 * scale[self.places])
        self.blocks = -(-len(self.ids) // BLOCK)
        starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.empty(0, np.int64)
        self.lists = {t: slice(a, b) for t, a, b in zip(terms[starts].tolist(), starts, np.r_[starts[1:], len(terms)])}
        long = [t for t, part in self.lists.items() if part.stop - part.start >= max(LONG * len(self.ids), BLOCK)]
        self.long = {t: k for k, t in enumerate(long)}
        self.dense = np.zeros((len(long), self.blocks * BLOCK), np.int64)
        for t, k in self.long.items():
            self.dense[k, self.places[self.lists[t]]] = self.impacts[self.lists[t]]
        self.bounds = self.dense.reshape(len(long), self.blocks, BLOCK).max(axis=2)

    def search(self, query: list[tuple[int, int]], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents that may be among the ``k`` best. ``query`` holds
        terms with their weights; scores below ``least`` do not count."""
        summed = np.zeros(self.blocks * BLOCK, np.int64)
        rows, weights = [], []
        for term, weight in query:
            if term in self.long:
                rows.append(self.long[term])
                weights.append(weight)
            elif term in self.lists:
                part = self.lists[term]
                summed[self.places[part]] += weight * self.impacts[part]
        weights = np.array(weights, np.int64)
        summed = summed.reshape(self.blocks, BLOCK)
        bounds = summed.max(axis=1) + weights @ self.bounds[rows]
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting, step = np.argsort(-bounds, kind="stable"), 2
        while len(waiting := waiting[bounds[waiting] >= max(least, 1)]):
            now, waiting, step = waiting[:step], waiting[step:], 2 * step
            at = (now[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            total = summed[now].ravel() + (weights @ self.dense[np.ix_(rows, at)] if rows else 0)
            good = np.flatnonzero(total >= max(least, 1))
            good = good[self.named[at[good]]]
            places, scores = np.r_[places, at[good]], np.r_[scores, total[good]]
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        return places, scores


def _answer(shards: DataFrame, queries: list[list[tuple[int, int]]], n_docs: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task's shards for every query (``item``)."""
    shared = shards.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in shared.value]
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row, n_docs, length)
                for item, query in enumerate(shared.value):
                    ids, scores = best[item]
                    places, found = shard.search(query, int(scores[-1]) if len(scores) == k else 1, k)
                    if len(places):
                        ids, scores = np.r_[ids, shard.ids[places]], np.r_[scores, found]
                        order = np.lexsort((ids, -scores))[:k]
                        best[item] = ids[order], scores[order]
        for item, (ids, scores) in enumerate(best):
            yield pd.DataFrame({"item": item, "doc_id": ids, "score": scores})

    columns = shards.select("ids", "named", "lengths", "terms", "places", "counts")
    return columns.where("n_docs > 0").mapInPandas(search, "item int, doc_id long, score long")


def _groups(items: DataFrame) -> Iterator[list[tuple]]:
    """The items (``item_id``, ``text``) in groups of bounded size."""
    group, size = [], 0
    for row in items.toLocalIterator():
        group.append((row.item_id, bytes(row.text or b"")))
        size += len(group[-1][1])
        if len(group) == GROUP_ITEMS or size >= GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) that score highest for the text
    of each row of ``items`` (``item_id``, ``text``): ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    Rare terms weigh more, repeats count less and less, and long documents are marked down. A
    term counts as often as the item holds it. All scores are whole numbers. Equal ones are
    ranked by ascending id, and documents with the score 0 are left out.

    Ids of documents are integers. Documents without an id count in the statistics but are
    not ranked; repeated rows are documents of their own. Texts that are null or hold no term
    neither find nor are found. An item that is repeated is answered as often, one without
    an id too. Other columns are ignored. Empty tables give an empty result."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.select("item_id", F.col("text").cast("binary").alias("text"))
    results = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for group in _groups(asked):
        terms = [terms_of(text) for _, text in group]
        vocabulary = {term: n for n, term in enumerate(sorted(set().union(*terms)), 1)}
        index = written(_index(texts, vocabulary), "search-index")
        n_docs, length = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
        listed = index.select(F.explode(F.arrays_zip("listed", "frequencies")).alias("t")).groupBy("t.listed").agg(F.sum("t.frequencies"))
        weights = {term: math.floor(WEIGHT_SCALE * math.log((2 * n_docs + 2) / (2 * holding + 1))) for term, holding in listed.collect()}
        queries = []
        for words in terms:
            numbers, repeats = np.unique([vocabulary[word] for word in words], return_counts=True)
            queries.append([(int(t), int(n) * weights[t]) for t, n in zip(numbers, repeats) if weights.get(t)])
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        found = _answer(index, queries, n_docs, length, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(group)], f"item int, {results.schema['item_id'].simpleString().replace(':', ' ')}")
        results = results.unionByName(written(found.join(F.broadcast(names), "item").select(*results.columns), "best-documents"))
    return results


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
