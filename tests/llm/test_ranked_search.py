"""Ranked search against scores worked out for every pair, on small rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from podium.llm import ranked_search

ODD_TEXTS = [None, "", " .,;\n", "W1 w1 W1", "é Ñ w2 中文😀w3", "w1-w2_w3\x00w4", "w5 " * 20_000, "w1", "w1", "É w2", "[w7]{w8}`w9~"]


def plain_terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain_ranking(docs, items, k):
    counts = {i: Counter(plain_terms(t)) for i, t in docs if plain_terms(t)}
    n_docs, length = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 25 + 75 * c.total() * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in plain_terms(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def searched(spark, docs, items, k=10):
    docs = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, score string, item int").repartition(3)
    items = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, rank int")
    return sorted(map(tuple, ranked_search.best_documents(docs, items, k).collect()))


def test_rankings_match_all_pairs(spark, monkeypatch):
    rng = random.Random(13)
    docs = list(enumerate(ODD_TEXTS))
    for i in range(len(docs), 900):  # a few words are in most documents, most are rare
        docs.append((i, " ".join(f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(rng.randrange(1, 60)))))
    items = [(i, " ".join(f"W{int(rng.paretovariate(0.4)) % 3000}" for _ in range(rng.randrange(1, 40)))) for i in range(30)]
    items += [(30, None), (31, "?"), (32, "w1"), (33, "w1 w1 é 中文😀w3"), (34, "unknown words")]
    expected = plain_ranking(docs, items, 10)
    assert searched(spark, docs, items) == expected
    monkeypatch.setattr(ranked_search, "GROUP_ITEMS", 20)
    assert searched(spark, docs, items) == expected


def test_few_or_no_documents(spark):
    docs = [((1 << 60) + 1, "a b"), (None, "a a"), ((1 << 60) + 3, "a"), (5, "c")]
    ranked = searched(spark, docs, [(7, "a"), (7, "a")])
    assert [(r, i) for _, r, i, _ in ranked] == [(1, (1 << 60) + 3), (1, (1 << 60) + 3), (2, (1 << 60) + 1), (2, (1 << 60) + 1)]
    assert searched(spark, [(1, None)], [(7, "a")]) == []
    assert searched(spark, [], [(7, "a")]) == [] == searched(spark, docs, [])
