"""SimHash groups against brute force, on small rows made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from podium.llm import simhash

ODD_TEXTS = [None, "", " \t\n", "one", "One", "two  words", "x" * 70_000, "é ñ 中文 😀", "a\x1cb", "a b " * 9_000, "É A b"]


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, radius):
    """The place of the first member of each fingerprint's group, by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("radius", [1, 3])
def test_some_mask_avoids_every_choice_of_bits(radius):
    free = random.Random(radius).getrandbits(64) | 7
    masks = simhash.covering_masks(free, radius)
    positions = [b for b in range(64) if free >> b & 1]
    assert all(mask | free == free for mask in masks)
    for _ in range(2000):
        chosen = sum(1 << b for b in random.sample(positions, radius))
        assert any(mask & chosen == 0 for mask in masks)


def test_groups_of_texts_match_all_pairs(spark):
    rng, texts = random.Random(3), list(ODD_TEXTS)
    for _ in range(10):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(3, 900))]
        texts += [" ".join(w if rng.random() > 0.001 else "Changed" for w in base) for _ in range(rng.randrange(2, 8))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, print string, salt int")
    prints = [plain_fingerprint(t) for t in texts]
    expected = {(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, smallest_reachable(prints, 3)))}
    assert {tuple(r) for r in simhash.similar_fingerprints(docs).collect()} == expected
    assert len({c for _, _, c in expected}) < len(texts) - 10


def test_crowded_buckets_lose_no_link(spark):
    rng, prints = random.Random(5), []
    for _ in range(4):  # chains of fingerprints that drift apart by up to three bits
        value = rng.getrandbits(64)
        for _ in range(60):
            prints.append(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4)))
    prints = list(dict.fromkeys(prints))
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "id long, print long"), crowd=4)
    group = list(range(len(prints)))
    for a, b in links.collect():
        assert a != b
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == smallest_reachable(prints, 3)


def test_rows_without_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d"), ((1 << 60) + 1, "a b c d"), ((1 << 60) + 1, "a b c d"), (None, "nobody else has this")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.similar_fingerprints(docs)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [
        (0, 0), (0, (1 << 60) + 1), ((1 << 60) + 1, (1 << 60) + 1), ((1 << 60) + 1, (1 << 60) + 1)
    ]
    assert simhash.similar_fingerprints(docs.where(F.lit(False))).count() == 0
