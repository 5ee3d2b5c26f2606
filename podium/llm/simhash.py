"""Near duplicates by SimHash: fingerprints that differ in few bits.

Every run of a few words votes with its hash on the 64 bits of a text's fingerprint,
so similar texts get fingerprints that are close. Close ones are found by covering
locality-sensitive hashing: each of a fixed family of bit masks gives one table, in
which fingerprints collide when they agree under the mask. Every bit position has a
vector over the two-element field, and a mask holds the positions whose vectors have an
odd product with its own. Up to ``radius`` differing positions always leave a mask that
avoids them all, so no close pair is missed, and unlike ones seldom meet.

Texts with equal fingerprints are one entry in the tables. A bucket too large for one
task is dealt into smaller ones by masks over the bits that it leaves free, which miss
nothing either. In each bucket a search from entry to entry links every set of connected
fingerprints by a star; pairs within a set are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import BROADCAST_IDS, at_each_salt, read_table, salt, salts_seen, written
from podium.llm.components import connected_components

BITS = 64
SEED = 42
#: Most fingerprints of a bucket that are searched in one piece.
CROWD = 4096


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The fingerprint of a text in UTF-8; A-Z count as a-z. A bit is set if it is set in
    more than half the hashes of the runs of ``words`` words, repeats included. A text
    with fewer words is one run; one without words has the fingerprint 0."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    words = min(words, len(found))
    starts = [0, *ends[: len(ends) - words].tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a : b - 1], SEED) for a, b in zip(starts, ends[words - 1 :].tolist())], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the bits set in ``free``. However ``radius`` of these bits are chosen,
    some mask holds none of them."""
    positions = [bit for bit in range(BITS) if free >> bit & 1]
    vectors = (2 << radius) - 1
    return [
        sum(1 << bit for k, bit in enumerate(positions) if ((1 + k % vectors) & own).bit_count() % 2)
        for own in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def stars(ids: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A link from each entry to the first of its connected set within one bucket."""
    links, rest = [], np.arange(len(ids))
    while len(rest) > 1:
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for at in range(0, len(front), 256):
                differing = np.bitwise_count(prints[front[at : at + 256], None] ^ prints[rest])
                near |= (differing <= radius).any(axis=0)
            front, rest = rest[near], rest[~near]
            links += [(ids[one], ids[root]) for one in front]
    return links


def _links_of_buckets(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """The links within each bucket (``mask`` and ``value``) of some whole buckets."""
    order = np.lexsort((rows["id"], rows["value"], rows["mask"]))
    mask, value, ids = (rows[c].to_numpy()[order] for c in ("mask", "value", "id"))
    prints = rows["print"].to_numpy()[order].view(np.uint64)
    starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])])
    sizes = np.diff(np.r_[starts, len(ids)])
    first = np.repeat(starts, sizes)
    near = np.bitwise_count(prints ^ prints[first]) <= radius
    # Mostly all of a bucket are close to its first entry, or it holds two unlike ones.
    settled = np.logical_and.reduceat(near, starts) | (sizes == 2)
    direct = near & np.repeat(settled, sizes) & (first != np.arange(len(ids)))
    links = list(zip(ids[direct], ids[first[direct]]))
    for at in np.flatnonzero(~settled):
        bucket = slice(starts[at], starts[at] + sizes[at])
        links += stars(ids[bucket], prints[bucket], radius)
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def close_fingerprints(entries: DataFrame, radius: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that join all ``entries`` (``id``, ``print``, each fingerprint
    once) whose fingerprints differ in at most ``radius`` bits, directly or through others."""
    spark = entries.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    rows, masks = entries.withColumn("mask", F.lit(0).cast("long")), [0]
    while masks:
        finer = [(m, m | n) for m in masks for n in covering_masks(~m & (1 << BITS) - 1, radius)]
        # With fewer free bits than masks, a bucket is small and cannot be split much further.
        open_masks = {n for _, n in finer if BITS - n.bit_count() >= (2 << radius) - 1}
        tables = spark.createDataFrame([(_signed(m), _signed(n), n in open_masks) for m, n in finer], "mask long, finer long, splits boolean")
        keyed = rows.join(F.broadcast(tables), "mask").select(
            F.col("finer").alias("mask"), F.col("print").bitwiseAND(F.col("finer")).alias("value"), "splits", "id", "print"
        )
        sizes = keyed.where("splits").groupBy("mask", "value").count()
        crowded = written(sizes.where(F.col("count") > crowd).drop("count"), "crowded-buckets")
        n_crowded = crowded.count()
        small = keyed
        if n_crowded:
            crowded = F.broadcast(crowded) if n_crowded <= BROADCAST_IDS else crowded
            small = keyed.join(crowded, ["mask", "value"], "left_anti")
            rows = written(keyed.join(crowded, ["mask", "value"], "left_semi").select("id", "print", "mask"), "crowded-entries")
        parts = keyed.count() // (16 * CROWD) + 1
        dealt = small.withColumn("part", F.pmod(F.xxhash64("mask", "value"), F.lit(parts))).drop("splits")
        found = dealt.groupBy("part").applyInPandas(lambda group: _links_of_buckets(group, radius), "a long, b long")
        links = links.unionByName(written(found, "links"))
        masks = sorted(open_masks) if n_crowded else []
    return links


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the fingerprint (``print``, a signed 64-bit integer) of each whole text."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(text, words)) for text in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), signed(F.col(text_col).cast("binary")).alias("print"))


def similar_fingerprints(
    docs: DataFrame, words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD
) -> DataFrame:
    """Group the texts whose fingerprints differ in at most ``radius`` bits, directly or
    through others.

    One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group. Ids are integers. Null texts and texts
    without words have the fingerprint 0 and are linked like any other. Rows without an id
    get the group of their fingerprint (null if no row with an id has it), but link nothing.
    Repeated rows are all returned, other columns of ``docs`` are ignored, and an empty table
    gives an empty result."""
    signed = written(fingerprints(docs, words, id_col, text_col).withColumn("salt", salt(F.monotonically_increasing_id())), "fingerprints")
    entries = written(signed.groupBy("print").agg(F.min("doc_id").cast("long").alias("id"), salts_seen("salt").alias("salts")), "entries")
    groups = connected_components(close_fingerprints(entries.where("id IS NOT NULL").select("id", "print"), radius, crowd))
    grouped = entries.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"), "salts")
    return signed.join(at_each_salt(grouped, "salts", "salt"), ["print", "salt"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of close ones."""
    return similar_fingerprints(read_table(spark, data_dir, "documents"))
