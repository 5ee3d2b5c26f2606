"""Near-duplicate texts: banded MinHash, odd sketches and exact confirmation.

A text is the set of its runs of a few words. Its MinHash samples are used twice:
in bands, so that similar sets share at least one band almost surely, and folded
into an *odd sketch*, a bitmap in which every sample flips one bit. The number of
bits in which two odd sketches differ estimates a high similarity closely, so most
candidates are judged without their texts. What is left is confirmed on the full
sets.

No group of similar texts is ever expanded into all its pairs. Texts with equal
sets are one class. First every class is compared with the most similar of the
classes that lead its bands; the links found join most of each group. Then only
bands that still hold several groups are searched for further links between them,
from the classes outside a band's largest group to all others, closest partners
first, until a class has joined a group or no likely partner in it is left. A band in
which too many classes would ask is split by the rarest runs of words of its texts, of
which similar sets always share one, so large families of texts made from one
template are not compared all with all. Every pair that
shares a band thus ends in one group or is compared by the odd sketches of the full
sets, which never underrate a similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import at_each_salt, read_table, rows_with_ids, salt, salts_seen, with_row_keys, written
from podium.llm._words import mixed, shingle_set
from podium.llm.components import connected_components

#: Two sets with a similarity of 0.8 share no band with a probability of 3 in a million.
BANDS, BAND_SAMPLES = 32, 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 1024
#: Bits of the odd sketch of a full set.
FULL_BITS = 8192
#: Most classes on either side of a block, in which all of one side are compared with all
#: of the other. A band in which more than these ask is split by rare runs.
BLOCK_CLASSES = 4096
#: Cells in which runs of words are counted to tell rare ones from common ones.
RARITY_CELLS = 1 << 18
#: Partners first confirmed for a class in each other group of a band, closest first. Where
#: all of them fail and more are left, the next search takes ``WIDER`` times as many.
CLOSEST, WIDER = 3, 16

_RANDOM = np.random.default_rng(7)
_FLIPS = _RANDOM.integers(0, 1 << 32, (SAMPLES, 1), np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 32, (SAMPLES, 1), np.uint32) | np.uint32(1)
_NUMBERS = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of a non-empty set, each tagged with its number."""
    values = mixed(shingles).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        hashed = (values[None, start : start + 1024] ^ _FLIPS) * _FACTORS
        np.minimum(least, hashed.min(axis=1), out=least)
    return _NUMBERS | least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of samples."""
    bands = mixed(samples).reshape(BANDS, BAND_SAMPLES)
    keys = bands[:, 0]
    for k in range(1, BAND_SAMPLES):
        keys = mixed(keys + bands[:, k])
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The bitmap, as 64-bit integers, in which each sample has flipped a bit."""
    flips = np.bincount((mixed(samples) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def sketched_similarity(a: Column, b: Column) -> Column:
    """The similarity of two sets, estimated from their odd sketches."""
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    even = F.greatest(F.lit(1e-9), 1 - differing * (2.0 / SKETCH_BITS))
    return 1 + F.log(even) * (SKETCH_BITS / (4.0 * SAMPLES))


def signatures(texts: DataFrame, words: int) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: the size of its set, a digest of the
    set, band keys and odd sketch (both null if the set is empty)."""

    @F.pandas_udf("n_shingles long, set_id binary, bands array<long>, sketch array<long>")
    def sign(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for text in batch:
            shingles = shingle_set(text, words)
            if len(shingles):
                samples = min_hashes(shingles)
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), digest, band_keys(samples), odd_sketch(samples)))
            else:
                rows.append((0, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "sketch"])

    return texts.select("doc_id", sign("text").alias("signed")).select("doc_id", "signed.*")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets have at least ``percent``
    hundredths of their union in common."""
    needed = written(rows_with_ids(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "candidate-texts")

    @F.pandas_udf("boolean")
    def similar(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last_text, last_set = None, None
        for members, leaders in columns:
            found = []
            for member, leader in zip(members, leaders):
                if leader != last_text:
                    last_text, last_set = leader, shingle_set(leader, words)
                own = shingle_set(member, words)
                common = len(np.intersect1d(own, last_set, assume_unique=True))
                found.append(100 * common >= percent * (len(own) + len(last_set) - common))
            yield pd.Series(found, dtype=bool)

    one = needed.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = needed.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(other, "b").where(similar("text_a", "text_b")).select("a", "b")


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs with their estimated ``similarity``, unless it lies more than five
    standard errors below the wanted one."""
    wanted = percent / 100
    least = wanted - 5 * (wanted * (1 - wanted) / SAMPLES) ** 0.5
    one = classes.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"))
    other = classes.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
    sketched = pairs.join(one, "a").join(other, "b")
    return sketched.select("a", "b", sketched_similarity(F.col("sketch_a"), F.col("sketch_b")).alias("similarity")).where(
        F.col("similarity") >= least
    )


def _shared_bands(classes: DataFrame) -> DataFrame:
    """The bands of each class (``id``) that another class has too, with the smallest id in
    the band, its ``leader``. Most bands hold one class and are left out of all that follows."""
    rows = classes.select("id", F.explode("bands").alias("band"), salt(F.col("id")).alias("salt"))
    leaders = rows.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last"), salts_seen("salt").alias("salts"))
    leaders = at_each_salt(leaders.where("leader < last").drop("last"), "salts", "salt")
    return rows.join(leaders, ["band", "salt"]).drop("salt")


def _led_pairs(bands: DataFrame) -> DataFrame:
    """Every class (``a``) with the leaders (``b``) of its shared bands."""
    return bands.where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()


def full_sketches(texts: DataFrame, words: int) -> DataFrame:
    """The odd sketch of each whole set, not of its samples. Two of them never
    differ in more bits than the sets differ in runs of words."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            bits = [np.bincount((s % np.uint64(FULL_BITS)).astype(np.int64), minlength=FULL_BITS) & 1 for s in sets]
            packed = [np.packbits(b.astype(np.uint8)).tobytes() for b in bits]
            yield pd.DataFrame({"id": batch["doc_id"], "n": [len(s) for s in sets], "full": packed})

    return texts.mapInPandas(sketch, "id long, n long, full binary")


def _closest_outside(group: pd.DataFrame, percent: int, closest: int) -> pd.DataFrame:
    """Within each block of a key, the pairs of an asking class with the
    ``closest`` members of every other group that its full set may be linked with;
    ``more`` tells that the group has further such members."""
    pairs = []
    group = group.sort_values(["key", "block", "id"], ignore_index=True)
    bits = np.frombuffer(b"".join(group["full"]), np.uint64).reshape(len(group), -1)
    ids, components, sizes, asks = (group[c].to_numpy() for c in ("id", "component", "n", "asks"))
    place = group[["key", "block"]].to_numpy()
    edges = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
    for start, end in zip([0, *edges], [*edges, len(group)]):
        rows = np.arange(start, end)
        asking, asked = rows[asks[rows]], rows[~asks[rows]]
        for row in asking:
            differing = np.bitwise_count(bits[asked] ^ bits[row]).sum(axis=1, dtype=np.int64)
            both = sizes[asked] + sizes[row]
            fits = (100 * (both - differing) >= percent * (both + differing)) & (components[asked] != components[row])
            if fits.any():
                near = asked[fits][np.argsort((differing / both)[fits], kind="stable")]
                members: dict[int, list[int]] = {}
                for other in near:
                    members.setdefault(components[other], []).append(other)
                for found in members.values():
                    pairs += [(ids[row], ids[other], len(found) > closest) for other in found[:closest]]
    return pd.DataFrame(pairs, columns=["a", "b", "more"]).astype({"a": "int64", "b": "int64", "more": "bool"})


def rare_runs(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The rarest runs of words (``key``) of each text (``id``). Two sets with at least
    ``percent`` hundredths of their union in common always share one that is among the
    ``first`` of the smaller set.

    This holds for any order of the runs that is the same for all texts, so rarity may
    be counted roughly: a common run in its cell makes a rare one look common."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(RARITY_CELLS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, (shingle_set(text, words) % np.uint64(RARITY_CELLS)).astype(np.int64), 1)
        cells = np.flatnonzero(counts)
        yield pd.DataFrame({"cell": cells, "n": counts[cells]})

    counts = np.zeros(RARITY_CELLS, np.int64)
    for cell, n in texts.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                runs = shingle_set(text, words)
                order = np.lexsort((runs, shared.value[(runs % np.uint64(RARITY_CELLS)).astype(np.int64)]))
                # The least overlap with a smaller set, and with one that is not smaller.
                with_smaller = -(-percent * len(runs) // 100)
                with_larger = -(-2 * percent * len(runs) // (100 + percent))
                chosen = runs[order[: len(runs) - with_smaller + 1]]
                first = np.arange(len(chosen)) <= len(runs) - with_larger
                yield pd.DataFrame({"id": doc_id, "key": chosen.view(np.int64), "first": first})

    return texts.mapInPandas(rarest, "id long, key long, first boolean")


def _in_mixed_keys(keyed: DataFrame, all_open: bool) -> DataFrame:
    """The rows of ``keyed`` (``key``, ``id``, ``component``, ``open``) whose key holds
    several groups, with ``asks``, whether the class looks for partners, and
    ``askers``, the number of those under the key. If all are open, only the classes
    outside the key's largest group ask."""
    keyed = keyed.withColumn("salt", salt(F.col("id")))
    groups = keyed.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("size"), F.count_if("open").alias("n_open"), salts_seen("salt").alias("salts")
    )
    askers = F.sum("size") - F.max("size") if all_open else F.sum("n_open")
    keys = groups.groupBy("key").agg(
        F.max_by("component", "size").alias("largest"),
        F.count(F.lit(1)).alias("groups"),
        askers.alias("askers"),
        F.bit_or("salts").alias("salts"),
    )
    keys = at_each_salt(keys.where("groups > 1 AND askers > 0").drop("groups"), "salts", "salt")
    asks = F.col("component") != F.col("largest") if all_open else F.col("open")
    return keyed.join(keys, ["key", "salt"]).withColumn("asks", asks).drop("largest", "salt")


def _in_blocks(sides: DataFrame) -> DataFrame:
    """The asking and asked classes of each key (``key``, ``id``, ``component``,
    ``asks``), copied so that each of the first meets each of the second in one
    ``block``. No block has many more than ``BLOCK_CLASSES`` of either."""
    sides = sides.withColumn("salt", salt(F.col("id")))
    cuts = (
        sides.groupBy("key")
        .agg(
            F.ceil(F.count_if("asks") / BLOCK_CLASSES).alias("asking"),
            F.ceil(F.count_if(~F.col("asks")) / BLOCK_CLASSES).alias("asked"),
            salts_seen("salt").alias("salts"),
        )
        .where("asking > 0 AND asked > 0")
    )
    own, other = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("asking", "asked"), ("asked", "asking")))
    placed = sides.join(at_each_salt(cuts, "salts", "salt"), ["key", "salt"]).select(
        "key",
        "id",
        "component",
        "asks",
        "asked",
        F.pmod(F.xxhash64("id"), own).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), other - 1)).alias("other"),
    )
    block = F.when(F.col("asks"), F.col("own") * F.col("asked") + F.col("other")).otherwise(F.col("other") * F.col("asked") + F.col("own"))
    return placed.select("key", "id", "component", "asks", block.alias("block"))


def _pairs_between_groups(
    classes: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int, closest: int, unsettled: DataFrame | None
) -> DataFrame:
    """Likely links (``a``, ``b``, ``more``) between classes that share a band but
    are in different groups so far.

    In each band, the classes outside its largest group, or only the ``unsettled``
    ones if given, are compared with all others by the sketches of their full sets.
    Where more ask than fit a block, the classes are compared with those that share
    a rare run instead, which leaves out no link."""
    all_open = unsettled is None
    if all_open:
        marked = classes.withColumn("open", F.lit(True))
    else:
        marked = classes.join(unsettled.withColumn("open", F.lit(True)), "id", "left")
    grouped = marked.join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"), F.coalesce("open", F.lit(False)).alias("open"), F.explode("bands").alias("key")
    )
    rows = written(_in_mixed_keys(grouped, all_open), "mixed-bands")

    def side(some: DataFrame, asks: bool, key: Column) -> DataFrame:
        return some.select(key.alias("key"), "id", "component", F.lit(asks).alias("asks"))

    narrow, key = rows.where(F.col("askers") <= BLOCK_CLASSES), F.col("key")
    sides = side(narrow, False, key).unionByName(side(narrow.where("asks"), True, key))
    wide = rows.where(F.col("askers") > BLOCK_CLASSES).select("id", "component", "open")
    if not wide.isEmpty():
        wide = written(wide.distinct(), "wide-bands")
        runs = rare_runs(rows_with_ids(texts, wide.select(F.col("id").alias("doc_id"))), words, percent)
        runs = written(_in_mixed_keys(written(runs, "rare-runs").join(wide, "id"), all_open), "mixed-runs")
        # Partners share many runs; of those with the same classes, one is enough.
        members = runs.groupBy("key").agg(F.bit_xor(F.xxhash64("id", "first")).alias("members"), F.count(F.lit(1)).alias("size"))
        runs = runs.join(members.groupBy("members", "size").agg(F.min("key").alias("key")).select("key"), "key")
        # One of two partners has the run among its first; either of them may ask.
        to_first, from_first = (F.xxhash64("key", F.lit(n)) for n in (1, 2))
        for some, asks, key in (
            (runs.where("first"), False, to_first),
            (runs.where("asks"), True, to_first),
            (runs.where("NOT first"), False, from_first),
            (runs.where("asks AND first"), True, from_first),
        ):
            sides = sides.unionByName(side(some, asks, key))
    copies = written(_in_blocks(sides), "blocks")
    sketches = written(full_sketches(rows_with_ids(texts, copies.select(F.col("id").alias("doc_id"))), words), "full-sketches")
    parts = copies.count() // (4 * BLOCK_CLASSES) + 1
    dealt = copies.join(sketches, "id").withColumn("part", F.pmod(F.xxhash64("key", "block"), F.lit(parts)))
    found = dealt.groupBy("part").applyInPandas(lambda group: _closest_outside(group, percent, closest), "a long, b long, more boolean")
    return found.groupBy("a", "b").agg(F.max("more").alias("more"))


def _unsettled(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The classes (``id``) that have not joined a group in which they have more
    likely partners than those confirmed."""
    open_pairs = pairs.where("more").select("a", "b")
    for end in ("a", "b"):
        ends = groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}"))
        open_pairs = open_pairs.join(ends, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    return open_pairs.where("group_a != group_b").select(F.col("a").alias("id")).distinct()


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group the texts that are linked by similarity, directly or through others.

    Two texts are linked if their sets of runs of ``words`` words have at least
    ``percent`` hundredths of their union in common; A-Z count as a-z, white space
    separates words. One row per row of ``docs``: ``doc_id``, ``n_shingles`` (size
    of the set), ``component_id`` (smallest id of the group) and ``kept``, true for
    the row with that id.

    Ids are integers. A null text, or one without words, is linked with nothing; a
    text shorter than ``words`` is a set of one run. Rows without an id are
    returned, but only group with equal sets. Other columns of ``docs`` are
    ignored, and an empty table gives an empty result."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = written(signatures(texts, words).withColumn("salt", salt(F.monotonically_increasing_id())), "signatures")
    classes = written(
        signed.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("id"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
            salts_seen("salt").alias("salts"),
        )
        .where("id IS NOT NULL"),
        "classes",
    )
    bands = written(_shared_bands(classes), "shared-bands")
    led = _promising(_led_pairs(bands), classes, percent)
    best = written(led.groupBy("a").agg(F.max_by("b", F.struct("similarity", "b")).alias("b")), "pairs")
    links = written(confirmed(best, texts, words, percent), "links")
    groups = connected_components(links)

    holders = written(bands.groupBy("id").agg(F.collect_list("band").alias("bands")), "band-holders")
    closest, unsettled = CLOSEST, None
    while True:
        between = written(_pairs_between_groups(holders, groups, texts, words, percent, closest, unsettled), "pairs")
        if between.isEmpty():
            break
        links = written(links.unionByName(confirmed(between.select("a", "b"), texts, words, percent)), "links")
        groups = connected_components(links)
        unsettled = written(_unsettled(between, groups), "unsettled")
        if unsettled.isEmpty():
            break
        closest *= WIDER

    members = classes.select("set_id", "id", "salts").join(groups, "id", "left")
    members = members.select("set_id", F.coalesce("component", "id").alias("component"), "salts")
    return signed.join(at_each_salt(members, "salts", "salt"), ["set_id", "salt"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(False)).alias("kept"),
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) with one row of each group of near
    duplicates, the one with the smallest id. Rows may lack an id or share it."""
    rows = with_row_keys(docs)
    groups = near_duplicates(rows, words, percent, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("lacking"), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(place).alias("first"))
    return rows_with_ids(rows, first.select("first._row"), "_row").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are similar in their pairs of words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
