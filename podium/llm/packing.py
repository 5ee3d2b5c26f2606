"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; all pieces are then packed by best
fit, longest first, and improved by local search: a document moves to another
underfull bin, or is exchanged for a shorter one there, or two are exchanged for
one, whenever that increases the sum of squared fills. This drains the emptiest
bins until they vanish.

Only a piece's length travels, never its tokens. Pieces are dealt by hash into
groups of bounded size that are packed independently; a group wastes less than
one sequence more than packing everything together would.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import read_table, vocabulary_path, written
from podium.llm.bpe import encoder_for, ship_vocabulary

CAPACITY = 2048
#: Pieces that are packed together, on average.
GROUP_PIECES = 40_000
END_OF_TEXT = bytes(4)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: longest first, each into the fullest bin that
    still has room."""
    bins = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some bin has room for r more
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item] = chosen
        left = room - length
        if left:
            if not by_room[left]:
                rooms |= 1 << left
            by_room[left].append(chosen)
    return bins


def drain_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search from a packing: moves and exchanges out of the emptiest bins
    into fuller ones, as long as they increase the sum of squared fills."""
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    stuck: set[int] = set()
    while np.count_nonzero(fill) > least:
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity))
        free = int((capacity - fill[open_bins]).sum())
        # A bin can only vanish if the others have room for all it holds.
        sources = [b for b in open_bins[np.argsort(fill[open_bins])] if b not in stuck and free - (capacity - fill[b]) >= fill[b]]
        if not sources:
            break
        source = sources[0]
        before = fill[source]
        while fill[source] and _improve(lengths, bins, fill, source, capacity):
            pass
        stuck = stuck | {source} if fill[source] == before else set()
    return bins


def _improve(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, capacity: int) -> bool:
    """One improving step out of a bin: what makes another bin fullest."""
    room = capacity - fill
    own = np.flatnonzero(bins == source)
    sizes, first = np.unique(lengths[own], return_index=True)
    own = own[first]  # documents of one length are alike
    others = (fill >= fill[source]) & (fill < capacity)
    others[source] = False
    targets = np.flatnonzero(others)
    for k in range(len(own) - 1, -1, -1):  # the longest document that fits somewhere moves
        fitting = targets[room[targets] >= sizes[k]]
        if len(fitting):
            _move(lengths, bins, fill, own[k], fitting[np.argmin(room[fitting])])
            return True
    inside = np.flatnonzero(others[bins])
    if not len(inside):
        return False
    pairs = [(int(sizes[i]), (own[i],)) for i in range(len(own))]
    pairs += [(int(sizes[i] + sizes[j]), (own[i], own[j])) for i in range(len(own)) for j in range(i)]
    for given, items in sorted(pairs, key=lambda pair: (len(pair[1]), -pair[0])):
        gain = given - lengths[inside]
        gain[gain > room[bins[inside]]] = 0
        best = int(np.argmax(gain))
        if gain[best] > 0:
            target = bins[inside[best]]
            _move(lengths, bins, fill, inside[best], source)
            for item in items:
                _move(lengths, bins, fill, item, target)
            return True
    return False


def _move(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, item: int, target: int) -> None:
    fill[bins[item]] -= lengths[item]
    fill[target] += lengths[item]
    bins[item] = target


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset within the bin for each length (1 to ``capacity``)."""
    lengths = np.asarray(lengths, np.int64)
    if not len(lengths):
        return lengths, lengths
    bins = drain_bins(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    starts = ends - lengths[order]
    new_bin = np.r_[True, np.diff(bins[order]) != 0]
    offsets = np.empty_like(lengths)
    offsets[order] = starts - np.maximum.accumulate(np.where(new_bin, starts, 0))
    return bins, offsets


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """The pieces of every document: ``doc_id`` as text, ``piece``, ``start``, ``length``
    and ``ids_crc32``. Each document ends with id 0; only a document longer than
    ``capacity`` is cut."""
    name = ship_vocabulary(docs.sparkSession, vocabulary)
    step = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(name)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                ids = encoder.encode(text) + END_OF_TEXT
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start : start + step]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            pieces = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
            pieces.insert(0, "doc_id", batch["doc_id"].to_numpy()[pieces.pop("at").to_numpy(int)])
            yield pieces

    # As numbers, large ids would be rounded beside missing ones in a pandas column.
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece of a document: ``doc_id``, ``piece``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``, its
    place in the sequence; offsets leave no gap.

    A null or empty text is a document of one token, the end mark. Repeated rows
    are packed as often as they occur. Other columns of ``docs`` are ignored. An
    empty table gives no sequence."""
    pieces = cut_documents(docs, vocabulary, capacity, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    pieces = written(pieces, "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.drop("row").schema)}, sequence_id long, offset long"

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        # In one order, so that a repeated task packs the same sequences.
        group = group.sort_values("row", ignore_index=True)
        bins, offsets = pack(group["length"].to_numpy(), capacity)
        return group.drop(columns=["group", "row"]).assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    ids = F.col("doc_id").cast(docs.schema[id_col].dataType)
    return dealt.groupBy("group").applyInPandas(packed, schema).withColumn("doc_id", ids)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
