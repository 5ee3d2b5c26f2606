"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same byte, a group of
tokens is complete; within a group, tokens whose bytes overlap are linked. How strongly two
token ids belong together is the number of documents in which they are linked.

Most groups are one token on each side with the same bytes. For these an array, computed once,
maps every id of the first vocabulary to the id of the second that has its bytes, and their
documents are counted in a vector as long as the vocabulary. Only links that the map does
not explain are counted as pairs and shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import read_table, vocabulary_path, written

#: Texts are aligned in runs of about this many bytes.
RUN_BYTES = 1 << 20
#: Pairs whose counts are sent to the executors at once (16 bytes each).
PAIRS_AT_ONCE = 4_000_000

# The pattern by which byte-level vocabularies split text.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevel:
    """A byte-level BPE vocabulary, read from its JSON file. Special tokens in a text are
    plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"] for token in described["added_tokens"]}
        vocabulary = {token: number for token, number in described["model"]["vocab"].items() if token not in special}
        # Printable bytes stand for themselves in the file, the others for characters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        of_character = {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}
        ranks = {bytes(map(of_character.__getitem__, token)): number for token, number in vocabulary.items()}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.tokens[number] = token
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)


class Pieces:
    """A sentencepiece vocabulary with byte fallback, which puts a space before each text."""

    def __init__(self, path: str):
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(self._pieces.get_piece_size())
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(n) else piece.replace("▁", " ").encode()
            for n, piece in zip(numbers, self._pieces.id_to_piece(list(numbers)))
        ]

    def encode(self, text: str) -> list[int]:
        return self._pieces.encode(text)


class Alignment:
    """Two vocabularies, the array that maps each id of the first to the id of the second with
    the same bytes (-1: none), and what follows from the ids alone."""

    def __init__(self, first: str, second: str):
        self.a, self.b = ByteLevel(first), Pieces(second)
        of_bytes = {token: n for n, token in enumerate(self.b.tokens)}  # pieces come after the single bytes they may equal
        self.same = np.array([of_bytes.get(token, -1) for token in self.a.tokens])
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in v.tokens]) for v in (self.a, self.b))
        # Between steps, the ids of a text are one value of bytes: an array column of them takes Spark several times the memory.
        self.packed = {"a": np.min_scalar_type(len(self.sizes_a)), "b": np.min_scalar_type(len(self.sizes_b))}
        written_out = [str(n).encode() for n in range(max(len(self.sizes_a), len(self.sizes_b)))]
        self.digits = np.array([len(n) for n in written_out])
        width = self.digits.max() + 1
        self.characters = np.frombuffer(b"".join(n.ljust(width) for n in written_out), np.uint8).reshape(-1, width)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both sides; none if either does not give back the text."""
        if text:
            a, b = self.a.encode(text), self.b.encode(text)
            wanted = b" " + text.encode("utf-8", "replace")
            if b"".join(map(self.b.tokens.__getitem__, b)) == wanted == b"".join(map(self.a.tokens.__getitem__, a)):
                return a, b
        return [], []

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``a`` and ``b`` of all linked tokens, and where both sides' tokens end."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        first = np.searchsorted(ends_b, ends_a - self.sizes_a[a], "right")
        partners = np.searchsorted(ends_b, ends_a) - first + 1
        places = np.repeat(np.arange(len(a)), partners)
        others = np.arange(len(places)) + np.repeat(first - np.cumsum(partners) + partners, partners)
        return places, others, ends_a, ends_b

    def spelled(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All groups as text (``a1,a2|b1;a3|b2,b3;``), the number of characters up to the end
        of each group, and the byte at which it ends."""
        common = ends_a[np.isin(ends_a, ends_b, assume_unique=True)]
        group = np.r_[np.searchsorted(common, ends_a) * 2, np.searchsorted(common, ends_b) * 2 + 1]
        order = np.argsort(group, kind="stable")
        group, numbers = group[order], np.r_[a, b][order]
        text = self.characters[numbers]
        last = np.r_[group[1:] != group[:-1], True] if len(group) else np.empty(0, bool)
        text[np.arange(len(text)), self.digits[numbers]] = np.where(last, np.where(group % 2, ord(";"), ord("|")), ord(","))
        sizes = self.digits[numbers] + 1
        return text[np.arange(text.shape[1]) < sizes[:, None]], np.cumsum(sizes)[last & (group % 2 == 1)], common


@cache
def alignment(first: str, second: str) -> Alignment:
    """The alignment of two vocabulary files, kept for later tasks of a worker."""
    return Alignment(first, second)


def _runs(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive documents with about ``RUN_BYTES`` bytes together."""
    run = np.cumsum(sizes) // RUN_BYTES
    edges = np.flatnonzero(np.diff(run)) + 1
    yield from (slice(a, b) for a, b in zip([0, *edges], [*edges, len(sizes)]) if a < b)


def aligned_texts(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per row its ``doc_id`` as text, both token sequences (``a`` and ``b``, packed), the numbers
    of tokens, groups and links, and the digest of the groups."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabularies = alignment(first, second)
        for batch in batches:
            for run in _runs(batch["text"].str.len().fillna(0).to_numpy(np.int64)):
                ids = [vocabularies.encode(text) for text in batch["text"].iloc[run]]
                a, b = (np.array([n for pair in ids for n in pair[side]], np.int64) for side in (0, 1))
                n_a, n_b = (np.array([len(pair[side]) for pair in ids]) for side in (0, 1))
                places, _, ends_a, ends_b = vocabularies.links(a, b)
                text, group_ends, common = vocabularies.spelled(a, b, ends_a, ends_b)
                # Groups and their characters before the end of each document, then in each one.
                bytes_until = np.r_[0, ends_a][np.cumsum(n_a)]
                groups_until = np.searchsorted(common, bytes_until, "right")
                text_until = np.r_[0, group_ends][groups_until]
                links_until = np.searchsorted(places, np.cumsum(n_a))
                spelled = [text[start : max(end - 1, start)].tobytes() for start, end in zip([0, *text_until], text_until)]
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[run].to_numpy(),
                        "n_a": n_a,
                        "n_b": n_b,
                        "n_groups": np.diff(groups_until, prepend=0),
                        "n_links": np.diff(links_until, prepend=0),
                        "groups_sha256": [hashlib.sha256(groups).hexdigest() if groups else "" for groups in spelled],
                        "a": [np.array(pair[0], vocabularies.packed["a"]).tobytes() for pair in ids],
                        "b": [np.array(pair[1], vocabularies.packed["b"]).tobytes() for pair in ids],
                    }
                )

    columns = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a binary, b binary"
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(align, columns)


def _linked_ids(batch: pd.DataFrame, vocabularies: Alignment) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of documents: which they are, and per link its document and two ids."""
    n_a = batch["a"].map(len).to_numpy(np.int64) // vocabularies.packed["a"].itemsize
    for run in _runs(4 * n_a):
        if n_a[run].any():
            a, b = (np.frombuffer(b"".join(batch[side].iloc[run]), packed).astype(np.int64) for side, packed in vocabularies.packed.items())
            places, others, _, _ = vocabularies.links(a, b)
            yield run, np.repeat(np.arange(run.start, run.stop), n_a[run])[places], a[places], b[others]


def linked_pairs(aligned: DataFrame, first: str, second: str) -> DataFrame:
    """In how many texts (``n``) each pair of ids (``a``, ``b``) is linked."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabularies = alignment(first, second)
        n_first, n_second = len(vocabularies.sizes_a), len(vocabularies.sizes_b)
        regular = np.zeros(n_first, np.int64)
        for batch in batches:
            irregular = []
            for run, document, a, b in _linked_ids(batch, vocabularies):
                mapped = vocabularies.same[a] == b
                regular += np.bincount(np.unique((document[mapped] - run.start) * n_first + a[mapped]) % n_first, minlength=n_first)
                others = np.unique(((document - run.start) * n_first + a)[~mapped] * n_second + b[~mapped])
                irregular.append(others % (n_first * n_second))
            pairs, n = np.unique(np.concatenate([*irregular, np.empty(0, np.int64)]), return_counts=True)
            yield pd.DataFrame({"a": pairs // n_second, "b": pairs % n_second, "n": n})
        a = np.flatnonzero(regular)
        yield pd.DataFrame({"a": a, "b": vocabularies.same[a], "n": regular[a]})

    return aligned.select("a", "b").mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _weighed(aligned: DataFrame, pairs: pa.Table, highest: np.ndarray, first: str, second: str) -> DataFrame:
    """``aligned`` without its tokens, with ``n_best`` and ``count_sum`` over the links among ``pairs``."""
    keys = pairs["a"].to_numpy().astype(np.int64) << 32 | pairs["b"].to_numpy()
    order = np.argsort(keys)
    keys, counts = np.r_[keys[order], np.iinfo(np.int64).max], np.r_[pairs["n"].to_numpy()[order], 0]
    shared = aligned.sparkSession.sparkContext.broadcast((keys, counts, highest))
    kept = [c for c in aligned.columns if c not in ("a", "b")]

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabularies = alignment(first, second)
        keys, counts, highest = shared.value
        for batch in batches:
            best, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for _, document, a, b in _linked_ids(batch, vocabularies):
                wanted = a << 32 | b
                at = np.searchsorted(keys, wanted)
                n = np.where(keys[at] == wanted, counts[at], 0)
                np.add.at(best, document[(n > 0) & (n == highest[a])], 1)
                np.add.at(total, document, n)
            yield batch[kept].assign(n_best=best, count_sum=total)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)
    return aligned.mapInPandas(weigh, f"{fields}, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, first: str, second: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How the tokens of two vocabularies align in each row of ``docs`` (``doc_id``, ``text``).

    ``first`` is the JSON file of a byte-level BPE vocabulary and ``second`` a sentencepiece
    model; both encode the text after a space, without special tokens. Per row: ``doc_id``,
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids
    is in as many texts as any pair with the same first id), ``count_sum`` (those numbers of
    texts over all links) and ``groups_sha256``, the digest of the groups' ids.

    A text that is null or empty, or that a tokenizer changes, has no tokens: zeros, and an
    empty digest. Rows may lack an id or repeat; each counts as a text. Other columns are ignored,
    and an empty table gives an empty result.

    The counts of pairs are sent to the executors ``pairs_at_once`` at a time."""
    aligned = aligned_texts(docs, first, second).withColumn("_row", F.monotonically_increasing_id())
    aligned = written(aligned, "aligned-texts", compression="zstd")
    pairs = written(linked_pairs(aligned, first, second), "linked-pairs")
    highest = np.zeros(len(alignment(first, second).same), np.int64)
    for a, n in pairs.groupBy("a").agg(F.max("n")).collect():
        highest[a] = n
    parts = -(-pairs.count() // pairs_at_once) or 1
    part = F.pmod(F.xxhash64("a", "b"), F.lit(parts))
    weighed = [_weighed(aligned, pairs.where(part == n).toArrow(), highest, first, second) for n in range(parts)]
    kept = [c for c in aligned.columns if c not in ("a", "b")]
    summed = reduce(DataFrame.unionByName, weighed).groupBy(*kept).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return summed.select(doc_id, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary align in every document."""
    return align_tokenizers(
        read_table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    )
