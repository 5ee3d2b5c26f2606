"""Byte-pair encoding as a streaming transducer with bounded lookahead.

A merge list rewrites a word from its most urgent pair to its least urgent one,
so in principle the end of a word can change its first token. How far such an
influence reaches is a property of the merge list: it travels leftwards through
merges of ever lower urgency, each of which needs a right part that begins where
the previous influence ended. The longest such chain, in bytes, is the
*sufficient lookahead*. Once a token is followed by that many further bytes, no
later text can change it, so it is emitted and forgotten. A word of any length is
thus encoded in constant memory.

Decoding is a state machine as well: it takes ids one at a time and keeps only
the bytes of a character that is not complete yet.

The vocabulary is a ``tokenizers`` JSON file whose words end in a suffix such as
``</w>``, with lower-cased text and dropped white space.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm._tables import read_table, vocabulary_path

#: White space as the vocabulary's patterns define it; Python's own set has four control characters more.
SPACES = regex.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
CONTROLS = regex.compile("[\\x1c-\\x1f]")
#: Encoded pieces of text kept by one Python worker; beyond that it starts afresh.
CACHE_ENTRIES = 1_000_000
CACHED_LENGTH = 64


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files:
    printable Latin-1 characters stand for themselves, the rest follow from 256."""
    letters, extra = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            letters.append(chr(byte))
        else:
            letters.append(chr(extra))
            extra += 1
    return letters


class Vocabulary:
    """Ids, merges and special tokens of a vocabulary file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("the vocabulary must be a BPE with an end-of-word suffix")
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"unsupported normalisation: {kinds}")
        self.suffix: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = byte_letters()
        self.merges: dict[tuple[str, str], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[left, right] = rank
        self.lookahead = sufficient_lookahead(self.merges, self.suffix)
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.packed = {token: number.to_bytes(4, "little") for token, number in self.ids.items()}
        self.tokens = [""] * size
        for token, number in [*self.ids.items(), *self.special.items()]:
            self.tokens[number] = token
        (split,) = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        # No white space is left in what this pattern sees.
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", "[^"))


def sufficient_lookahead(merges: dict[tuple[str, str], int], suffix: str = "") -> int:
    """Bytes after a token beyond which no text can change it.

    ``reach[s]`` is the longest influence, in bytes, that ends at the start of a
    symbol ``s``. A merge passes it on to its left part when its right part
    begins with such a symbol and it is less urgent than the merge before."""
    width = lambda symbol: len(symbol.removesuffix(suffix)) if suffix else len(symbol)
    reach: dict[str, int] = {}
    longest = 1
    for left, right in sorted(merges, key=merges.get):
        begun = max([width(right), *(reach.get(right[:n], 0) for n in range(1, len(right) + 1))])
        total = width(left) + begun
        reach[left] = max(reach.get(left, 0), total)
        longest = max(longest, total)
    return longest


class Encoder:
    """Encodes texts; keeps the ids of pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = _Pieces(self)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or "(?!)")

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if "<" not in text or not self.special.search(text):
            return self._plain(text)
        out, at = [], 0
        for found in self.special.finditer(text):
            out += [self._plain(text[at : found.start()]), self.vocabulary.special[found[0]].to_bytes(4, "little")]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # Lower-casing is by character here, so a final sigma gets no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        pieces = SPACES.split(text) if CONTROLS.search(text) else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode_piece(self, piece: str) -> bytes:
        """The ids of a piece of normalised text without white space."""
        words = self.vocabulary.words.findall(piece)
        if words == [piece]:
            return b"".join(map(self.vocabulary.packed.__getitem__, self.stream(piece.encode())))
        return b"".join(map(self.pieces.__getitem__, words))

    def stream(self, word: bytes) -> Iterable[str]:
        """Tokens of one word, each as soon as it is stable."""
        letters = word.decode("latin-1").translate(self.vocabulary.letters)
        if len(letters) < 4 * self.vocabulary.lookahead:
            return self._merged([*letters[:-1], letters[-1] + self.vocabulary.suffix])
        return self.stable_tokens(letters)

    def stable_tokens(self, letters: Iterable[str]) -> Iterator[str]:
        """Tokens of a word of any length, which arrives letter by letter. At
        most four times the lookahead is held."""
        ahead, window = self.vocabulary.lookahead, []
        for letter in letters:
            window.append(letter)
            if len(window) >= 4 * ahead:
                left = len(window)
                for token in self._merged(window):
                    if left - len(token) < ahead:
                        break
                    yield token
                    left -= len(token)
                window = window[-left:]
        window[-1] += self.vocabulary.suffix
        yield from self._merged(window)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a word's symbols, most urgent and leftmost first."""
        rank, never = self.vocabulary.merges.get, len(self.vocabulary.merges)
        symbols = list(symbols)
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            symbols[at] += symbols.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), never)
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), never)
        return symbols


class _Pieces(dict):
    """Ids by piece of text; forgets everything when it is full."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.encode_piece(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


class Decoder:
    """Turns ids into text one at a time.

    ``plain=False`` gives the vocabulary's own spelling, tokens separated by
    spaces, which is how a file without a decoder decodes. ``plain=True`` gives
    readable text: bytes become characters and word ends become spaces."""

    def __init__(self, vocabulary: Vocabulary, plain: bool = False):
        self.vocabulary, self.plain = vocabulary, plain
        self.bytes_of = {letter: byte for byte, letter in enumerate(vocabulary.letters)}
        self.started = False
        self.pending = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        """The text that these ids complete."""
        tokens = self.vocabulary.tokens
        if not self.plain:
            text = " ".join(map(tokens.__getitem__, ids))
            text, self.started = (f" {text}" if self.started and text else text), self.started or bool(text)
            return text
        out = []
        for token in map(tokens.__getitem__, ids):
            if token in self.vocabulary.special:
                out.append(self.pending.decode(b"", True) + token)
                continue
            word = token.removesuffix(self.vocabulary.suffix)
            out.append(self.pending.decode(bytes(self.bytes_of[c] for c in word)) + " " * (word != token))
        return "".join(out)

    def finish(self) -> str:
        """What is left at the end: a replacement for a cut character."""
        return self.pending.decode(b"", True)


@lru_cache(maxsize=2)
def encoder_for(file_name: str) -> Encoder:
    """The encoder for a file that was sent to every executor; one per worker."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        return Encoder(Vocabulary(file.read()))


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode_text(text: Column, file_name: str) -> Column:
    """Ids of a text column as binary, little-endian unsigned 32-bit integers.
    A null text counts as empty and gives no ids."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(encoder_for(file_name).encode)

    return encode(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, file_name: str, plain: bool = False) -> Column:
    """Text of a binary column of ids; null and no ids give an empty text."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        vocabulary = encoder_for(file_name).vocabulary

        def one(row: bytes) -> str:
            decoder = Decoder(vocabulary, plain)
            return decoder.feed(np.frombuffer(row, "<u4").tolist()) + decoder.finish()

        return rows.map(one)

    return decode(F.coalesce(ids, F.lit(b"")))


def round_trip(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: ``doc_id``, ``n_tokens``,
    ``ids_sha256`` and ``decoded_sha256``.

    A null or empty text has no tokens and decodes to an empty text. Repeated
    rows are all returned; other columns of ``docs`` are ignored."""
    name = ship_vocabulary(docs.sparkSession, vocabulary_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        encoder = encoder_for(name)
        rows = []
        for text in texts:
            ids = encoder.encode(text)
            decoder, decoded = Decoder(encoder.vocabulary), hashlib.sha256()
            for at in range(0, len(ids), 1 << 18):
                decoded.update(decoder.feed(np.frombuffer(ids[at : at + (1 << 18)], "<u4").tolist()).encode())
            decoded.update(decoder.finish().encode())
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = docs.select(F.col(id_col).alias("doc_id"), digests(F.coalesce(F.col(text_col), F.lit(""))).alias("d"))
    return found.select("doc_id", "d.*")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids and the decoded text of every document."""
    return round_trip(read_table(spark, data_dir, "documents"), vocabulary_path())
