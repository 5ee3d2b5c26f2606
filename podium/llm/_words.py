"""Hashes of the words of a text, computed for all words at once with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

LONG_WORD = 256

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

#: Kinds of bytes: 0 separates words; a word holds bytes of one kind.
BY_WHITE_SPACE = np.ones(256, np.uint8)
BY_WHITE_SPACE[[32, *range(9, 14)]] = 0
LETTERS_AND_SYMBOLS = BY_WHITE_SPACE.copy()
LETTERS_AND_SYMBOLS[[b for b in range(33, 128) if not chr(b).isalnum()]] = 2

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None, kinds: np.ndarray = BY_WHITE_SPACE) -> np.ndarray:
    """A 64-bit hash of each word, in order; A-Z and a-z count as equal.

    A word's hash is a polynomial in its bytes, read off the running sum over
    the whole text. Long words are hashed one by one, as regular patterns of some
    hundred letters can share a polynomial."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    if len(_powers[0]) < len(data) + 1:
        size = 1 << int(len(data)).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    kind = kinds[data]
    change = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    starts = np.r_[0, change]
    ends = np.r_[change, len(data)]
    words = kind[starts] > 0
    starts, ends = starts[words], ends[words]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0][: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers[1][starts])
    for n in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[n] = xxhash.xxh64_intdigest(data[starts[n] : ends[n]].tobytes().lower())
    return hashes


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct hashes of all runs of ``words`` words, sorted. A text with
    fewer words has them all as one run; one without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    runs = np.zeros(len(hashes) - words + 1, np.uint64)
    for k in range(words):
        runs = mixed(runs + hashes[k : k + len(runs)] + np.uint64(words))
    return np.unique(runs)
