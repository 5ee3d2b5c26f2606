"""Token alignment against plain loops over the tokenizers' own output, on small rows made up
for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import token_alignment
from podium.llm._tables import vocabulary_path

ODD_TEXTS = [None, "", " ", "  two  spaces ", "x▁y", "<|endoftext|> <s> <0x41>", "\n\tq\r\n", "é é ﬁ 中文 😀", "a\x00b", "aaaaaaa aaa", "x" * 30_000]
FILES = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


def spans(tokens):
    """The ids with the bytes that each covers."""
    at, found = 0, []
    for number, size in tokens:
        found.append((number, at, at + size))
        at += size
    return found


def plain_alignment(texts):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    rows = []
    for text in texts:
        wanted, b, joined = f" {text or ''}".encode(), [], b""
        for n in second.encode(text or ""):
            piece = second.id_to_piece(n)
            data = bytes([int(piece[3:5], 16)]) if second.is_byte(n) else piece.replace("▁", " ").encode()
            b.append((n, len(data)))
            joined += data
        if not text or joined != wanted:
            rows.append(([], [], [], ""))
            continue
        # Byte-level tokens hold one character for each byte.
        encoded = first.encode(" " + text, add_special_tokens=False)
        a, b = spans(zip(encoded.ids, map(len, encoded.tokens))), spans(b)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] if len(a) < 2000 else None
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join(
            "|".join(",".join(str(n) for n, s, e in side if start <= s and e <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends)
        )
        rows.append((a, b, links, groups))
    counts = Counter(pair for *_, links, _ in rows for pair in set(links))
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [
        (len(a), len(b), groups.count(";") + bool(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
         sum(counts[p] for p in links), groups and hashlib.sha256(groups.encode()).hexdigest())
        for a, b, links, groups in rows
    ]


def aligned(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, a string, _row int")
    rows = token_alignment.align_tokenizers(docs.repartition(3), *FILES, **options).collect()
    assert [r.doc_id for r in sorted(rows)] == list(range(len(texts)))
    return [tuple(r)[1:] for r in sorted(rows)]


def test_alignments_match_plain_loops(spark, monkeypatch):
    rng, texts = random.Random(12), [t for t in ODD_TEXTS if t is None or len(t) < 2000]
    syllables = ["th", "er", "on", "an", "Re", "ión", "ñas", "ing", "'s", "1", "23", ".", ",\n", " ", " ", " ", "  "]
    texts += ["".join(rng.choices(syllables, k=rng.randrange(1, 300))) for _ in range(60)]
    expected = plain_alignment(texts)
    assert aligned(spark, texts) == expected
    assert aligned(spark, texts, pairs_at_once=150) == expected


def test_long_texts_repeated_rows_and_no_rows(spark):
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(big, "one two"), (big, "one two"), (None, "one"), (3, "x" * 2_000_000)], "doc_id long, text string")
    rows = token_alignment.align_tokenizers(docs, *FILES).collect()
    assert sorted(((r.doc_id or 0), r.n_a) for r in rows if r.doc_id != 3) == [(0, 1), (big, 2), (big, 2)]
    assert token_alignment.align_tokenizers(docs.where(F.lit(False)), *FILES).count() == 0


def test_ids_are_kept_as_bytes_between_the_steps(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    rows = token_alignment.aligned_texts(docs, *FILES).sort("doc_id").collect()
    packed = token_alignment.alignment(*FILES).packed
    assert [len(rows[0][side]) for side in "ab"] == [rows[0][f"n_{side}"] * packed[side].itemsize for side in "ab"]
    assert rows[0].n_a > 0 and (rows[1].a, rows[1].b) == (b"", b"")
