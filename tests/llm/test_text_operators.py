"""The text operators against brute force and round trips, on small rows made up
for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import bpe, exact_dedup, licenses, near_dedup, packing, url_filter
from podium.llm._tables import vocabulary_path
from podium.llm._words import word_hashes
from podium.llm.components import connected_components

ODD_TEXTS = [None, "", " \t\n", "one", "One", "two  words", "two words ", "x" * 70_000, "é ñ 中文 😀", "a\x1cb", "a b " * 9_000]


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, length int, component string")


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def test_exact_copies_match_sql(spark, odd_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{odd_dir}/documents.parquet'")
    expected = con.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.document_copies(spark, odd_dir).collect())) == sorted(expected)


def test_exact_copies_keep_the_longest_original(spark):
    rows = {r.doc_id: r for r in exact_dedup.duplicate_groups(documents(spark, ["a b", "ab", " a b", "a  b", None, "\n"])).collect()}
    assert [rows[i].keep_id for i in range(6)] == [2, 2, 2, 2, 5, 5]
    assert rows[0].group_size == 4 and {i for i in rows if rows[i].kept} == {2, 5}
    assert rows[4].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.duplicate_groups(documents(spark, [])).count() == 0
    assert {r.doc_id for r in exact_dedup.without_copies(documents(spark, ["a", "a ", "b"])).collect()} == {1, 2}


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (2, "d e f"), (None, "g h i"), (None, "g h  i"), (None, "a b c"), (3, "j"), (None, "j  ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = sorted(map(tuple, exact_dedup.without_copies(docs).collect()), key=str)
    assert once == [(1, "a b c"), (1, "d e f"), (3, "j"), (None, "g h  i")]
    near = sorted(map(tuple, near_dedup.one_of_each_group(docs).collect()), key=str)
    assert [(i, t.split()) for i, t in near] == [(i, t.split()) for i, t in once]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    rng = random.Random(words)
    texts = list(ODD_TEXTS)
    for _ in range(12):  # groups of copies with a few words changed
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.randrange(1, 9)):
            copy = [w if rng.random() > 0.02 else "changed" for w in base]
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found, n = words_of(text), min(words, len(words_of(text)))
        sets.append({tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if n else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_dedup.near_duplicates(documents(spark, texts), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_later_searches_reach_every_likely_partner(spark):
    words = " ".join(f"w{i}" for i in range(200))
    docs = documents(spark, [words, f"{words} a", f"{words} b", f"{words} c"])
    texts = docs.select("doc_id", "text")
    classes = near_dedup.signatures(texts, 2).withColumnRenamed("doc_id", "id")
    groups = spark.createDataFrame([(0, 0), (1, 0), (2, 0)], "id long, component long")

    def search(closest, unsettled):
        return near_dedup._pairs_between_groups(classes, groups, texts, 2, 80, closest, unsettled)

    first = search(1, None)
    assert [(r.a, r.more) for r in first.collect()] == [(3, True)]
    unsettled = near_dedup._unsettled(first, groups)
    assert [r.id for r in unsettled.collect()] == [3]
    assert sorted(map(tuple, search(16, unsettled).collect())) == [(3, 0, False), (3, 1, False), (3, 2, False)]
    joined = groups.unionByName(spark.createDataFrame([(3, 0)], groups.schema))
    assert near_dedup._unsettled(first, joined).isEmpty()


def test_large_families_of_one_template_are_split_by_rare_runs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", 8)
    template = " ".join(f"t{i}" for i in range(160))
    texts = [f"{template} " + " ".join(f"own{n}x{i}" for i in range(36)) for n in range(120)]
    # Every fourth text has a partner that differs from it in a few words.
    docs = documents(spark, texts + [f"{text} a few more words" for text in texts[::4]]).select("doc_id", "text")
    one_band = docs.selectExpr("doc_id AS id", "array(1L) AS bands")
    no_groups = spark.createDataFrame([], "id long, component long")
    blocks, in_blocks = [], near_dedup._in_blocks
    monkeypatch.setattr(near_dedup, "_in_blocks", lambda sides: blocks.append(in_blocks(sides)) or blocks[-1])
    found = near_dedup._pairs_between_groups(one_band, no_groups, docs, 1, 80, 3, None).collect()
    assert {(min(r.a, r.b), max(r.a, r.b)) for r in found} == {(4 * i, 120 + i) for i in range(30)}
    met = blocks[0].groupBy("key", "block").agg(F.count_if("asks").alias("asking"), F.count_if(~F.col("asks")).alias("asked"))
    assert met.selectExpr("sum(asking * asked)").first()[0] < 150 * 149 / 20


def test_both_sides_of_a_large_key_are_cut(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", 50)
    sides = spark.range(1000).selectExpr("7L AS key", "id", "id AS component", "id % 2 = 0 AS asks")
    rows = near_dedup._in_blocks(sides).collect()
    members = {}
    for row in rows:
        members.setdefault(row.block, ([], []))[row.asks].append(row.id)
    assert len(members) == 100 and max(len(side) for sides in members.values() for side in sides) < 100
    assert len({(a, b) for asked, asking in members.values() for a in asking for b in asked}) == 500 * 500


def test_sketches_of_full_sets_never_underrate_similarity():
    rng = np.random.default_rng(1)
    for size in (10, 300, 9000):
        a, b = (rng.integers(0, size, size).astype(np.uint64) for _ in range(2))
        bits = [np.bincount((np.unique(s) % np.uint64(1024)).astype(int), minlength=1024) & 1 for s in (a, b)]
        assert (bits[0] ^ bits[1]).sum() <= len(np.setxor1d(a, b))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, None), (301, 300), (300, 301)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def reference_tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def test_round_trip_matches_the_library(spark, reference_tokenizer):
    texts = [*ODD_TEXTS, "<|endoftext|> it's ΑΣ 12 ½!?", "e\u0301 İ ẞ"]
    rows = {r.doc_id: r for r in bpe.round_trip(documents(spark, texts), vocabulary_path()).collect()}
    for at, text in enumerate(texts):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[at].n_tokens == len(ids)
        assert rows[at].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[at].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_stream_of_a_long_word_equals_the_library(reference_tokenizer):
    with open(vocabulary_path(), encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.Vocabulary(file.read()))
    rng = random.Random(5)
    for letters in ("aehinst", "abcdefghijklmnopqrstuvwxyz"):
        word = "".join(rng.choice(letters) for _ in range(20_000))
        expected = reference_tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(word), "<u4").tolist() == expected
    decoder = bpe.Decoder(encoder.vocabulary, plain=True)
    ids = np.frombuffer(encoder.encode("Zoë likes 😀"), "<u4").tolist()
    assert "".join(decoder.feed([i]) for i in ids) + decoder.finish() == "zoë likes 😀 "


def test_packing_is_gapless_and_whole(spark, reference_tokenizer):
    texts = [*ODD_TEXTS, *(f"text {i} " * (i * 7) for i in range(60))]
    rows = packing.pack_documents(documents(spark, texts), vocabulary_path(), capacity=256).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for at, text in enumerate(texts):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[at], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [
            (n, start, len(ids[start : start + 256])) for n, start in enumerate(range(0, len(ids), 256))
        ]
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + 256], "<u4").tobytes()) for r in own)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 5, 5, 4, 4, 3, 3, 2, 2])
    bins, offsets = packing.pack(lengths, 10)
    assert len(set(bins)) == 4 and all(lengths[bins == b].sum() <= 10 for b in set(bins))
    loose = packing.drain_bins(lengths, np.arange(10), 10)
    assert len(set(loose)) < 10 and all(lengths[loose == b].sum() <= 10 for b in set(loose))


def test_url_verdicts_match_brute_force(spark):
    urls = [None, "", "no url", "http://EXAMPLE.org/es/1", "https://a.example.org/en/12?x=1", "http://example.org", "http://org/", "x://notorg/",
            "http://shop.com/cart/1", "http://a.com/fr/x", "http://b.com/de/", "http://b.com/de", "http://b.com/de/", "http://x.net/a\nb"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, token string")
    rules = url_filter.rule_table(spark, url_filter.SITE_RULES, url_filter.PATTERN_RULES)
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(rows) == len(urls)
    for at, url in enumerate(urls):
        parts = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = []
        for rule, verdict in url_filter.SITE_RULES:
            rule_host, _, rule_path = rule.partition("/")
            if f".{host}".endswith(f".{rule_host}") and path.startswith(f"/{rule_path}"):
                fits.append((len(rule), rule, verdict))
        _, rule, verdict = max(fits, default=(0, None, "block" if "/cart/" in (url or "") else "allow"))
        assert (rows[at].host, rows[at].path, rows[at].rule, rows[at].verdict) == (host, path, rule, verdict), url


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "intro\nLicensed under CC BY-NC 4.0."), ("a/b/c/x.py", "code"),
             ("a/y.py", None), ("a/b/z.py", "All rights reserved."), (None, "code"), ("ab/w.py", "a licence to write prose")]
    rows = {r.path: (r.license, r.from_dir) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows["a/b/c/x.py"] == ("CC-BY-NC-4.0", "a/b") and rows["a/y.py"] == ("MIT", "") == rows["ab/w.py"]
    assert rows["a/b/z.py"] == ("LicenseRef-All-Rights-Reserved", None) and rows[None] == (None, None)


def test_whole_licences_and_headers_are_recognised(spark):
    texts = dict(licenses.full_texts())
    notice = dict(licenses.NOTICES)["GPL-3.0-or-later"].replace("\n", "\n# ")
    code = "\n".join(f"name{i} = other{i}" for i in range(100))
    # The copyright lines are made up for this test.
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 Jane Doe\n\n{text}") for name, text in texts.items()]
    files += [(f"{name}/src/x.py", code) for name in texts]
    files += [("gpl.py", f"# Copyright (c) 2020 Jane Doe\n# {notice}\n{code}"), ("apache.py", f"# Licensed under the Apache\n# License, Version 2.0.\n{code}")]
    rows = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    expected = {f"{name}/{file}": name for name in texts for file in ("LICENSE", "src/x.py")}
    assert rows == expected | {"gpl.py": "GPL-3.0-or-later", "apache.py": "Apache-2.0"}


def test_vocabulary_comes_from_the_environment():
    assert os.path.exists(vocabulary_path())


def test_long_patterned_words_have_hashes_of_their_own():
    word, mirror = "a", "b"
    for _ in range(12):
        word, mirror = word + mirror, mirror + word
    assert len(set(word_hashes(f"{word} {mirror} {word.upper()}").tolist())) == 2


def test_large_ids_survive_beside_missing_ones(spark):
    large = [(1 << 60) + 1, (1 << 60) + 3]
    docs = spark.createDataFrame([(None, "a b c"), (large[0], "a b c"), (large[1], "d")], "doc_id long, text string").coalesce(1)
    for rows in (near_dedup.near_duplicates(docs), packing.pack_documents(docs, vocabulary_path())):
        assert sorted(r.doc_id or 0 for r in rows.collect()) == [0, *large]


def test_patterns_also_judge_urls_without_a_scheme(spark):
    pages = spark.createDataFrame([(1, "casino-win.com/x"), (2, "http://casino-win.com/x"), (3, "")], "page_id int, url string")
    rules = url_filter.rule_table(spark, url_filter.SITE_RULES, url_filter.PATTERN_RULES)
    assert {r.page_id: (r.verdict, r.host) for r in url_filter.judge_urls(pages, rules).collect()} == {
        1: ("block", ""), 2: ("block", "casino-win.com"), 3: ("allow", "")
    }


def test_operators_take_empty_tables(spark):
    docs, files = documents(spark, []), vocabulary_path()
    for rows in (near_dedup.near_duplicates(docs), near_dedup.one_of_each_group(docs), exact_dedup.without_copies(docs),
                 packing.pack_documents(docs, files), bpe.round_trip(docs, files)):
        assert rows.count() == 0
