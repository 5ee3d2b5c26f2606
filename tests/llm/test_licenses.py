"""The licence scan against plain cosines. The texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from podium.llm import licenses

FILES = "path string, text string"


def closest_statement(text: str) -> tuple[str | None, float]:
    """Every line against every statement, by dense vectors over all their words."""
    statements = [Counter(re.findall(r"[^\W_]+", words.lower())) for _, words in licenses.STATEMENTS]
    best = (None, 0.0)
    for line in text.splitlines():
        own = Counter(re.findall(r"[^\W_]+", line.lower()))
        vocabulary = sorted(set(own).union(*statements))
        holding = np.array([sum(word in s for s in statements) or 1 for word in vocabulary])
        rarity = np.log(1 + len(statements) / holding)
        vectors = np.array([[s[word] for word in vocabulary] for s in (own, *statements)]) * rarity
        lengths = np.linalg.norm(vectors, axis=1)
        cosines = vectors[1:] @ vectors[0] / (lengths[1:] * (lengths[0] or 1))
        if cosines.max() > best[1]:
            best = (licenses.STATEMENTS[int(cosines.argmax())][0], float(cosines.max()))
    return best if best[1] >= licenses.LEAST_COSINE else (None, 0.0)


def test_lines_are_judged_as_by_plain_cosines(spark):
    dice, texts = random.Random(5), ["", "\n\n", "all by under version"]
    for at in range(300):
        words = licenses.STATEMENTS[at % len(licenses.STATEMENTS)][1].split()
        kept = [word for word in words if dice.random() > 0.15]
        kept += dice.choices(["draft", "Œuvre", "by", "all", "1999"], k=dice.randrange(4))
        texts.append("one line before\n" + " ".join(kept).upper() + "\n" + "and one after")
    expected = {f"{at}.txt": closest_statement(text) for at, text in enumerate(texts)}
    assert 50 < sum(license_id is not None for license_id, _ in expected.values()) < 280
    files = spark.createDataFrame([(f"{at}.txt", text) for at, text in enumerate(texts)], FILES)
    rows = {r.path: (r.license, r.cosine) for r in licenses.scan_licenses(files).collect()}
    assert rows.keys() == expected.keys()
    for path, (license_id, cosine) in expected.items():
        assert rows[path][0] == license_id and rows[path][1] == pytest.approx(cosine), path


def test_words_decide_what_is_weighed_without_losing_a_licence():
    known = licenses.Templates((*licenses.full_texts(), *licenses.NOTICES))
    for at, text in enumerate(dict([*licenses.full_texts(), *licenses.NOTICES]).values()):
        text = text.replace("version", "v.").replace("Version", "V")
        every = [sum(x * known.vector(known.words(text)).get(w, 0.0) for w, x in v.items()) for v in known.vectors]
        close = {n for n, cosine in enumerate(every) if cosine >= licenses.LEAST_COSINE}
        assert close and close <= set(known.shared.near(licenses.plain_words(text))), at


def test_empty_tables_and_other_columns(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], FILES)).collect() == []
    files = spark.createDataFrame([("LICENSE", "All rights reserved.", 1, "x"), ("LICENSE", "All rights reserved.", 1, "x"), ("b/c", None, None, None)],
                                  f"{FILES}, license int, dir string")
    rows = [tuple(r) for r in licenses.scan_licenses(files).select("path", "license", "from_dir").collect()]
    reserved = "LicenseRef-All-Rights-Reserved"
    assert sorted(rows) == [("LICENSE", reserved, None)] * 2 + [("b/c", reserved, "")]
