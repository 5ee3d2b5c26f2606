"""Licence scan of a tree of files.

A whole file and the comment at its head are compared with full licence texts and the
notices that licences ask for, by the cosine of their TF-IDF vectors. Where neither is
close to one, every line is compared with one-sentence statements. A text is only weighed
against what it shares enough words with to come close at all, so ordinary text costs one
look at its words. A file without a statement of its own inherits from the nearest directory
above it that has a licence file.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from importlib import resources

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm._tables import written

#: Statements by which common licences are declared, with their SPDX ids.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
_GNU_NOTICE = """This program is free software{colon} you can redistribute it and/or modify it under the terms of the
GNU {name}General Public License as published by the Free Software Foundation{version}.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}General Public License for more details.
You should have received a copy of the GNU {name}General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""
_LATER = ", either version {} of the License, or (at your option) any later version"
#: Notices that licences ask for at the head of a file.
NOTICES = (
    *(
        (f"{short}-{number}{ending}", _GNU_NOTICE.format(colon=":", name=name, version=version.format(number)))
        for short, name, number in (
            ("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"),
        )
        for ending, version in (("-or-later", _LATER), ("-only", ", version {} of the License"))
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
)
#: Names of files whose licence covers their directory.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\..*)?$"
LEAST_COSINE = 0.75
#: Begins the word that a version number becomes.
_RELEASE = "release"
_WORD = regex.compile(r"[\p{L}\p{N}]+")
#: Turns every byte but small ASCII letters and digits into a space.
_PLAIN = bytes(b if chr(b) in string.ascii_lowercase + string.digits else 32 for b in range(256))
#: The comment that a file begins with, in the usual marks.
_HEADER = regex.compile(r"\A(?:\s*+(?:/\*(?:(?!\*/).)*+\*/|<!--(?:(?!-->).)*+-->|(?:#(?!\s*(?:include|define|if|pragma)\b)|//|--|;|%)[^\n]*+))++", regex.DOTALL)


def full_texts() -> list[tuple[str, str]]:
    """The licence texts that come with this package, with their SPDX ids. The
    Affero licence is taken as the GPL under its own name, which is what tells them
    apart."""
    folder = resources.files("podium.llm") / "license_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}
    affero = regex.sub(r"(?i)(GNU) (General)", r"\1 Affero \2", texts["GPL-3.0-only"])
    return sorted((texts | {"AGPL-3.0-only": affero}).items())


def plain_words(text: str) -> set[bytes]:
    """The runs of small ASCII letters and digits in a text in lower case. All its words of
    such characters are among them."""
    return set(text.lower().encode().translate(_PLAIN).split())


class SharedWords:
    """Which of some unit vectors a text can come close to at all. A cosine is at most the
    length of the part of a vector that lies in the words it shares with the text."""

    def __init__(self, vectors: list[dict[str, float]]):
        words = sorted({word for vector in vectors for word in vector})
        weights = np.array([[vector.get(word, 0.0) for vector in vectors] for word in words])
        self.squares = weights**2
        # Version numbers and words with other letters may be in any text.
        unsure = [word.startswith(("version", _RELEASE)) or plain_words(word) != {word.encode()} for word in words]
        self.unsure = self.squares[unsure].sum(axis=0)
        self.places = {word.encode(): at for at, word in enumerate(words) if not unsure[at]}

    def near(self, words: set[bytes]) -> list[int]:
        """The vectors that a text with these plain words may reach ``LEAST_COSINE`` with."""
        shared = [self.places[word] for word in self.places.keys() & words]
        return np.flatnonzero(self.squares[shared].sum(axis=0) + self.unsure >= LEAST_COSINE**2 - 1e-9).tolist()


class Templates:
    """TF-IDF vectors of whole licence texts and notices. Repeated words count by the
    logarithm of their number, so the common words of long texts do not outweigh the rest."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        templates = list(templates)
        words = [self.words(text) for _, text in templates]
        found = Counter(word for counts in words for word in counts)
        self.unknown = math.log(1 + len(words))
        self.weights = {word: math.log(1 + len(words) / n) for word, n in found.items()}
        self.names = [name for name, _ in templates]
        self.vectors = [self.vector(counts) for counts in words]
        self.shared = SharedWords(self.vectors)

    @staticmethod
    def words(text: str) -> Counter:
        """The words, with version numbers told from other numbers: 3 is 3.0."""
        text = regex.sub(r"(?i)\b(version|v\.?)\s*(\d)(?:\.(\d))?(?!\d)", lambda m: f"version {_RELEASE}{m[2]}x{m[3] or 0}", text.lower())
        return Counter(_WORD.findall(text))

    def vector(self, counts: Counter) -> dict[str, float]:
        weighted = {w: (1 + math.log(n)) * self.weights.get(w, self.unknown) for w, n in counts.items()}
        length = math.sqrt(sum(x * x for x in weighted.values())) or 1.0
        return {w: x / length for w, x in weighted.items()}

    def best(self, text: str, words: set[bytes]) -> tuple[str | None, float]:
        """The licence closest to the whole text or to its header, and the cosine; none if
        it is not close enough. ``words`` are its plain words."""
        near = self.shared.near(words)
        return _closest(self, near, (self.vector(self.words(part)) for part in self.parts(text))) if near else (None, 0.0)

    @staticmethod
    def parts(text: str) -> Iterator[str]:
        yield text
        if header := _HEADER.match(text):
            yield header[0]


class Statements:
    """TF-IDF vectors of the statements. Words in no statement weigh most."""

    def __init__(self, statements: Iterable[tuple[str, str]]):
        statements = list(statements)
        words = [Counter(_WORD.findall(text.lower())) for _, text in statements]
        found = Counter(word for counts in words for word in counts)
        self.unknown = math.log(1 + len(words))
        self.weights = {word: math.log(1 + len(words) / n) for word, n in found.items()}
        self.names = [name for name, _ in statements]
        self.vectors = [self.vector(counts) for counts in words]
        self.shared = SharedWords(self.vectors)

    def vector(self, counts: Counter) -> dict[str, float]:
        weighted = {w: n * self.weights.get(w, self.unknown) for w, n in counts.items()}
        length = math.sqrt(sum(x * x for x in weighted.values())) or 1.0
        return {w: x / length for w, x in weighted.items()}

    def best(self, text: str, words: set[bytes]) -> tuple[str | None, float]:
        """The licence of the line that is closest to a statement, and the cosine; none if
        it is not close enough. ``words`` are its plain words. The header counts as one
        line too, as a statement in it may run over several."""
        near = self.shared.near(words)
        if not near:
            return None, 0.0
        header = _HEADER.match(text)
        lines = [*text.splitlines(), *([header[0]] if header else [])]
        return _closest(self, near, (self.vector(Counter(_WORD.findall(line.lower()))) for line in lines))


def _closest(known: Templates | Statements, near: list[int], parts: Iterable[dict[str, float]]) -> tuple[str | None, float]:
    """The licence among ``near`` that some part of a text is closest to, and the cosine."""
    license_id, closest = None, 0.0
    for own in parts:
        for at in near:
            cosine = sum(x * own.get(w, 0.0) for w, x in known.vectors[at].items())
            if cosine > closest:
                license_id, closest = known.names[at], cosine
    return (license_id, closest) if closest >= LEAST_COSINE else (None, 0.0)


def scan_licenses(files: DataFrame, statements: Iterable[tuple[str, str]] = STATEMENTS) -> DataFrame:
    """The licence of every row of ``files`` (``path``, ``text``): its columns
    ``path``, ``license`` (null if none is known), ``cosine`` of the file's own
    closest text, header or line (0 if none is close enough), and ``from_dir``, the directory it was inherited from.

    A null or empty text declares nothing. Of several licence files in one
    directory the closest statement counts, then the first id in the alphabet. A
    null path inherits nothing. Repeated rows are all returned and other columns
    ignored."""
    statements, texts_and_notices = tuple(statements), (*full_texts(), *NOTICES)

    @F.pandas_udf("license string, cosine double")
    def declared(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, whole = Statements(statements), Templates(texts_and_notices)
        for texts in batches:
            found = []
            for text in texts:
                words = plain_words(text)
                license_id, cosine = whole.best(text, words)
                found.append((license_id, cosine) if license_id else known.best(text, words))
            yield pd.DataFrame(found, columns=["license", "cosine"])

    own = files.select("path", declared(F.coalesce("text", F.lit(""))).alias("own")).select("path", "own.*")
    own = written(own, "declared-licences")  # Read twice below.
    own = own.withColumn("dir", F.regexp_replace("path", "/?[^/]*$", ""))
    licensed = (
        own.where(F.col("license").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE))
        .groupBy(F.col("dir").alias("from_dir"))
        .agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("found"))
        .select("from_dir", F.col("found.license").alias("inherited"))
    )
    # Every directory with all directories above it, the root being the empty path.
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        own.select("dir")
        .where("dir IS NOT NULL")
        .distinct()
        .select("dir", F.explode(F.array_distinct(above)).alias("from_dir"))
        .join(licensed, "from_dir")
        .groupBy("dir")
        .agg(F.max(F.struct(F.length("from_dir").alias("depth"), "from_dir", "inherited")).alias("nearest"))
    )
    inherits = F.col("license").isNull()
    return own.join(nearest, "dir", "left").select(
        "path",
        F.coalesce("license", "nearest.inherited").alias("license"),
        "cosine",
        F.when(inherits, F.col("nearest.from_dir")).alias("from_dir"),
    )
