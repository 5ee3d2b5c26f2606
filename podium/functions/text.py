"""Text cleaning for the silver layer."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions._cols import as_column

# Characters that survive cleaning: ASCII letters, digits, comma, period,
# double quote and apostrophe. Every other character, spaces, hyphens and all
# non-ASCII letters included, is deleted.
STRIP_PATTERN = "[^a-zA-Z0-9,.\"']"


def strip_characters(c: Column | str, pattern: str = STRIP_PATTERN) -> Column:
    """Delete every character matching ``pattern``; NULL stays NULL.

    Runs as a JVM regular expression, so it stays inside whole-stage codegen.
    Cleaning twice gives the same text as cleaning once.
    """
    return F.regexp_replace(as_column(c), pattern, "")


def fold_accents(text: str | None) -> str | None:
    """Text without the marks on its letters: 'Épée' becomes 'Epee'. Letters such as 'ø', which
    are no letter with a mark, stay. NULL stays NULL."""
    if text is None or text.isascii():
        return text
    letters = (c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return unicodedata.normalize("NFC", "".join(letters))


def name_key(text: str | None) -> str | None:
    """A name as it is compared: accents folded, in lower case, without white space. NULL if
    nothing is left."""
    return "".join((fold_accents(text) or "").lower().split()) or None
