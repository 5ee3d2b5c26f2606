"""Default labels for missing categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions._cols import as_column

NO_MEDAL = "No Medal"


def default_label(c: Column | str, label: str = NO_MEDAL) -> Column:
    """NULL or empty text becomes ``label``; every other value is kept as
    stored, without trimming or case folding."""
    c = as_column(c)
    return F.when(c.isNull() | (c == ""), F.lit(label)).otherwise(c)
