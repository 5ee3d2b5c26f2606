"""Row filters on parsed measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.measures import is_valid_measure
from podium.operators.columns import coerce_numeric


def all_valid(columns: Sequence[str]) -> Column:
    """True when every named measure is non-NULL, not NaN and above zero."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_valid_measure(c)
    return cond


def filter_valid_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep a row only if every measure is valid, so a bad weight also removes
    the row from the height mean."""
    return df.filter(all_valid(columns))


def filter_present_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse and filter the listed measures that the table has.

    Names are matched case-sensitively and absent names are skipped; with no
    names present every row is kept."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return filter_valid_measures(coerce_numeric(df, present), present)


def failed_measures(first: str, second: str) -> Column:
    """Which of two parsed measures is invalid: the first name, the second
    name, ``both``, or NULL when both are valid."""
    a, b = is_valid_measure(first), is_valid_measure(second)
    return (
        F.when(~a & ~b, F.lit("both"))
        .when(~a, F.lit(first))
        .when(~b, F.lit(second))
    )
