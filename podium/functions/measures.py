"""Parsing and validating body measures stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from podium.functions._cols import as_column

# A plain decimal number with an optional sign, surrounded by optional white
# space. Exponents, thousands separators, ranges and lists do not match.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
NAN_PATTERN = r"^\s*NaN\s*$"

# Exact type of one measure: up to 10^18, with more fractional digits than any
# stored measure.
EXACT_TYPE = DecimalType(24, 6)
# Exact type of a sum of measures. Keeping it well below 38 digits makes Spark
# divide sums by counts with 14 fractional digits, so rounding the quotient to
# cents is exact half-up rounding of the true mean.
SUM_TYPE = DecimalType(30, 6)


def parse_measure(c: Column | str) -> Column:
    """Text to DOUBLE: a decimal number gives its value, ``NaN`` gives NaN,
    anything else (empty, ranges such as ``64-69``, lists such as ``71, 70``,
    NULL) gives NULL. Cast columns that are numeric already instead."""
    c = as_column(c)
    text = c.cast("string")
    number = F.regexp_extract(text, NUMBER_PATTERN, 1)
    return (
        F.when(number != "", number.try_cast("double"))
        .when(text.rlike(NAN_PATTERN), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def is_valid_measure(c: Column | str) -> Column:
    """True when a parsed measure is non-NULL, not NaN and above zero.

    The NaN test is needed: Spark orders NaN above every number, so ``NaN > 0``
    holds. +Infinity passes, as in the original jobs.
    """
    c = as_column(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > 0), F.lit(False))


def exact_decimal(c: Column | str) -> Column:
    """A parsed measure as an exact decimal, for sums and means that do not
    depend on row order. A double converts through its shortest text form, so
    68.3 becomes exactly 68.300000."""
    return as_column(c).try_cast(EXACT_TYPE)
