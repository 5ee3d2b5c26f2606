"""Aggregations: grouped means, deduplication and counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from podium.functions.measures import SUM_TYPE, exact_decimal
from podium.functions.rounding import round_to_decimal


def grouped_mean(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    precision: int | None = None,
    weight: str | None = None,
    exact: bool = True,
    prefix: str = "avg_",
) -> DataFrame:
    """Mean of each measure per group; a NULL key forms its own group.

    It averages rows, not entities: a row counts once, or ``weight`` times
    when a weight column says how many rows it stands for (after a
    pre-aggregation). With ``exact`` the sums are decimals, so the result does
    not depend on row order or partitioning and rounds half up exactly;
    otherwise doubles are averaged as plain ``avg`` does. With ``precision``
    the mean is rounded to DECIMAL(precision, 2), NULL when it does not fit.
    """
    aggs = []
    for m in measures:
        if exact:
            value = exact_decimal(m)
            w = F.lit(1) if weight is None else F.col(weight)
            num = F.sum(value if weight is None else value * w).try_cast(SUM_TYPE)
            den = F.sum(F.when(value.isNotNull(), w)).cast(DecimalType(19, 0))
            mean = num / den
        elif weight is None:
            mean = F.avg(F.col(m).cast("double"))
        else:
            value = F.col(m).cast("double")
            mean = F.sum(value * F.col(weight)) / F.sum(F.when(value.isNotNull(), F.col(weight)))
        if precision is not None:
            mean = round_to_decimal(mean, precision)
        aggs.append(mean.alias(f"{prefix}{m}"))
    return df.groupBy(*keys).agg(*aggs)


def mean_of_partials(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    rows: Column,
    precision: int | None = None,
) -> DataFrame:
    """Means per group from partial sums.

    Each input row carries, per output column, the exact sum of a measure
    over the rows it stands for, and ``rows``, how many rows those are. A
    group's mean is the total of its sums over the total of its rows, so
    pre-aggregating before a join or a shuffle leaves the means unchanged.
    Sums are decimals; the quotient keeps 14 places before it is rounded
    half up to DECIMAL(precision, 2), NULL when it does not fit or when a sum
    is unknown."""
    den = F.sum(rows).cast(DecimalType(19, 0))
    aggs = []
    for name, total in sums.items():
        mean = F.when(F.count(total) == F.count(F.lit(1)), F.sum(total).try_cast(SUM_TYPE)) / den
        if precision is not None:
            mean = round_to_decimal(mean, precision)
        aggs.append(mean.alias(name))
    return df.groupBy(*keys).agg(*aggs)


def row_digest(columns: Sequence[str]) -> Column:
    """A SHA-256 digest of a row's ``columns``, in which NULL and empty text differ."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column.

    NULL matches NULL and NaN matches NaN. Partial aggregation removes local
    repeats before the shuffle, so a hot repeated row stays cheap."""
    return df.dropDuplicates()


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per value of ``key``; NULL is a value of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def mean_of_means(
    df: DataFrame, key: str, measures: Sequence[str], count_name: str = "groups"
) -> DataFrame:
    """Per ``key``, the unweighted mean of already rounded means.

    Every input row weighs the same, however many rows it summarises. Decimal
    input gives an exact decimal mean with four more places (DECIMAL(10,2)
    gives DECIMAL(14,6)), rounded half up."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.avg(m).alias(f"mean_{m.removeprefix('avg_')}") for m in measures],
    )
