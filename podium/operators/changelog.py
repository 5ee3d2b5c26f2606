"""Operators on changelogs: tables with one row per group per delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per group: the ``values`` of the row that is largest (or
    smallest) by the ``order`` columns, compared left to right.

    It runs as a max (or min) over a struct: partial aggregation reduces each
    partition before the shuffle, so no group is held whole in one task.
    Spark evaluates it as a sort-based aggregate, which spills when needed."""
    agg = F.max if latest else F.min
    fields = [F.col(c) for c in order] + [F.col(c).alias(f"_v_{c}") for c in values if c not in order]
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_best"))
    return picked.select(
        *keys,
        *[F.col("_best").getField(c if c in order else f"_v_{c}").alias(c) for c in values],
    )


def redelivered_groups(
    df: DataFrame, keys: Sequence[str], id_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Groups (keys include the trigger time) with more than one row: how many
    copies, the first id and how many distinct value tuples they carry."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(id_col).alias("first_id"),
            F.count_distinct(F.struct(*[F.col(c) for c in value_cols])).alias("distinct_values"),
        )
        .filter(F.col("copies") > 1)
    )
