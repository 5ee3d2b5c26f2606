"""Joins of facts to a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    dim_columns: Sequence[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Equi-join facts to a dimension on ``keys``.

    The dimension is projected to its keys and ``dim_columns`` first, so a
    column present on both sides comes from the facts. NULL keys never match;
    a key repeated in the dimension multiplies its facts.

    No join hint is given: Catalyst broadcasts the dimension only when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution re-checks the measured size at run time and splits
    skewed partitions of a sort-merge join. A dimension that grows with the
    data therefore never gets broadcast blindly.
    """
    keys = list(keys)
    if dim_columns is None:
        dim_columns = [c for c in dim.columns if c not in keys and c not in facts.columns]
    dim = dim.select(*keys, *dim_columns)
    if how == "inner":
        # NULL keys cannot match; dropping them before the shuffle keeps them
        # out of a single hot partition.
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        facts = facts.filter(cond)
    return facts.join(dim, on=keys, how=how)


def left_join_spread_nulls(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Left outer (or anti) equi-join on one integral key, with rows whose
    key is NULL spread across partitions.

    A NULL key can never match, yet a shuffle would send every such row to
    the one partition NULL hashes to. Here those rows join on a hash of the
    whole row instead, together with a flag that the right side never
    carries, so they spread evenly, still never match, and the left side is
    scanned once."""
    flag, join_key = "_key_missing", "_join_key"
    salted = left.withColumns(
        {flag: F.col(key).isNull(), join_key: F.coalesce(F.col(key).cast("bigint"), F.xxhash64(*left.columns))}
    )
    keyed = right.withColumns({flag: F.lit(False), join_key: F.col(key).cast("bigint")}).drop(key)
    return salted.join(keyed, [join_key, flag], how).drop(join_key, flag)


def join_latest(
    facts: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, order: str, values: Sequence[str], grain: str = "hour"
) -> DataFrame:
    """``facts`` with what ``changes`` held at each fact's ``time``: for each of ``values`` the
    latest one that is not NULL among the changes with equal keys that are not later. Of equally
    late ones the greatest ``order`` (a whole number) counts. NULL keys match nothing.

    The time line of a key is cut into pieces of one ``grain``. What is known when a piece
    begins comes from one row per piece, so a key with very many rows is worked on in many
    tasks, each of which reads its piece once, in order of time."""
    piece = F.date_trunc(grain, time).alias("_piece")
    changes = changes.dropna(subset=[*keys, time]).select(*keys, piece, F.col(time).alias("_time"), F.col(order).cast("long").alias("_order"), *values)
    nothing = [F.lit(None).cast(changes.schema[v].dataType).alias(v) for v in values]
    place = F.struct("_time", "_order")
    ends = changes.groupBy(*keys, "_piece").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in values])
    pieces = ends.unionByName(facts.select(*keys, piece).distinct().select(*keys, "_piece", *nothing))
    pieces = pieces.groupBy(*keys, "_piece").agg(*[F.first(v, ignorenulls=True).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    opening = pieces.select(
        *keys, "_piece", F.col("_piece").alias("_time"), F.lit(0).cast("long").alias("_order"),
        *[F.last(v, ignorenulls=True).over(before).alias(v) for v in values], F.lit(0).alias("_kind"),
    )
    asking = facts.select(
        *keys, piece, F.col(time).alias("_time"), F.lit(0).cast("long").alias("_order"), *nothing, F.lit(2).alias("_kind"),
        F.struct(*facts.columns).alias("_fact"),
    )
    line = opening.unionByName(changes.withColumn("_kind", F.lit(1))).unionByName(asking, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_piece").orderBy("_time", "_kind", "_order").rowsBetween(Window.unboundedPreceding, 0)
    known = line.select("_kind", "_fact", *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values])
    return known.where("_kind = 2").select("_fact.*", *values)
