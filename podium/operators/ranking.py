"""Sorts, limits and top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.aggregates import group_count
from podium.session import fresh_folder


def _rank_window(count_col: str, key: str) -> Window:
    return Window.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_first())


def top_k_by_count(df: DataFrame, key: str, k: int, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent values of ``key`` with a 1-based ``rank``.

    Ties on count go to the smaller key, NULL first. The limit runs as a
    distributed top-k (each partition keeps its best ``k`` before one small
    merge), and only those ``k`` rows are ranked."""
    counts = group_count(df, key, count_name)
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_first()).limit(k)
    return top.withColumn("rank", F.row_number().over(_rank_window(count_name, key)))


def sort_by_count(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Every value of ``key`` with its count and rank, most frequent first.

    The counts are written in ranges of that order. A key's rank is its place in its range,
    after all rows of the ranges before, so no task sees all keys."""
    order = [F.col(count_name).desc(), F.col(key).asc_nulls_first()]
    ranges = group_count(df, key, count_name).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    path = fresh_folder(df.sparkSession, "ranked-counts")
    ranges.write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    sizes = counts.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = counts.join(sizes.select("_range", before.alias("_before")), "_range")
    return ranked.withColumn("rank", (place + F.col("_before")).cast("int")).drop("_range", "_before")


def sort_limit(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-n)."""
    return df.orderBy(*order).limit(n)


def preview_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, in no order; reads only as many input splits as needed."""
    return df.limit(n)
