"""The lake when a step leaves no rows, with very large measures, and with line
breaks in CSV values."""

from __future__ import annotations

import pytest

from podium.operators.columns import coerce_numeric
from podium.plans import athletes


def data_folder(tmp_path, small_dir, spark, bio=None, results=None):
    """The small athlete tables with some columns replaced."""
    for table, change in ((athletes.BIO, bio), (athletes.RESULTS, results)):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        (change(df) if change else df).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_numeric_measures_pass_unchanged(spark):
    values = [1.0e7, 1.0e-4, float("inf"), 180.0]
    df = coerce_numeric(spark.createDataFrame([(v,) for v in values], "height double"), ["height"])
    assert [r.height for r in df.collect()] == values
