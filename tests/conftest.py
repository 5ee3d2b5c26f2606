from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from podium.session import local_session

TABLES = ("documents", "athlete_bio", "athlete_event_results", "result_messages", "stats_changelog", "stats_messages")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session("podium-tests", cores=4, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def test_data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data_root) -> str:
    return f"{test_data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(test_data_root) -> str:
    return f"{test_data_root}/odd"


def normalise(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck_rows(data_dir: str, sql: str, drop=()):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    cols = list(rel.columns)
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [cols[i] for i in keep], Counter(tuple(normalise(r[i]) for i in keep) for r in rel.fetchall())


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, Counter(tuple(normalise(r[c]) for c in cols) for r in df.select(*cols).collect())


def assert_same(df, data_dir: str, sql: str, drop=()):
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = duck_rows(data_dir, sql, drop)
    assert s_cols == d_cols
    assert s_rows == d_rows, (
        f"spark-only {list((s_rows - d_rows).items())[:3]} duck-only {list((d_rows - s_rows).items())[:3]}"
    )
