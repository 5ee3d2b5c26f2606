"""Append-only result tables, over JDBC or as a Parquet folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from podium.sources.jdbc import JdbcTable, jdbc_append, jdbc_scan


@dataclass(frozen=True)
class TableRef:
    """Where a table lives: a JDBC table, or a Parquet folder (``path``) that
    stands in for one where no database is reachable."""

    jdbc: JdbcTable | None = None
    path: str | None = None

    def __post_init__(self) -> None:
        if (self.jdbc is None) == (self.path is None):
            raise ValueError("a table is either a JDBC table or a Parquet folder")


def read_table(spark: SparkSession, table: TableRef) -> DataFrame:
    """Read the whole table."""
    if table.jdbc is not None:
        return jdbc_scan(spark, table.jdbc)
    return spark.read.parquet(table.path)


def append_table(df: DataFrame, table: TableRef) -> None:
    """Append rows, never updating or deleting."""
    if table.jdbc is not None:
        jdbc_append(df, table.jdbc)
    else:
        df.write.mode("append").parquet(table.path)
