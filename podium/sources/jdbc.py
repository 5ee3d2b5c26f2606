"""JDBC tables: the dimension source and the statistics sink.

Connection details always come from the caller. A JDBC driver jar for the
target database must be on the Spark classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """A table in a database reachable over JDBC.

    ``partition_column`` with ``lower_bound``, ``upper_bound`` and
    ``num_partitions`` splits a read into parallel range queries; without
    them one task reads the whole table."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None
    fetch_size: int = 10_000
    batch_size: int = 10_000


def jdbc_scan(spark: SparkSession, source: JdbcTable) -> DataFrame:
    """Read a whole table. Filters on the result are pushed to the database
    where the dialect allows it."""
    reader = (
        spark.read.format("jdbc")
        .option("url", source.url)
        .option("dbtable", source.table)
        .option("fetchsize", str(source.fetch_size))
        .options(**source.properties)
    )
    if source.partition_column:
        reader = (
            reader.option("partitionColumn", source.partition_column)
            .option("lowerBound", str(source.lower_bound))
            .option("upperBound", str(source.upper_bound))
            .option("numPartitions", str(source.num_partitions))
        )
    return reader.load()


def jdbc_append(df: DataFrame, sink: JdbcTable) -> None:
    """Insert rows; nothing is updated or deleted, so appending a batch twice
    holds its rows twice. Columns the database generates are left out."""
    (
        df.write.format("jdbc")
        .mode("append")
        .option("url", sink.url)
        .option("dbtable", sink.table)
        .option("batchsize", str(sink.batch_size))
        .options(**sink.properties)
        .save()
    )
