"""CSV and Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Marks NULL in CSV files read by this module: an unquoted empty field reads
# as this value, which no text field holds, so it becomes NULL, while a quoted
# empty field stays an empty string.
CSV_NULL_MARK = "\u0000"

# RFC 4180 quoting, and values kept byte for byte: no trimming of white space.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header row.

    With a ``schema`` the header names are checked against it and no pass is
    spent on inference; without one, types are inferred (one extra pass), and
    a column with any non-numeric value becomes text. An unquoted empty field
    is NULL and a quoted one an empty string. ``multi_line`` allows line breaks
    inside quoted values, at the cost of reading each file in one task. A row
    that does not fit the columns raises an error when it is read."""
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("nullValue", CSV_NULL_MARK)
    reader = reader.option("multiLine", "true" if multi_line else "false")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header: NULL as an unquoted empty field, an empty
    string quoted, quotes doubled, white space kept."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that was read as fewer partitions than the cluster has
    cores (one large Parquet row group, say), so that per-row work after it
    runs on every core. An input already split at least that finely passes
    unchanged, with no shuffle."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the partition count (Spark Connect)
        # leave the input as it is.
        return df
    if current >= target:
        return df
    return df.repartition(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists. Any other trouble in reading it, such as
    missing rights or a storage fault, is raised, not taken for absence."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def parquet_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table; naming ``columns`` prunes the scan."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def parquet_overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Replace a whole Parquet table, so a rerun adds no rows.

    With ``partition_by`` the table is laid out in folders by those columns
    and later reads prune partitions from filters on them."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
