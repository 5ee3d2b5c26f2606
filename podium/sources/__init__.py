"""Sources and sinks: CSV and Parquet files, JDBC tables and message topics."""

from podium.sources.files import csv_scan, parquet_overwrite, parquet_scan, write_csv
from podium.sources.jdbc import JdbcTable, jdbc_append, jdbc_scan
from podium.sources.tables import TableRef, append_table, read_table
from podium.sources.topics import TopicRef, publish, read_topic, read_topic_stream

__all__ = [
    "JdbcTable",
    "TableRef",
    "TopicRef",
    "append_table",
    "csv_scan",
    "jdbc_append",
    "jdbc_scan",
    "parquet_overwrite",
    "parquet_scan",
    "publish",
    "read_table",
    "read_topic",
    "read_topic_stream",
    "write_csv",
]
