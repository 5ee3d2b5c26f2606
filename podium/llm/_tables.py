"""Reading the text tables of a data folder, and tables kept between steps."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import fresh_folder

#: Ids up to this number (16 MB) are sent to every executor, more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to a new folder under the session's shared
    checkpoint folder and read back: later steps reread it instead of
    computing it again, also after executors are lost."""
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def with_row_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_row``, a number of its own for each row. They are written once,
    so that every later reading finds the same numbers."""
    return written(rows.withColumn("_row", F.monotonically_increasing_id()), "keyed-rows")


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows_with_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows whose ``id_col`` is in ``ids``, a table of that column alone. Few
    ids travel to the rows; with many, both are shuffled."""
    ids = written(ids.distinct(), "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, id_col, "left_semi")


# A join on a key that a great share of all rows may hold: the rows are dealt to salts, and
# the one row that belongs to the key is copied to the salts that occur with it.
SALTS = 64


def salt(spread_by: Column) -> Column:
    """One of ``SALTS`` numbers, by a hash of ``spread_by``."""
    return F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")


def salts_seen(salt_col: str) -> Column:
    """Aggregate: the salts that occur, as the bits of one number."""
    return F.expr(f"bit_or(shiftleft(1L, {salt_col}))")


def at_each_salt(rows: DataFrame, seen_col: str, salt_col: str) -> DataFrame:
    """``rows`` once for each salt in ``seen_col``, which is replaced by ``salt_col``."""
    seen = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda n: F.getbit(F.col(seen_col), n) == 1)
    return rows.withColumn(salt_col, F.explode(seen)).drop(seen_col)
