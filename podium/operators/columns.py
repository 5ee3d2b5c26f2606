"""Schema-independent column operators: projection, cleaning, stamping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from podium.functions.measures import parse_measure
from podium.functions.text import STRIP_PATTERN, strip_characters


def project_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns to fit an output schema.

    ``columns`` is either a list of names or a mapping of output name to
    source name, in output order."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(out) for out, src in columns.items()])
    return df.select(*columns)


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Top-level string columns of ``df``, in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def clean_string_columns(
    df: DataFrame,
    exclude: Iterable[str] = ("load_timestamp",),
    pattern: str = STRIP_PATTERN,
) -> DataFrame:
    """Apply text cleaning in place to every top-level string column.

    Other types pass unchanged; ``exclude`` names columns to leave alone. One
    projection covers all columns, so the plan stays a single codegen stage."""
    cols = string_columns(df, exclude)
    if not cols:
        return df
    return df.withColumns({c: strip_characters(c, pattern) for c in cols})


def map_string_columns(
    df: DataFrame, fn: Callable[[str | None], str | None], exclude: Iterable[str] = ()
) -> DataFrame:
    """Apply a caller's Python string function to every string column.

    The function receives NULL as ``None`` and handles it itself. It runs as
    an Arrow-batched pandas UDF; prefer a built-in expression such as
    ``strip_characters`` where one exists."""
    cols = string_columns(df, exclude)
    if not cols:
        return df

    @F.pandas_udf(StringType())
    def apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: fn(None if v is None or (isinstance(v, float) and pd.isna(v)) else v))

    return df.withColumns({c: apply(F.col(c)) for c in cols})


def stamp_time(df: DataFrame, name: str) -> DataFrame:
    """Add the processing time under ``name``: one value per query, or per
    micro-batch in a stream."""
    return df.withColumn(name, F.current_timestamp())


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the named columns as DOUBLE; unparseable text becomes NULL, and
    numeric columns are cast unchanged.

    Names that the table lacks are skipped (matched case-sensitively)."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    return df.withColumns({c: F.col(c).cast("double") if c in numeric else parse_measure(c) for c in present})
