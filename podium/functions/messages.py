"""JSON encoding and decoding of keyed messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from podium.functions._cols import as_column

# Fixed schema of a result message; athlete ids exceed 32 bits.
RESULT_MESSAGE_SCHEMA = StructType(
    [
        StructField("athlete_id", LongType()),
        StructField("sport", StringType()),
        StructField("medal", StringType()),
        StructField("country_noc", StringType()),
        StructField("event", StringType()),
        StructField("year", IntegerType()),
    ]
)

# Fixed schema of a statistics message on the result topic.
STATS_MESSAGE_SCHEMA = StructType(
    [
        StructField("sport", StringType()),
        StructField("medal_status", StringType()),
        StructField("sex", StringType()),
        StructField("country_noc", StringType()),
        StructField("avg_height", DecimalType(5, 2)),
        StructField("avg_weight", DecimalType(5, 2)),
        StructField("timestamp", TimestampType()),
    ]
)


# Timestamps in message values: ISO-8601 in UTC with milliseconds, such as
# 2026-03-02T10:00:00.123Z, whatever the session's time zone.
JSON_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}


def encode_message(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows to keyed messages: ``key`` as text and ``value`` as a JSON object
    of every column (the key included). NULL fields are omitted, and
    timestamps are written in UTC with milliseconds."""
    cols = list(columns) if columns is not None else df.columns
    return df.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_TIME_OPTIONS).alias("value"),
    )


# JSON value kinds accepted for each column type, as Spark's VARIANT type
# names them. Anything else (a quoted number in a numeric field, a number in
# a text or time field, an array, an object) gives NULL for that field.
_WHOLE_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind_accepted(kind: Column, data_type) -> Column:
    if isinstance(data_type, (LongType, IntegerType)):
        return kind.isin(*_WHOLE_KINDS)
    if isinstance(data_type, DecimalType):
        return kind.isin(*_WHOLE_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    if isinstance(data_type, (StringType, TimestampType)):
        return kind == "STRING"
    if isinstance(data_type, BooleanType):
        return kind == "BOOLEAN"
    return kind.isNotNull()


def _sealed(text: Column) -> Column:
    """``text`` parsed as the first item of a JSON array that ends in a hash of
    the text. Spark's parser stops after the first complete value; text that
    goes on behind it breaks the array or moves the hash."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _unsealed(sealed: Column, seal: Column) -> Column:
    return F.when(F.try_variant_get(sealed, "$[1]", "bigint") == seal, F.try_variant_get(sealed, "$[0]", "variant"))


def parse_json(value: Column | str) -> Column:
    """A message value (bytes or text) parsed into Spark's VARIANT type,
    which keeps each field's JSON kind. NULL unless the value is exactly one
    standard JSON value: text behind it, single quotes, a bare NaN or a field
    that occurs twice give NULL."""
    text = as_column(value).cast("string")
    return _unsealed(_sealed(text), F.xxhash64(text))


def with_parsed_json(df: DataFrame, value: str, keep: Sequence[Column | str] = ()) -> DataFrame:
    """``keep`` and the value column parsed as by :func:`parse_json`, named
    ``_json``. Each value is parsed once, however many fields are taken from it and
    whatever later filters and joins ask of them: no filter is moved before the ``explode``."""
    text = F.col(value).cast("string")
    sealed = df.select(*keep, _sealed(text).alias("_sealed"), F.xxhash64(text).alias("_seal"))
    kept = [c for c in sealed.columns if c not in ("_sealed", "_seal")]
    return sealed.select(*kept, F.explode(F.array(_unsealed(F.col("_sealed"), F.col("_seal")))).alias("_json"))


def variant_as(value: Column | str, data_type) -> Column:
    """A VARIANT value as ``data_type``, strictly: it must hold the JSON kind
    the type expects (whole numbers for integer columns, numbers for decimals,
    rounded half up and NULL when too large, text for text columns and for
    ISO-8601 times); any other kind, or a value out of range, gives NULL."""
    value = as_column(value)
    typed = F.try_variant_get(value, "$", data_type.simpleString())
    return F.when(_kind_accepted(F.schema_of_variant(value), data_type), typed)


def json_field(parsed: Column | str, name: str, data_type) -> Column:
    """One top-level field (name matched case-sensitively) of a value parsed
    with :func:`parse_json`, strictly typed as in :func:`variant_as`. A field
    that is missing, or any field of a value that is not an object, is NULL."""
    return variant_as(F.variant_get(as_column(parsed), f"$.{name}", "variant"), data_type)


def decode_json(value: Column | str, schema: StructType) -> Column:
    """A message value decoded into a struct with a fixed schema, each field
    strictly typed as in :func:`variant_as`; a value that is not one JSON
    object gives NULL in every field. For whole tables prefer
    :func:`decode_fields`, which parses each value once however many fields
    it extracts."""
    parsed = parse_json(value)
    return F.struct(*[json_field(parsed, f.name, f.dataType).alias(f.name) for f in schema.fields])


def decode_fields(
    df: DataFrame, value: str, schema: StructType, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode a value column into the schema's columns, after ``keep``.

    Each value is parsed once, by the rules of :func:`parse_json`; the typed
    columns are then taken from it (see :func:`variant_as`). A value that is
    not one JSON object gives NULL in every column."""
    parsed = with_parsed_json(df, value, keep)
    kept = [c for c in parsed.columns if c != "_json"]
    return parsed.select(*kept, *[json_field("_json", f.name, f.dataType).alias(f.name) for f in schema.fields])


def is_object(parsed: Column | str) -> Column:
    """True when a parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(as_column(parsed)).startswith("OBJECT"), F.lit(False))


def is_json_object(value: Column | str) -> Column:
    """True when the value parses as one JSON object."""
    return is_object(parse_json(value))
