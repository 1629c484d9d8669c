r"""Pipe-delimited exports that round-trip losslessly.

Special characters are escaped instead of quoted, so each record is one line and large exports are
splittable for parallel reads. Null is written as ``\N`` to distinguish it from an empty string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, replace, split, when
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

NULL_MARKER = r"\N"

# Escape sequences for reserved characters. The backslash is escaped first, so every backslash in
# a file starts an escape sequence. The last entry is the byte order mark, which readers strip.
_ESCAPES = {
    "\\": r"\x5c",
    "|": r"\x7c",
    "\n": r"\n",
    "\r": r"\r",
    "\ufeff": r"\xef\xbb\xbf",
}


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headerless UTF-8 files, with dates as yyyy-MM-dd and decimals at their full scale."""
    df.select(concat_ws("|", *map(_encode_field, df.schema))).write.mode(mode).text(
        path
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_delimited`` using the given schema."""
    lines = spark.read.text(path).select(split("value", r"\|").alias("fields"))
    return lines.select(
        [_decode_field(lines.fields[i], field) for i, field in enumerate(schema)]
    )


def _encode_field(field: StructField) -> Column:
    if not isinstance(field.dataType, AtomicType) or isinstance(
        field.dataType, BinaryType
    ):
        raise ValueError(f"delimited text cannot hold {field.simpleString()}")
    text = col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        for character, escape in _ESCAPES.items():
            text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit(NULL_MARKER))


def _decode_field(raw: Column, field: StructField) -> Column:
    text = raw
    if isinstance(field.dataType, StringType):
        for character, escape in reversed(_ESCAPES.items()):
            text = replace(text, lit(escape), lit(character))
    return when(raw != NULL_MARKER, text).cast(field.dataType).alias(field.name)
