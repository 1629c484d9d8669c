"""Strictly typed access to JSON documents, using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    ltrim,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from dimlake.functions.sql import Expression, as_column


def parse_wrapped_json(text: Expression) -> Column:
    """Parse ``text`` wrapped in a JSON array, as the first step of strict parsing.

    Select the result as a column and pass that column to ``parse_strict_json_object``.

    ``try_parse_json`` stops after the first value and ignores trailing content. To detect this,
    the text's own hash is appended as a sentinel second element: the parser reaches it only if
    nothing but whitespace follows the value.
    """
    text = as_column(text)
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))


def parse_strict_json_object(text: Expression, wrapped: Expression) -> Column:
    """Return ``text`` as a variant if it is exactly one well-formed JSON object, otherwise null.

    An object with duplicate keys at any depth is treated as malformed.
    """
    text = as_column(text)
    wrapped = as_column(wrapped)
    sentinel_matches = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(text)
    is_object = ltrim(text, lit(" \t\r\n")).startswith("{")
    return when(
        sentinel_matches & is_object, try_variant_get(wrapped, "$[0]", "variant")
    )


def _get_typed_field(
    document: Expression, path: str, variant_type: str, sql_type: str
) -> Column:
    field = try_variant_get(as_column(document), path, "variant")
    return when(schema_of_variant(field) == variant_type, field.try_cast(sql_type))


def get_string_field(document: Expression, path: str) -> Column:
    """Return the field at ``path`` if it is a JSON string, otherwise null (no type coercion)."""
    return _get_typed_field(document, path, "STRING", "string")


def get_integer_field(document: Expression, path: str) -> Column:
    """Return the field at ``path`` if it is an integer literal within 32 bits, otherwise null."""
    return _get_typed_field(document, path, "BIGINT", "int")


def get_array_length(document: Expression, path: str) -> Column:
    """Return the length of the field at ``path`` if it is an array, otherwise null."""
    return array_size(try_variant_get(as_column(document), path, "array<variant>"))
