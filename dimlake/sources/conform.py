"""Enforce declared types, lengths and required columns, since Parquet tables do not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, length, when

from dimlake.sources.schemas import Field, Schema


def conform_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the schema's columns to their declared types and add ``failed_columns``, ``is_valid``.

    A value fails validation if it cannot be cast, is too long, or is null in a required column.
    It is set to null and its column is listed in the comma-separated ``failed_columns``. No rows
    are dropped.
    """
    columns, failures = [], []
    for field in schema.fields:
        value = _conform_column(field)
        is_invalid = (
            value.isNull() if field.required else value.isNull() & isnotnull(field.name)
        )
        columns.append(value.alias(field.name))
        failures.append(when(is_invalid, field.name))
    validated_df = df.select(
        *columns, concat_ws(",", *failures).alias("failed_columns")
    )
    return validated_df.withColumn("is_valid", col("failed_columns") == "")


def _conform_column(field: Field) -> Column:
    value = col(field.name).try_cast(field.type)
    return when(length(value) <= field.max_length, value) if field.max_length else value
