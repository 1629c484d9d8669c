"""Ingest delimited text into a typed table as new files arrive."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from dimlake.sources.delimited import parse_lines
from dimlake.sources.schemas import Schema
from dimlake.streaming.inbox import AVAILABLE_NOW, TriggerConfig, ParquetSink


class IngestResult(NamedTuple):
    """The valid typed rows and quarantined lines that a stream has ingested so far."""

    rows: DataFrame
    quarantine: DataFrame


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files in a folder as rows of ``file_name`` and ``line_text``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).selectExpr("_metadata.file_name", "value AS line_text")


def ingest_lines(
    lines_df: DataFrame,
    schema: Schema,
    folder: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> IngestResult:
    """Parse a stream of lines and write each exactly once to the table under ``folder``.

    Valid rows and quarantined lines are two partitions of one sink, so they commit atomically.
    """
    metadata_columns = [name for name in lines_df.columns if name != "line_text"]
    validated_df = parse_lines(lines_df, schema).withColumns(
        {
            "is_valid": isnull("reason"),
            "line_text": expr("IF(reason IS NULL, NULL, line_text)"),
        }
    )
    sink = ParquetSink(validated_df, folder, ["is_valid"])
    sink.fill(trigger)
    ingested_df = sink.read()
    return IngestResult(
        ingested_df.filter("is_valid").select(*metadata_columns, *schema.names),
        ingested_df.filter("NOT is_valid").select(
            *metadata_columns, "column_name", "reason", "line_text"
        ),
    )
