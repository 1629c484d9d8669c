"""Helpers to read documents, run Arrow UDFs on their text, and join results back to rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from dimlake.llm.support.arrays import batches, lengths_to_offsets
from dimlake.sources.tables import table_path
from dimlake.workspace import make_unique_name

SLICE_BYTES = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sanitize_text(column: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a join key of id and text hash that identifies documents with null or duplicate ids.

    Duplicate texts with different ids get different keys, which avoids hot keys in joins.
    """
    return struct(doc_id(), xxhash64(sanitize_text()).alias("text_hash"))


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left-join documents to ``findings``, a table of ``row_key`` and one result column.

    Returns the joined documents and the new column's name, which is unique to avoid collisions.
    """
    key_column = make_unique_name("key")
    finding_column = make_unique_name("finding")
    joined = docs.join(
        findings.toDF(key_column, finding_column), row_key() == col(key_column), "left"
    )
    return joined.drop(key_column), finding_column


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts to keep intermediate arrays small."""
    return batches(lengths_to_offsets(pc.binary_length(texts).to_numpy()), SLICE_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF over a text column and any additional columns."""

    def apply_in_slices(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in input_batches:
            for row_slice in text_slices(batch.field(0)):
                yield func(*batch[row_slice].flatten())

    udf = arrow_udf(apply_in_slices, return_type)
    return lambda text, *extra_columns: udf(struct(sanitize_text(text), *extra_columns))
