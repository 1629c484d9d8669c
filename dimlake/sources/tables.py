"""Read a data folder's Parquet tables and build small DataFrames from config or table metadata."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimlake.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLES[name].ddl).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each existing or newly added file once."""
    reader = spark.readStream.schema(TABLES[name].ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def get_table_fingerprints(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, int]:
    """Return a fingerprint per table that changes when a file is added, removed or rewritten.

    The fingerprint serves as the version of a plain Parquet table. Only file listings are read.
    """
    file_hash = xxhash64("path", "length", "modificationTime")
    files_df = union_all(
        spark.read.format("binaryFile")
        .load(table_path(data_dir, name))
        .select(lit(name).alias("name"), file_hash.alias("file"))
        for name in names
    )
    return dict.fromkeys(names, 0) | dict(
        files_df.groupBy("name").agg(bit_xor("file")).collect()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so Spark knows its exact size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
