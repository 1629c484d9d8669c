"""Streaming file I/O within tasks, for formats that Spark has no reader or writer for.

Folders must be on a file system that both Spark and Arrow can access: local or mounted, HDFS, S3,
GCS or Azure.
"""

import itertools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from dimlake.errors import DimlakeError
from dimlake.sources.files import Folder
from dimlake.workspace import materialize

_BUFFER_BYTES = 2**20


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped, Spark-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without decompressing it based on its extension."""
    file_system, path = resolve_uri(uri)
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching files without reading them."""
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True)
    return files.select("path", "length")


def write_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    serialize: Callable[[pa.RecordBatch], Iterable[bytes]],
    id_column: str,
) -> DataFrame:
    """Write one file per partition to a new or empty folder, encoding batches with ``serialize``.

    Each task writes to a hidden temporary file and renames it after its partition on completion,
    so a failed task leaves no visible output and a task that runs twice leaves a single file.

    Returns a manifest with each row's id, ``file_name`` and row index in that file (``place``).
    """
    target = Folder(df.sparkSession, folder)
    if target.matching("*"):
        raise DimlakeError(f"{folder} is not empty")
    target.create()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, path = resolve_uri(uri)
        file_name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        rows_written = 0
        with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            for batch in itertools.chain([first_batch], batches):
                for chunk in serialize(batch):
                    stream.write(chunk)
                row_indices = np.arange(
                    rows_written, rows_written := rows_written + len(batch)
                )
                manifest_columns = [
                    batch[id_column],
                    pa.repeat(file_name, len(batch)),
                    row_indices,
                ]
                yield pa.record_batch(
                    manifest_columns, [id_column, "file_name", "place"]
                )
        file_system.move(temp_path, f"{path}/{file_name}")

    manifest = df.mapInArrow(
        write_partition, f"{id_column} long, file_name string, place long"
    )
    return materialize(manifest, "listing")
