"""Working folders on storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from dimlake.errors import DimlakeError
from dimlake.sources.files import TempFolderManager


class Store(Protocol):
    """A callable that writes a DataFrame and reads it back, with partition columns last."""

    def __call__(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame: ...


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; such a session gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise DimlakeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="dimlake-"))
    return context.getCheckpointDir()


def make_unique_name(label: str) -> str:
    """Return ``label`` with a random suffix to avoid collisions between runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def make_unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/dimlake/{make_unique_name(label)}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read it back, so it is computed only once."""
    return _stored(rows, make_unique_folder_path(rows.sparkSession, label))


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    temp_folders = TempFolderManager(spark, f"{get_shared_folder(spark)}/dimlake")
    name = temp_folders.claim(f"{label}_")

    def store(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        return _stored(
            rows,
            f"{temp_folders.root}/{name}/{make_unique_name('table')}",
            partition_by,
        )

    try:
        yield store
    finally:
        temp_folders.remove_if_owned(name)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a temporary folder that is deleted when the context exits."""
    with scratch(rows.sparkSession, label) as store:
        yield store(rows)


def _stored(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(folder, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
