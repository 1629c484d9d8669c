"""File listings and small metadata file I/O on any file system that Spark is configured for.

This module never reads or writes table rows.
"""

import uuid
from typing import ClassVar, NamedTuple

from pyspark.sql import SparkSession


class FolderSize(NamedTuple):
    files: int
    bytes: int


class Folder:
    """A folder on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path("").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, relative_path: str):
        return self._hadoop_path(f"{self.root}/{relative_path}")

    @property
    def uri(self) -> str:
        """The fully qualified URI of ``root``, normalized so equivalent paths compare equal."""
        return self._file_system.makeQualified(self._path("")).toString()

    def exists(self, relative_path: str = "") -> bool:
        return self._file_system.exists(self._path(relative_path))

    def create(self, relative_path: str = "") -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._path(relative_path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern such as ``commits/*.json``."""
        entries = self._file_system.globStatus(self._path(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(e.getPath().toString().split("/")[-depth:]) for e in entries
        )

    def size(self, relative_path: str = "") -> FolderSize:
        summary = self._file_system.getContentSummary(self._path(relative_path))
        return FolderSize(summary.getFileCount(), summary.getLength())

    def read_text(self, relative_path: str) -> str:
        stream = self._file_system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> bool:
        """Write a new file atomically. Return False if the path already exists."""
        temp_name = f"{relative_path}.{uuid.uuid4().hex}.draft"
        temp_path = self._path(temp_name)
        target = self._path(relative_path)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.exists(target) and self._file_system.rename(
            temp_path, target
        ):
            return True
        self._file_system.delete(temp_path, False)
        return False


class TempFolderManager(Folder):
    """A folder that allocates unique subfolders and deletes only those allocated in this run."""

    _claimed: ClassVar[set[str]] = set()

    def claim(self, prefix: str) -> str:
        """Allocate and return a unique subfolder name."""
        name = f"{prefix}{uuid.uuid4().hex[:12]}"
        self._claimed.add(name)
        return name

    def remove_if_owned(self, relative_path: str) -> bool:
        """Delete an allocated subfolder or a path inside one. Other paths are ignored."""
        subfolder, *child_parts = relative_path.split("/")
        if subfolder not in self._claimed or ".." in child_parts:
            return False
        if not child_parts:
            self._claimed.discard(subfolder)
        return self._file_system.delete(self._path(relative_path), True)
