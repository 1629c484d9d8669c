"""Versioned Parquet tables with row-level changes, time travel, schema evolution and maintenance."""

from dimlake.lake.partitioning import Partitioning
from dimlake.lake.table import LakeTable

__all__ = ["LakeTable", "Partitioning"]
