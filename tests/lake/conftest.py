from datetime import date

import pytest

from dimlake.lake import LakeTable, Partitioning


@pytest.fixture
def loaded():
    """Return the rows of ``table`` at version 1."""
    return [
        (1, "a", date(1999, 5, 1)),
        (2, "b", date(2000, 1, 1)),
        (3, None, date(2000, 12, 31)),
        (4, "d", None),
    ]


@pytest.fixture
def rows(frame):
    """Return a factory for DataFrames with the schema of ``table``."""
    return lambda *values: frame("k int, v string, day date", values)


@pytest.fixture
def table(rows, loaded, folder):
    return LakeTable.create_from(
        rows(*loaded), f"{folder}/table", Partitioning("day", "year")
    )
