import pytest

from dimlake.plans.mirror import Mirror
from dimlake.sources.tables import read_table


@pytest.fixture(scope="session")
def odd_table(spark, datasets):
    """Return a function that reads a table from the handwritten edge-case dataset."""
    return lambda name: read_table(spark, datasets["odd"], name)


@pytest.fixture(scope="session")
def mirror(spark, datasets):
    return Mirror.read(spark, datasets["odd"])
