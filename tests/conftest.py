import os

import pytest

from dimlake.session import build_session
from dimlake.sources.catalog import Namespace
from dimlake.sources.tables import create_local_df
from dimlake.workspace import make_unique_name
from tests.support import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return data folders by name: two generated, one of handwritten edge cases, and one empty."""
    generated_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{generated_dir}/sf0.001",
        "medium": f"{generated_dir}/sf0.01",
        "odd": odd_tables.write(
            tmp_path_factory.mktemp("odd"), odd_tables.EDGE_CASE_ROWS
        ),
        "empty": odd_tables.write(
            tmp_path_factory.mktemp("empty"), odd_tables.GEOGRAPHY
        ),
    }


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: create_local_df(spark, rows, ddl)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def namespace(spark, folder):
    return Namespace(spark, make_unique_name("test"), f"{folder}/tables").create()


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
