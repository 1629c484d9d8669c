import pytest

from dimlake.errors import MissingInput
from dimlake.jobs import lake_setup
from dimlake.sources.schemas import LINEITEM, SUPPLIER
from tests.support.odd_tables import EDGE_CASE_ROWS
from tests.support.results import assert_rows, list_parquet_files, collect_sorted_rows

SCHEMAS = {"supplier": SUPPLIER, "lineitem": LINEITEM}


def test_lake_setup_is_idempotent(datasets, namespace):
    first_run_rows = collect_sorted_rows(
        lake_setup.set_up_lake(datasets["odd"], namespace)
    )
    assert_rows(lake_setup.set_up_lake(datasets["odd"], namespace), first_run_rows)
    assert [path.suffixes[-2] for path in list_parquet_files(namespace.folder)] == [
        ".gz",
        ".gz",
    ]


def test_copy_writes_nothing_if_source_is_missing_or_would_be_overwritten(
    spark, odd_table, folder
):
    odd_table("nation").write.parquet(f"{folder}/nation.parquet")
    original_files = list_parquet_files(folder)
    with pytest.raises(MissingInput, match="region"):
        lake_setup.copy_tables(spark, folder, f"{folder}/copy", ["nation", "region"])
    with pytest.raises(ValueError, match="cannot be its source"):
        lake_setup.copy_tables(spark, folder, f"file:{folder}/", ["nation"])
    assert list_parquet_files(folder) == original_files
