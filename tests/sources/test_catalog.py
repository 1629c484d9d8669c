import pytest

from dimlake.errors import DimlakeError
from dimlake.jobs.statistics import collect_statistics
from dimlake.sources.catalog import Namespace
from tests.support.results import assert_rows, list_parquet_files


def test_insert_by_position_or_column_list_preserves_existing_files(namespace, frame):
    namespace.create_table(
        "t", "a int, b string, c int", compression="gzip", comment="it's new"
    )
    assert namespace.read("t").isEmpty()
    namespace.insert("t", frame("c int, x string, a int", [(1, "one", 2)]))
    initial_files = list_parquet_files(namespace.folder)
    namespace.insert("t", frame("p int, q int", [(3, 4)]), columns=["c", "a"])

    assert_rows(namespace.read("t"), [(1, "one", 2), (4, None, 3)])
    assert initial_files.items() < list_parquet_files(namespace.folder).items()
    assert all(path.name.endswith(".gz.parquet") for path in initial_files)
    assert namespace.details("t")["comment"] == "it's new"
    assert namespace.analyze("t") == 2
    with pytest.raises(ValueError, match="no columns"):
        namespace.insert("t", frame("p int", [(3,)]), columns=["z"])


def test_describe_lists_table_and_view_columns(namespace, frame):
    namespace.save("t", frame("a int, b date", []))
    namespace.create_view("v", f"SELECT a FROM {namespace.qualified('t')}")
    assert_rows(
        namespace.describe(),
        [
            ("t", "a", 1, "int", "EXTERNAL"),
            ("t", "b", 2, "date", "EXTERNAL"),
            ("v", "a", 1, "int", "VIEW"),
        ],
    )


def test_drop_preserves_external_table_files(spark, namespace, frame):
    for table in ("t", "u"):
        namespace.save(table, frame("a int", [(1,)]))
    files = list_parquet_files(namespace.folder)
    namespace.drop_table("u")
    assert namespace.tables() == ["t"]
    namespace.drop()
    namespace.drop()
    assert not spark.catalog.databaseExists(namespace.name)
    assert list_parquet_files(namespace.folder) == files


def test_drop_rejects_managed_tables(namespace, frame):
    frame("a int", [(1,)]).write.saveAsTable(namespace.qualified("managed"))
    for drop in (namespace.drop, lambda: namespace.drop_table("managed")):
        with pytest.raises(DimlakeError, match="would remove"):
            drop()
    assert namespace.read("managed").count() == 1


def test_namespace_path_supports_special_characters(spark, namespace, frame, folder):
    special_namespace = Namespace(
        spark, f"{namespace.name}_odd", f"{folder}/it's a földer"
    ).create()
    special_namespace.save("t", frame("a int", [(1,)]))
    special_namespace.register("again", "a int", special_namespace.path("t"))
    assert_rows(special_namespace.read("again"), [(1,)])


def test_save_rejects_path_traversal_in_table_name(namespace, frame):
    with pytest.raises(ValueError, match="not a table name"):
        namespace.save("..", frame("a int", []))


def test_collect_statistics_stores_column_stats_in_catalog(spark, namespace):
    namespace.save("t", spark.range(3, 13))
    collect_statistics(namespace, ["t"])
    column_stats = dict(
        spark.sql(f"DESCRIBE EXTENDED {namespace.qualified('t')} id").collect()
    )
    assert [column_stats[name] for name in ("min", "max", "distinct_count")] == [
        "3",
        "12",
        "10",
    ]
