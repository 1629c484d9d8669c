"""Collect column statistics for catalog tables and store them as table properties."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimlake.operators.statistics import column_statistics
from dimlake.parallel import parallel_map
from dimlake.sources.catalog import Namespace
from dimlake.sources.tables import create_local_df

_PROPERTY_PREFIX = "statistics."
_STATISTIC_TYPES = {
    "row_count": "bigint",
    "null_count": "bigint",
    "min_value": "string",
    "max_value": "string",
    "max_length": "int",
    "distinct_estimate": "bigint",
}


def collect_statistics(namespace: Namespace, tables: Sequence[str]) -> None:
    """Analyze tables and columns for the optimizer, and store more precise stats as properties.

    Spark's built-in statistics measure string length in bytes and estimate distinct counts only to
    within about 5%.
    """

    def collect_table_stats(table: str) -> None:
        namespace.analyze(table, columns=True)
        column_stats = column_statistics(namespace.read(table)).collect()
        namespace.set_properties(
            table,
            {
                _PROPERTY_PREFIX
                + row.column_name: json.dumps({f: row[f] for f in _STATISTIC_TYPES})
                for row in column_stats
            },
        )

    parallel_map(namespace.spark, collect_table_stats, tables)


def read_statistics(namespace: Namespace, tables: Sequence[str]) -> DataFrame:
    """Read statistics from the catalog, one row per table and column, without scanning any data."""
    rows = [
        (
            table,
            name.removeprefix(_PROPERTY_PREFIX),
            *map(json.loads(stats).get, _STATISTIC_TYPES),
        )
        for table in tables
        for name, stats in namespace.details(table).get("table_properties", {}).items()
        if name.startswith(_PROPERTY_PREFIX)
    ]
    stats_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _STATISTIC_TYPES.items()
    )
    return create_local_df(
        namespace.spark, rows, f"table_name string, column_name string, {stats_ddl}"
    )
