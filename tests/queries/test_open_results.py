"""Test results that SQL can only partly verify: estimates, file stats, times and surrogate keys."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from dimlake.queries import (
    aggregates,
    audits,
    layout,
    partitions,
    revenue,
    segments,
    versions,
)
from dimlake.queries.common_sql import (
    CUSTOMER_VERSIONS,
    IN_CALENDAR,
    NIGHTLY_STATES,
    SALES,
)
from dimlake.sources.schemas import TABLES
from tests.support.results import in_order, run_sql

pytestmark = pytest.mark.parametrize("dataset", ["medium", "odd", "empty"])

TEXT_STATS_SQL = "NULL, NULL, max(length(v))"
NON_TEXT_STATS_SQL = "min(v)::TEXT, max(v)::TEXT, NULL"


@pytest.fixture
def data_dir(datasets, dataset):
    return datasets[dataset]


def assert_last_column_is_close(actual, expected):
    actual, expected = (
        {row[:-1]: row[-1] for row in rows} for rows in (actual, expected)
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_column_statistics(spark, data_dir):
    column_queries = [
        f"""SELECT '{table}', '{f.name}', count(*), count(*) - count({f.name}),
            {TEXT_STATS_SQL if f.type == "string" else NON_TEXT_STATS_SQL},
            count(DISTINCT v) FROM (SELECT *, {f.name} AS v FROM {table})"""
        for table in ("oltp_orders", "oltp_lineitem")
        for f in TABLES[table].fields
    ]
    actual = audits.analyze_table_statistics(spark, data_dir).collect()
    assert_last_column_is_close(
        actual, run_sql(data_dir, " UNION ALL ".join(column_queries))
    )


def test_approx_customer_rollup(spark, data_dir):
    reference_sql = f"""WITH {SALES}
        SELECT r_name, period, kind, count(*), count(DISTINCT c_custkey)
        FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS kind,
                     unnest([strftime(o_orderdate, '%Y-%m'),
                             order_year || '-Q' || quarter(o_orderdate),
                             order_year::TEXT, 'all']) AS period
              FROM sales WHERE {IN_CALENDAR})
        GROUP BY ALL"""
    actual = aggregates.approx_customer_rollup(spark, data_dir).collect()
    assert_last_column_is_close(actual, run_sql(data_dir, reference_sql))


def test_latency_percentiles(spark, data_dir):
    actual = {
        row[:2]: row
        for row in audits.query_latency_percentiles(spark, data_dir).collect()
    }
    groups = run_sql(data_dir, audits.HOURLY_DURATIONS_SQL)
    assert len(actual) == len(groups)
    for strategy, hour, durations in groups:
        row = actual[strategy, hour]
        assert row[2:5] == (
            len(durations),
            sum(d > 5000 for d in durations),
            max(durations),
        )
        for quantile, value in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            assert value in durations
            assert sum(d <= value for d in durations) >= (quantile - 0.01) * len(
                durations
            )
            assert sum(d < value for d in durations) <= (quantile + 0.01) * len(
                durations
            )


def test_merged_customer_versions(spark, data_dir):
    reference_sql = f"""WITH {CUSTOMER_VERSIONS}
        SELECT customer_key, segment, valid_from, valid_to, is_current,
               coalesce(year(first_loaded_on) >= 1998, false) FROM versions"""
    actual = segments.scd2_merge(spark, data_dir).collect()
    assert in_order(row[1:] for row in actual) == run_sql(data_dir, reference_sql)
    assert len({row.customer_sk for row in actual}) == len(actual)


def test_table_snapshot_history(spark, data_dir):
    reference_sql = f"""WITH {NIGHTLY_STATES}
        SELECT version, nullif(version - 1, 0), if(version = 1, 'append', 'overwrite'), batch_date,
               count(*) FILTER (alive AND event IN ('loaded', 'inserted')),
               count(*) FILTER (event = 'updated'), count(*) FILTER (event = 'deleted'),
               count(*) FILTER (alive)
        FROM (SELECT NULL AS batch_date, 1 AS version UNION ALL FROM nights)
        LEFT JOIN states USING (version) GROUP BY ALL"""
    *actual, compaction = history = sorted(
        versions.table_snapshot_history(spark, data_dir).collect()
    )
    assert in_order(row[:-1] for row in actual) == run_sql(data_dir, reference_sql)
    assert compaction[1:-1] == (
        len(actual),
        "replace",
        None,
        0,
        0,
        0,
        actual[-1].total_rows,
    )
    commit_times = [row.made_current_at for row in history]
    assert commit_times == sorted(set(commit_times))


def test_partition_totals(spark, data_dir):
    reference_sql = f"""WITH {NIGHTLY_STATES}
        SELECT version, sale_year, count(*), min(ws_sales_time), max(ws_sales_time)
        FROM live GROUP BY ALL"""
    actual = partitions.table_partition_totals(spark, data_dir).collect()
    assert in_order(row[:5] for row in actual) == run_sql(data_dir, reference_sql)
    assert all(row.size_bytes > row.file_count > 0 for row in actual)


LATEST_YEARS_SQL = f"""WITH {NIGHTLY_STATES}
    SELECT sale_year, count(*), coalesce(sum(ws_quantity), 0)
    FROM live WHERE is_latest GROUP BY ALL"""


def test_partition_compaction(spark, data_dir):
    actual = partitions.compact_partitions(spark, data_dir).collect()
    yearly_totals = [
        (row.sale_year, row.rows_after, row.quantity_total) for row in actual
    ]
    assert in_order(yearly_totals) == run_sql(data_dir, LATEST_YEARS_SQL)
    for row in actual:
        assert row.compacted is (row.sale_year == 2000)
        assert row.rows_before == row.rows_after
        assert row.files_after == (1 if row.compacted else row.files_before)


def test_file_inventory(spark, data_dir):
    live_row_counts = Counter()
    for file in partitions.table_file_inventory(spark, data_dir).collect():
        assert Path(urlparse(file.file_path).path).stat().st_size == file.size_bytes
        live_row_counts[file.sale_year] += (
            file.row_count if file.content == "data" else -file.row_count
        )
    assert live_row_counts == Counter(
        {year: row_count for year, row_count, _ in run_sql(data_dir, LATEST_YEARS_SQL)}
    )


def test_layout_timings(spark, data_dir):
    timings = layout.layout_benchmark(spark, data_dir).collect()
    assert [row.strategy for row in timings] == [
        "original_fact",
        "reclustered_fact",
        "stored_aggregate",
    ]
    for row in timings:
        assert 0 < row.fastest_seconds <= row.median_seconds <= row.slowest_seconds
        assert row.meets_target == (row.median_seconds <= 5)
        assert row.result_rows == len(
            run_sql(data_dir, revenue.EXECUTIVE_DASHBOARD_SQL)
        )
