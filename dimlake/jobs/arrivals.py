"""Incrementally load fact tables from order lines, with one commit per year of ``loaded_on``.

Each commit records its last arrival date (the high-water mark) and line count, so the next run
resumes from the following day, even mid-year. The job fails if an already loaded date range has
gained lines.
"""

import logging
from collections import Counter
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, trunc

from dimlake.errors import CheckFailed
from dimlake.functions.money import TOTAL_TYPE, total
from dimlake.lake import LakeTable, Partitioning
from dimlake.lake.inspection import table_history
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import BY_ORDER_YEAR, FACT_COLUMNS, fact_sales, sale_lines
from dimlake.plans.supply import PROGRESS_MERGE_CLAUSES, order_progress

logger = logging.getLogger(__name__)

_BATCH_PREFIX = "arrived until "


def load_arrivals(
    mirror: Mirror, path: str, partitioning: Partitioning = BY_ORDER_YEAR
) -> LakeTable:
    """Append yearly batches to the sales fact. Late-arriving lines are partitioned by order date."""
    spark = mirror.lineitem.sparkSession
    fact = LakeTable.create(spark, path, fact_sales(mirror).schema, partitioning)
    pending, batches = _get_pending_batches(mirror, fact)
    if batches:
        new_sales = sale_lines(pending).select(
            *FACT_COLUMNS, _batch_name_column(F.year("loaded_on"), batches)
        )
        loaded = fact.append_batches(new_sales, "batch", list(batches.values()))
        logger.info(
            "loaded arrivals of %s; the fact has %d rows",
            list(batches),
            loaded.total_rows,
        )
    return fact


def load_fulfilment_snapshot(mirror: Mirror, path: str) -> LakeTable:
    """Maintain an accumulating snapshot with one row per order, upserted as new lines arrive."""
    schema = order_progress(mirror).drop("arrival_year").schema
    orders = LakeTable.create(mirror.lineitem.sparkSession, path, schema, BY_ORDER_YEAR)
    pending, batches = _get_pending_batches(mirror, orders)
    if batches:
        merged = orders.merge_batches(
            order_progress(pending).select(
                "*", _batch_name_column(col("arrival_year"), batches)
            ),
            ["order_number"],
            PROGRESS_MERGE_CLAUSES,
            "batch",
            list(batches.values()),
            newest_by="last_loaded_on",
        )
        logger.info(
            "merged the arrivals of %s into %d orders", list(batches), merged.total_rows
        )
    return orders


def arrival_report(fact: LakeTable) -> DataFrame:
    """Report lines and revenue per ``load_arrivals`` year and order month, with running totals."""
    batches = (
        table_history(fact)
        .filter(col("batch").startswith(_BATCH_PREFIX))
        .selectExpr(
            "version AS added_in", "int(regexp_substr(batch, '[0-9]{4}')) AS load_year"
        )
    )
    cumulative_window = Window.partitionBy("order_month").orderBy("load_year")
    return (
        fact.read_with_lineage()
        .join(batches, "added_in")
        .groupBy("load_year", trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("added_lines"),
            total("net_revenue").alias("added_revenue"),
        )
        .select(
            "load_year",
            "order_month",
            "added_lines",
            "added_revenue",
            F.sum("added_lines").over(cumulative_window).alias("total_lines"),
            F.sum("added_revenue")
            .over(cumulative_window)
            .cast(TOTAL_TYPE)
            .alias("total_revenue"),
        )
    )


def _get_pending_batches(
    mirror: Mirror, table: LakeTable
) -> tuple[Mirror, dict[int, str]]:
    """Return the mirror filtered to lines not yet loaded, and a batch name for each arrival year.

    Collects one row per arrival date to the driver.
    """
    daily_counts = sorted(mirror.lineitem.groupBy("loaded_on").count().collect())
    high_water_mark = date.min
    for batch in sorted(table.applied_batches(_BATCH_PREFIX)):
        end_date, loaded_count = date.fromisoformat(batch[:10]), int(batch.split()[1])
        if (
            sum(
                count
                for day, count in daily_counts
                if high_water_mark < day <= end_date
            )
            > loaded_count
        ):
            raise CheckFailed(
                f"more lines arrived until {end_date} than the {loaded_count} once loaded"
            )
        high_water_mark = end_date

    end_dates, batch_sizes = {}, Counter()
    for day, count in daily_counts:
        if day > high_water_mark:
            end_dates[day.year] = day
            batch_sizes[day.year] += count
    batches = {
        year: f"{_BATCH_PREFIX}{day}: {batch_sizes[year]} lines"
        for year, day in end_dates.items()
    }
    pending_lines = mirror.lineitem.filter(f"loaded_on > DATE '{high_water_mark}'")
    return replace(mirror, lineitem=pending_lines), batches


def _batch_name_column(year: Column, batches: dict[int, str]) -> Column:
    names_by_year = map_from_arrays(lit(list(batches)), lit(list(batches.values())))
    return names_by_year[year].alias("batch")
