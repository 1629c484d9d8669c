"""Load the two customer activity models from the mirror or a stored SCD type 1 star schema."""

import logging
from collections.abc import Collection
from contextlib import nullcontext

from pyspark.sql import DataFrame

from dimlake.functions.dates import month_index_range
from dimlake.operators.numbering import number_rows
from dimlake.plans import activity
from dimlake.plans.activity import FIRST_STATUS_YEAR, LAST_STATUS_YEAR
from dimlake.plans.dimensions import dim_customer
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import Star, order_totals
from dimlake.sources.catalog import COMPRESSION, Namespace
from dimlake.sources.files import Folder
from dimlake.workspace import scratch, staged

logger = logging.getLogger(__name__)

STATUS_DIMENSION = "dim_customer_status"
MONTHLY_SNAPSHOT = "fact_customer_monthly"

# Completed years are detected by their _SUCCESS marker, which some clusters disable by default.
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def load_status_dimension(
    sales: Mirror | Star,
    star: Namespace,
    first_year: int = FIRST_STATUS_YEAR,
    last_year: int = LAST_STATUS_YEAR,
) -> DataFrame:
    """Overwrite the dimension with each customer's status intervals and gapless surrogate keys."""
    intervals = activity.status_intervals(
        *_get_orders_and_customers(sales), month_index_range(first_year, last_year)
    )
    with scratch(star.spark, "status") as store:
        dimension = number_rows(
            intervals, ["customer_key", "valid_from"], "status_sk", store
        )
        star.save(STATUS_DIMENSION, dimension)
    star.analyze(STATUS_DIMENSION)
    return star.read(STATUS_DIMENSION)


def backfill_monthly_snapshot(
    sales: Mirror | Star,
    star: Namespace,
    first_year: int = FIRST_STATUS_YEAR,
    last_year: int = LAST_STATUS_YEAR,
    reload_years: Collection[int] = (),
) -> DataFrame:
    """Backfill the monthly snapshot, writing one yearly partition at a time.

    Completed years are skipped unless listed in ``reload_years``, so a restart resumes with the
    incomplete years and reloading one year does not affect the others. Sales are joined and
    aggregated into month ranges only once; each year then expands those ranges without a shuffle.
    """
    years = range(first_year, last_year + 1)
    months = month_index_range(first_year, last_year)
    runs = activity.activity_runs(*_get_orders_and_customers(sales), months)
    folder = Folder(star.spark, star.path(MONTHLY_SNAPSHOT))
    pending = [
        y
        for y in years
        if y in reload_years or not folder.exists(f"snapshot_year={y}/_SUCCESS")
    ]
    with (
        staged(runs, "activity_runs") if len(pending) > 1 else nullcontext(runs)
    ) as staged_runs:
        for num_written, year in enumerate(pending, start=1):
            snapshot = activity.monthly_snapshot(
                staged_runs, month_index_range(year, year)
            )
            snapshot.write.option(_SUCCESS_MARKER_CONF, True).parquet(
                f"{folder.root}/snapshot_year={year}",
                "overwrite",
                compression=COMPRESSION,
            )
            logger.info(
                "snapshot of %d written, %d of %d years",
                year,
                num_written,
                len(pending),
            )

    schema_ddl = activity.monthly_snapshot(runs, months).schema.toNullable().toDDL()
    star.register(
        MONTHLY_SNAPSHOT,
        f"{schema_ddl}, snapshot_year int",
        partition_by=["snapshot_year"],
    )
    completed = [
        marker.split("/")[0] for marker in folder.matching("snapshot_year=*/_SUCCESS")
    ]
    star.add_partitions(
        MONTHLY_SNAPSHOT,
        {f"{folder.root}/{name}": dict([name.split("=")]) for name in completed},
    )
    star.refresh(MONTHLY_SNAPSHOT)
    logger.info("the snapshot has %d rows", star.analyze(MONTHLY_SNAPSHOT))
    return star.read(MONTHLY_SNAPSHOT).drop("snapshot_year")


def _get_orders_and_customers(sales: Mirror | Star) -> tuple[DataFrame, DataFrame]:
    if isinstance(sales, Mirror):
        return order_totals(sales), dim_customer(sales.customer)
    if sales.dimensions.keeps_history:
        raise ValueError(
            "activity is judged on customers as they are today, so on a type 1 star"
        )
    return sales.orders(), sales.dimensions.customer
