"""Temporary views that expose the source tables and sales models to Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from dimlake.functions.dates import month_index_range
from dimlake.operators.scd import scd2_as_of
from dimlake.plans import activity, revenue
from dimlake.plans.dimensions import dim_date
from dimlake.plans.metrics import with_commission
from dimlake.plans.mirror import MIRROR_TABLES, Mirror
from dimlake.plans.star import Star, order_totals
from dimlake.sources.files import Folder
from dimlake.sources.schemas import TABLES
from dimlake.sources.tables import read_table, table_path

_CUSTOMER_ATTRIBUTES = (
    "customer_sk",
    "customer_key",
    "name",
    "segment",
    "balance",
    "nation_key",
)


def star_views(star: Star, orders: DataFrame) -> dict[str, DataFrame]:
    """Map view names to star tables, the dashboard and both activity models over ``orders``."""
    dimensions = with_commission(star.dimensions)
    customers = (
        scd2_as_of(dimensions.customer)
        if dimensions.keeps_history
        else dimensions.customer
    )
    months = month_index_range(activity.FIRST_STATUS_YEAR, activity.LAST_STATUS_YEAR)
    inputs = orders, customers.select(*_CUSTOMER_ATTRIBUTES), months
    return {
        "dim_date": dim_date(orders.sparkSession),
        "dim_customer": dimensions.customer,
        "dim_product": dimensions.product,
        "dim_supplier": dimensions.supplier,
        "dim_geography": dimensions.geography,
        "fact_sales": star.fact,
        "dim_customer_status": activity.status_intervals(*inputs),
        "fact_customer_monthly": activity.monthly_snapshot(
            activity.activity_runs(*inputs), months
        ),
        "executive_dashboard": revenue.dashboard_view(
            revenue.monthly_revenue(star.sales())
        ),
    }


def model_views(mirror: Mirror, history: DataFrame) -> dict[str, DataFrame]:
    """Return ``star_views`` plus the SCD Type 2 views, built lazily from the mirror."""
    history_star = Star.of(mirror, history)
    return star_views(Star.of(mirror), order_totals(mirror)) | {
        "dim_customer_history": history_star.dimensions.customer,
        "fact_sales_history": history_star.fact,
    }


def register_star(spark: SparkSession, star_dir: str) -> None:
    """Register ``star_views`` as temporary views over the star schema stored in ``star_dir``."""
    star = Star.read(spark, star_dir)
    for name, df in star_views(star, star.orders()).items():
        df.createOrReplaceTempView(name)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the source tables and models as temporary views, and return the view names."""
    existing_tables = [
        name for name in TABLES if Folder(spark, table_path(data_dir, name)).exists()
    ]
    views = {name: read_table(spark, data_dir, name) for name in existing_tables}
    if {*MIRROR_TABLES.values(), "customer_history"} <= set(views):
        views |= model_views(Mirror.read(spark, data_dir), views["customer_history"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
