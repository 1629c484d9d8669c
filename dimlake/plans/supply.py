"""Supply chain metrics: order fulfilment and days of stock cover."""

from calendar import isleap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, expr, when

from dimlake.functions.dates import in_years
from dimlake.functions.money import TOTAL_TYPE, round_to_cents
from dimlake.operators.analytics import drill_across
from dimlake.operators.changes import INSERT, UPDATE, MergeClause
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import NET_REVENUE, Star

# Order metric -> (aggregate over its lines, template that merges the target and source values).
_PROGRESS_AGGREGATES = {
    "first_ship_date": ("min(l_shipdate)", "least({}, {})"),
    "last_ship_date": ("max(l_shipdate)", "greatest({}, {})"),
    "last_receipt_date": ("max(l_receiptdate)", "greatest({}, {})"),
    "last_loaded_on": ("max(loaded_on)", "greatest({}, {})"),
    "line_count": ("count(*)", "{} + {}"),
    "late_lines": ("count_if(l_receiptdate > l_commitdate)", "{} + {}"),
    "returned_lines": ("count_if(l_returnflag = 'R')", "{} + {}"),
    "net_revenue": (f"CAST(sum({NET_REVENUE}) AS {TOTAL_TYPE})", "{} + {}"),
}

PROGRESS_MERGE_CLAUSES = (
    MergeClause(
        UPDATE,
        assignments={
            name: merge_template.format(f"target.{name}", f"source.{name}")
            for name, (_, merge_template) in _PROGRESS_AGGREGATES.items()
        },
    ),
    MergeClause(INSERT),
)


def order_progress(mirror: Mirror) -> DataFrame:
    """Aggregate milestones and totals per order and ``arrival_year``, excluding orphan lines."""
    orders = mirror.orders.selectExpr(
        "o_orderkey AS order_number",
        "o_custkey AS customer_key",
        "o_orderdate AS order_date",
    )
    progress = mirror.lineitem.groupBy(
        col("l_orderkey").alias("order_number"),
        F.year("loaded_on").alias("arrival_year"),
    ).agg(
        *[
            expr(agg_expr).alias(name)
            for name, (agg_expr, _) in _PROGRESS_AGGREGATES.items()
        ]
    )
    return orders.join(progress, "order_number")


def with_lead_times(fulfilment: DataFrame) -> DataFrame:
    """Add lead times in days from the order date to the first shipment and the latest receipt."""
    return fulfilment.withColumns(
        {
            "days_to_ship": date_diff("first_ship_date", "order_date"),
            "days_to_receive": date_diff("last_receipt_date", "order_date"),
        }
    )


def stock_cover(star: Star, offers: DataFrame, year: int) -> DataFrame:
    """Return current stock, units sold in ``year`` and days of cover at that rate, per brand.

    Stock and sales are facts at different grains with a conformed product dimension. Stock is
    semi-additive: it is summed across products and suppliers, but never over time.
    """
    stock = offers.groupBy(col("ps_partkey").alias("product_key")).agg(
        F.sum("ps_availqty").alias("stock_units"),
        round_to_cents("sum(ps_availqty * ps_supplycost)").alias("stock_value"),
    )
    annual_sales = (
        star.fact.filter(in_years("order_date", year))
        .groupBy("product_sk")
        .agg(round_to_cents("sum(quantity)").alias("sold_units"))
    )
    products = star.dimensions.product
    facts = [
        (stock.join(products, "product_key"), ["stock_units", "stock_value"]),
        (annual_sales.join(products, "product_sk"), ["sold_units"]),
    ]
    daily_sales = col("sold_units").cast("double") / (365 + isleap(year))
    return drill_across(facts, ["manufacturer", "brand"]).withColumn(
        "days_of_cover", when(daily_sales > 0, col("stock_units") / daily_sales)
    )
