"""Versioned net revenue formulas and the impact of switching between them.

The fact table stores only inputs shared by all versions, so a new formula needs no backfill.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from dimlake.functions.money import percent_of, round_to_cents, total
from dimlake.plans.dimensions import IN_CALENDAR, Dimensions
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import order_totals

COMMISSION_TYPE = "decimal(5,4)"

# Agreed supplier commission rate: 3% to 12%, based on the last digit of the supplier key.
COMMISSION_RATE = f"CAST((supplier_key % 10 + 3) * 0.01 AS {COMMISSION_TYPE})"

# Unrounded net revenue per sale for each version, as SQL over fact and supplier columns.
NET_REVENUE_FORMULAS = {
    "v1": "CAST(net_revenue AS decimal(24,8))",
    "v2": "CAST(net_revenue * (1 - commission) AS decimal(24,8))",
}

V2_TOTAL_TYPE = "decimal(34,8)"


def with_commission(dimensions: Dimensions) -> Dimensions:
    """Return the dimensions with a ``commission`` column added to the supplier dimension."""
    supplier = dimensions.supplier.selectExpr("*", f"{COMMISSION_RATE} AS commission")
    return replace(dimensions, supplier=supplier)


def order_totals_with_v2(
    mirror: Mirror, dimensions: Dimensions | None = None
) -> DataFrame:
    """Return order totals with both ``net_revenue`` (v1) and ``revenue_v2``."""
    dimensions = with_commission(dimensions or Dimensions.of(mirror))
    return order_totals(mirror, dimensions, {"revenue_v2": NET_REVENUE_FORMULAS["v2"]})


def total_impact(sales: DataFrame) -> DataFrame:
    """Return one revenue total per ``series``: ``v1``, ``v2`` and ``difference`` (v2 - v1)."""
    amounts = _sum_revenue_versions(sales).select(
        round_to_cents("v1").alias("v1"),
        round_to_cents("v2").alias("v2"),
        round_to_cents("v2 - v1").alias("difference"),
    )
    return amounts.unpivot([], amounts.columns, "series", "amount")


def yearly_impact(sales: DataFrame) -> DataFrame:
    """Return both totals per year and their ``gap`` (v1 - v2) as an amount and percentage of v1."""
    sales_with_year = sales.filter(IN_CALENDAR).withColumn(
        "order_year", year("order_date")
    )
    return _sum_revenue_versions(sales_with_year, "order_year").select(
        "order_year",
        round_to_cents("v1").alias("revenue_v1"),
        round_to_cents("v2").alias("revenue_v2"),
        round_to_cents("v1 - v2").alias("gap"),
        percent_of("v1 - v2", "v1").alias("gap_pct"),
    )


def _sum_revenue_versions(sales: DataFrame, *group_keys: str) -> DataFrame:
    return sales.groupBy(*group_keys).agg(
        total("net_revenue").alias("v1"),
        F.sum("revenue_v2").cast(V2_TOTAL_TYPE).alias("v2"),
    )
