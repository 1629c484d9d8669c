"""Customer activity, modelled both as a type 2 dimension and as a monthly snapshot.

The dimension covers every customer and supports point-in-time queries. The snapshot covers only
customers with at least one order and has measures for trend analysis. Their active counts match.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    expr,
    lit,
    trunc,
    when,
)

from dimlake.functions.dates import (
    END_OF_TIME,
    date_from_key,
    date_key,
    in_years,
    month_index,
    month_start,
)
from dimlake.operators.joins import join_valid_at
from dimlake.operators.periods import expand_runs, trailing_presence, trailing_sums
from dimlake.operators.scd import scd2_as_of

# Years for which monthly status is computed. The calendar's first year is only used for lookback.
FIRST_STATUS_YEAR = 1993
LAST_STATUS_YEAR = 1998


@dataclass(frozen=True)
class ActivityRule:
    """Active customers ordered in the preceding ``months`` and have a balance above a threshold."""

    months: int = 12
    balance_above: int = -5000


STANDARD_RULE = ActivityRule()


def activity_runs(
    order_totals: DataFrame,
    customers: DataFrame,
    months: range,
    rule: ActivityRule = STANDARD_RULE,
) -> DataFrame:
    """Build the run-length encoded snapshot: per buyer, runs of months with equal trailing sums."""
    orders = order_totals.select(
        "customer_key",
        month_index("order_date").alias("month"),
        lit(1).alias("orders"),
        col("net_revenue").alias("revenue"),
    )
    return (
        trailing_sums(
            orders, "customer_key", "month", ["orders", "revenue"], months, rule.months
        )
        .join(
            customers.select("customer_key", "customer_sk", "balance"), "customer_key"
        )
        .selectExpr(
            "* EXCEPT (customer_key, balance)",
            f"orders > 0 AND balance > {rule.balance_above} AS is_active",
        )
    )


def monthly_snapshot(runs: DataFrame, months: range) -> DataFrame:
    """Expand the output of ``activity_runs`` to one row per buyer and month."""
    measures = runs.selectExpr(
        "* EXCEPT (orders, revenue)",
        "int(orders) AS orders_12m",
        "CAST(revenue AS decimal(18,2)) AS revenue_12m",
    )
    return expand_runs(measures, months).selectExpr(
        "int(period div 12 * 10000 + (period % 12 + 1) * 100 + 1) AS date_sk",
        "customer_sk",
        "is_active",
        "orders_12m",
        "revenue_12m",
    )


def status_intervals(
    order_totals: DataFrame,
    customers: DataFrame,
    months: range,
    rule: ActivityRule = STANDARD_RULE,
) -> DataFrame:
    """Return one row per customer and interval of unchanged status; the last is open-ended."""
    purchases = order_totals.select(
        col("customer_key").alias("buyer_key"), month_index("order_date").alias("month")
    )
    presence = trailing_presence(purchases, "buyer_key", "month", months, rule.months)
    activity = presence.withColumnRenamed("is_present", "is_active")
    # A customer with no orders, or whose balance is too low, gets a single inactive interval.
    join_condition = expr(
        f"customer_key = buyer_key AND balance > {rule.balance_above}"
    )
    runs = customers.join(activity, join_condition, "left").fillna(
        {"is_active": False, "first_period": months[0], "last_period": months[-1]}
    )
    is_current = col("last_period") == months[-1]
    last_day = F.last_day(month_start("last_period"))
    return runs.select(
        *customers.drop("customer_sk").columns,
        "is_active",
        month_start("first_period").alias("valid_from"),
        when(is_current, END_OF_TIME).otherwise(last_day).alias("valid_to"),
        is_current.alias("is_current"),
    )


def active_on_date(
    status: DataFrame, snapshot: DataFrame, as_of_date: date
) -> DataFrame:
    """Count active and inactive customers on ``as_of_date``, with one row per model."""

    def count_by_status(model: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{model}' AS model",
            f"DATE '{as_of_date}' AS status_date",
            "count_if(is_active) AS active_customers",
            "count_if(NOT is_active) AS inactive_customers",
        )

    month_snapshot = snapshot.filter(
        col("date_sk") == date_key(lit(as_of_date.replace(day=1)))
    )
    return count_by_status("status_dimension", scd2_as_of(status, as_of_date)).union(
        count_by_status("monthly_snapshot", month_snapshot)
    )


def active_by_month(snapshot: DataFrame) -> DataFrame:
    """Count the active customers in each month of the snapshot."""
    counts = snapshot.groupBy("date_sk").agg(
        count_if("is_active").alias("active_customers")
    )
    year_month = date_format(date_from_key("date_sk"), "yyyy-MM")
    return counts.select(year_month.alias("year_month"), "active_customers")


def long_term_active(runs: DataFrame, min_months: int = 24) -> DataFrame:
    """Count the customers whose active ``activity_runs`` total at least ``min_months``."""
    months = expr("sum(last_period - first_period + 1) AS months")
    active = runs.filter("is_active").groupBy("customer_sk").agg(months)
    return active.agg(
        count_if(col("months") >= min_months).alias("long_term_customers")
    )


def active_shipped_by_month(
    sale_lines: DataFrame, status: DataFrame, year: int
) -> DataFrame:
    """Count, per month of ``year``, the customers with a shipment dated while they were active."""
    shipments = (
        sale_lines.filter(in_years("ship_date", year))
        .select("customer_key", trunc("ship_date", "month").alias("ship_month"))
        .distinct()
    )
    return (
        join_valid_at(
            shipments, status.filter("is_active"), "customer_key", "ship_month"
        )
        .groupBy("ship_month")
        .agg(count("*").alias("active_customers"))
    )
