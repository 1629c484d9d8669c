"""Reconcile three models on a reference query: net revenue by region for one segment and year.

The mirror and the type 1 star both use the customer's current segment, so a difference between
them means the star's load dropped lines. The type 2 star uses the segment as of the order date,
so it is expected to differ once customers have been reclassified.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from dimlake.functions.dates import in_years
from dimlake.functions.money import (
    TOTAL_TYPE,
    format_amount,
    percent_of,
    round_to_cents,
    total,
)
from dimlake.operators.joins import join_valid_at
from dimlake.plans.dimensions import IN_CALENDAR
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import NET_REVENUE, Star


@dataclass(frozen=True)
class RevenueFilter:
    """The order year and customer segment to report revenue for."""

    year: int
    segment: str


def regional_revenue_from_mirror(mirror: Mirror, filters: RevenueFilter) -> DataFrame:
    """Aggregate net revenue, lines and customers by region, even for unknown products/suppliers."""
    orders = (
        mirror.orders.join(mirror.customer, expr("o_custkey = c_custkey"))
        .join(mirror.nation, expr("c_nationkey = n_nationkey"))
        .join(mirror.region, expr("n_regionkey = r_regionkey"))
    )
    lines = mirror.lineitem.join(orders, expr("l_orderkey = o_orderkey")).selectExpr(
        "o_orderdate AS order_date",
        "c_mktsegment AS segment",
        "c_custkey AS customer_key",
        "r_name AS region",
        f"{NET_REVENUE} AS net_revenue",
    )
    return _aggregate_by_region(lines, filters)


def regional_revenue_from_star(star: Star, filters: RevenueFilter) -> DataFrame:
    """Aggregate net revenue, lines and customers by region from a type 1 or type 2 star."""
    filtered_star = star.between(date(filters.year, 1, 1), date(filters.year + 1, 1, 1))
    return _aggregate_by_region(filtered_star.sales(), filters)


def compare_with_mirror(
    mirror: Mirror, star: Star, filters: RevenueFilter
) -> DataFrame:
    """Return a star's regional revenue and ``difference`` from the mirror (amount and percent)."""
    difference = col("net_revenue") - col("mirror_revenue")
    return (
        regional_revenue_from_star(star, filters)
        .join(
            _select_revenue_as(
                regional_revenue_from_mirror(mirror, filters), "mirror_revenue"
            ),
            "region",
        )
        .withColumn("difference", round_to_cents(difference))
        .withColumn("difference_pct", percent_of(difference, "mirror_revenue", 4))
    )


def reconcile(
    mirror: Mirror, star: Star, history_star: Star, filters: RevenueFilter
) -> DataFrame:
    """Compare revenue and assign a ``verdict`` for each region present in all three models."""
    return (
        _select_revenue_as(regional_revenue_from_mirror(mirror, filters), "n1_oltp")
        .join(
            _select_revenue_as(regional_revenue_from_star(star, filters), "n2_star"),
            "region",
        )
        .join(
            _select_revenue_as(
                regional_revenue_from_star(history_star, filters), "n3_scd2"
            ),
            "region",
        )
        .select(
            "*",
            round_to_cents("n2_star - n1_oltp").alias("star_diff"),
            round_to_cents("n3_scd2 - n1_oltp").alias("scd2_diff"),
            percent_of("n3_scd2 - n1_oltp", "n1_oltp", 4).alias("scd2_pct"),
            expr(
                "CASE WHEN n2_star != n1_oltp THEN 'review_load' "
                "WHEN n3_scd2 = n1_oltp THEN 'all_equal' ELSE 'expected' END AS verdict"
            ),
        )
    )


def executive_summary(
    mirror: Mirror, history_star: Star, filters: RevenueFilter, region: str
) -> DataFrame:
    """Build a five-line business summary of a region's revenue by current vs. historic segment."""
    revenues = (
        _select_revenue_as(regional_revenue_from_mirror(mirror, filters), "today")
        .unionByName(
            _select_revenue_as(
                regional_revenue_from_star(history_star, filters), "historic"
            ),
            allowMissingColumns=True,
        )
        .filter(col("region") == region)
        .selectExpr("max(today) AS today", "max(historic) AS historic")
    )

    def format_line(label: str, amount: Column | None = None, unit: str = "") -> Column:
        amount_text = (
            lit(None).cast("string") if amount is None else format_amount(amount)
        )
        value_text = coalesce(concat(amount_text, lit(unit)), lit("not available"))
        line_text = (
            lit(label) if amount is None else concat(lit(f"{label}: "), value_text)
        )
        return struct(amount_text.alias("amount_text"), line_text.alias("line_text"))

    lines = array(
        format_line(
            f"Net revenue of segment {filters.segment} in {region}, {filters.year}"
        ),
        format_line("By the segment that customers have today", col("today")),
        format_line("By the segment that they had when they ordered", col("historic")),
        format_line(
            "The second differs from the first by",
            percent_of("historic - today", "today"),
            "%",
        ),
        format_line(
            "Recommendation: report past years by the segment at order time, because that figure "
            "does not move when customers are reclassified."
        ),
    )
    return revenues.select(posexplode(lines)).selectExpr("pos + 1 AS line_no", "col.*")


def segment_migration(history: DataFrame, segment: str) -> DataFrame:
    """Count changes and distinct customers per movement: ``left``, ``joined``, ``all_changes``."""
    was_in_segment = col("mktsegment_old") == segment
    is_in_segment = col("mktsegment_new") == segment
    movements = {
        "left": was_in_segment & ~is_in_segment,
        "joined": is_in_segment & ~was_in_segment,
        "all_changes": lit(True),
    }
    per_customer = history.groupBy("c_custkey").agg(
        *[count_if(condition).alias(name) for name, condition in movements.items()]
    )
    totals = [
        expr(
            f"struct('{name}' AS movement, coalesce(sum(`{name}`), 0) AS change_count, "
            f"count_if(`{name}` > 0) AS customer_count)"
        )
        for name in movements
    ]
    return per_customer.agg(array(totals).alias("totals")).select(inline("totals"))


def attribution_drift(sales: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Compare revenue by current and order-time segment, per year, region and segment.

    Each sale is attributed to both segments in a single pass.
    """
    versions = customer_history.selectExpr(
        "customer_key", "segment AS historic_segment", "valid_from", "valid_to"
    )
    segment_pairs = (
        join_valid_at(sales.filter(IN_CALENDAR), versions, "customer_key", "order_date")
        .groupBy(
            F.year("order_date").alias("order_year"),
            "region",
            "segment",
            "historic_segment",
        )
        .agg(total("net_revenue").alias("revenue"))
    )
    return (
        segment_pairs.selectExpr(
            "order_year",
            "region",
            "inline(array(struct(segment, revenue AS today, 0 AS historic), "
            "struct(historic_segment AS segment, 0 AS today, revenue AS historic)))",
        )
        .groupBy("order_year", "region", "segment")
        .agg(
            total("today").alias("current_revenue"),
            total("historic").alias("historic_revenue"),
        )
        .selectExpr(
            "*", f"CAST(historic_revenue - current_revenue AS {TOTAL_TYPE}) AS drift"
        )
    )


def _aggregate_by_region(lines: DataFrame, filters: RevenueFilter) -> DataFrame:
    return (
        lines.filter(
            in_years("order_date", filters.year) & (col("segment") == filters.segment)
        )
        .groupBy("region")
        .agg(
            round_to_cents("sum(net_revenue)").alias("net_revenue"),
            expr("count(*) AS line_count"),
            expr("count(DISTINCT customer_key) AS customer_count"),
        )
    )


def _select_revenue_as(regional_revenue: DataFrame, alias: str) -> DataFrame:
    return regional_revenue.selectExpr("region", f"net_revenue AS {alias}")
