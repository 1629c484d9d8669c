"""Dashboard usage and latency reports from the warehouse query log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    row_number,
    substring,
    when,
)

from dimlake.functions.dates import elapsed_ms
from dimlake.functions.sql import once
from dimlake.functions.text import contains_ignore_case

SYSTEM_USER = 1
DASHBOARD_TARGET_MS = 5000


def dashboard_queries(query_log: DataFrame) -> DataFrame:
    """Return user dashboard queries with ``strategy`` (aggregate or fact) and ``duration_ms``."""
    is_star_join = contains_ignore_case(
        "querytxt", "dim_customer"
    ) & contains_ignore_case("querytxt", "dim_geography")
    strategy = (
        when(contains_ignore_case("querytxt", "explain"), None)
        .when(contains_ignore_case("querytxt", "mv_dashboard"), "aggregate")
        .when(is_star_join, "fact")
    )
    return (
        query_log.filter(col("userid") > SYSTEM_USER)
        .select("*", once(strategy=strategy))
        .filter("strategy IS NOT NULL")
        .withColumn("duration_ms", elapsed_ms("starttime", "endtime"))
    )


def latest_dashboard_queries(
    query_log: DataFrame,
    now: Column,
    lookback: timedelta = timedelta(hours=1),
    limit: int = 20,
) -> DataFrame:
    """Return the latest ``limit`` dashboard queries that started after ``now - lookback``.

    Each task keeps only its local top N, so at most ``limit`` rows reach the unpartitioned window.
    """
    latest_first = [desc("starttime"), desc("query_id")]
    recent_queries = dashboard_queries(
        query_log.filter(col("starttime") > now - lit(lookback))
    )
    return (
        recent_queries.orderBy(latest_first)
        .limit(limit)
        .select(
            "query_id",
            row_number().over(Window.orderBy(latest_first)).alias("recency"),
            "strategy",
            "starttime",
            "duration_ms",
            substring("querytxt", 1, 80).alias("snippet"),
        )
    )


def hourly_latency(
    query_log: DataFrame, target_ms: int = DASHBOARD_TARGET_MS
) -> DataFrame:
    """Return completed query counts, over-target counts and latency per strategy and hour.

    Percentiles are approximated with a mergeable sketch to avoid sorting a peak hour in one task.
    """
    return (
        dashboard_queries(query_log.filter("endtime IS NOT NULL"))
        .selectExpr(
            "*",
            "CAST(date(starttime) AS timestamp_ntz) "
            "+ make_dt_interval(0, hour(starttime)) AS start_hour",
        )
        .groupBy("strategy", "start_hour")
        .agg(
            count("*").alias("query_count"),
            count_if(col("duration_ms") > target_ms).alias("over_target"),
            F.max("duration_ms").alias("max_ms"),
            percentile_approx("duration_ms", [0.5, 0.95]).alias("percentiles"),
        )
        .selectExpr(
            "* EXCEPT (percentiles)",
            "percentiles[0] AS p50_ms",
            "percentiles[1] AS p95_ms",
        )
    )
