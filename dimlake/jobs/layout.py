"""Change and benchmark the physical layout of the sales fact table without modifying its data."""

import math
import statistics
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from dimlake.errors import CheckFailed, DimlakeError
from dimlake.jobs.star_load import FACT, read_star
from dimlake.operators import checks
from dimlake.operators.distribution import cluster_by_zorder
from dimlake.plans import revenue
from dimlake.plans.mirror import Mirror
from dimlake.plans.query_log import DASHBOARD_TARGET_MS
from dimlake.plans.star import Star
from dimlake.sources.catalog import Namespace
from dimlake.sources.layout import Layout
from dimlake.sources.tables import create_local_df
from dimlake.workspace import materialize, make_unique_name

CUSTOMER_JOIN_LAYOUT = Layout(distribute_by="customer_sk", sort_by=("date_sk",))
DASHBOARD_LAYOUT = Layout(
    range_by=("date_sk", "geography_sk", "order_number"),
    sort_by=("date_sk", "geography_sk"),
)

# A row's physical position. It distinguishes exact duplicates and is stable across task retries.
ROW_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")

ROWS_PER_BUCKET = 4_000_000

# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
_SALTS_PER_BUCKET = 4
_CANDIDATES_PER_SALT = 8


def backup_table_name(table: str) -> str:
    return f"{table}_backup"


def rebuild(namespace: Namespace, table: str, layout: Layout) -> str:
    """Write a copy of a table with a new layout, validate its row count, and return its name."""
    rebuilt = make_unique_name(table)
    namespace.save(rebuilt, namespace.read(table), layout)
    checks.require_count(
        rebuilt, namespace.analyze(rebuilt), namespace.read(table).count()
    )
    return rebuilt


def rebuild_interleaved(
    namespace: Namespace,
    table: str,
    columns: Sequence[str],
    spread_by: Sequence[str] = ROW_POSITION_COLUMNS,
) -> str:
    """Like ``rebuild``, but Z-order the copy so filters on any of ``columns`` benefit equally."""
    rebuilt = make_unique_name(table)
    df = namespace.read(table).withColumn("_spread", xxhash64(*spread_by))
    namespace.save(rebuilt, cluster_by_zorder(df, columns, ["_spread"]).drop("_spread"))
    checks.require_count(
        rebuilt, namespace.analyze(rebuilt), namespace.read(table).count()
    )
    return rebuilt


def promote_table(namespace: Namespace, table: str, rebuilt: str) -> None:
    """Swap in a rebuilt table, keeping the original as ``<table>_backup``.

    Tables are only renamed, and any existing backup is kept under a unique name. If the swap is
    interrupted between renames, calling this again completes it.
    """
    if not namespace.has(rebuilt):
        raise DimlakeError(f"there is no table {rebuilt} to promote")
    if namespace.has(table):
        if namespace.has(backup_table_name(table)):
            namespace.rename(
                backup_table_name(table), make_unique_name(backup_table_name(table))
            )
        namespace.rename(table, backup_table_name(table))
    namespace.rename(rebuilt, table)


def roll_back(namespace: Namespace, table: str) -> None:
    """Restore a table from its backup, keeping the rebuilt table under a unique name."""
    if not namespace.has(backup_table_name(table)):
        raise DimlakeError(f"{table} has no backup")
    if namespace.has(table):
        namespace.rename(table, make_unique_name(f"{table}_withdrawn"))
    namespace.rename(backup_table_name(table), table)


def count_lines_per_customer(mirror: Mirror) -> DataFrame:
    """Return the ``count`` of order lines per SCD type 1 ``customer_sk``, including non-sales.

    Uses a union and an aggregation instead of joining lines to orders, so only per-order counts
    are shuffled and no sort is needed.
    """
    lines = mirror.lineitem.selectExpr(
        "l_orderkey AS o_orderkey", "NULL AS o_custkey", "1 AS n"
    )
    orders = mirror.orders.selectExpr("o_orderkey", "o_custkey", "0 AS n")
    return (
        lines.unionByName(orders)
        .groupBy("o_orderkey")
        .agg(F.max("o_custkey").alias("customer_sk"), F.sum("n").alias("n"))
        .groupBy("customer_sk")
        .agg(F.sum("n").alias("count"))
    )


def store_colocated(
    star: Star,
    namespace: Namespace,
    max_fact_rows: int,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_customer_rows: DataFrame | None = None,
) -> None:
    """Write the fact table and customer dimension bucketed by the salted key ``customer_share``.

    Each bucket is read by a single task, so no customer should dominate one. A customer's orders
    are spread over as many salt values as needed to avoid skew (one for nearly all customers), and
    its dimension row is replicated once per salt.

    ``max_customer_rows`` is an upper bound on the ``count`` of sales per ``customer_sk``, used only
    to choose the number of salts. If omitted, the counts are computed from the fact table, which
    runs its joins twice unless it is materialized.
    """
    if max_customer_rows is None:
        max_customer_rows = star.fact.groupBy("customer_sk").count()
    parallelism = namespace.spark.sparkContext.defaultParallelism
    num_buckets = min(
        max(math.ceil(max_fact_rows / rows_per_bucket), parallelism), _MAX_BUCKETS
    )
    salt_size = max_fact_rows // (num_buckets * _SALTS_PER_BUCKET) + 1
    salt_counts = max_customer_rows.selectExpr(
        "customer_sk", f"ceil(count / {salt_size}) AS shares"
    )
    # Rows are shuffled with just the salt value; the full key is built within each bucket.
    key_sql = "concat_ws('/', customer_sk, customer_share)"
    salted_layout = Layout(
        "customer_share", ("customer_share",), num_buckets, key_sql=key_sql
    )
    # Safe to broadcast: fewer than num_buckets * _SALTS_PER_BUCKET customers need multiple salts.
    skewed_customers = _assign_salt_values(
        salt_counts.filter("shares > 1"), salted_layout
    )
    skewed_customers = broadcast(materialize(skewed_customers, "heavy_customers"))

    def save_salted(table: str, df: DataFrame, salt_sql: str) -> None:
        joined = df.join(skewed_customers, "customer_sk", "left")
        salted = joined.select(*df.columns, expr(salt_sql).alias("customer_share"))
        namespace.save(table, salted, salted_layout)

    save_salted(
        "dim_customer", star.dimensions.customer, "explode(coalesce(numbers, array(0)))"
    )
    save_salted(
        FACT,
        star.fact,
        "coalesce(numbers[pmod(xxhash64(order_number), size(numbers))], 0)",
    )


def _assign_salt_values(customers: DataFrame, layout: Layout) -> DataFrame:
    """Return ``shares`` salt values per customer as ``numbers``, preferring distinct buckets.

    Consecutive salts would often hash to the same bucket, leaving one task with several of them.
    """
    candidates = explode(sequence(lit(0), col("shares") * _CANDIDATES_PER_SALT - 1))
    bucket_window = Window.partitionBy("customer_sk", layout.bucket()).orderBy(
        "customer_share"
    )
    customer_window = Window.partitionBy("customer_sk").orderBy(
        "place_in_bucket", "customer_share"
    )
    return (
        customers.withColumn("customer_share", candidates)
        .withColumn("place_in_bucket", row_number().over(bucket_window))
        .withColumn("choice", row_number().over(customer_window))
        .filter("choice <= shares")
        .groupBy("customer_sk")
        .agg(sort_array(collect_list("customer_share")).alias("numbers"))
    )


def colocated_statements(namespace: Namespace) -> DataFrame:
    """Build customer statements from the ``store_colocated`` tables without shuffling them."""
    return revenue.customer_statements(
        namespace.read(FACT), namespace.read("dim_customer")
    )


def benchmark_dashboard(star: Namespace, runs: int = 3) -> DataFrame:
    """Time the dashboard on the original fact table, a reclustered copy and a stored aggregate."""
    reclustered_table = rebuild(star, FACT, DASHBOARD_LAYOUT)
    aggregate_table = make_unique_name(revenue.DASHBOARD.name)
    star.save(aggregate_table, revenue.DASHBOARD.compute(read_star(star).sales()))

    def build_dashboard(fact_table: str) -> DataFrame:
        return revenue.dashboard_view(
            revenue.monthly_revenue(read_star(star, fact_table).sales())
        )

    queries = {
        "original_fact": lambda: build_dashboard(FACT),
        "reclustered_fact": lambda: build_dashboard(reclustered_table),
        "stored_aggregate": lambda: revenue.dashboard_view(star.read(aggregate_table)),
    }
    return benchmark_queries(star.spark, queries, DASHBOARD_TARGET_MS / 1000, runs)


def benchmark_queries(
    spark: SparkSession,
    queries: Mapping[str, Callable[[], DataFrame]],
    target_seconds: float,
    runs: int,
) -> DataFrame:
    """Time equivalent queries and compare each one's median runtime with a target.

    Queries run round-robin to avoid warm-up bias, and must all return the same result.
    """
    durations: dict[str, list[float]] = {name: [] for name in queries}
    checksums = set()
    for _ in range(runs):
        for name, query in queries.items():
            start_time = time.perf_counter()
            checksums.add(
                query().selectExpr("count(*) AS rows", "bit_xor(xxhash64(*))").first()
            )
            durations[name].append(time.perf_counter() - start_time)
    if len(checksums) != 1:
        raise CheckFailed(f"the alternatives {list(queries)} give different answers")
    result_rows = checksums.pop().rows
    timings = [
        (
            name,
            runs,
            statistics.median(times),
            min(times),
            max(times),
            result_rows,
            target_seconds,
        )
        for name, times in durations.items()
    ]
    schema = (
        "strategy string, runs int, median_seconds double, fastest_seconds double, "
        "slowest_seconds double, result_rows bigint, target_seconds double"
    )
    meets_target = col("median_seconds") <= col("target_seconds")
    return create_local_df(spark, timings, schema).withColumn(
        "meets_target", meets_target
    )
