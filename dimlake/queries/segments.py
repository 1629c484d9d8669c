"""Customer segment changes: SCD type 1 and type 2 dimensions, and the impact on revenue."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first

from dimlake.jobs import customer_changes
from dimlake.jobs.star_load import store_customer_history
from dimlake.lake import LakeTable
from dimlake.operators import scd
from dimlake.plans import anchor
from dimlake.plans.dimensions import (
    CUSTOMER_SCD_CONFIG,
    SEGMENTS,
    Dimensions,
    dim_customer,
    dim_customer_history,
    segment_changes,
)
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import BY_ORDER_YEAR, fact_revenue, order_totals
from dimlake.queries.common_sql import (
    CUSTOMER_VERSIONS,
    IN_CALENDAR,
    SALES,
    VERSION_KEY,
    historic_segment,
)
from dimlake.sources.catalog import Namespace
from dimlake.sources.tables import read_table
from dimlake.workspace import make_unique_folder_path

LOADED_BEFORE_CUTOFF = "loaded_on < DATE '1998-01-01'"


def _customers_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    customers = read_table(spark, data_dir, "oltp_customer")
    return customers, read_table(spark, data_dir, "customer_history")


def reclassify_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new segments to a deterministic 5% sample of customers and return the changes."""
    customers = read_table(spark, data_dir, "oltp_customer")
    return customer_changes.reclassify_customers(
        customers, make_unique_folder_path(spark, "reclassified")
    )


def _seeded_hash_sql(salt: str) -> str:
    return f"('0x' || md5('42:{salt}:' || c_custkey)[:15])::BIGINT"


RECLASSIFY_SAMPLE_SQL = f"""
SELECT c_custkey, c_mktsegment AS mktsegment_old,
       alternatives[{_seeded_hash_sql("value")} % len(alternatives) + 1] AS mktsegment_new,
       DATE '1996-01-01' + ({_seeded_hash_sql("day")} % 1096)::INT AS valid_from
FROM (SELECT *, [s FOR s IN {list(SEGMENTS)} IF s != c_mktsegment] AS alternatives
      FROM oltp_customer)
WHERE {_seeded_hash_sql("pick")} % 1000000000 < 50000000"""


def scd1_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer with its latest segment (SCD type 1) and flag the overwritten rows."""
    customers, history = _customers_and_history(spark, data_dir)
    customer_dim = dim_customer(customers).withColumn(
        "previous_segment", col("segment")
    )
    updated_dim = scd.scd1_apply(
        customer_dim, segment_changes(history), CUSTOMER_SCD_CONFIG
    )
    saved_dim = Namespace.scratch(spark, "star").save("dim_customer", updated_dim)
    return saved_dim.selectExpr(
        "customer_key",
        "segment",
        "previous_segment",
        "changed_on",
        "segment != previous_segment AS overwritten",
    )


SCD1_APPLY_SQL = """
SELECT c_custkey AS customer_key, coalesce(mktsegment_new, c_mktsegment) AS segment,
       c_mktsegment AS previous_segment, valid_from AS changed_on,
       segment != c_mktsegment AS overwritten
FROM oltp_customer LEFT JOIN customer_history USING (c_custkey)
QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY valid_from DESC, change_id DESC) = 1"""


def scd2_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the SCD type 2 customer dimension."""
    customers, history = _customers_and_history(spark, data_dir)
    namespace = Namespace.scratch(spark, "history_star")
    return store_customer_history(
        dim_customer_history(customers, history), customers, namespace
    ).select(
        "customer_sk",
        "customer_key",
        "version_no",
        "name",
        "segment",
        "balance",
        "nation_key",
        "valid_from",
        "valid_to",
        "is_current",
    )


SCD2_BUILD_SQL = f"""
WITH {CUSTOMER_VERSIONS}
SELECT {VERSION_KEY} AS customer_sk, customer_key, version_no, c_name AS name, segment,
       c_acctbal AS balance, c_nationkey AS nation_key, valid_from, valid_to, is_current
FROM versions JOIN oltp_customer ON c_custkey = customer_key"""


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD type 2 dimension from changes loaded before 1998, then merge in the rest."""
    customers, history = _customers_and_history(spark, data_dir)
    initial_dim = dim_customer_history(customers, history.filter(LOADED_BEFORE_CUTOFF))
    dimension = LakeTable.create_from(
        initial_dim, make_unique_folder_path(spark, "dim_customer")
    )
    customer_changes.merge_segment_changes(
        dimension, history.filter(f"NOT {LOADED_BEFORE_CUTOFF}")
    )
    # The change feed records an update as a delete and an insert, so only new versions sum to +1.
    net_changes = (
        dimension.changes(since=1)
        .groupBy("customer_sk")
        .agg(F.sum("sign").alias("signs"))
    )
    return (
        dimension.read()
        .join(net_changes, "customer_sk", "left")
        .selectExpr(
            "customer_sk",
            "customer_key",
            "segment",
            "valid_from",
            "valid_to",
            "is_current",
            "signs <=> 1 AS is_new",
        )
    )


def scd2_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(1996, 6, 1)
) -> DataFrame:
    """Return each customer's version as of the given date, along with its current segment."""
    latest_first = Window.partitionBy("customer_key").orderBy(desc("valid_from"))
    versions = dim_customer_history(
        *_customers_and_history(spark, data_dir)
    ).withColumn("current_segment", first("segment").over(latest_first))
    return scd.scd2_as_of(versions, as_of).select(
        "customer_key",
        "segment",
        "valid_from",
        "valid_to",
        "is_current",
        "current_segment",
    )


SCD2_AS_OF_SQL = f"""
WITH {CUSTOMER_VERSIONS}
SELECT customer_key, v.segment, v.valid_from, v.valid_to, v.is_current,
       c.segment AS current_segment
FROM versions v JOIN versions c USING (customer_key)
WHERE c.is_current AND DATE '1996-06-01' BETWEEN v.valid_from AND v.valid_to"""


def late_change_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the fact table on history loaded before 1998, then restate for late-arriving changes."""
    mirror = Mirror.read(spark, data_dir)
    history = read_table(spark, data_dir, "customer_history")
    base_dir = make_unique_folder_path(spark, "history_star")
    initial_dims = Dimensions.of(mirror, history.filter(LOADED_BEFORE_CUTOFF))
    dimension = LakeTable.create_from(initial_dims.customer, f"{base_dir}/dim_customer")
    sales = fact_revenue(mirror, replace(initial_dims, customer=dimension.read()))
    fact = LakeTable.create_from(sales, f"{base_dir}/fact_revenue", BY_ORDER_YEAR)

    initial_version = dimension.version
    customer_changes.merge_segment_changes(
        dimension, history.filter(f"NOT {LOADED_BEFORE_CUTOFF}")
    )
    return customer_changes.restate_sales(fact, dimension, since=initial_version)


LATE_CHANGE_RESTATEMENT_SQL = f"""
WITH {SALES}, judged AS (
    SELECT *, {historic_segment("year(h.loaded_on) < 1998")} AS old_segment,
           {historic_segment()} AS new_segment
    FROM sales s WHERE order_year >= 1900
)
SELECT c_custkey AS customer_key, order_year, old_segment, new_segment, count(*) AS line_count,
       sum(net)::DECIMAL(28,4) AS net_revenue
FROM judged WHERE old_segment != new_segment GROUP BY ALL"""


def segment_migration(
    spark: SparkSession, data_dir: str, segment: str = "AUTOMOBILE"
) -> DataFrame:
    """Count reclassifications out of a segment, into it, and across all segments."""
    return anchor.segment_migration(
        read_table(spark, data_dir, "customer_history"), segment
    )


SEGMENT_MIGRATION_SQL = " UNION ALL ".join(
    f"""SELECT '{movement}' AS movement, count(*) AS change_count,
               count(DISTINCT c_custkey) AS customer_count FROM customer_history WHERE {predicate}"""
    for movement, predicate in (
        ("left", "mktsegment_old = 'AUTOMOBILE' AND mktsegment_new != 'AUTOMOBILE'"),
        ("joined", "mktsegment_new = 'AUTOMOBILE' AND mktsegment_old != 'AUTOMOBILE'"),
        ("all_changes", "true"),
    )
)


def segment_attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by current segment and by segment at order time, per year and region."""
    mirror = Mirror.read(spark, data_dir)
    history = read_table(spark, data_dir, "customer_history")
    versions = dim_customer_history(mirror.customer, history)
    return anchor.attribution_drift(order_totals(mirror), versions)


SEGMENT_ATTRIBUTION_DRIFT_SQL = f"""
WITH {SALES}, judged AS (
    SELECT *, r_name AS region, {historic_segment()} AS historic FROM sales s WHERE {IN_CALENDAR}
)
SELECT order_year, region, segment, coalesce(a.net, 0)::DECIMAL(28,4) AS current_revenue,
       coalesce(b.net, 0)::DECIMAL(28,4) AS historic_revenue,
       (historic_revenue - current_revenue)::DECIMAL(28,4) AS drift
FROM (SELECT order_year, region, c_mktsegment AS segment, sum(net) AS net
      FROM judged GROUP BY ALL) a
FULL JOIN (SELECT order_year, region, historic AS segment, sum(net) AS net
           FROM judged GROUP BY ALL) b
USING (order_year, region, segment)"""
