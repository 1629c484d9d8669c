"""The sales fact table and its star schema.

A *sale* is an order line with a matching order, customer, product, supplier and customer nation.
Duplicate lines, returns and negative amounts also count as sales. Reports accept a sales DataFrame
at any grain, as long as it has their grouping columns and the additive ``MEASURES``.

Geography has one row per country regardless of data volume, and is always broadcast. Spark
broadcasts the other dimensions only below its size threshold; above it, each lookup is a shuffle
join, which lets Spark split the skewed partition of a hot customer or product key.
"""

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from dimlake.functions.dates import date_key
from dimlake.lake import Partitioning
from dimlake.operators.joins import join_valid_at
from dimlake.plans.dimensions import Dimensions
from dimlake.plans.mirror import Mirror
from dimlake.sources.schemas import MONEY

NET_REVENUE = "CAST(l_extendedprice * (1 - l_discount) AS decimal(18,4))"

BY_ORDER_YEAR = Partitioning("order_date", "year")
BY_ORDER_MONTH = Partitioning("order_date", "month")

MEASURES = ("quantity", "gross_revenue", "net_revenue", "taxed_revenue", "line_count")

# Order line columns required for dimension lookups and measures.
LINE_PRICING_COLUMNS = [
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
]

_FACT_TYPES = {
    "date_sk": "int",
    "customer_sk": "bigint",
    "product_sk": "bigint",
    "supplier_sk": "bigint",
    "geography_sk": "int",
    "order_number": "bigint",
    "line_number": "int",
    "quantity": MONEY,
    "extended_price": MONEY,
    "discount": MONEY,
    "tax": MONEY,
    "gross_revenue": "decimal(18,4)",
    "net_revenue": "decimal(18,4)",
    "taxed_revenue": "decimal(18,4)",
    "return_flag": "string",
    "line_status": "string",
    "ship_date": "date",
    "receipt_date": "date",
    "order_date": "date",
}
FACT_COLUMNS = list(_FACT_TYPES)

# Partition column of the stored fact table: the order month as a yyyyMM integer.
MONTH_KEY = "month_sk"

# Fact columns required by revenue reports: keys, the return flag and the measures they sum.
REVENUE_COLUMNS = [
    "order_date",
    "customer_sk",
    "product_sk",
    "supplier_sk",
    "geography_sk",
    "order_number",
    "line_number",
    "return_flag",
    "quantity",
    "net_revenue",
    "taxed_revenue",
]


@dataclass(frozen=True)
class Star:
    """A sales fact table and its dimensions, read from storage or built lazily from the mirror."""

    fact: DataFrame
    dimensions: Dimensions

    @classmethod
    def of(cls, mirror: Mirror, history: DataFrame | None = None) -> "Star":
        """Build the star schema from the mirror.

        Given a segment ``history``, each sale references the customer version as of its order date.
        """
        dimensions = Dimensions.of(mirror, history)
        return cls(fact_sales(mirror, dimensions), dimensions)

    @classmethod
    def read(cls, spark: SparkSession, star_dir: str) -> "Star":
        """Read the star schema stored in ``star_dir``. Reports on it never query the mirror."""
        # An empty fact table has no files to infer the schema from.
        ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in _FACT_TYPES.items())
        fact = spark.read.schema(f"{ddl}, {MONTH_KEY} int").parquet(
            f"{star_dir}/fact_sales"
        )
        tables = (
            spark.read.parquet(f"{star_dir}/dim_{dim.name}")
            for dim in fields(Dimensions)
        )
        return cls(fact, Dimensions(*tables))

    def between(self, start: date, end: date) -> "Star":
        """Filter the fact table to order dates from ``start`` (inclusive) to ``end`` (exclusive).

        If the table is partitioned by month, partitions outside the range are pruned.
        """
        fact = self.fact.filter(
            (col("order_date") >= start) & (col("order_date") < end)
        )
        if MONTH_KEY in fact.columns:
            month = col(MONTH_KEY)
            months = BY_ORDER_MONTH.partitions_between(start, end)
            # The month key is null if the fact table was written without that column.
            fact = fact.filter(
                month.isNull() | month.between(months.start, months.stop - 1)
            )
        return replace(self, fact=fact)

    def orders(self) -> DataFrame:
        """Aggregate sales to one row per order, with its customer, date and net revenue."""
        return (
            self.fact.groupBy("order_number", "customer_sk", "order_date")
            .agg(F.sum("net_revenue").alias("net_revenue"))
            .join(
                self.dimensions.customer.select("customer_sk", "customer_key"),
                "customer_sk",
            )
        )

    def sales(self) -> DataFrame:
        """Return the fact table enriched with the customer's segment, nation and region."""
        customers = self.dimensions.customer.select(
            "customer_sk", "customer_key", "segment"
        )
        return (
            self.fact.join(customers, "customer_sk")
            .join(
                broadcast(self.dimensions.geography.drop("nation_key")), "geography_sk"
            )
            .selectExpr("*", "1L AS line_count")
        )


def fact_sales(mirror: Mirror, dimensions: Dimensions | None = None) -> DataFrame:
    """Return one row per sale, with surrogate keys and precomputed gross, net and taxed revenue."""
    return sale_lines(mirror, dimensions).select(FACT_COLUMNS)


def fact_revenue(mirror: Mirror, dimensions: Dimensions | None = None) -> DataFrame:
    """Return a narrow projection of ``fact_sales`` for a frequently updated fact table."""
    return sale_lines(mirror, dimensions).select(REVENUE_COLUMNS)


def sale_lines(mirror: Mirror, dimensions: Dimensions | None = None) -> DataFrame:
    """Return one row per sale, with the fact columns and customer attributes.

    Orders are joined first, so a date or customer filter reduces the input to the other lookups.
    """
    dimensions = dimensions or Dimensions.of(mirror)
    lines = mirror.lineitem.withColumnRenamed("l_orderkey", "order_number")
    order_lines = lines.join(
        with_order_dimension_keys(mirror.orders, dimensions), "order_number"
    )
    return _with_measures(
        _with_product_and_supplier(order_lines, dimensions)
    ).selectExpr(
        "*",
        "l_linenumber AS line_number",
        "l_extendedprice AS extended_price",
        "l_discount AS discount",
        "l_tax AS tax",
        "l_returnflag AS return_flag",
        "l_linestatus AS line_status",
        "l_shipdate AS ship_date",
        "l_receiptdate AS receipt_date",
    )


def order_totals(
    mirror: Mirror,
    dimensions: Dimensions | None = None,
    extra_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate sales to one row per order, with summed ``MEASURES`` and customer attributes.

    Lines are pre-aggregated before the join to orders, so the largest shuffle has one row per order
    and very large orders do not cause skew. The result's row count is the distinct order count.
    """
    dimensions = dimensions or Dimensions.of(mirror)
    sum_exprs = {name: name for name in MEASURES} | dict(extra_sums or {})
    return (
        _with_measures(_with_product_and_supplier(mirror.lineitem, dimensions))
        .groupBy(expr("l_orderkey AS order_number"))
        .agg(*[expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items()])
        .join(with_order_dimension_keys(mirror.orders, dimensions), "order_number")
    )


def with_order_dimension_keys(orders: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the date, customer and geography surrogate keys, looked up once per order."""
    orders = orders.selectExpr(
        "o_orderkey AS order_number",
        "o_custkey AS customer_key",
        "o_orderdate AS order_date",
    )
    customers = dimensions.customer.drop("name")
    if dimensions.keeps_history:
        orders = join_valid_at(orders, customers, "customer_key", "order_date")
    else:
        orders = orders.join(customers, "customer_key")
    orders_with_geography = orders.join(broadcast(dimensions.geography), "nation_key")
    return orders_with_geography.withColumn("date_sk", date_key("order_date"))


def _with_product_and_supplier(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    products = dimensions.product.selectExpr("product_key AS l_partkey", "product_sk")
    suppliers = dimensions.supplier.drop("name", "balance", "nation_key")
    return lines.join(products, "l_partkey").join(
        suppliers.withColumnRenamed("supplier_key", "l_suppkey"), "l_suppkey"
    )


def _with_measures(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*",
        "l_quantity AS quantity",
        "CAST(l_extendedprice AS decimal(18,4)) AS gross_revenue",
        f"{NET_REVENUE} AS net_revenue",
        f"CAST({NET_REVENUE} * (1 + l_tax) AS decimal(18,4)) AS taxed_revenue",
        "1L AS line_count",
    )
