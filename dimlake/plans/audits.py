"""Audits of the sales models: referential integrity, dropped lines and access path cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    grouping,
    lit,
    posexplode,
    trunc,
)

from dimlake.functions.dates import in_years
from dimlake.functions.money import total
from dimlake.functions.sql import once
from dimlake.operators import checks
from dimlake.operators.joins import join_valid_at
from dimlake.plans.dimensions import Dimensions, dim_date
from dimlake.plans.mirror import LINE_REFERENCES, Mirror
from dimlake.plans.star import NET_REVENUE, Star
from dimlake.sources.tables import union_all

_GRAIN = ["order_number", "line_number"]
_LOOKUPS = ("order", "customer", "product", "supplier", "nation")


def line_references(lineitem: DataFrame) -> DataFrame:
    """Count order ``lines`` per order and per product-supplier pair in a single scan."""
    groups = [["l_orderkey"], ["l_partkey", "l_suppkey"]]
    return lineitem.groupingSets(groups, *groups[0], *groups[1]).agg(
        count("*").alias("lines"), (grouping("l_orderkey") == 0).alias("per_order")
    )


def key_audit(
    mirror: Mirror, line_counts: DataFrame, partsupp: DataFrame, history: DataFrame
) -> DataFrame:
    """Count orphaned rows and keys for each foreign key in the order system.

    ``line_counts`` is the output of ``line_references``. Materialize it, as four checks read it.
    """
    by_order = line_counts.filter("per_order")
    by_partsupp = line_counts.filter("NOT per_order")
    partsupp_keys = {"l_partkey": "ps_partkey", "l_suppkey": "ps_suppkey"}
    foreign_keys = {
        "line_order": (by_order, mirror.orders, {"l_orderkey": "o_orderkey"}, "lines"),
        "line_product": (
            by_partsupp,
            mirror.product,
            {"l_partkey": "p_partkey"},
            "lines",
        ),
        "line_supplier": (
            by_partsupp,
            mirror.supplier,
            {"l_suppkey": "s_suppkey"},
            "lines",
        ),
        "line_partsupp": (by_partsupp, partsupp, partsupp_keys, "lines"),
        "order_customer": (mirror.orders, mirror.customer, {"o_custkey": "c_custkey"}),
        "history_customer": (history, mirror.customer, {"c_custkey": "c_custkey"}),
        "customer_nation": (
            mirror.customer,
            mirror.nation,
            {"c_nationkey": "n_nationkey"},
        ),
        "supplier_nation": (
            mirror.supplier,
            mirror.nation,
            {"s_nationkey": "n_nationkey"},
        ),
    }
    return union_all(
        checks.check_foreign_key(*foreign_key).selectExpr(
            f"'{name}' AS check_name", "*"
        )
        for name, foreign_key in foreign_keys.items()
    )


def missing_members(mirror: Mirror) -> DataFrame:
    """List products and suppliers referenced by order lines but missing from the order system."""
    return union_all(
        mirror.lineitem.groupBy(col(foreign_key).alias("member_key"))
        .agg(
            count("*").alias("line_count"),
            total(NET_REVENUE).alias("net_revenue"),
            F.min("loaded_on").alias("first_seen"),
        )
        .join(
            getattr(mirror, dim_name),
            col("member_key") == col(primary_key),
            "left_anti",
        )
        .select(lit(dim_name).alias("dimension"), "*")
        for dim_name, (foreign_key, primary_key) in LINE_REFERENCES.items()
    )


def grain_check(mirror: Mirror, stars: Mapping[str, Star]) -> DataFrame:
    """Reconcile source and fact rows per star, counting dropped lines by first failed lookup.

    ``grain_ok`` is true if no order line was dropped or duplicated. Each fact table is counted
    separately, and dropped lines for all stars are found in a single pass over the order lines.
    """
    fact_counts = union_all(
        checks.check_unique(star.fact, _GRAIN).withColumn("model", lit(model))
        for model, star in stars.items()
    )
    count_exprs = {
        "source_rows": "lines",
        "fact_rows": "row_count",
        **{
            f"no_{lookup}": f"IF(lost_at = '{lookup}', lines, 0)" for lookup in _LOOKUPS
        },
        "repeated_keys": "repeated_keys",
    }
    return (
        fact_counts.unionByName(
            _count_dropped_lines(mirror, stars), allowMissingColumns=True
        )
        .groupBy("model")
        .agg(
            *[
                expr(f"coalesce(sum({sql}), 0) AS {name}")
                for name, sql in count_exprs.items()
            ]
        )
        .selectExpr("*", "fact_rows = source_rows AND repeated_keys = 0 AS grain_ok")
    )


def scan_volume(
    mirror: Mirror,
    sales_per_month: DataFrame,
    web_sales: DataFrame,
    year: int,
    web_year: int,
) -> DataFrame:
    """Return the number of rows scanned and joins required for each access path.

    ``sales_per_month`` is the output of ``count_sales_per_month``. Materialize it, as it is reused.
    """

    def count_rows(df: DataFrame, weight: str = "1") -> DataFrame:
        return df.selectExpr(f"coalesce(sum({weight}), 0) AS rows")

    calendar = dim_date(web_sales.sparkSession)
    sales_in_year = sales_per_month.filter(in_years("order_date", year))
    customer_count = count_rows(mirror.customer)
    nation_count = count_rows(mirror.nation)
    access_paths = {
        "normalized": [
            count_rows(mirror.lineitem),
            count_rows(mirror.orders),
            customer_count,
            nation_count,
            count_rows(mirror.region),
        ],
        "star": [
            count_rows(sales_per_month, "line_count"),
            customer_count,
            nation_count,
            count_rows(calendar),
        ],
        f"view_{year}": [
            count_rows(sales_in_year, "line_count"),
            customer_count,
            nation_count,
            count_rows(calendar.filter(in_years("full_date", year))),
        ],
        f"aggregate_{year}": [count_rows(sales_in_year)],
        "lake_full": [count_rows(web_sales)],
        "lake_pruned": [
            count_rows(web_sales.filter(in_years("ws_sales_time", web_year)))
        ],
    }
    return union_all(
        union_all(table_counts).selectExpr(
            f"'{path}' AS access_path",
            "sum(rows) AS rows_touched",
            f"{len(table_counts) - 1} AS join_count",
        )
        for path, table_counts in access_paths.items()
    )


def count_sales_per_month(sales: DataFrame) -> DataFrame:
    """Count sales at the dashboard's grain, with ``order_date`` truncated to the month."""
    month = trunc("order_date", "month").alias("order_date")
    return sales.groupBy(month, "region", "segment").agg(
        F.sum("line_count").alias("line_count")
    )


def _count_dropped_lines(mirror: Mirror, stars: Mapping[str, Star]) -> DataFrame:
    """Count order ``lines`` per ``model``, with the first failed lookup, if any, in ``lost_at``.

    Each ``<lookup>_in`` column is a bitmask with a bit set for each star where the lookup succeeds.
    """
    dims_by_bit = {
        1 << index: star.dimensions for index, star in enumerate(stars.values())
    }
    lines = mirror.lineitem
    for dim_name, (foreign_key, _) in LINE_REFERENCES.items():
        member_masks = [
            getattr(dimensions, dim_name).selectExpr(
                f"{dim_name}_key AS {foreign_key}", f"{bit}L {dim_name}_in"
            )
            for bit, dimensions in dims_by_bit.items()
        ]
        lines = lines.join(_merge_bitmasks(member_masks), foreign_key, "left")

    order_masks = [
        mirror.orders.selectExpr("o_orderkey", f"{sum(dims_by_bit)}L", "0L", "0L")
    ]
    order_masks += [
        _order_lookup_bitmasks(mirror.orders, dimensions, bit)
        for bit, dimensions in dims_by_bit.items()
    ]
    order_masks = [
        df.toDF("l_orderkey", "order_in", "customer_in", "nation_in")
        for df in order_masks
    ]
    failure_cases = [
        f"WHEN getbit(coalesce({name}_in, 0), star) = 0 THEN '{name}'"
        for name in _LOOKUPS
    ]
    return (
        lines.groupBy("l_orderkey", "product_in", "supplier_in")
        .agg(count("*").alias("lines"))
        .join(_merge_bitmasks(order_masks), "l_orderkey", "left")
        .select("*", posexplode(lit(list(stars))).alias("star", "model"))
        .selectExpr("model", "lines", f"CASE {' '.join(failure_cases)} END AS lost_at")
    )


def _order_lookup_bitmasks(
    orders: DataFrame, dimensions: Dimensions, bit: int
) -> DataFrame:
    """Return a star's order, customer and nation bitmasks for orders with a matching customer."""
    customers = dimensions.customer.join(
        broadcast(dimensions.geography), "nation_key", "left"
    )
    orders = orders.selectExpr("o_orderkey", "o_custkey AS customer_key", "o_orderdate")
    if dimensions.keeps_history:
        matched = join_valid_at(orders, customers, "customer_key", "o_orderdate")
    else:
        matched = orders.join(customers, "customer_key")
    nation_mask = f"IF(geography_sk IS NULL, 0L, {bit}L)"
    return matched.selectExpr("o_orderkey", f"{bit}L", f"{bit}L", nation_mask)


def _merge_bitmasks(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables, group by the first column and bitwise-OR each remaining column."""
    key, *masks = tables[0].columns
    merged = (
        union_all(tables)
        .groupBy(key)
        .agg(*[bit_or(mask).alias(mask) for mask in masks])
    )
    # Spark only splits a skewed join if this side is reshuffled; new columns force that shuffle.
    return merged.select(once(**{name: name for name in merged.columns}))
