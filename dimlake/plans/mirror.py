"""The OLTP mirror: a typed, normalized copy of the order system."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from dimlake.functions import documents
from dimlake.operators.joins import MAX_BROADCAST_KEYS
from dimlake.sources.tables import read_table

# Maps each Mirror field to its table name in the data directory.
MIRROR_TABLES = {
    "customer": "oltp_customer",
    "supplier": "oltp_supplier",
    "product": "oltp_product",
    "orders": "oltp_orders",
    "lineitem": "oltp_lineitem",
    "nation": "nation",
    "region": "region",
}

# Dimensions referenced directly by order lines, as (foreign key, primary key) pairs.
LINE_REFERENCES = {
    "product": ("l_partkey", "p_partkey"),
    "supplier": ("l_suppkey", "s_suppkey"),
}

# Maximum ratio of batch lines to mirror orders for a batch to be treated as small.
SMALL_BATCH_FRACTION = 0.1


@dataclass(frozen=True)
class Mirror:
    """Source tables for the sales models. Keys are unique, but order lines may be duplicated.

    Foreign keys are not enforced: a line's order, product or supplier may be missing, and so may
    an order's customer or a customer's nation.
    """

    customer: DataFrame
    supplier: DataFrame
    product: DataFrame
    orders: DataFrame
    lineitem: DataFrame
    nation: DataFrame
    region: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Mirror":
        """Read the mirror tables from ``data_dir``."""
        return cls(
            **{
                field: read_table(spark, data_dir, table)
                for field, table in MIRROR_TABLES.items()
            }
        )

    def with_inferred_members(self) -> "Mirror":
        """Add inferred members for missing products and suppliers referenced by order lines.

        An inferred member has only its key. A star built from the result keeps those lines instead
        of dropping them, and a later type 1 load backfills the members without changing the fact.
        """
        updated_tables = {}
        for dim_name, (foreign_key, primary_key) in LINE_REFERENCES.items():
            members = getattr(self, dim_name)
            referenced_keys = self.lineitem.select(
                col(foreign_key).alias(primary_key)
            ).distinct()
            missing_keys = referenced_keys.join(members, primary_key, "left_anti")
            updated_tables[dim_name] = members.unionByName(
                missing_keys, allowMissingColumns=True
            )
        return replace(self, **updated_tables)

    def for_batch(self, lines: DataFrame) -> "Mirror":
        """Return a mirror with ``lineitem`` replaced by a batch. Counting it triggers a Spark job.

        For a small batch, broadcast semi joins filter the other tables to the referenced rows
        during the scan, which avoids a large shuffle.
        """
        line_count = lines.count()
        if (
            line_count > MAX_BROADCAST_KEYS
            or line_count > self.orders.count() * SMALL_BATCH_FRACTION
        ):
            return replace(self, lineitem=lines)

        def filter_by_keys(
            table: DataFrame, join_key: str, keys: DataFrame
        ) -> DataFrame:
            return table.join(broadcast(keys.toDF(join_key)), join_key, "left_semi")

        orders = filter_by_keys(self.orders, "o_orderkey", lines.select("l_orderkey"))
        return replace(
            self,
            lineitem=lines,
            orders=orders,
            customer=filter_by_keys(
                self.customer, "c_custkey", orders.select("o_custkey")
            ),
            product=filter_by_keys(
                self.product, "p_partkey", lines.select("l_partkey")
            ),
            supplier=filter_by_keys(
                self.supplier, "s_suppkey", lines.select("l_suppkey")
            ),
        )

    def split_by_arrival(self, cutoff: date) -> tuple["Mirror", "Mirror"]:
        """Split into two mirrors: order lines loaded before ``cutoff``, and on or after it."""
        before_cutoff = col("loaded_on") < cutoff
        return tuple(
            replace(self, lineitem=self.lineitem.filter(c))
            for c in (before_cutoff, ~before_cutoff)
        )


def order_attributes(orders: DataFrame) -> DataFrame:
    """Parse each order's JSON attributes into typed columns.

    ``json_state`` is ``ok``, ``absent`` or ``malformed``. Fields of the wrong type become null.
    """
    wrapped = orders.withColumn("sealed", documents.parse_wrapped_json("o_attributes"))
    parsed = wrapped.withColumn(
        "document", documents.parse_strict_json_object("o_attributes", "sealed")
    )
    return parsed.select(
        "o_orderkey",
        expr(
            "CASE WHEN o_attributes IS NULL THEN 'absent' WHEN document IS NULL THEN 'malformed' "
            "ELSE 'ok' END AS json_state"
        ),
        documents.get_string_field("document", "$.channel").alias("channel"),
        documents.get_string_field("document", "$.payment.method").alias(
            "payment_method"
        ),
        documents.get_integer_field("document", "$.payment.installments").alias(
            "installments"
        ),
        documents.get_array_length("document", "$.tags").alias("tag_count"),
    )
