"""Dimension tables for the sales star schema."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    expr,
    month,
    quarter,
    weekofyear,
    year,
)

from dimlake.functions.dates import date_key, weekday_from_sunday
from dimlake.operators.periods import date_spine
from dimlake.operators.scd import ScdConfig, scd2_build
from dimlake.plans.mirror import Mirror

# Range of the date dimension. Yearly and monthly reports exclude orders outside it.
FIRST_DAY = date(1992, 1, 1)
LAST_DAY = date(1998, 12, 31)
IN_CALENDAR = f"order_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'"

# The market segments that a customer can be assigned to.
SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")

CUSTOMER_SCD_CONFIG = ScdConfig(
    key="customer_key", surrogate_key="customer_sk", attributes=("segment",)
)


@dataclass(frozen=True)
class Dimensions:
    """The four lookup dimensions of the sales fact. ``customer`` may be SCD type 1 or 2."""

    customer: DataFrame
    product: DataFrame
    supplier: DataFrame
    geography: DataFrame

    @classmethod
    def of(cls, mirror: Mirror, history: DataFrame | None = None) -> "Dimensions":
        """Build the dimensions. ``customer`` is type 2 given a segment ``history``, else type 1."""
        customer = mirror.customer
        return cls(
            (
                dim_customer(customer)
                if history is None
                else dim_customer_history(customer, history)
            ),
            dim_product(mirror.product),
            dim_supplier(mirror.supplier),
            dim_geography(mirror.nation, mirror.region),
        )

    @property
    def keeps_history(self) -> bool:
        return "valid_from" in self.customer.columns


def dim_date(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension with one row per day, ISO weeks and weekdays from 0 (Sunday)."""
    weekday = weekday_from_sunday("full_date")
    return date_spine(spark, start, end).select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        year("full_date").cast("smallint").alias("year"),
        quarter("full_date").cast("smallint").alias("quarter"),
        month("full_date").cast("smallint").alias("month"),
        date_format("full_date", "MMMM").alias("month_name"),
        dayofmonth("full_date").cast("smallint").alias("day"),
        weekday.cast("smallint").alias("day_of_week"),
        date_format("full_date", "EEEE").alias("day_name"),
        weekday.isin(0, 6).alias("is_weekend"),
        weekofyear("full_date").cast("smallint").alias("week_of_year"),
        date_format("full_date", "yyyy-'Q'Q").alias("year_quarter"),
    )


def dim_geography(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Denormalize nation and region into one row per nation."""
    nations = nation.join(region, expr("n_regionkey = r_regionkey"))
    return _build_type1_dimension(
        nations,
        "geography_sk",
        nation_key="n_nationkey",
        nation="n_name",
        region="r_name",
    )


def dim_customer(customer: DataFrame) -> DataFrame:
    """Build the type 1 customer dimension with one row of current values per customer."""
    return _build_type1_dimension(
        customer,
        "customer_sk",
        customer_key="c_custkey",
        name="c_name",
        segment="c_mktsegment",
        balance="c_acctbal",
        nation_key="c_nationkey",
    )


def dim_product(product: DataFrame) -> DataFrame:
    """Build the product dimension with one row per product."""
    return _build_type1_dimension(
        product,
        "product_sk",
        product_key="p_partkey",
        name="p_name",
        manufacturer="p_mfgr",
        brand="p_brand",
        type="p_type",
        size="p_size",
        container="p_container",
        retail_price="p_retailprice",
    )


def dim_supplier(supplier: DataFrame) -> DataFrame:
    """Build the supplier dimension with one row per supplier."""
    return _build_type1_dimension(
        supplier,
        "supplier_sk",
        supplier_key="s_suppkey",
        name="s_name",
        balance="s_acctbal",
        nation_key="s_nationkey",
    )


def dim_customer_history(customer: DataFrame, history: DataFrame) -> DataFrame:
    """Build the type 2 customer dimension, versioned by segment changes."""
    return scd2_build(
        dim_customer(customer), segment_changes(history), CUSTOMER_SCD_CONFIG
    )


def segment_changes(history: DataFrame) -> DataFrame:
    """The order system's segment history under the names that the dimension operators expect."""
    return history.selectExpr(
        "c_custkey AS customer_key",
        "change_id",
        "valid_from",
        "mktsegment_old AS old_segment",
        "mktsegment_new AS new_segment",
    )


def _build_type1_dimension(
    source: DataFrame, surrogate_key: str, **columns: str
) -> DataFrame:
    """Rename source columns. The first is the natural key, which also serves as surrogate key."""
    natural_key = next(iter(columns.values()))
    return source.selectExpr(
        f"{natural_key} AS {surrogate_key}",
        *[f"{old} AS {new}" for new, old in columns.items()],
    )
