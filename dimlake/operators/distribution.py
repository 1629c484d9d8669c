"""Choose and judge the keys by which a table is spread and ordered."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType

from dimlake.functions.sql import Expression, as_column, alias_columns


def distribution_skew(
    rows: DataFrame,
    candidates: Mapping[str, Expression],
    slices: int = 4,
    tolerance: float = 1.5,
) -> DataFrame:
    """Rows per slice under each candidate key, all candidates in one pass.

    A row's slice is its integer key modulo ``slices``; pass a hash for other keys. A candidate is
    skewed if its largest slice exceeds ``tolerance`` times its smallest.
    """
    placements = {
        name: pmod(as_column(key), lit(slices)) for name, key in candidates.items()
    }
    every_slice = rows.sparkSession.range(slices, numPartitions=1).select(
        lit(0), explode(lit(list(candidates))), "id"
    )
    return (
        rows.groupBy(alias_columns(placements))
        .agg(count("*").alias("row_count"))
        .unpivot("row_count", list(candidates), "distribution_key", "slice")
        .union(every_slice)
        .groupBy("distribution_key", col("slice").cast("int").alias("slice"))
        .agg(F.sum("row_count").alias("row_count"))
        .selectExpr(
            "*",
            "max(row_count) OVER (PARTITION BY distribution_key) AS largest",
            "min(row_count) OVER (PARTITION BY distribution_key) AS smallest",
        )
        .selectExpr(
            "* EXCEPT (largest, smallest)",
            "try_divide(largest, smallest) AS skew_ratio",
            f"largest > {tolerance} * smallest AS is_skewed",
        )
    )


def with_zorder_zone(
    rows: DataFrame, columns: Sequence[str], bits: int = 4
) -> DataFrame:
    """Add ``zone``, a Z-order number that gives integer or date columns equal weight.

    Each column's range is cut into ``2 ** bits`` equal bands, and the bands' bits are interleaved,
    the first column's before the next one's. Finding the ranges runs a job.
    """
    if bits * len(columns) > 31:
        raise ValueError("a zone has at most 31 bits")
    values = [
        (
            unix_date(name)
            if isinstance(rows.schema[name].dataType, DateType)
            else col(name)
        )
        for name in columns
    ]
    ranges = rows.agg(*[array(F.min(value), F.max(value)) for value in values]).first()
    bands = {
        f"_band{index}": _band(value, lowest or 0, highest or 0, 2**bits)
        for index, (value, (lowest, highest)) in enumerate(zip(values, ranges))
    }
    terms = [
        expr(f"shiftleft(shiftright({band}, {bit}) & 1, {bit * len(bands) + offset})")
        for offset, band in enumerate(reversed(bands))
        for bit in range(bits)
    ]
    return rows.withColumns(bands).withColumn("zone", reduce(add, terms)).drop(*bands)


def cluster_by_zorder(
    rows: DataFrame, columns: Sequence[str], spread_by: Sequence[str], bits: int = 4
) -> DataFrame:
    """Order rows by ``zone``, so that each file written covers one contiguous range of zones.

    A zone too large for one task is split by the hash of ``spread_by``.
    """
    zoned = with_zorder_zone(rows, columns, bits)
    return zoned.repartitionByRange("zone", xxhash64(*spread_by)).sortWithinPartitions(
        "zone"
    )


def _band(value: Column, lowest: int, highest: int, bands: int) -> Column:
    span = highest - lowest + 1
    exact = "bigint" if span * bands < 2**63 else "decimal(28,0)"
    offset = value.cast(exact) - expr(f"CAST('{lowest}' AS {exact})")
    band = call_function("div", offset * bands, expr(f"CAST('{span}' AS {exact})"))
    return coalesce(band.cast("int"), lit(0))
