"""Column statistics and mergeable distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union_agg, inline
from pyspark.sql.types import StringType

from dimlake.functions.sql import identifier, string_literal

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Build a bounded-size HLL sketch that can be stored and merged by ``merged_estimate``."""
    return expr(_sketch_sql(identifier(column)))


def merged_estimate(sketch_column: str) -> Column:
    """Merge a group's HLL sketches and estimate the number of distinct non-null values."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def column_statistics(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column.

    String columns report their maximum length; other columns report min and max as strings. Only
    ``distinct_estimate`` is approximate. Its sketches are computed in a separate scan, because
    even one sketch would disable whole-stage codegen for all the other aggregates.
    """
    exact_exprs, approx_exprs = [], []
    for field in df.schema:
        column = identifier(field.name)
        name_sql = f"{string_literal(field.name)} AS column_name"
        is_string = isinstance(field.dataType, StringType)
        min_sql, max_sql = (
            ("NULL", "NULL") if is_string else (f"min({column})", f"max({column})")
        )
        max_length_sql = f"max(length({column}))" if is_string else "NULL"
        exact_exprs.append(
            f"{name_sql}, count(*) AS row_count, count(*) - count({column}) AS null_count, "
            f"string({min_sql}) AS min_value, string({max_sql}) AS max_value, "
            f"int({max_length_sql}) AS max_length"
        )
        approx_exprs.append(
            f"{name_sql}, hll_sketch_estimate({_sketch_sql(column)}) AS distinct_estimate"
        )

    def aggregate_stats(stat_exprs: list[str]) -> DataFrame:
        structs = ", ".join(f"struct({fields})" for fields in stat_exprs)
        return df.selectExpr(f"array({structs}) AS columns").select(inline("columns"))

    return aggregate_stats(exact_exprs).join(
        aggregate_stats(approx_exprs), "column_name"
    )


def _sketch_sql(column: str) -> str:
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_PRECISION})"
