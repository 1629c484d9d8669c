"""Per-entity time series, run-length encoded to avoid a dense entity-by-period grid.

A *run* is a row valid for all periods from ``first_period`` to ``last_period``. Periods are
consecutive integers, such as month numbers. An entity has at most one run per period, so window
partitions stay small even when the facts are heavily skewed toward one entity.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

_WORD_BITS = 60


def date_spine(
    spark: SparkSession, start_date: date, end_date: date, unit: str = "day"
) -> DataFrame:
    """Generate one ``full_date`` per day or month from ``start_date`` to ``end_date`` inclusive."""
    if unit not in ("day", "month") or end_date < start_date:
        raise ValueError("a spine runs forward, by day or by month")
    dates = sequence(lit(start_date), lit(end_date), expr(f"INTERVAL 1 {unit}"))
    return spark.range(1, numPartitions=1).select(explode(dates).alias("full_date"))


def trailing_sums(
    facts_df: DataFrame,
    key: str,
    period_col: str,
    measures: Sequence[str],
    periods: range,
    window_size: int,
) -> DataFrame:
    """Compute trailing sums of the measures as runs covering ``periods``, per entity with facts.

    Each sum covers the preceding ``window_size`` periods, excluding the current one. A fact is
    therefore added one period after its own and subtracted ``window_size`` periods later. A running
    total of these deltas gives the sums without joining facts to periods.
    """
    first, last = periods[0], periods[-1]

    def build_delta_sql(period_sql: str, value_template: str) -> str:
        values_sql = ", ".join(
            f"{value_template.format(name)} AS {name}" for name in measures
        )
        return f"struct(greatest({period_sql}, {first}) AS first_period, {values_sql})"

    period_totals_df = facts_df.groupBy(key, period_col).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    deltas_df = period_totals_df.repartition(key).selectExpr(
        key,
        f"inline(array({build_delta_sql(str(first), '0')}, {build_delta_sql(f'{period_col} + 1', '{}')}, "
        f"{build_delta_sql(f'{period_col} + {window_size + 1}', '-{}')}))",
    )
    period_window = Window.partitionBy(key).orderBy("first_period")
    return (
        deltas_df.filter(f"first_period <= {last}")
        .groupBy(key, "first_period")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            key,
            "first_period",
            (lead("first_period", default=last + 1).over(period_window) - 1).alias(
                "last_period"
            ),
            *[F.sum(name).over(period_window).alias(name) for name in measures],
        )
    )


def trailing_presence(
    facts_df: DataFrame, key: str, period_col: str, periods: range, window_size: int
) -> DataFrame:
    """Like ``trailing_sums``, but return maximal runs flagging whether any fact ``is_present``.

    Each fact sets one bit for every period whose trailing window includes it. This keeps per-entity
    state to a fixed-size bitmap and avoids a sort. Runs are sequences of identical bits.
    """

    def build_word_sql(start: int) -> str:
        def build_bit_sql(period_sql: str) -> str:
            shift_sql = f"greatest(0, least({_WORD_BITS}, {start + _WORD_BITS} - ({period_sql})))"
            return f"shiftleft(1L, {shift_sql})"

        mask_sql = f"{build_bit_sql(f'{period_col} + 1')} - {build_bit_sql(f'{period_col} + {window_size + 1}')}"
        return f"lpad(bin(bit_or({mask_sql})), {_WORD_BITS}, '0')"

    bitmap_sql = f"left({' || '.join(map(build_word_sql, periods[::_WORD_BITS]))}, {len(periods)})"
    run_start_sql = f"{periods[0]} + length(array_join(slice(runs, 1, nth), ''))"
    return (
        facts_df.groupBy(key)
        .agg(expr(f"regexp_extract_all({bitmap_sql}, '0+|1+', 0) AS runs"))
        .selectExpr("*", "posexplode_outer(runs) AS (nth, run)")
        .selectExpr(key, f"{run_start_sql} AS first_period", "run")
        .selectExpr(
            key,
            "first_period",
            "first_period + length(run) - 1 AS last_period",
            "startswith(run, '1') AS is_present",
        )
    )


def collapse_runs(runs_df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Merge an entity's adjacent runs that have equal attributes, using null-safe equality."""
    period_window = Window.partitionBy(key).orderBy("first_period")
    state = struct(*attributes)
    is_continuation = (
        lag("last_period").over(period_window) + 1 == col("first_period")
    ) & (lag(state).over(period_window).eqNullSafe(state))
    return (
        runs_df.withColumn(
            "_starts", when(is_continuation, None).otherwise(col("first_period"))
        )
        .withColumn("_start", F.max("_starts").over(period_window))
        .groupBy(key, *attributes, col("_start").alias("first_period"))
        .agg(F.max("last_period").alias("last_period"))
    )


def expand_runs(runs_df: DataFrame, periods: range) -> DataFrame:
    """Explode each run into one row per ``period`` within ``periods``, without a shuffle."""
    first, last = periods[0], periods[-1]
    return runs_df.filter(
        f"first_period <= {last} AND last_period >= {first}"
    ).selectExpr(
        "* EXCEPT (first_period, last_period)",
        f"explode(sequence(greatest(first_period, {first}), least(last_period, {last}))) AS period",
    )
