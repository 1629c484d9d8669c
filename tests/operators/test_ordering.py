import statistics
from collections import Counter
from datetime import date

import pytest

from dimlake.operators import analytics
from dimlake.operators.distribution import with_zorder_zone
from dimlake.operators.numbering import number_rows
from dimlake.operators.sampling import reclassify_sample
from tests.support.results import assert_rows, get_executed_plan, collect_sorted_rows


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(
        spark.range(1000).selectExpr("id * 7 % 1000 AS k"), ["k"], "n"
    )
    assert len(numbered_df.inputFiles()) > 4
    assert_rows(numbered_df, [(k + 1, k) for k in range(1000)])


def test_top_n_applies_limit_before_shuffle(spark):
    top_df = analytics.top_n_per_group(
        spark.range(99).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 2
    )
    assert_rows(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_linear_trend_treats_missing_periods_as_zero(frame):
    df = frame(
        "k int, at int, y int", [(1, 10, 4), (1, 13, 9), (1, 13, 1), (1, 15, 99)]
    )
    fit = analytics.linear_trend(df, ["k"], "at", "y", range(10, 15)).first()
    assert fit[1:] == pytest.approx(
        tuple(statistics.linear_regression(range(5), [4, 0, 0, 10, 0]))
    )


def test_zorder_zones_interleave_bucket_bits_over_full_bigint_range(frame):
    min_key, bucket_width = -(2**63), 2**60
    rows = [
        (date(1995, 1, 1), min_key),
        (date(1995, 1, 9), min_key + bucket_width),
        (date(1995, 1, 16), 2**63 - 1),
    ]
    zoned_df = with_zorder_zone(frame("day date, k bigint", rows), ["day", "k"])
    assert_rows(zoned_df.select("zone"), [(0,), (129,), (255,)])


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions, seed=42):
        members_df = spark.range(20_000, numPartitions=num_partitions).selectExpr(
            "id", "'a' AS tier"
        )
        date_range = {"first_day": date(1996, 1, 1), "last_day": date(1996, 1, 2)}
        return collect_sorted_rows(
            reclassify_sample(
                members_df, "id", "tier", "abc", fraction=0.05, seed=seed, **date_range
            )
        )

    sample = collect_sample(1)
    assert sample == collect_sample(7) != collect_sample(7, seed=43)
    outcome_counts = Counter(
        (new_tier, change_date.day) for _, _, new_tier, change_date in sample
    )
    assert set(outcome_counts) == {("b", 1), ("b", 2), ("c", 1), ("c", 2)}
    assert all(abs(count - 250) < 4 * 250**0.5 for count in outcome_counts.values())
