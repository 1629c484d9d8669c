import random
from datetime import date
from itertools import groupby

import pytest

from dimlake.operators.periods import (
    collapse_runs,
    date_spine,
    expand_runs,
    trailing_presence,
    trailing_sums,
)
from tests.support.results import assert_rows


@pytest.mark.parametrize("length", [1, 12])
def test_trailing_sums_match_brute_force(frame, length):
    rng = random.Random(length)
    periods = range(20, 50)
    facts = [
        (rng.randrange(5), rng.randrange(60), rng.randint(-3, 9)) for _ in range(40)
    ]
    facts += [
        (7, 0, 1),
        (8, 59, 1),
        (9, 19, 1),
        (10, 48, 1),
        (11, 49, 1),
        (12, 20 - length, 1),
    ]
    runs_df = trailing_sums(
        frame("k int, at int, x int", facts), "k", "at", ["x"], periods, length
    )
    assert_rows(
        expand_runs(runs_df, periods),
        [
            (
                key,
                sum(
                    x
                    for k, fact_period, x in facts
                    if k == key and period - length <= fact_period < period
                ),
                period,
            )
            for key in {fact[0] for fact in facts}
            for period in periods
        ],
    )


@pytest.mark.parametrize("length", [1, 12, 70])
def test_trailing_presence_matches_brute_force(frame, length):
    rng = random.Random(length)
    periods = range(100, 230)
    facts = [(rng.randrange(9), rng.randrange(260)) for _ in range(60)]
    facts += [
        (period, period)
        for period in (99 - length, 100 - length, 99, 158, 159, 160, 228, 229, 999)
    ]

    expected = []
    for key in {fact[0] for fact in facts}:
        active_periods = {
            fact_period + n + 1
            for k, fact_period in facts
            if k == key
            for n in range(length)
        }
        for is_present, run in groupby(periods, active_periods.__contains__):
            run = list(run)
            expected.append((key, run[0], run[-1], is_present))
    runs_df = trailing_presence(
        frame("k int, at int", facts), "k", "at", periods, length
    )
    assert_rows(runs_df, expected)


def test_collapse_runs_merges_only_adjacent_runs_with_equal_attributes(frame):
    runs_df = frame(
        "k int, state string, first_period int, last_period int",
        [
            (1, "a", 1, 2),
            (1, "a", 3, 3),
            (1, "a", 5, 5),
            (1, None, 6, 6),
            (1, None, 7, 9),
            (2, None, 10, 10),
        ],
    )
    assert_rows(
        collapse_runs(runs_df, "k", ["state"]),
        [(1, "a", 1, 3), (1, "a", 5, 5), (1, None, 6, 9), (2, None, 10, 10)],
    )


def test_date_spine_includes_start_and_end_dates(spark):
    assert date_spine(spark, date(1996, 1, 1), date(1996, 12, 31)).count() == 366
    assert date_spine(spark, date(1996, 1, 1), date(1997, 1, 1), "month").count() == 13
    with pytest.raises(ValueError, match="forward"):
        date_spine(spark, date(1997, 1, 1), date(1996, 1, 1))
