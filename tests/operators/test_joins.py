import random
from datetime import date, timedelta
from itertools import pairwise

import pytest

from dimlake.functions.dates import BEGINNING_OF_TIME, END_OF_TIME
from dimlake.operators.joins import (
    broadcast_if_small,
    join_valid_at,
    not_in,
    key_range_predicate,
)
from tests.support.results import assert_rows, get_executed_plan

DAY = timedelta(days=1)


def test_point_in_time_join_matches_versions_valid_on_event_date(frame):
    rng = random.Random(1)
    versions, events = [], [(9, date(1995, 1, 1)), (0, None), (0, date(1, 1, 1))]
    for key, num_changes in enumerate([0, 1, 5, 300]):
        change_dates = sorted(
            date(1995, 1, 1) + n * DAY for n in rng.sample(range(1500), num_changes)
        )
        start_dates = [BEGINNING_OF_TIME, *change_dates]
        versions += [
            (key, start, next_start - DAY)
            for start, next_start in pairwise(start_dates)
        ]
        versions.append((key, start_dates[-1], END_OF_TIME))
        events += [(key, day + n * DAY) for day in start_dates for n in (-1, 0, 0, 40)]
        events.append((key, END_OF_TIME))
    versions += [
        (1, date(1996, 6, 1), date(1996, 1, 1)),
        (2, date(1995, 1, 1), date(1995, 12, 1)),
    ]

    joined_df = join_valid_at(
        frame("k int, day date", events),
        frame("k int, valid_from date, valid_to date", versions),
        "k",
        "day",
    )
    assert_rows(
        joined_df,
        [
            (key, day, start, end)
            for key, day in events
            for dimension_key, start, end in versions
            if key == dimension_key and day and start <= day <= end
        ],
    )


@pytest.mark.parametrize(
    ("values", "kept"),
    [([], [1, 2, None]), ([1, 1], [2]), ([1, None], []), ([3], [1, 2])],
)
def test_not_in_follows_sql_null_semantics(frame, values, kept):
    df = frame("k int", [(1,), (2,), (None,)])
    assert_rows(
        not_in(df, "k", frame("k int", [(v,) for v in values])), [(k,) for k in kept]
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(100_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_limit(spark, settings, limit, join):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        }
    )
    assert join in get_executed_plan(
        spark.range(5).join(broadcast_if_small(spark.range(99), limit), "id")
    )


def test_key_range_predicate_includes_all_keys_and_excludes_out_of_range_rows(spark):
    df = spark.range(1000).selectExpr(
        "nullif(id, 7) AS k", """'it\\'s ' || id % 3 AS part"""
    )
    keys_df = df.filter("k IN (100, 110) OR k IS NULL")
    filtered_df = df.filter(key_range_predicate(keys_df, df.dtypes))
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() == 9
    assert df.filter(key_range_predicate(keys_df.limit(0), df.dtypes)).isEmpty()
    assert (
        key_range_predicate(keys_df.selectExpr("string(k) AS k"), df.dtypes) == "true"
    )
