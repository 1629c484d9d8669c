from datetime import date

import pytest

from dimlake.errors import CheckFailed
from dimlake.operators import checks
from tests.support.results import assert_rows


def january(day):
    return date(1995, 1, day)


def test_scd2_check_detects_invalid_dimension(frame):
    versions = [
        (1, january(1), january(9), False),
        (1, january(10), january(31), True),
        (2, january(1), january(10), False),
        (2, january(10), january(31), False),
        *[(3, january(1), january(31), True)] * 3,
    ]
    dimension_df = frame(
        "k int, valid_from date, valid_to date, is_current boolean", versions
    )
    result_df = checks.check_scd2(
        dimension_df, frame("k int", [(1,), (2,), (3,), (4,)]), "k"
    )
    assert result_df.first().asDict() == {
        "members": 3,
        "total_rows": 7,
        "current_rows": 4,
        "historical_rows": 3,
        "without_current": 2,
        "multiple_current": 1,
        "overlapping_rows": 3,
        "passed": False,
    }
    with pytest.raises(CheckFailed, match="the dimension: .*'overlapping_rows': 3"):
        checks.require(result_df, "the dimension")


@pytest.mark.parametrize("days", [[1, 3], [1, 1, 3], [2, 3, 4], []])
def test_calendar_check_fails_on_gaps_duplicates_or_wrong_bounds(frame, days):
    calendar_df = frame("full_date date", [(january(day),) for day in days])
    with pytest.raises(CheckFailed):
        checks.require(
            checks.check_calendar(calendar_df, january(1), january(3)), "calendar"
        )


def test_row_count_check_fails_on_incomplete_or_missing_target(spark):
    sources = {name: spark.range(3) for name in ("whole", "short", "missing")}
    targets = {"whole": spark.range(3), "short": spark.range(2)}
    assert_rows(
        checks.check_row_counts(targets, sources),
        [("whole", 3, 3, True), ("short", 3, 2, False), ("missing", 3, None, False)],
    )


def test_key_checks_count_duplicate_keys_and_orphan_rows(frame):
    child_df = frame("k int", [(1,), (2,), (2,), (2,), (3,)])
    assert_rows(checks.check_unique(child_df, ["k"]), [(5, 1, False)])
    assert_rows(
        checks.check_foreign_key(child_df, frame("id int", [(1,)]), {"k": "id"}),
        [(5, 4, 2, False)],
    )
