import random
from datetime import date, timedelta

import pytest

from dimlake.functions.dates import BEGINNING_OF_TIME, END_OF_TIME
from dimlake.operators import scd
from tests.support.results import assert_rows

TRACKING = scd.ScdConfig("k", "sk", ("tier", "city"))
MEMBERS_SCHEMA = "k bigint, name string, tier string, city string"
CHANGES_SCHEMA = (
    "k bigint, change_id bigint, valid_from date, "
    "old_tier string, old_city string, new_tier string, new_city string"
)
VERSION_COLUMNS = [
    "k",
    "name",
    "tier",
    "city",
    "version_no",
    "valid_from",
    "valid_to",
    "is_current",
]


def generate_random_history(seed):
    """Generate members and out-of-order changes with duplicates, date ties and unknown keys."""
    rng = random.Random(seed)
    members = [(key, f"member {key}", "today", None) for key in range(-2, 6)]
    change_dates = [date(1995, 1, 1) + timedelta(days=n) for n in range(14)] + [
        BEGINNING_OF_TIME
    ]
    changes = [
        (
            rng.choice([-2, -1, 0, 1, 1, 1, 1, 2, 99]),
            change_id,
            rng.choice(change_dates),
            *rng.choices(["a", "b", None], k=4),
        )
        for change_id in range(80)
    ]
    changes += rng.sample(changes, 10)
    rng.shuffle(changes)
    return members, changes


def reference_scd2_versions(members, changes):
    for key, name, *current_values in members:
        member_changes = [
            c for c in changes if c[0] == key and c[2] > BEGINNING_OF_TIME
        ]
        member_changes.sort(key=lambda change: (change[2], change[1]))
        states = {
            BEGINNING_OF_TIME: (
                member_changes[0][3:5] if member_changes else current_values
            )
        } | {c[2]: c[5:] for c in member_changes}
        end_dates = [day - timedelta(days=1) for day in list(states)[1:]] + [
            END_OF_TIME
        ]
        for version_no, (start, end) in enumerate(zip(states, end_dates), start=1):
            yield (
                key,
                name,
                *states[start],
                version_no,
                start,
                end,
                end == END_OF_TIME,
            )


def test_single_change_creates_two_versions_with_inclusive_bounds(frame):
    change = (42, 1, date(1996, 8, 15), "old", "x", "new", "x")
    dimension_df = scd.scd2_build(
        frame(MEMBERS_SCHEMA, [(42, "n", "new", "x")]),
        frame(CHANGES_SCHEMA, [change]),
        TRACKING,
    )
    for as_of_date, expected in (
        (date(1996, 8, 14), (421, "old")),
        (date(1996, 8, 15), (422, "new")),
        (None, (422, "new")),
    ):
        assert_rows(
            scd.scd2_as_of(dimension_df, as_of_date).select("sk", "tier"), [expected]
        )


def test_scd2_build_matches_reference_and_has_unique_surrogate_keys(frame):
    members, changes = generate_random_history(1)
    dimension_df = scd.scd2_build(
        frame(MEMBERS_SCHEMA, members), frame(CHANGES_SCHEMA, changes), TRACKING
    )
    assert_rows(
        dimension_df.select(VERSION_COLUMNS), reference_scd2_versions(members, changes)
    )
    rows = dimension_df.collect()
    assert max(row.version_no for row in rows) > 9
    assert len({row.sk for row in rows}) == len(rows)


@pytest.mark.parametrize("seed", [2, 3])
def test_out_of_order_merges_match_full_build_and_preserve_surrogate_keys(frame, seed):
    members, changes = generate_random_history(seed)
    initial_df = scd.scd2_build(
        frame(MEMBERS_SCHEMA, members), frame(CHANGES_SCHEMA, changes[:6]), TRACKING
    )
    ddl = initial_df.schema.toNullable().toDDL()
    rows_by_sk = {row.sk: row for row in initial_df.collect()}

    def collect_upserts(batch):
        return scd.scd2_merge_rows(
            frame(ddl, rows_by_sk.values()), frame(CHANGES_SCHEMA, batch), TRACKING
        ).collect()

    for batch in (changes[6:9], changes[9:40], changes[30:]):
        for row in collect_upserts(batch):
            assert row.k in {change[0] for change in batch}
            existing_row = rows_by_sk.get(row.sk, row)
            assert (existing_row.k, existing_row.valid_from) == (row.k, row.valid_from)
            rows_by_sk[row.sk] = row
    assert_rows(
        frame(ddl, rows_by_sk.values()).select(VERSION_COLUMNS),
        reference_scd2_versions(members, changes),
    )
    assert collect_upserts(changes) == []


def test_scd1_applies_latest_change_and_is_idempotent(frame):
    members_df = frame(
        MEMBERS_SCHEMA, [(1, "n", "today", "here"), (2, "m", "today", "here")]
    )
    changes_df = frame(
        CHANGES_SCHEMA,
        [
            (1, 9, date(1995, 1, 1), "", "", "older", "x"),
            (1, 1, date(1996, 1, 1), "", "", "same day", "x"),
            (1, 2, date(1996, 1, 1), "", "", "newest", None),
        ],
    )
    updated_df = scd.scd1_apply(members_df, changes_df, TRACKING)
    expected = [
        (1, "n", "newest", None, date(1996, 1, 1)),
        (2, "m", "today", "here", None),
    ]
    assert_rows(updated_df, expected)
    assert_rows(scd.scd1_apply(updated_df, changes_df, TRACKING), expected)


def test_version_keys_are_unique_for_large_keys_with_many_versions(spark):
    versions_df = spark.range(1, 150_001).selectExpr(
        "id", "explode(array(1, 9e17)) AS k"
    )
    assert (
        versions_df.select(scd.version_key("k", versions_df.id)).distinct().count()
        == 300_000
    )
