from dataclasses import replace
from datetime import date
from pathlib import Path

from dimlake.functions.dates import date_from_key, month_index_range
from dimlake.jobs.customer_activity import (
    MONTHLY_SNAPSHOT,
    backfill_monthly_snapshot,
)
from dimlake.jobs.lapse_model import MODEL, score_customers
from dimlake.operators.joins import join_valid_at
from dimlake.plans import activity
from dimlake.plans.dimensions import dim_customer
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import order_totals
from dimlake.queries.activity import CUSTOMER_STATUS_DIMENSION_SQL
from dimlake.queries.common_sql import SALES
from tests.support.results import (
    assert_rows,
    in_order,
    list_parquet_files,
    collect_sorted_rows,
    run_sql,
)


def test_purchase_marks_customer_active_for_next_twelve_months(mirror):
    status_df = activity.status_intervals(
        order_totals(mirror),
        dim_customer(mirror.customer),
        month_index_range(1995, 1997),
    )
    assert_rows(
        status_df.filter("customer_key IN (-3, 3, 7)").select(
            "customer_key", "is_active", "valid_to"
        ),
        [
            (-3, False, date(1995, 7, 31)),
            (-3, True, date(1996, 7, 31)),
            *[(key, False, date(9999, 12, 31)) for key in (-3, 3, 7)],
        ],
    )


def test_monthly_snapshot_matches_status_intervals_with_custom_rule(mirror):
    months = month_index_range(1995, 1997)
    rule = activity.ActivityRule(months=3, balance_above=0)
    inputs = (order_totals(mirror), dim_customer(mirror.customer), months, rule)
    snapshot_df = activity.monthly_snapshot(activity.activity_runs(*inputs), months)
    status_df = activity.status_intervals(*inputs).selectExpr(
        "customer_key AS customer_sk",
        "is_active AS by_status",
        "valid_from",
        "valid_to",
    )
    joined_df = join_valid_at(
        snapshot_df.withColumn("day", date_from_key("date_sk")),
        status_df,
        "customer_sk",
        "day",
    )
    assert_rows(
        joined_df.select("is_active", "by_status").distinct(),
        [(True, True), (False, False)],
    )


def test_backfill_writes_only_incomplete_and_reloaded_partitions(mirror, namespace):
    def run_backfill(last_year, reload=()):
        existing_files = list_parquet_files(namespace.folder)
        snapshot_df = backfill_monthly_snapshot(
            mirror, namespace, 1995, last_year, reload
        )
        return snapshot_df, {
            path.parent.name[-4:]
            for path in list_parquet_files(namespace.folder)
            if path not in existing_files
        }

    assert run_backfill(1996)[1] == {"1995", "1996"}
    Path(namespace.path(MONTHLY_SNAPSHOT), "snapshot_year=1996", "_SUCCESS").unlink()
    assert run_backfill(1997)[1] == {"1996", "1997"}
    snapshot_df, written_years = run_backfill(1997, reload=[1995])
    assert written_years == {"1995"}

    months = month_index_range(1995, 1997)
    runs_df = activity.activity_runs(
        order_totals(mirror), dim_customer(mirror.customer), months
    )
    assert_rows(
        snapshot_df, collect_sorted_rows(activity.monthly_snapshot(runs_df, months))
    )


def compute_roc_auc(rows, score_fn):
    positives, negatives = (
        [score_fn(row) for row in rows if row.lapsed == label]
        for label in (True, False)
    )
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )


def test_lapse_scores_rank_holdout_year_without_data_leakage(
    spark, datasets, namespace
):
    mirror = Mirror.read(spark, datasets["medium"])
    scores = sorted(score_customers(mirror, namespace, 1998).collect())
    labels_sql = f"""WITH {SALES}
        SELECT c_custkey, count(DISTINCT l_orderkey) FILTER (order_year = 1997) AS orders,
               NOT bool_or(order_year = 1998)
        FROM sales WHERE c_acctbal > -5000 GROUP BY ALL HAVING orders > 0"""
    assert in_order(row[:3] for row in scores) == run_sql(
        datasets["medium"], labels_sql
    )
    assert all(0 <= row.lapse_score <= 1 for row in scores)
    baseline_auc = compute_roc_auc(scores, lambda row: -row.orders_12m)
    assert compute_roc_auc(scores, lambda row: row.lapse_score) > max(
        baseline_auc - 0.05, 0.5
    )
    assert any(Path(namespace.path(MODEL)).iterdir())

    pre_holdout_mirror = replace(
        mirror, orders=mirror.orders.filter("year(o_orderdate) < 1998")
    )
    pre_holdout_scores = sorted(
        score_customers(pre_holdout_mirror, namespace, 1998).collect()
    )
    assert [row.lapse_score for row in pre_holdout_scores] == [
        row.lapse_score for row in scores
    ]


def test_lapse_score_defaults_to_half_without_training_data(mirror, namespace):
    scores_df = score_customers(mirror, namespace, 1996, first_year=1996)
    assert_rows(scores_df.select("lapse_score").distinct(), [(0.5,)])
