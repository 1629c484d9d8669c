"""Check reports against hand-calculated results for five line items, and verify row ordering.

order  customer  region   segment (old, current)  month    net   commission
1      1         AMERICA  AUTOMOBILE              1995-03   900   5%
1      1         AMERICA  AUTOMOBILE              1995-03    50   unknown product, so not a sale
2      2         AMERICA  BUILDING, AUTOMOBILE    1995-03   200  10%
3      1         AMERICA  AUTOMOBILE              1996-03  1650  10%
4      3         ASIA     BUILDING                1995-07   400   5%
"""

from decimal import Decimal

import pytest

from dimlake.queries import anchor, metrics, revenue
from dimlake.queries.adhoc import sequences
from dimlake.sources.schemas import TABLES
from tests.support import odd_tables
from tests.support.odd_tables import customer, order
from tests.support.results import connect, get_reference_sql

EXPECTED = {
    anchor.anchor_oltp: [("AMERICA", 1150, 3, 2)],
    anchor.anchor_reconcile: [
        ("AMERICA", 1150, 1100, 900, -50, -250, Decimal("-21.7391"), "review_load")
    ],
    metrics.metric_total_impact: [("v1", 3150), ("v2", 2900), ("difference", -250)],
    metrics.metric_yearly_impact: [
        (1995, 1500, 1415, 85, Decimal("5.67")),
        (1996, 1650, 1485, 165, 10),
    ],
    revenue.revenue_year_over_year: [
        (1995, 3, "AMERICA", "AUTOMOBILE", 1100, None, None, None),
        (1995, 7, "ASIA", "BUILDING", 400, None, None, None),
        (1996, 3, "AMERICA", "AUTOMOBILE", 1650, 1100, 550, 50.0),
    ],
    revenue.revenue_drill_down: [
        (0, None, None, None, 3150, 4, 4),
        (1, "AMERICA", None, None, 2750, 3, 3),
        (2, "AMERICA", "N1", None, 2750, 3, 3),
        (3, "AMERICA", "N1", "AUTOMOBILE", 2750, 3, 3),
        (1, "ASIA", None, None, 400, 1, 1),
        (2, "ASIA", "N2", None, 400, 1, 1),
        (3, "ASIA", "N2", "BUILDING", 400, 1, 1),
    ],
}


def expand_sparse_rows(table, columns, rows):
    return [
        tuple(map(dict(zip(columns.split(), row)).get, TABLES[table].names))
        for row in rows
    ]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    line_items = [
        (1, 1, 2, "1000.00", "0.10"),
        (1, 9, 2, "50.00", "0.00"),
        (2, 1, 7, "200.00", "0.00"),
        (3, 1, 7, "2200.00", "0.25"),
        (4, 1, 2, "400.00", "0.00"),
    ]
    orders = [
        (1, "1995-03-01"),
        (2, "1995-03-15"),
        (1, "1996-03-01"),
        (3, "1995-07-01"),
    ]
    tables = {
        "oltp_customer": [customer(1), customer(2), customer(3, "BUILDING", nation=2)],
        "customer_history": [
            (1, 2, "BUILDING", "AUTOMOBILE", "1996-01-01", "1996-01-02")
        ],
        "oltp_orders": [
            order(key, *details) for key, details in enumerate(orders, start=1)
        ],
        "oltp_product": expand_sparse_rows("oltp_product", "p_partkey", [(1,)]),
        "oltp_supplier": expand_sparse_rows("oltp_supplier", "s_suppkey", [(2,), (7,)]),
        "oltp_lineitem": expand_sparse_rows(
            "oltp_lineitem",
            "l_orderkey l_partkey l_suppkey l_extendedprice l_discount",
            line_items,
        ),
    }
    return odd_tables.write(
        tmp_path_factory.mktemp("worked"), odd_tables.GEOGRAPHY | tables
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_hand_calculated_results(spark, data, query):
    rows = [tuple(row) for row in query(spark, data).collect()]
    assert len(rows) == len(EXPECTED[query]) and set(rows) == set(EXPECTED[query])


@pytest.mark.parametrize(
    "query", [anchor.anchor_oltp, revenue.executive_dashboard, sequences.price_list]
)
def test_sorted_report_matches_reference_row_order(spark, datasets, query):
    expected = connect(datasets["medium"]).sql(get_reference_sql(query)).fetchall()
    assert [
        tuple(row) for row in query(spark, datasets["medium"]).collect()
    ] == expected
