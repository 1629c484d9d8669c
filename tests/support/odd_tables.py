"""A small test dataset covering edge cases.

All rows are synthetic, including the names, addresses and intentionally malformed lines.
"""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from dimlake.sources.schemas import MONEY, TABLES
from dimlake.sources.tables import table_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(15, 2),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
}


def create_arrow_table(name, rows):
    """Build an Arrow table with the declared schema, parsing date, timestamp and money strings."""
    columns = {}
    for index, field in enumerate(TABLES[name].fields):
        parse = _STRING_PARSERS.get(field.type, str)
        values = [
            parse(r[index]) if isinstance(r[index], str) else r[index] for r in rows
        ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    return pa.table(columns)


def write(data_dir, rows_by_table):
    """Write every table as Parquet; tables missing from `rows_by_table` are written empty."""
    for name in TABLES:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            table_path(data_dir, name),
        )
    return str(data_dir)


def customer(key, segment="AUTOMOBILE", balance="10.00", nation=1, name="Ada"):
    return (key, name, "1 Main St", nation, "11-222-333", balance, segment, "none")


def order(key, customer_key, order_date, comment="plain", attributes=None):
    return (
        key,
        customer_key,
        "F",
        "100.00",
        order_date,
        "1-URGENT",
        "Desk 1",
        0,
        comment,
        attributes,
    )


def line(order_key, line_number=1, price="100.00", discount="0.05", **overrides):
    values = {
        "product": 1,
        "supplier": 1,
        "flag": "N",
        "shipped": "1997-03-15",
    } | overrides
    keys = (order_key, values["product"], values["supplier"], line_number)
    amounts = ("2.00", price, discount, values.get("tax", "0.07"))
    dates = [values["shipped"]] * 3
    load_date = values.get("loaded", "1997-12-31")
    return (
        *keys,
        *amounts,
        values["flag"],
        "F",
        *dates,
        "NONE",
        "VAN",
        "fine",
        load_date,
    )


GEOGRAPHY = {
    "region": [(0, "AFRICA"), (1, "AMERICA"), (2, "ASIA"), (3, "EUROPE")],
    "nation": [(0, "N0", 0), (1, "N1", 1), (2, "N2", 2), (3, "N3", 3), (4, "N4", 1)],
}

_HUGE_KEY = 900_000_000_000_000_000

_CUSTOMERS = [
    customer(1),
    customer(2, "BUILDING"),
    customer(3, balance="-5000.00", nation=4),
    customer(4, "automobile", balance="-4999.99"),
    customer(5, " BUILDING ", name=' "Zoë" \\ | '),
    customer(6, nation=99),
    customer(7, name="never orders", balance="-1234567.89"),
    customer(8, "MACHINERY", nation=0),
    customer(9, nation=2, name=""),
    customer(10, nation=3, balance="0.00"),
    customer(-3, nation=0),
    customer(_HUGE_KEY, ""),
]

_ORDERS = [
    order(1, 1, "1995-01-01", "pipe | inside", '{"channel": "web"}'),
    order(2, 1, "1995-12-31", "two\nlines\r\nand\ra return", ""),
    order(3, 1, "1996-08-15", "\\N", '{"tags": [1, 2'),
    order(4, 1, "1996-08-14", "", "\\x7c \\n \\"),
    order(5, 2, "1995-06-10", "  padded  "),
    order(6, 3, "1995-06-10", "\ufeffmarked \u2028 \x00 \U0001f600"),
    order(7, 4, "1996-02-29", '"quoted"'),
    order(8, 5, "1997-01-31"),
    order(9, 6, "1995-03-03"),
    order(10, 404, "1995-03-03"),
    order(11, 1, "1899-12-31"),
    order(12, 1, "1900-01-01"),
    order(13, 2, "1991-12-31"),
    order(14, 2, "1992-01-01"),
    order(15, 2, "1999-01-01"),
    order(16, 8, "1995-02-11"),
    order(17, 8, "1995-02-20"),
    order(18, 9, "1995-05-05"),
    order(19, 10, "1995-05-05"),
    order(20, -3, "1995-07-07"),
    order(21, _HUGE_KEY, "1998-12-31"),
    order(22, 1, "1997-02-01"),
    order(23, 9, "1996-05-05"),
    order(24, 2, "1997-06-10"),
    order(25, 1, "1994-04-04", "has no lines"),
    order(-26, 2, "1998-06-10"),
]

_LINES = [
    *[line(row[0]) for row in _ORDERS if row[0] != 25],
    line(1),
    line(1, 2, "0.01", "0.50", tax="0.01"),
    line(1, 3, "-0.03", "0.50", tax="0.03", supplier=-17),
    line(1, 4, product=404),
    line(1, 5, supplier=404),
    line(2, 2, "9999999999999.99", "0.00", product=2, supplier=19, loaded="1999-01-01"),
    line(5, 2, discount="1.00", product=2, loaded="1995-07-01"),
    line(9, 2, product=404, supplier=404),
    line(18, 2, "-100.00"),
    line(22, 2, flag="R", shipped="1997-01-01"),
    line(22, 3, flag="R", loaded="1998-01-01", shipped="1997-12-31"),
    line(24, 2, product=2, shipped="1997-07-01"),
    line(404),
    line(404),
]

_HISTORY = [
    (1, 1, "FURNITURE", "AUTOMOBILE", "1996-08-15", "1996-08-16"),
    (1, 1, "FURNITURE", "AUTOMOBILE", "1996-08-15", "1996-08-16"),
    (2, 1, "AUTOMOBILE", "HOUSEHOLD", "1996-08-15", "1998-01-01"),
    (3, 1, "AUTOMOBILE", "BUILDING", "1995-12-31", "1998-05-05"),
    (4, 2, "AUTOMOBILE", "AUTOMOBILE", "1996-06-01", "1996-06-01"),
    (5, 3, "HOUSEHOLD", "BUILDING", "1900-01-01", "1996-06-01"),
    (6, 3, "HOUSEHOLD", "BUILDING", "1850-01-01", "1998-06-01"),
    (6, 3, "HOUSEHOLD", "BUILDING", "1850-01-01", "1998-06-01"),
    (7, 404, "AUTOMOBILE", "BUILDING", "1996-06-01", "1998-06-01"),
    (8, 4, "automobile", "", "9999-12-31", "1998-06-01"),
    *[
        (
            100 + n,
            8,
            "MACHINERY",
            ("AUTOMOBILE", "BUILDING")[n % 2],
            f"1995-02-{n:02}",
            load_date,
        )
        for n, load_date in enumerate(["1995-03-01", "1998-03-01"] * 6, start=1)
    ],
]

_ORDER_TEMPLATE = "{}|{}|F|{}|{}|1-URGENT|Desk 1|{}|{}|"
_LINEITEM_TEMPLATE = "{}|1|1|1|2|{}|0.1|0|N|F|{}|1995-02-03|1995-02-04|NONE|VAN|{}|"
_LANDING_FILES = {
    ("customer", "b.tbl"): [
        "1|Ada|1 Main St|1|11|10|BUILDING|first|",
        "001|Ada|1 Main St|2|11|10|AUTOMOBILE|a later line wins|",
        "1|Ada|1 Main St|3|11|ten|FURNITURE|a faulty line does not|",
        "2|Bo|2 Main St|1|11|-0.5|BUILDING|first|",
    ],
    ("customer", "é |%2F=.tbl"): ["2|Bo|2 Main St|0|11|10| spaced |a later file wins"],
    ("supplier", "s.tbl"): [
        "\ufeff1|Marked|x|1|11|1.00|y|",
        "1|Acme|x|1|11|1.00|y|",
        "s_suppkey|s_name|s_address|s_nationkey|s_phone|s_acctbal|s_comment|",
    ],
    ("product", ""): [
        "1|Bolt|M|B|T|1|BOX|1.5|" + "\U0001f600" * 23,
        "2|Nut|M|B|T|1|BOX|1|" + "é" * 24,
    ],
    ("orders", "o.tbl"): [
        _ORDER_TEMPLATE.format(1, 1, "5", "1995-01-01", 0, ' "quoted" \\ '),
        _ORDER_TEMPLATE.format(
            2, 2, "5.0", "1996-02-29", "-2147483648", "ends with \u2028"
        ),
        _ORDER_TEMPLATE.format(
            "-0", 2, "0000000000005.10", "0001-01-01", "0" * 30, "\x00"
        ),
        _ORDER_TEMPLATE.format(2**63 - 1, 2, "-9999999999999.99", "1582-10-10", 0, " "),
        _ORDER_TEMPLATE.format(2**63, 1, "5", "1995-01-01", 0, ""),
        _ORDER_TEMPLATE.format(3, 1, "5", "1995-01-01", 2**31, "x"),
        *[
            _ORDER_TEMPLATE.format(key, 1, "5", "1995-01-01", 0, "x")
            for key in ("+3", " 3", "\u0663", "3.0", "")
        ],
        *[
            _ORDER_TEMPLATE.format(3, 1, amount, "1995-01-01", 0, "x")
            for amount in ("5.", ".5", "5.123", "1e2", "1" * 14, "NaN", "1e-999999999")
        ],
        *[
            _ORDER_TEMPLATE.format(3, 1, "5", order_date, "x", "x")
            for order_date in (
                "1995-02-29",
                "0000-01-01",
                "1995-1-1",
                "1995-01-01 ",
                "1995-13-01",
            )
        ],
        "",
        "|",
        "||||||||",
        "|||||||||",
        _ORDER_TEMPLATE.format(3, 1, "5", "1995-01-01", 0, "x|"),
        _ORDER_TEMPLATE.format(3, 1, "5", "1995-01-01", 0, "x") + "\u0085",
    ],
    ("lineitem", "l1.tbl"): [
        _LINEITEM_TEMPLATE.format(key, "10.05", "1995-02-02", " é ")
        for key in (1, 1, 2, 9)
    ],
    ("lineitem", "l2.tbl"): [
        _LINEITEM_TEMPLATE.format(2, "-1", "1995-01-01", "early"),
        _LINEITEM_TEMPLATE.format(2, "1", "1995-01-01", "x" * 45),
    ],
    ("customer_history", "h.tbl"): [
        "1|BUILDING|AUTOMOBILE|1996-01-01",
        "1|A|B|1996-01-02|",
    ],
    ("web_customer", "w.tbl"): [
        "1|ID|1|2|3|4|5|Dr.| Ada |Lovel|Y|1|2|1990|NOWHERE||ada@post.example|7|",
        "2|ID|1|2|3|4|5|Dr.|Bo||N|1|2|+1990|NOWHERE|||2147483648|surplus|fields",
        "x|short",
        "",
    ],
    ("Orders", "other.tbl"): ["not a known dataset"],
}

_WEB_SALES = [
    (1, 1, 51, 2.5, 10, "2000-01-01 00:00:00"),
    (1, 2, 50, 0.0, 9, "1999-12-31 23:59:59.999999"),
    (1, 3, None, 1.0, 5, "2000-01-31 23:59:59.999999"),
    (2, 1, 99, None, None, "1999-06-01 00:00:00"),
    (3, 1, 1, math.nan, 9, None),
    (4, 1, 60, math.inf, 6, "2001-01-01 00:00:00"),
    (5, 1, 2, 2.675, None, "2002-03-03 00:00:00"),
    (6, 1, 3, 1.0, 11, "2000-02-01 00:00:00"),
    (7, 1, None, 1.0, 11, "1500-04-02 02:30:00"),
    (8, 1, 4, 4.0, 4, "1998-04-05 02:30:00"),
]

_NEW_VALUES = (7, 7.5, 7, "2000-07-07 07:07:07")
_WEB_SALES_CHANGES = [
    (10, 1, 1, None, None, None, None, "U", "2003-01-02"),
    (10, 1, 1, None, None, None, None, "U", "2003-01-02"),
    (5, 1, 1, 5, 5.0, 5, "2001-05-05 00:00:00", "U", "2003-01-04"),
    (11, 1, 2, *_NEW_VALUES, "D", "2003-01-02"),
    (12, 1, 2, *_NEW_VALUES, None, "2003-01-02"),
    (13, 1, 3, *_NEW_VALUES, "u", "2003-01-03"),
    (14, 2, 1, *_NEW_VALUES, "I", "2003-01-03"),
    (15, 3, 1, 1, math.nan, 9, None, "U", "2003-01-03"),
    (20, 4, 1, *_NEW_VALUES, "D", "2003-01-02"),
    (19, 4, 1, *_NEW_VALUES, "U", "2003-01-03"),
    (21, 8, 1, *_NEW_VALUES, "D", "2003-01-04"),
    (30, 20, 1, *_NEW_VALUES, "I", "2003-01-02"),
    (31, 20, 1, 8, 8.0, 8, "2003-01-01 00:00:00", "U", "2003-01-03"),
    (32, 20, 1, *_NEW_VALUES, "D", "2003-01-04"),
    (40, 21, 1, *_NEW_VALUES, "D", "2003-01-02"),
    (41, 21, 1, *_NEW_VALUES, "D", "2003-01-03"),
    (42, 21, 1, *_NEW_VALUES, "X", "2003-01-04"),
]

_NOW = datetime(2003, 4, 6, 2, 30)


def _make_query_log_row(
    query_id, query_text, seconds_ago=0, microseconds=1_000, user=2
):
    start = _NOW - timedelta(seconds=seconds_ago)
    end = None if microseconds is None else start + timedelta(microseconds=microseconds)
    return (query_id, user, start, end, query_text)


EDGE_CASE_ROWS = GEOGRAPHY | {
    "oltp_customer": _CUSTOMERS,
    "oltp_supplier": [
        (k, "Acme", "x", n, "11", "1.00", "y") for k, n in ((1, 1), (19, 99), (-17, 0))
    ],
    "oltp_product": [
        (k, "Bolt", "M", "B", "T", 1, "BOX", "3.00", "z") for k in (1, 2, 3)
    ],
    "oltp_partsupp": [
        (1, 1, 5, "0.00", "free"),
        (2, 19, 0, "0.07", "z"),
        (404, 1, 1, "1.00", "z"),
    ],
    "oltp_orders": _ORDERS,
    "oltp_lineitem": _LINES,
    "customer_history": _HISTORY,
    "orders": [
        (1, 1, "F", 1.005, "1995-01-01 23:59:59", "1-URGENT"),
        (2, 1, "", -2.675, "1969-12-31 23:59:59", "\U0001f600" * 15),
        (3, None, "FF", math.nan, None, "x" * 16),
        (4, 1, None, math.inf, "1995-01-01 00:00:00", None),
        (5, 1, " ", 9999999999999.996, "1995-01-01 00:00:00", " padded "),
        (6, 1, "é", 9999999999999.99, "1995-01-01 00:00:00", ""),
        (7, 1, "O", 1e-300, "1995-01-01 00:00:00", ""),
    ],
    "landing_lines": [
        (file_name, line_number, dataset, text)
        for (dataset, file_name), lines in _LANDING_FILES.items()
        for line_number, text in enumerate(lines, start=1)
    ],
    "web_customer": [
        (15, "A", "Ada", None, None),
        (16, None, None, "", ""),
        (17, "C", " ", None, " ADA@POST.EXAMPLE "),
        (18, "D", "Zoë", "Unknown", "zoe@post.example"),
        (19, "E", None, " ", None),
    ],
    "web_sales": _WEB_SALES,
    "web_sales_changes": _WEB_SALES_CHANGES,
    "query_log": [
        _make_query_log_row(1, "SELECT * FROM MV_Dashboard", microseconds=5_000_999),
        _make_query_log_row(
            2, "select \U0001f600 " * 20 + "dim_customer\ndim_geography", 0, 5_001_000
        ),
        _make_query_log_row(3, "mv_dashboard dim_customer dim_geography", 1, -1_999),
        _make_query_log_row(4, "mv_dashboard unfinished", 2, None),
        _make_query_log_row(5, "mv_dashboard an hour ago", 3600),
        _make_query_log_row(6, "ExPlAiN mv_dashboard"),
        _make_query_log_row(7, "expla\u0130n mv_dashboard"),
        _make_query_log_row(8, "mvxdashboard dim_customer"),
        _make_query_log_row(9, "mv_dashboard", user=1),
    ],
}
