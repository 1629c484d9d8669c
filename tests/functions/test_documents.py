import json

from dimlake.plans.mirror import order_attributes
from dimlake.queries.audits import order_json_attributes
from tests.support.results import assert_rows, run_sql

# Synthetic JSON documents; many are intentionally malformed.
DOCUMENTS = [
    None,
    "",
    "{}",
    ' \n\t{"channel": " w\\u00e9b\\n", "tags": []}\r\n',
    '{"channel": 5, "payment": "card", "tags": "a"}',
    '{"Channel": "web", "payment": {"method": null, "installments": "3"}, "tags": {"a": 1}}',
    '{"channel": "", "payment": [{"method": "card"}], "tags": [null, [1], {}, "a", "a"]}',
    *[
        '{"payment": {"method": "card", "installments": %s}}' % number
        for number in (
            "3",
            "-0",
            "3.0",
            "3e0",
            "2147483647",
            "2147483648",
            "9" * 50,
            "true",
            "03",
        )
    ],
    '{"channel": "a", "channel": "a"}',
    '{"note": [{"deep": 1, "d\\u0065ep": 2}]}',
    '{"channel": "web"} trailing',
    '{"channel": "web"}{"channel": "web"}',
    '{"channel": "web"}, 1',
    '{"channel": "web"}, 1]',
    '{"channel": "web"}]',
    '{"channel": "web",}',
    '{"channel": "we',
    '{"tags": [1',
    "{'channel': 'web'}",
    '{"channel": "raw\ttab"}',
    '{"note": NaN}',
    '[{"channel": "web"}]',
    '"{}"',
    "null",
]


def parse_strict_json(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated member")
        return dict(pairs)

    try:
        return json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return None


def expected_attributes(key, text):
    def get_field(parent, name, expected_type):
        value = (parent or {}).get(name)
        return value if type(value) is expected_type else None

    if text is None or not isinstance(document := parse_strict_json(text), dict):
        return (key, "absent" if text is None else "malformed", None, None, None, None)
    payment = get_field(document, "payment", dict)
    tags = get_field(document, "tags", list)
    installments = get_field(payment, "installments", int)
    return (
        key,
        "ok",
        get_field(document, "channel", str),
        get_field(payment, "method", str),
        (
            installments
            if installments is not None and -(2**31) <= installments < 2**31
            else None
        ),
        None if tags is None else len(tags),
    )


def test_edge_case_documents_match_strict_json_parser(frame):
    rows = list(enumerate(DOCUMENTS))
    orders_df = frame("o_orderkey bigint, o_attributes string", rows).repartition(2)
    assert_rows(
        order_attributes(orders_df), [expected_attributes(*row) for row in rows]
    )


def test_all_order_attributes_match_strict_json_parser(spark, datasets):
    rows = run_sql(
        datasets["medium"], "SELECT o_orderkey, o_attributes FROM oltp_orders"
    )
    expected = [expected_attributes(*row) for row in rows]
    assert_rows(order_json_attributes(spark, datasets["medium"]), expected)
