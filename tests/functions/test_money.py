from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from dimlake.functions.money import format_amount, percent_of

AMOUNTS = st.decimals(-(10**12), 10**12, places=8)


def exact_percent(part, whole, decimals):
    if not whole:
        return None
    scaled = Fraction(part) * 100 * 10**decimals / Fraction(whole)
    rounded = int(abs(scaled) + Fraction(1, 2))
    return Decimal(rounded if scaled > 0 else -rounded).scaleb(-decimals)


@settings(max_examples=8, deadline=None, database=None)
@given(
    pairs=st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20), decimals=st.integers(0, 4)
)
def test_percent_of_matches_exact_arithmetic(frame, pairs, decimals):
    df = frame("part decimal(34,8), whole decimal(34,8)", pairs)
    actual = [
        row[0] for row in df.select(percent_of("part", "whole", decimals)).collect()
    ]
    assert actual == [exact_percent(part, whole, decimals) for part, whole in pairs]


def test_percent_of_avoids_double_rounding(frame):
    whole = Decimal(10**12)
    pairs = [
        (Decimal("1499999.99"), whole),
        (Decimal("-1500000"), whole),
        (whole, Decimal(0)),
    ]
    df = frame("part decimal(28,2), whole decimal(28,2)", pairs)
    actual = [row[0] for row in df.select(percent_of("part", "whole", 4)).collect()]
    assert actual == [Decimal("0.0001"), Decimal("-0.0002"), None]


def test_format_amount_defaults_to_brazilian_format(frame):
    expected = {
        "9876543210987654.321": "9.876.543.210.987.654,32",
        "-1234567.885": "-1.234.567,89",
        "0.125": "0,13",
        "-0.004": "0,00",
    }
    df = frame(
        "amount decimal(28,4)", [(Decimal(amount),) for amount in expected] + [(None,)]
    )
    actual = [row[0] for row in df.select(format_amount("amount")).collect()]
    assert actual == [*expected.values(), None]


def test_format_amount_with_custom_separators(frame):
    df = frame("amount decimal(28,4)", [(Decimal("1234.5"),)])
    assert (
        df.select(format_amount("amount", thousands=" ", point=".")).first()[0]
        == "1 234.50"
    )
