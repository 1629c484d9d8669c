from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from dimlake.sources.export import read_export, write_delimited
from tests.support.results import assert_rows

TEXT_FRAGMENTS = [
    "|",
    "\\",
    "N",
    "n",
    "x5c",
    "x7c",
    "\n",
    "\r",
    '"',
    " ",
    "\ufeff",
    "\x00",
    "é",
]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@settings(max_examples=6, deadline=None, database=None)
@given(rows=st.lists(st.tuples(TEXTS, TEXTS), min_size=30))
def test_export_round_trips_arbitrary_text(spark, frame, tmp_path_factory, rows):
    path = f"{tmp_path_factory.mktemp('export')}/texts"
    df = frame("a string, b string", rows)
    write_delimited(df, path)
    assert_rows(read_export(spark, path, df.schema), rows)


def test_export_writes_one_escaped_line_per_record(frame, tmp_path):
    row = (1, date(1995, 1, 2), Decimal("3.50"), "a|b\n", "", None)
    df = frame(
        "k int, day date, price decimal(15,2), a string, b string, c string", [row]
    )
    write_delimited(df, f"{tmp_path}/out")
    (file,) = tmp_path.glob("out/part-*")
    assert file.read_text() == "1|1995-01-02|3.50|a\\x7cb\\n||\\N\n"


def test_replacing_export_requires_overwrite_mode(spark, frame, folder):
    first_df = frame("k int", [(1,), (2,)])
    second_df = frame("k int", [(3,)])
    write_delimited(first_df, f"{folder}/out")
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited(second_df, f"{folder}/out")
    write_delimited(second_df, f"{folder}/out", mode="overwrite")
    assert_rows(read_export(spark, f"{folder}/out", second_df.schema), [(3,)])
