from datetime import date, datetime

from dimlake.functions import dates
from tests.support.results import assert_rows, get_executed_plan

DAYS = [date(1, 1, 1), date(1900, 2, 28), date(1996, 2, 29), date(9999, 12, 31)]


def test_date_key_and_month_index_round_trip(frame):
    key = dates.date_key("day")
    month = dates.month_index("day")
    df = frame("day date", [(day,) for day in DAYS])
    assert_rows(
        df.select(key, dates.date_from_key(key), dates.month_start(month)),
        [(d.year * 10000 + d.month * 100 + d.day, d, d.replace(day=1)) for d in DAYS],
    )


def test_elapsed_ms_truncates_toward_zero_and_ignores_dst(frame, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    start = datetime(2003, 4, 6, 1, 30)
    ends = [start.replace(hour=3), start.replace(microsecond=1999), None]
    df = frame("a timestamp_ntz, b timestamp_ntz", [(start, end) for end in ends])
    assert_rows(
        df.select(dates.elapsed_ms("a", "b"), dates.elapsed_ms("b", "a")),
        [(7_200_000, -7_200_000), (1, -1), (None, None)],
    )


def test_year_filter_is_pushed_down_to_parquet_scan(spark, frame, folder):
    frame("day date", [(day,) for day in DAYS]).write.parquet(f"{folder}/days")
    df = spark.read.parquet(f"{folder}/days").filter(dates.in_years("day", 1996))
    assert (
        "GreaterThanOrEqual(day,1996-01-01), LessThan(day,1997-01-01)"
        in get_executed_plan(df)
    )
