"""Date keys, month indexes and time ranges."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    dayofmonth,
    dayofweek,
    expr,
    lit,
    make_date,
    month,
    year,
)

from dimlake.functions.sql import Expression, as_column

# Sentinel dates for validity intervals with an unbounded start or end.
BEGINNING_OF_TIME = date(1900, 1, 1)
END_OF_TIME = date(9999, 12, 31)


def date_key(date_col: Expression) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    date_col = as_column(date_col)
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: Expression) -> Column:
    """Convert an integer key in yyyyMMdd format to a date."""
    key = as_column(key)
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_index(date_col: Expression) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    date_col = as_column(date_col)
    return year(date_col) * 12 + month(date_col) - 1


def month_start(index: Expression) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return add_months(lit(date(2000, 1, 1)), as_column(index) - 2000 * 12)


def month_index_range(first_year: int, last_year: int) -> range:
    """Return the month indexes from January of ``first_year`` through December of ``last_year``."""
    return range(first_year * 12, (last_year + 1) * 12)


def in_years(column: str, first_year: int, last_year: int | None = None) -> Column:
    """Check whether a date or timestamp falls within the given years, inclusive.

    Uses a range because Parquet predicate pushdown works for ranges but not for ``year(...)``.
    """
    end = (last_year or first_year) + 1
    return expr(f"{column} >= '{first_year:04}-01-01' AND {column} < '{end:04}-01-01'")


def weekday_from_sunday(date_col: Expression) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(as_column(date_col)) - 1


def elapsed_ms(start: Expression, end: Expression) -> Column:
    """Return the milliseconds between two timezone-naive timestamps, truncated toward zero.

    The result is independent of the session time zone.
    """
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL '0.001' SECOND")
    )
