"""Hidden partitioning: partitions derived from a date or timestamp column, outside the schema."""

from dataclasses import dataclass
from datetime import date, timedelta

from dimlake.functions.sql import identifier

# A partition value is the yyyyMMdd date key divided by the unit's divisor: 2000, 200001, ...
_DATE_KEY_DIVISORS = {"year": 10_000, "month": 100, "day": 1}


@dataclass(frozen=True)
class Partitioning:
    """Partition spec by year, month or day of ``column``. Nulls go to a separate partition."""

    column: str
    unit: str

    def __post_init__(self) -> None:
        if self.unit not in _DATE_KEY_DIVISORS:
            raise ValueError(f"the unit must be one of {list(_DATE_KEY_DIVISORS)}")

    def sql(self, row_struct: str | None = None) -> str:
        """Return the partition value SQL, reading the column from ``row_struct`` if given."""
        column = identifier(self.column)
        return self.sql_of(column if row_struct is None else f"{row_struct}.{column}")

    def sql_of(self, time_expr: str) -> str:
        """Return the partition value SQL for a date or timestamp expression."""
        date_key = (
            f"year({time_expr}) * 10000 + month({time_expr}) * 100 + day({time_expr})"
        )
        return (
            f"year({time_expr})"
            if self.unit == "year"
            else f"int(({date_key}) div {_DATE_KEY_DIVISORS[self.unit]})"
        )

    def partition_of(self, value: date) -> int:
        return (
            value.year * 10_000 + value.month * 100 + value.day
        ) // _DATE_KEY_DIVISORS[self.unit]

    def partitions_between(self, start: date, end: date) -> range:
        """Return the partition range covering ``start`` (inclusive) to ``end`` (exclusive)."""
        resolution: timedelta = type(end).resolution
        return range(self.partition_of(start), self.partition_of(end - resolution) + 1)
