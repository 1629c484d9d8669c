"""Exact decimal arithmetic and formatting. Rounding is always HALF_UP (ties away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_number, lit, nullif, translate

from dimlake.functions.sql import Expression, as_column

# Result type for sums of amounts with four decimal places.
TOTAL_TYPE = "decimal(28,4)"


def total(amount: Expression) -> Column:
    """Sum four-decimal amounts exactly, keeping the result type stable across re-aggregation."""
    return F.sum(as_column(amount)).cast(TOTAL_TYPE)


def round_to_cents(amount: Expression) -> Column:
    """Round an amount to two decimal places."""
    return as_column(amount).cast("decimal(28,2)")


def percent_of(
    numerator: Expression, denominator: Expression, decimals: int = 2
) -> Column:
    """Return a ratio as a percentage with up to four decimals, or null if ``denominator`` is zero.

    High-precision decimal division already rounds to six places, so values just below a tie would
    suffer a double rounding error. To avoid this, the quotient is first truncated exactly to one
    more digit than requested.
    """
    if not 0 <= decimals <= 4:
        raise ValueError("a percentage is exact for 0 to 4 decimals")
    denominator = nullif(as_column(denominator).cast("decimal(28,8)"), lit(0))
    scaled = as_column(numerator).cast("decimal(28,8)") * 10 ** (decimals + 3)
    truncated = ((scaled - scaled % denominator) / denominator).cast("decimal(29,0)")
    return (truncated / 10 ** (decimals + 1)).cast(f"decimal(28,{decimals})")


def format_amount(amount: Expression, thousands: str = ".", point: str = ",") -> Column:
    """The amount as text with two decimals, by default the Brazilian way: ``-1.234.567,89``."""
    return translate(format_number(round_to_cents(amount), 2), ".,", point + thousands)
