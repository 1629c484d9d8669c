"""Deterministic simulation of dimension changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, col, date_add, get, lit, size

from dimlake.functions.text import deterministic_randint

_SAMPLE_BUCKETS = 1_000_000_000


def reclassify_sample(
    members: DataFrame,
    key: str,
    attribute: str,
    choices: Sequence[str],
    *,
    fraction: float,
    first_day: date,
    last_day: date,
    seed: int,
) -> DataFrame:
    """Sample about ``fraction`` of the members and assign each a new value and effective date.

    Returns the key, ``old_<attribute>``, ``new_<attribute>`` and ``valid_from``. Random values
    depend only on the key and seed, so row order, partitioning and retries do not affect them.
    """
    alternatives = array_except(lit(list(choices)), array(attribute))
    num_days = (last_day - first_day).days + 1
    return members.filter(
        deterministic_randint(key, "pick", seed, _SAMPLE_BUCKETS)
        < fraction * _SAMPLE_BUCKETS
    ).select(
        key,
        col(attribute).alias(f"old_{attribute}"),
        get(
            alternatives, deterministic_randint(key, "value", seed, size(alternatives))
        ).alias(f"new_{attribute}"),
        date_add(
            lit(first_day), deterministic_randint(key, "day", seed, num_days)
        ).alias("valid_from"),
    )
