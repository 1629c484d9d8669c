"""Deterministic, bounded-size sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest key hashes, or all rows if there are fewer.

    A hash threshold first filters the input to about twice the limit, so the number of rows
    reaching the final task does not grow with the number of partitions.
    """
    normalized_hash = shiftrightunsigned(xxhash64(key, lit("sample")), 11) / 2**53
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(limit)
    )
