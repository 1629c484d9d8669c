"""Array expressions whose cost stays close to linear on very long rows."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    flatten,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Sums are computed within and across chunks of about sqrt(n) elements, because an aggregate that
    appends to an array copies it at every step.
    """

    def chunked_prefix_sums(items: Column) -> Column:
        chunk_size = sqrt(size(items)).cast("int") + 1
        chunks = transform(
            sequence(lit(1), size(items) + 1, chunk_size),
            lambda i: F.slice(items, i, chunk_size),
        )
        return let(
            transform(chunks, total),
            lambda sums: flatten(
                transform(
                    chunks,
                    lambda chunk, i: scan_chunk(chunk, total(F.slice(sums, 1, i))),
                )
            ),
        )

    def scan_chunk(chunk: Column, preceding_sum: Column) -> Column:
        return let(
            preceding_sum,
            lambda base: transform(
                chunk, lambda _, i: base + total(F.slice(chunk, 1, i + 1))
            ),
        )

    return let(values, chunked_prefix_sums)
