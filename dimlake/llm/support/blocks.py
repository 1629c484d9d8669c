"""Compute corpus-wide n-gram aggregates for every document without a Spark row per n-gram.

Documents are hash-partitioned once into *blocks* of a few megabytes. Each block emits its distinct
n-grams and their values as one packed row per *shard* of the hash space. Each shard aggregates the
values by n-gram and returns the corpus-wide results per row, which are joined back to the block.

The number of blocks and shards scales with the corpus, so their size stays bounded, and an n-gram
adds one entry per block to its shard regardless of its frequency. A block's output depends only on
its own rows, so task retries are deterministic.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimlake.llm.support.arrays import pack, find_run_starts, unpack

BLOCK_BYTES = 4 * 2**20

_ROW_OVERHEAD_BYTES = 32
_MESSAGE_SCHEMA = "shard long, checks binary, values binary"
_RESPONSE_SCHEMA = "block long, shard long, values binary"


class BlockReport(NamedTuple):
    """A block's distinct n-grams and their values. Aggregates are returned in the same order.

    The sorted ``hashes`` determine the shards. Only ``checks`` and ``values`` are shuffled, and
    n-grams within a shard are treated as equal if their checksums (``checks``) match.
    """

    hashes: np.ndarray
    checks: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Aggregator:
    """A reduce function and the integer types used to shuffle checksums and values."""

    combine: np.ufunc
    check_type: type
    value_type: type

    def narrow(self, values: np.ndarray) -> np.ndarray:
        """Downcast values to ``value_type``, saturating at its maximum."""
        return np.minimum(values, np.iinfo(self.value_type).max).astype(self.value_type)

    def answer(self, shard: pa.Table) -> pa.Table:
        """Replace each value in a shard with the aggregate of all values for its n-gram."""
        checksums, offsets = unpack(shard["checks"].combine_chunks(), self.check_type)
        values, _ = unpack(shard["values"].combine_chunks(), self.value_type)
        order = np.argsort(checksums)
        starts = find_run_starts(checksums[order])
        aggregates = self.combine.reduceat(values[order], starts, dtype=np.int64)
        results = np.empty_like(values)
        results[order] = np.repeat(
            self.narrow(aggregates), np.diff(starts, append=len(order))
        )
        return shard.select(["block", "shard"]).append_column(
            "values", pack(results, offsets)
        )


class GlobalAggregates(NamedTuple):
    """Corpus-wide aggregates for the n-grams in each block's report."""

    rows: DataFrame
    value_type: type


class TextBlocks:
    """The distinct rows of a DataFrame with a ``text`` column, hash-partitioned into blocks."""

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        total_bytes = rows.agg(
            F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        self.count = math.ceil((total_bytes or 1) / block_bytes)
        block_id = pmod(xxhash64(*rows.columns), lit(self.count)).alias("block")
        self._blocks = rows.groupBy(block_id).agg(
            collect_set(struct("*")).alias("rows")
        )

    def map(
        self, func: Callable[..., dict], ddl: str, *aggregates: GlobalAggregates
    ) -> DataFrame:
        """Apply ``func(rows, *aggregate_values)`` to each block and return its output columns."""
        return self._map(func, ddl, aggregates).drop("block")

    def tally(
        self,
        report_fn: Callable[..., BlockReport],
        aggregator: Aggregator,
        *aggregates: GlobalAggregates,
    ) -> GlobalAggregates:
        """Aggregate the output of ``report_fn(rows, *aggregate_values)`` across all blocks."""
        num_shards = self.count

        def partition_report(*args) -> dict:
            hashes, checksums, values = report_fn(*args)
            shard_ids = (((hashes >> 32) * num_shards) >> 32).astype(np.int64)
            starts = find_run_starts(shard_ids)
            offsets = np.append(starts, len(shard_ids))
            return {
                "shard": shard_ids[starts],
                "checks": pack(checksums.astype(aggregator.check_type), offsets),
                "values": pack(aggregator.narrow(values), offsets),
            }

        sorted_values = sort_array(collect_list(struct("shard", "values")))["values"]
        aggregates_df = (
            self._map(partition_report, _MESSAGE_SCHEMA, aggregates)
            .groupBy("shard")
            .applyInArrow(lambda shard: aggregator.answer(shard), _RESPONSE_SCHEMA)
            .groupBy("block")
            .agg(sorted_values)
        )
        return GlobalAggregates(aggregates_df, aggregator.value_type)

    def _map(self, func: Callable[..., dict], ddl: str, aggregates: tuple) -> DataFrame:
        schema = StructType.fromDDL(f"{ddl}, block long")
        arrow_schema = to_arrow_schema(schema)
        value_types = [aggregate.value_type for aggregate in aggregates]

        def process_block(block_row: pa.Table) -> pa.Table:
            block_id, rows, *packed_aggregates = (
                column[0] for column in block_row.columns
            )
            values = [
                (
                    unpack(packed.values, dtype)[0]
                    if packed.is_valid
                    else np.empty(0, dtype)
                )
                for packed, dtype in zip(packed_aggregates, value_types)
            ]
            result = pa.table(func(rows.values, *values))
            return result.append_column("block", pa.repeat(block_id, len(result))).cast(
                arrow_schema
            )

        blocks_df = self._blocks
        for i, aggregate in enumerate(aggregates):
            blocks_df = blocks_df.join(
                aggregate.rows.toDF("block", f"answers_{i}"), "block", "left"
            )
        # This groupBy adds no shuffle. It makes Spark pass one block at a time instead of a batch.
        return blocks_df.groupBy("block").applyInArrow(process_block, schema)
