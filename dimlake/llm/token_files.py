"""Write flat token files for training jobs and count the tokens of each document in them.

A token file contains only little-endian token ids, with a separator id after each document. It has
no index, so it is split into fixed-size blocks that are scanned for separators in parallel.
Documents that span blocks are resolved with a prefix scan over one summary row per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from dimlake.llm.bpe import Vocabulary
from dimlake.llm.support.arrays import to_lists
from dimlake.llm.support.documents import doc_id, sanitize_text, text_slices
from dimlake.llm.support.storage import list_files, resolve_uri, write_files
from dimlake.workspace import materialize

SUFFIX = ".tokens"
END_OF_TEXT = "<|endoftext|>"
BLOCK_TOKENS = 2**22

_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class TokenFormat:
    """The document separator id and the width of a token id in bytes."""

    separator: int
    width: int

    @classmethod
    def of(cls, vocabulary: Vocabulary, separator: str = END_OF_TEXT) -> "TokenFormat":
        return cls(
            vocabulary.special_ids[separator], 2 if vocabulary.size <= 2**16 else 4
        )

    @property
    def dtype(self) -> str:
        return f"<u{self.width}"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, token_format: TokenFormat
) -> DataFrame:
    """Encode documents into one token file per partition, in a new or empty folder.

    Returns each row's ``doc_id``, ``file_name`` and index in that file (``document``). Special
    token strings in a text are encoded as ordinary text, so they cannot end a document early.
    Null text is written as an empty document. Duplicate rows and rows with a null id are written
    normally. Other columns are ignored, and empty input produces no files.
    """

    def serialize_batch(batch: pa.RecordBatch) -> Iterator[bytes]:
        for row_slice in text_slices(batch["text"]):
            ids = vocabulary.encode(batch["text"][row_slice], special_tokens=False)
            flat_ids = ids.values.to_numpy().astype(token_format.dtype)
            yield np.insert(
                flat_ids, ids.offsets.to_numpy()[1:], token_format.separator
            ).tobytes()

    # Sort so that a retried task produces the same file and the same manifest.
    sorted_docs = docs.select(
        doc_id(), sanitize_text().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    manifest = write_files(sorted_docs, folder, SUFFIX, serialize_batch, "doc_id")
    return manifest.withColumnRenamed("place", "document")


def count_tokens(
    spark: SparkSession,
    folder: str,
    token_format: TokenFormat,
    suffix: str = SUFFIX,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in a folder's token files.

    Returns one row per document with the file ``path``, the zero-based ``document`` index, the
    ``first_token`` offset, ``n_tokens`` excluding the separator, and whether it is ``terminated``.

    Consecutive separators delimit an empty document. Ids after a file's last separator form an
    unterminated document, and a trailing partial id is ignored. An empty file or folder produces
    no rows. A document may span any number of blocks.
    """
    blocks = materialize(
        _scan_separators(spark, folder, token_format, suffix, block_tokens),
        "separators",
    )
    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "start",
        coalesce(F.sum("n_separators").over(preceding), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_separator").over(preceding), lit(-1)).alias(
            "separator_before"
        ),
    )
    # Treat the end of the file as the boundary of an unterminated final document.
    is_unterminated = (
        "stop = file_tokens AND coalesce(last_separator, separator_before) < stop - 1"
    )
    doc_ends = f"if({is_unterminated}, array_append(separators, stop), separators)"
    doc_bounds = f"arrays_zip(array_prepend(separators, separator_before), {doc_ends})"
    return (
        blocks.join(block_offsets, ["path", "start"])
        .selectExpr(
            "path", "file_tokens", "documents_before", f"posexplode({doc_bounds})"
        )
        .filter("col.`1` IS NOT NULL")
        .selectExpr(
            "path",
            "documents_before + pos AS document",
            "col.`0` + 1 AS first_token",
            "col.`1` - col.`0` - 1 AS n_tokens",
            "col.`1` < file_tokens AS terminated",
        )
    )


def _scan_separators(
    spark: SparkSession,
    folder: str,
    token_format: TokenFormat,
    suffix: str,
    block_tokens: int,
) -> DataFrame:
    """Return one row per block with the token offsets of its separators in the file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                file_system, path = resolve_uri(block["path"])
                num_bytes = (block["stop"] - block["start"]) * token_format.width
                with file_system.open_input_file(path) as file:
                    content = file.read_at(
                        num_bytes, block["start"] * token_format.width
                    )
                positions = np.flatnonzero(
                    np.frombuffer(content, token_format.dtype) == token_format.separator
                )
                separators = to_lists(
                    positions + block["start"], np.array([0, len(positions)])
                )
                yield batch.slice(row_index, 1).append_column("separators", separators)

    blocks = (
        list_files(spark, folder, suffix)
        .selectExpr("path", f"length div {token_format.width} AS file_tokens")
        .filter("file_tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS start"
        )
        .selectExpr("*", f"least(start + {block_tokens}, file_tokens) AS stop")
    )
    return (
        blocks.repartition(blocks.count() // _BLOCKS_PER_TASK + 1)
        .mapInArrow(scan_blocks, f"{blocks.schema.toDDL()}, separators array<long>")
        .selectExpr(
            "*", "size(separators) n_separators", "array_max(separators) last_separator"
        )
    )
