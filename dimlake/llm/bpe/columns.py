"""Column functions for BPE encoding and decoding. They process Arrow batches without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from dimlake.llm.bpe.vocabulary import Vocabulary
from dimlake.llm.support.arrays import batches, lengths_to_offsets, to_structs
from dimlake.llm.support.documents import doc_id, make_text_udf

_DECODING_SLICE_IDS = 2**20


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded``.

    The token IDs and decoded text match the ``tokenizers`` library with no special tokens added or
    skipped, and no padding or truncation. Null or empty text produces no tokens and decodes to an
    empty string; long text is encoded in full. Rows are processed independently, so duplicate rows
    and null document IDs are preserved. Other columns are ignored. Empty input gives empty output.
    """
    tokenized_df = docs.select(doc_id(), round_trip("text", vocabulary).alias("trip"))
    return tokenized_df.selectExpr(
        "doc_id", "bigint(size(trip.token_ids)) AS n_tokens", "trip.*"
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as arrays of token IDs."""
    return make_text_udf(vocabulary.encode, "array<int>")(text)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ID arrays to text."""

    def decode_batches(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in arrow_batches:
            offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            for row_slice in batches(offsets, _DECODING_SLICE_IDS):
                yield vocabulary.decode(ids[row_slice])

    return arrow_udf(decode_batches, "string")(token_ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text, returning a struct of ``token_ids`` and the ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return to_structs(token_ids=ids, decoded=vocabulary.decode(ids))

    return_type = "struct<token_ids: array<int>, decoded: string>"
    return make_text_udf(encode_and_decode, return_type)(text)
