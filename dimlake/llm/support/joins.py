"""Prefilter large rows before a join to avoid shuffling those that have no match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
)

# At this size, the false positive rate stays below 10% for three million hashes.
BITMAP_WORDS = 2**19


def bitmap_prefilter(
    df: DataFrame, hashes: DataFrame, words: int = BITMAP_WORDS
) -> DataFrame:
    """Keep rows whose 64-bit hash is in ``hashes``, plus false positives that a join must remove.

    ``hashes`` has a single column with the same name as the hash column in ``df``. It may be too
    large to broadcast, so a bitmap of at most ``words`` 64-bit words is broadcast instead.
    ``df`` is not shuffled.
    """
    (key,) = hashes.columns
    word_index = pmod(shiftright(key, 6), lit(words))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key, lit(64)).cast("int")
    )
    bitmap = hashes.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    is_set = (word_index == bitmap["word"]) & (mask.bitwiseAND(bitmap["bits"]) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")
