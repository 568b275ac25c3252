"""A blocked Bloom filter stored as a DataFrame, so its size isn't limited by one machine's memory.

Each key hashes to one block of four 64-bit words and sets two bits per word (Putze, Sanders and Singler, "Cache-, Hash-
and Space-Efficient Bloom Filters", 2007). The filter is built with a grouped ``bit_or`` and probed with a join on the
block index. A block takes 40 bytes including its index, or under 3 bytes per key, and the false positive rate is about
0.1%.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.rows import select_with_computed

_KEYS_PER_BLOCK = 14
_WORD_COLUMNS = ("word0", "word1", "word2", "word3")


def build_bloom_filter(keys: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter from distinct keys, with one row per non-empty block. ``keys`` is read twice."""
    block_count = keys.count() // _KEYS_PER_BLOCK + 1
    masks = select_with_computed(
        keys,
        block=_get_block_index(key_col, block_count),
        **_compute_bit_masks(key_col),
    )
    blocks = masks.groupBy("block").agg(
        *(F.bit_or(word).alias(word) for word in _WORD_COLUMNS)
    )
    return blocks.withColumn("block_count", F.lit(block_count).cast("bigint"))


def probe_bloom_filter(
    df: DataFrame, key_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``, which is false only if the row's key is definitely not in the filter."""
    first_block = bloom_filter.select("block_count").first()
    if first_block is None:
        return df.withColumn(output_col, F.lit(False))
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _compute_bit_masks(key_col).items()
        ),
    )
    probed = df.withColumn(
        "block", _get_block_index(key_col, first_block.block_count)
    ).join(bloom_filter, "block", "left")
    return probed.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
    )


def _get_block_index(key_col: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(block_count))


def _compute_bit_masks(key_col: str) -> dict[str, Column]:
    """Return a mask for each word, setting two bit positions taken from successive 6-bit slices of a second hash."""

    def build_bit_sql(index: int) -> str:
        return f"shiftleft(1L, CAST(shiftright(xxhash64('bits', {key_col}), {6 * index}) & 63 AS int))"

    return {
        word: F.expr(f"{build_bit_sql(2 * index)} | {build_bit_sql(2 * index + 1)}")
        for index, word in enumerate(_WORD_COLUMNS)
    }
