"""Let rows that cannot match bypass a join, to avoid shuffling their text.

The join keys go into a fixed-size (4 MB) broadcast Bloom filter. It has no false negatives, so it
never affects results. As it fills up, false positives increase and fewer rows bypass the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tagflow.llm.batches import temp_column_name

_BLOCKS = 1 << 14
_WORDS_PER_BLOCK = 32
_BITS_PER_WORD = 64
# At one key per bit, the false positive rate is about 75%.
MAX_FILTERED_KEYS = _BLOCKS * _WORDS_PER_BLOCK * _BITS_PER_WORD


def split_by_keys(
    df: DataFrame, key: Column | str, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys` and rows whose key definitely is not.

    `keys` must have a single column of the same type as `key` and at most `count` rows. Null is
    treated as a regular key. If `count` exceeds `MAX_FILTERED_KEYS`, no filter is built and all
    rows are returned in the first DataFrame.
    """
    if count > MAX_FILTERED_KEYS:
        return df, df.limit(0)
    block_col = temp_column_name()
    words_col = temp_column_name()
    positions_df = keys.select(*_place(keys[0])).toDF(block_col, "word", "bits")
    word_masks = (when(col("word") == i, col("bits")) for i in range(_WORDS_PER_BLOCK))
    words = array(*(bit_or(mask.otherwise(0)) for mask in word_masks))
    bloom_df = positions_df.groupBy(block_col).agg(words.alias(words_col))

    block_idx, word_idx, mask = _place(key)
    joined_df = df.join(broadcast(bloom_df), block_idx == col(block_col), "left")
    might_match = get(words_col, word_idx).bitwiseAND(mask).eqNullSafe(mask)
    candidates_df = joined_df.filter(might_match)
    bypass_df = joined_df.filter(~might_match)
    return candidates_df.drop(block_col, words_col), bypass_df.drop(
        block_col, words_col
    )


def _place(key: Column | str) -> tuple[Column, Column, Column]:
    """Hash a key to a block index, a word index within the block, and a two-bit mask."""

    def hash_bucket(shift: int, num_buckets: int) -> Column:
        return pmod(shiftright(xxhash64(key), shift), lit(num_buckets))

    def bit_mask(shift: int) -> Column:
        bit_idx = hash_bucket(shift, _BITS_PER_WORD).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_idx)

    return (
        hash_bucket(0, _BLOCKS),
        hash_bucket(32, _WORDS_PER_BLOCK).cast("int"),
        bit_mask(40).bitwiseOR(bit_mask(48)),
    )
