"""A Bloom filter built from DataFrame functions, used to keep non-matching rows out of a join's shuffle.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a key are in one 64-bit word.
It can therefore be built with a grouped `bit_or` and probed with a broadcast join on the word index.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB, including the word indices.
MOST_WORDS = 1 << 21
BITS_PER_KEY = 3
# The false positive rate is about 1% at the target load and almost 50% at the maximum load.
KEYS_PER_WORD = 4
MOST_KEYS_PER_WORD = 32


def split_by_candidate_keys(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `key` may be in `lookup` and those whose key is definitely not, without shuffling them.

    Each row appears in exactly one output, with its columns unchanged. Null is treated as a regular key.
    If `lookup` exceeds the capacity of the largest filter, all rows are returned as candidates.
    """
    n_keys = lookup.count()
    if n_keys > MOST_WORDS * MOST_KEYS_PER_WORD:
        return rows, rows.filter(F.lit(False))
    key_hash = F.xxhash64(F.col(key).try_cast(lookup.schema[key].dataType))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % min(
        n_keys // KEYS_PER_WORD + 1, MOST_WORDS
    )

    bloom_filter = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (bloom_filter["_word"] == word_index) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )
