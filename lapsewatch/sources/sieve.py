"""A Bloom filter that avoids shuffling wide rows whose keys cannot match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words (one per row) in the broadcast Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 1 << 20
_BITS_PER_KEY = 3


def split_by_candidate_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `keys` may occur in `wanted` and rows whose keys do not.

    Every row is in exactly one output. The first contains all null-safe matches plus false positives, which increase
    with the number of keys in `wanted`, so an exact join or aggregation must follow. Each output rescans `df`.
    """
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), SIEVE_WORDS)
    bit_positions = (
        pmod(shiftright(key_hash, 6 * i), 64).cast("int") for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter_df = wanted.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bitmask).alias("sieve_bits")
    )
    joined_df = df.join(
        broadcast(bloom_filter_df), word_index == col("sieve_word"), "left"
    )
    may_match = col("sieve_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.where(may_match).select(df.columns), joined_df.where(
        ~may_match
    ).select(df.columns)
