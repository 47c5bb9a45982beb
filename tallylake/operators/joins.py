"""A null-safe equi-join, and a Bloom filter that prunes a large join input without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A bitset of 2 ** 26 bits, stored as at most this many rows of one long each.
_BLOOM_FILTER_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    This join does not share a shuffle with adjacent aggregations. Adaptive query execution can
    therefore split a skewed key, which it does not do for a plain join to an aggregate on that key.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a fixed-size bitset, which is broadcast. With a million keys, the
    false positive rate is about 1 in 67. More keys raise that rate but never cause false negatives.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bitset = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bitset), is_bit_set, "left_semi")
