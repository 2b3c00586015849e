"""Filter a large table by a set of keys without shuffling the whole table.

The keys are encoded in a Bloom filter of bounded size. Unlike a join, the resulting predicate is pushed down through
unions and patches to the scans. It only affects which rows are shuffled, never the join result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.frames import is_broadcastable
from touchledger.operators.skew import lookup

# 16 MB. The false positive rate is about 1% for up to eight million keys and rises gradually beyond that.
MAX_FILTER_WORDS = 2**21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


def apply_bloom_filter(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Return all rows that match ``keys`` on ``columns``, plus possible false positives.

    Rows with the same key are kept or dropped together. Every action rescans ``keys``, so materialize it first.
    """
    return (
        df if is_broadcastable(df) else df.filter(_build_bloom_predicate(keys, columns))
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Semi join with a Bloom prefilter, so only the matches and false positives in ``df`` are shuffled."""
    return apply_bloom_filter(df, keys, join_key).join(keys, join_key, "left_semi")


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, join_key: str, spread_by: str | None = None
) -> DataFrame:
    """Anti join, shuffling only the Bloom filter matches in ``df``. ``spread_by`` enables a skew-aware ``lookup``."""
    keys = keys.select(join_key)
    if is_broadcastable(keys):
        return df.join(keys, join_key, "left_anti")
    might_match = _build_bloom_predicate(keys, [join_key])
    if spread_by:
        false_positives = lookup(
            df.filter(might_match), keys, join_key, "left_anti", spread_by=spread_by
        )
    else:
        false_positives = df.filter(might_match).join(keys, join_key, "left_anti")
    return df.filter(~might_match).unionByName(false_positives)


def _build_bloom_predicate(keys: DataFrame, columns: Sequence[str]) -> Column:
    """Build a Bloom filter predicate in which each key sets a few bits of one 64-bit word.

    The predicate never evaluates to null, and null keys are treated as ordinary values.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(*columns)
    word_index = (F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words).cast(
        "int"
    )
    bit_offsets = [
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    zero_words = keys.sparkSession.range(num_words).select(
        F.col("id").cast("int"), F.lit(0)
    )
    word_masks = keys.select(word_index.alias("word"), key_mask.alias("bits")).union(
        zero_words
    )
    words = word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    # Test one bit at a time to short-circuit: the first bit rejects most rows.
    return reduce(
        and_,
        (
            F.getbit(F.get(bitmap, word_index), offset).eqNullSafe(1)
            for offset in bit_offsets
        ),
    )
