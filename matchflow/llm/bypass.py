"""Bloom filter pre-check that lets unaffected rows bypass a join, so their text is not shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.scratch import materialize

MAX_FILTER_WORDS = 2_000_000

_KEYS_PER_WORD = 4


def split_by_key(
    df: DataFrame, affected_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `affected_keys` and rows whose key is definitely not.

    Uses a Bloom filter of at most `MAX_FILTER_WORDS` 64-bit words, built and probed with built-in functions.
    As the filter saturates, more false positives end up in the first result. `affected_keys` is read twice.
    """
    n_words = min(affected_keys.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64("key"), F.lit(n_words)).alias("_word")
    mask = F.expr(" | ".join(f"shiftleft(1L, hash(key, {seed}))" for seed in range(3)))
    bloom_filter = materialize(
        affected_keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    is_hit = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(is_hit).select(*df.columns), probed.filter(~is_hit).select(
        *df.columns
    )
