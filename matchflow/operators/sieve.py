"""Bitmap prefilter that finds, without a shuffle, the rows of a large table that may match a set of join keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.scratch import materialize

# Bitmap size. At 64 bits per row, at most about a million rows are broadcast, regardless of the number of keys.
SLOTS = 2**26


class BitmapSplit(NamedTuple):
    """`suspects` holds every row with a matching key, plus a few false positives. `rest` holds the remaining rows."""

    suspects: DataFrame
    rest: DataFrame


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, *key_cols: str
) -> BitmapSplit:
    """Split `df` by a bitmap of the key hashes in `keys_df`, including nulls. Collisions only affect performance."""
    bit_index = F.pmod(F.xxhash64(*key_cols), F.lit(SLOTS))
    word = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    cast_keys = keys_df.select(
        *[F.col(name).try_cast(dict(df.dtypes)[name]).alias(name) for name in key_cols]
    )
    bitmap = F.broadcast(
        materialize(
            cast_keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
    )
    is_bit_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return BitmapSplit(
        df.join(bitmap, is_bit_set, "left_semi"),
        df.join(bitmap, is_bit_set, "left_anti"),
    )
