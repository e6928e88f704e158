"""Skew-resistant many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.operators.heavy_hitters import (
    BUSIEST_KEYS,
    HotKeys,
    find_hot_keys,
    sketch_keys,
)
from matchflow.session import shuffle_partitions

# Salt buckets are hash-partitioned, so each task needs several for the load to be balanced.
_SALTS_PER_TASK = 4


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    load: str | None = None,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Left-join `df` to a narrow `lookup_df` that has one row per key.

    Lookup rows for up to `BUSIEST_KEYS` hot keys are broadcast. Rows of `df` with a hot or null key are
    salted to spread them across shuffle partitions. This does not rely on adaptive query execution, and
    the result is the same whichever keys are treated as hot. `lookup_df` is scanned more than once.

    Args:
        load: A column of `lookup_df` with the row count of each key. `lookup_df` must contain every hot key.
        busy: Precomputed hot keys. If neither is given, `df` is sketched eagerly in an extra pass.
    """
    keys, value_cols = list(keys), [
        name for name in lookup_df.columns if name not in keys
    ]
    value_struct = F.struct(*value_cols)
    has_key = reduce(and_, [F.col(key).isNotNull() for key in keys])
    if load:
        is_hot = F.col("_busy").isNotNull()
        hot_lookup = lookup_df.filter(
            F.col(load) > lookup_df.select(F.sum(load) / BUSIEST_KEYS).scalar()
        )
    else:
        is_hot = (busy or find_hot_keys(sketch_keys(df, keys))).include(keys)
        mismatched_types = set(df.select(*keys).dtypes) - set(lookup_df.dtypes)
        hot_lookup = lookup_df.withColumns(
            {key: F.col(key).try_cast(dtype) for key, dtype in mismatched_types}
        ).filter(is_hot)

    broadcast_joined = df.join(
        F.broadcast(hot_lookup.select(*keys, value_struct.alias("_busy"))), keys, "left"
    )
    salt = F.when(has_key & ~is_hot, 0).otherwise(F.spark_partition_id() + 1)
    # A literal 0 would be constant-folded into the join condition and dropped from the shuffle key.
    unsalted = lookup_df.select(
        *keys,
        F.pmod(F.hash(*keys), F.lit(1)).alias("_salt"),
        value_struct.alias("_entry"),
    )
    joined = broadcast_joined.withColumn("_salt", salt).join(
        unsalted, [*keys, "_salt"], "left"
    )
    return joined.select(
        *df.columns,
        *[F.coalesce("_busy", "_entry")[name].alias(name) for name in value_cols],
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Inner-join `df` to a `lookup_df` whose rows may be too wide to broadcast. The join scans each side once.

    Rows with a hot key are salted by `spread_by`, with more buckets for more frequent keys, and the key's
    lookup row is replicated to each bucket. This adds at most eight lookup rows per shuffle task. As with
    `lookup`, the result does not depend on `busy`; if it is omitted, `df` is sketched in an extra pass.
    """
    busy = busy or find_hot_keys(sketch_keys(df, [key]))
    share_per_salt = 1 / (_SALTS_PER_TASK * shuffle_partitions(df.sparkSession))
    num_salts, max_salts = F.lit(1), 1
    while (oversized_keys := busy.above(max_salts * share_per_salt)).shares:
        max_salts *= 2
        num_salts = F.when(oversized_keys.include([key]), max_salts).otherwise(
            num_salts
        )
    if max_salts == 1:
        return df.join(lookup_df, key)
    if df.schema[key].dataType != lookup_df.schema[key].dataType:
        raise TypeError(
            f"{key} must have one type on both sides, since busy keys are known by their hash"
        )
    salted = df.withColumn("_piece", F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_piece"]).drop("_piece")
