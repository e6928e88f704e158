"""Last-write-wins deduplication, upserts and partial updates by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values. Nulls sort lowest.

    Partial aggregation means that each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "winner.*").select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace the `target` rows that match `updates` on `key`, and insert the unmatched updates.

    Only the keys of `updates` are joined, so a small batch does not shuffle the target table.
    """
    return target.join(updates.select(key), key, "left_anti").unionByName(updates)


def upsert_copartitioned(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert without a shuffle, for inputs that are co-partitioned by `key`."""
    value_struct = F.struct(*[name for name in target.columns if name != key])
    joined = target.select(key, value_struct.alias("_stored")).join(
        updates.select(key, value_struct.alias("_change")), key, "full"
    )
    merged = joined.select(key, F.coalesce("_change", "_stored").alias("_row"))
    return merged.select(key, "_row.*").select(*target.columns)


def patch(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update only the columns present in `updates`, which must have one row per key. Unmatched keys are ignored."""
    update_cols = [name for name in updates.columns if name != key]
    joined = target.join(
        updates.select(key, F.struct(*update_cols).alias("_change")), key, "left"
    )
    update = F.col("_change")
    new_values = {
        name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
        for name in update_cols
    }
    return joined.withColumns(new_values).select(*target.columns)
