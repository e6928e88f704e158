"""Detect hot keys (heavy hitters) in a single pass, without counting every key.

Each task builds a frequent-items sketch (Misra and Gries, 1982) of the key hashes. Sketches are mergeable,
so sketches of different tables or incremental batches can be stored and combined later.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUSIEST_KEYS = 10_000
# A key with fewer rows cannot overload a task, regardless of its share of the table.
LEAST_BUSY_ROWS = 100

_MAX_TRACKED_KEYS = 10_000
_NUM_MERGE_TASKS = 64


class HotKeys(NamedTuple):
    """Up to `BUSIEST_KEYS` hot keys.

    `shares` maps each key hash to its fraction of all rows. `peaks` holds the maximums computed in the same pass.
    """

    shares: Mapping[int, float]
    peaks: Mapping[str, object]

    @property
    def hashes(self) -> list[int]:
        """The sorted hashes of the hot keys."""
        return sorted(self.shares)

    def above(self, threshold: float) -> HotKeys:
        """Return only the keys whose share of rows exceeds `threshold`."""
        return self._replace(
            shares={
                key: share for key, share in self.shares.items() if share > threshold
            }
        )

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate for rows with a hot key. The `keys` columns must have the same types as when sketched."""
        if not self.hashes:
            return F.lit(False)
        return F.expr(
            f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )


def sketch_keys(
    df: DataFrame, *keys: Sequence[str], **max_columns: Column
) -> DataFrame:
    """Build a small DataFrame of frequent-items sketches for `keys`. Each key is a list of columns.

    The maximum of each expression in `max_columns` is computed in the same pass.
    """
    hashes = F.posexplode(F.array(*[F.xxhash64(*key) for key in keys])).alias(
        "key", "hash"
    )
    return (
        df.select(hashes, *[column.alias(name) for name, column in max_columns.items()])
        .groupBy((F.spark_partition_id() % _NUM_MERGE_TASKS).alias("part"))
        .agg(
            F.expr(f"approx_top_k_accumulate(hash, {_MAX_TRACKED_KEYS}) AS sketch"),
            F.count_if(F.col("key") == 0).alias("rows"),
            *[F.max(name).alias(name) for name in max_columns],
        )
        .drop("part")
    )


def find_hot_keys(sketches: DataFrame) -> HotKeys:
    """Merge the output of `sketch_keys` and return the keys estimated at over 1 / `BUSIEST_KEYS` of all rows.

    The sketch's error bound guarantees that no key with over 1 / 2,000 of the rows is missed.
    """
    max_columns = sketches.columns[2:]
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS}), {BUSIEST_KEYS}) AS top"
    )
    # Group by a constant, because a global aggregate fails when there are no sketches to merge.
    merged = (
        sketches.groupBy(F.lit(True))
        .agg(top_k, F.sum("rows"), *map(F.max, max_columns))
        .collect()
    )
    if not merged:
        return HotKeys({}, dict.fromkeys(max_columns))
    _, counts, num_rows, *max_values = merged[0]
    threshold = max(num_rows / BUSIEST_KEYS, LEAST_BUSY_ROWS)
    return HotKeys(
        {key: count / num_rows for key, count in counts if count > threshold},
        dict(zip(max_columns, max_values)),
    )
