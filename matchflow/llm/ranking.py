"""Skew-resistant selection of the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.session import shuffle_partitions

_FAN_IN = 32


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int, spread_by: str
) -> DataFrame:
    """Return the first `n` rows per `group_col`, ordered by `order_by`, with a 1-based `rank` column.

    Each group is salted into buckets by a hash of `spread_by`. The top rows of each bucket are then
    merged in rounds with a bounded fan-in, so no task sorts an entire group.
    """
    n_buckets = shuffle_partitions(df.sparkSession)
    df = df.withColumn("_heat", F.pmod(F.xxhash64(spread_by), F.lit(n_buckets)))
    while True:
        rank = F.row_number().over(
            Window.partitionBy(group_col, "_heat").orderBy(*order_by)
        )
        df = df.withColumn("rank", rank).filter(F.col("rank") <= n)
        if n_buckets == 1:
            return df.drop("_heat")
        df = df.withColumn("_heat", F.floor(F.col("_heat") / _FAN_IN))
        n_buckets = -(-n_buckets // _FAN_IN)
