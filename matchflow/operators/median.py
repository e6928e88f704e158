"""An exact median for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.operators import running


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `median` of each key's non-null values, averaging the middle two for an even count.

    Spark's built-in `median` holds all distinct values of a key in memory. This uses cumulative counts instead.
    """
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    return (
        running.with_running_aggregates(
            value_counts, keys, [value_col], _below=running.total(F.col("_copies"))
        )
        .join(group_sizes, list(keys))
        .filter("2 * _below <= _size AND 2 * (_below + _copies) >= _size")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
