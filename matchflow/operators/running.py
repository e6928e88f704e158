"""Running totals, lag values and as-of lookups over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.scratch import materialize

_SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An associative aggregation of `value`, with functions to aggregate rows and combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, or count the true values if it is boolean. Defaults to 0."""
    return RunningAggregate(
        value.cast("long"),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def row_count() -> RunningAggregate:
    """Count the preceding rows, which gives a zero-based row number."""
    return total(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Take the maximum non-null `value` of the preceding rows.

    For a struct that starts with the sort columns, this gives the previous row.
    """
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Take the minimum non-null `value` of the preceding rows."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same key in `order_by` order.

    A window partitioned by `keys` would sort a hot key in a single task. Instead, rows are range-partitioned
    on the full sort order, so a hot key spans many partitions. Windows run within each partition, and
    per-partition aggregates carry the result across partition boundaries. `keys` must not be null, and
    `order_by` must be unique within each key.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    partial_aggs = partitioned.groupBy(*keys, _SLICE_COLUMN).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    carry = F.struct(
        *[
            agg.aggregate(F.col(name)).over(preceding_partitions).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    has_preceding_partition = F.count(_SLICE_COLUMN).over(preceding_partitions) > 0
    carry_df = partial_aggs.select(
        *keys, _SLICE_COLUMN, F.when(has_preceding_partition, carry).alias("_carry")
    ).dropna(subset=["_carry"])

    return (
        partitioned.withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding_rows)
                for name, agg in aggregates.items()
            }
        )
        .join(carry_df, [*keys, _SLICE_COLUMN], "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col("_carry")[name])
                for name, agg in aggregates.items()
            }
        )
        .select(*df.columns, *aggregates)
    )
