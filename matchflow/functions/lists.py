"""Helpers for arrays of ids and labels, which may be null or contain nulls and duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchflow.functions.text import match_key


def members(values: Column | str) -> Column:
    """Return the distinct non-null elements in order of first appearance, or an empty array for null input."""
    return F.array_except(F.coalesce(values, F.array()), F.array(F.lit(None)))


def count_non_null(values: Column | str) -> Column:
    """Count the non-null elements, including duplicates. Return 0 for a null array."""
    return F.size(F.array_compact(F.coalesce(values, F.array())))


def match_keys(labels: Column | str) -> Column:
    """Return the distinct match keys for an array of labels."""
    return members(F.transform(labels, match_key))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row. For use with `withColumn`.

    Predicate pushdown inlines an ordinary expression into every filter pushed past it, but the
    optimizer does not inline the output of a generator.
    """
    return F.explode(F.array(expr))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, where a lambda would otherwise re-evaluate it per element."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def array_sum(values: Column) -> Column:
    """Sum an array of integers. Return 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def chunk_array(values: Column, length: int) -> Column:
    """Split an array into consecutive chunks of at most `length` elements."""
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(length)
    )
    return F.transform(start_positions, lambda start: F.slice(values, start, length))
