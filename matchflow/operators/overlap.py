"""Array-overlap joins, implemented as equi-joins that need no deduplication shuffle.

Both sides are exploded to one row per label. Two rows that share several labels would match several
times, so one side carries the prefix of labels before the current one, and a match is kept only if the
other side has none of them. This copies an array once per label, so the rare rows with very long arrays are
joined separately and deduplicated with a shuffle. Arrays must be non-null and contain no nulls or duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.pairs import tiled_join
from matchflow.scratch import materialize
from matchflow.session import run_concurrently

MAX_COMMON_LABELS = 64
MAX_REPLICATED_LIST_SIZE = 100


class Overlap(NamedTuple):
    """A join condition: array columns `left` and `right` must share a label, which is output as column `label`."""

    label: str
    left: str
    right: str

    @property
    def place(self) -> str:
        """The name of the temporary column holding the position of `label` in its array."""
        return f"_place_of_{self.label}"

    @property
    def earlier(self) -> str:
        """The name of the temporary column holding the labels that precede `label` in its array."""
        return f"_before_{self.label}"

    def swapped(self) -> Overlap:
        """Return the same condition with left and right swapped."""
        return Overlap(self.label, self.right, self.left)


@dataclass(frozen=True)
class OverlapJoin:
    """Joins rows, identified by `left_id` and `right_id`, that satisfy every overlap condition in `on`."""

    on: Sequence[Overlap]
    left_id: str
    right_id: str

    def swapped(self) -> OverlapJoin:
        """Return the same join with left and right swapped."""
        return OverlapJoin(
            [overlap.swapped() for overlap in self.on], self.right_id, self.left_id
        )

    def pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return one row per matching pair, with the first shared label of each left array."""
        short_pairs, long_pairs = run_concurrently(
            left.sparkSession,
            [
                lambda: self._short_pairs(left, right),
                lambda: self._long_pairs(left, right),
            ],
        )
        return reduce(DataFrame.unionByName, long_pairs, short_pairs)

    def summaries(
        self,
        left: DataFrame,
        right: DataFrame,
        aggregations: Sequence[Column],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Join each left row to partial aggregates of its matching right rows, without enumerating the pairs.

        Right rows with the same label and prefix are pre-aggregated with `aggregations`, also grouped by
        the `by` columns. Each match is counted in exactly one of a left row's partial aggregates, so summing
        them is exact. Sorting frequent labels first keeps the prefix of a hot label minimal, so all
        the right rows with that label collapse into a few groups.
        """
        short_summaries, long_pairs = run_concurrently(
            left.sparkSession,
            [
                lambda: self._short_summaries(left, right, aggregations, by),
                lambda: self._long_pairs(left, right),
            ],
        )
        long_summaries = [
            left.join(pairs.groupBy(self.left_id, *by).agg(*aggregations), self.left_id)
            for pairs in long_pairs
        ]
        return reduce(DataFrame.unionByName, long_summaries, short_summaries)

    @property
    def _labels(self) -> list[str]:
        return [overlap.label for overlap in self.on]

    def _left_is_short(self) -> Column:
        return F.expr(
            " AND ".join(
                f"size({overlap.left}) <= {MAX_REPLICATED_LIST_SIZE}"
                for overlap in self.on
            )
        )

    def _right_is_short(self) -> Column:
        return self.swapped()._left_is_short()

    def _unnest_left(self, left: DataFrame) -> DataFrame:
        for overlap in self.on:
            left = left.select(
                "*", F.posexplode(overlap.left).alias(overlap.place, overlap.label)
            )
            left = left.withColumn(
                overlap.earlier, F.slice(overlap.left, 1, F.col(overlap.place))
            )
        return left

    def _unnest_right(self, right: DataFrame) -> DataFrame:
        for overlap in self.on:
            right = right.withColumn(overlap.label, F.explode(overlap.right))
        return right

    def _meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        exploded = self._unnest_left(left), self._unnest_right(right)
        return tiled_join(*exploded, self._labels, [self.left_id], [self.right_id])

    def _first_of(
        self, matches: DataFrame, is_first: Column | None = None
    ) -> DataFrame:
        """Keep the first match of each pair. By default, that is the match with no shared label in its prefix."""
        if is_first is None:
            is_first = F.expr(
                " AND ".join(
                    f"NOT arrays_overlap({overlap.earlier}, {overlap.right})"
                    for overlap in self.on
                )
            )
        temp_cols = [
            name for overlap in self.on for name in (overlap.place, overlap.earlier)
        ]
        return (
            matches.withColumn("_is_first", is_first)
            .filter("_is_first")
            .drop("_is_first", *temp_cols)
        )

    def _short_pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return self._first_of(
            self._meetings(
                left.filter(self._left_is_short()), right.filter(self._right_is_short())
            )
        )

    def _long_pairs(self, left: DataFrame, right: DataFrame) -> list[DataFrame]:
        """Return the pairs with a long array on either side as two DataFrames, or an empty list if no array is long."""
        long_left = left.filter(~self._left_is_short())
        long_right = right.filter(~self._right_is_short())
        if long_left.select(F.lit(0)).union(long_right.select(F.lit(0))).isEmpty():
            return []
        join_inputs = [
            (long_left, right),
            (left.filter(self._left_is_short()), long_right),
        ]
        pair_window = Window.partitionBy(self.left_id, self.right_id).orderBy(
            *[overlap.place for overlap in self.on]
        )
        return [
            self._first_of(
                self._meetings(*sides), F.row_number().over(pair_window) == 1
            )
            for sides in join_inputs
        ]

    def _short_summaries(
        self,
        left: DataFrame,
        right: DataFrame,
        aggregations: Sequence[Column],
        by: Sequence[str],
    ) -> DataFrame:
        # Swap sides so that the right side carries the label prefixes.
        swapped_join = self.swapped()
        group_cols = [*(overlap.earlier for overlap in self.on), *by]
        exploded_right = swapped_join._unnest_left(
            self._common_labels_first(right.filter(self._right_is_short()))
        )
        partial_aggs = materialize(
            exploded_right.groupBy(*self._labels, *group_cols).agg(*aggregations)
        )
        exploded_left = swapped_join._unnest_right(left.filter(self._left_is_short()))
        return swapped_join._first_of(
            tiled_join(
                exploded_left, partial_aggs, self._labels, [self.left_id], group_cols
            )
        ).drop(*self._labels)

    def _common_labels_first(self, right: DataFrame) -> DataFrame:
        array_cols = [overlap.right for overlap in self.on]
        label_counts = (
            right.select(F.explode(F.concat(*array_cols)).alias("label"))
            .groupBy("label")
            .count()
        )
        most_frequent = label_counts.orderBy(F.desc("count"), "label").take(
            MAX_COMMON_LABELS
        )
        common_labels = F.lit([row.label for row in most_frequent]).cast(
            "array<string>"
        )
        return right.withColumns(
            {
                name: F.array_union(
                    F.array_intersect(common_labels, name), F.sort_array(name)
                )
                for name in array_cols
            }
        )
