"""Assigns documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponential draw from a hash of the document id and the child's name,
with its weight as the rate, and the smallest draw is selected. See Weil et al., "CRUSH" (2006). A child
receives rows in proportion to its weight. Its draws are independent of its siblings, so when weights change,
rows move only into or out of the subtrees whose weights changed.

A partially filled region keeps the weight of its vacant leaves. A row that maps to a vacant leaf is retried,
with a new draw added to its cumulative draw for that region. Filling the vacancy changes no draws, so the
new shard receives its proportional share of the rows and no other rows move.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.columns import restore_columns, stash_columns
from matchflow.llm.words import mix64
from matchflow.operators.running import row_count, with_running_aggregates

LEVELS = ("region", "rack", "shard")

_PLACEMENT_TYPE = pa.struct(
    {"region": pa.string(), "rack": pa.string(), "shard": pa.int32()}
)


class Shard(NamedTuple):
    """A leaf of the tree. A shard with weight 0 is drained."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


class _Node(NamedTuple):
    """A region, rack or shard. `name` is the hash of its name, and `below` holds its children or its leaf index."""

    name: int
    weight: float
    below: list[_Node] | int


@dataclass(frozen=True)
class ShardTree:
    """A shard topology, with `vacant` leaves reserved for future shards.

    The weight of a rack or region is the total weight of its shards and vacant leaves.
    """

    shards: Sequence[Shard]
    vacant: Sequence[Shard] = ()

    def __post_init__(self) -> None:
        leaves = [*self.shards, *self.vacant]
        if not all(0 <= leaf.weight < math.inf for leaf in leaves) or not any(
            leaf.weight for leaf in self.shards
        ):
            raise ValueError(
                "weights must be finite and not negative, and one shard's must be positive"
            )
        if len({leaf.shard for leaf in leaves}) < len(leaves):
            raise ValueError("shard numbers must differ")

    @classmethod
    def even(
        cls, n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equally weighted shards 0 to `n_shards` - 1, filling racks and regions in order.

        The rest of the last region is vacant, so for any `n_shards`, adding a shard moves rows only to the new shard.
        """
        shards_per_region = shards_per_rack * racks_per_region
        shard_ids = range(math.ceil(n_shards / shards_per_region) * shards_per_region)
        leaves = [
            Shard(
                f"region-{idx // shards_per_region}",
                f"rack-{idx // shards_per_rack}",
                idx,
            )
            for idx in shard_ids
        ]
        return cls(leaves[:n_shards], leaves[n_shards:])

    def place(self, key: Column) -> Column:
        """Return the `region`, `rack` and `shard` of a key as a struct. A null key is treated as 0."""

        @F.arrow_udf("struct<region: string, rack: string, shard: int>")
        def placement_udf(keys: pa.Array) -> pa.Array:
            leaves = pa.array(
                [leaf[: len(LEVELS)] for leaf in self.shards], _PLACEMENT_TYPE
            )
            return leaves.take(
                self._leaves_of(mix64(keys.fill_null(0).to_numpy().view(np.uint64)))
            )

        return placement_udf(key.cast("long"))

    def _leaves_of(self, seeds: np.ndarray) -> np.ndarray:
        regions = _build_nodes(
            {
                idx: leaf
                for idx, leaf in enumerate([*self.shards, *self.vacant])
                if leaf.weight
            },
            LEVELS,
        )
        cumulative_draws = _exponential_draws(seeds, regions)
        attempts = np.zeros(cumulative_draws.shape, np.uint64)
        leaf_indices = np.full(len(seeds), len(self.shards))
        while len(pending := np.flatnonzero(leaf_indices >= len(self.shards))):
            selected_regions = cumulative_draws[pending].argmin(axis=1)
            for idx in np.unique(selected_regions):
                rows = pending[selected_regions == idx]
                leaf_indices[rows] = _select_leaves(
                    seeds[rows] + attempts[rows, idx], regions[idx]
                )
                attempts[rows, idx] += 1
                cumulative_draws[rows, idx] += _exponential_draws(
                    seeds[rows] + attempts[rows, idx], [regions[idx]]
                )[:, 0]
        return leaf_indices


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add `region`, `rack` and `shard`, which depend only on `doc_id`, and `slot`, the row's index within its shard.

    Slots are consecutive from 0, in a deterministic pseudorandom order; each shard is numbered by many tasks in parallel.
    Rows with the same id, including null, share a shard and get adjacent slots in an unspecified order.
    The text is not inspected.
    """
    numbered_df = with_running_aggregates(
        _with_placement(docs, tree), ["shard"], ["position", "doc_id"], slot=row_count()
    )
    return restore_columns(numbered_df, docs, *LEVELS, "slot")


def write_shards(docs: DataFrame, tree: ShardTree, output_dir: str) -> None:
    """Write Parquet partitioned by `region=/rack=/shard=` to a new `output_dir`.

    Reading a shard's files in name order returns its rows in slot order.
    """
    sort_cols = [*LEVELS, "position", "doc_id"]
    sorted_df = (
        _with_placement(docs, tree)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    restore_columns(sorted_df, docs, *LEVELS).write.partitionBy(*LEVELS).parquet(
        output_dir
    )


def count_shard_moves(
    docs: DataFrame, old_tree: ShardTree, new_tree: ShardTree
) -> DataFrame:
    """Count the rows that move between shards when the tree changes, as `from_shard`, `to_shard` and `n_rows`."""
    key = F.col("doc_id")
    assignments_df = stash_columns(docs, "doc_id").select(
        old_tree.place(key)["shard"].alias("from_shard"),
        new_tree.place(key)["shard"].alias("to_shard"),
    )
    return (
        assignments_df.filter("from_shard <> to_shard")
        .groupBy(*assignments_df.columns)
        .agg(F.count("*").alias("n_rows"))
    )


def _with_placement(docs: DataFrame, tree: ShardTree) -> DataFrame:
    key = F.col("doc_id").cast("long")
    df = stash_columns(docs, "doc_id").withColumn(
        "position", F.xxhash64(F.lit("slot"), key)
    )
    return df.withColumn("place", tree.place(key)).select("*", "place.*").drop("place")


def _build_nodes(leaves: dict[int, Shard], levels: Sequence[str]) -> list[_Node] | int:
    if not levels:
        return min(leaves)
    groups: dict[int, dict[int, Shard]] = {}
    for idx, leaf in leaves.items():
        groups.setdefault(
            xxhash.xxh64_intdigest(f"{levels[0]} {getattr(leaf, levels[0])}".encode()),
            {},
        )[idx] = leaf
    return [
        _Node(
            name_hash,
            sum(leaf.weight for leaf in group_leaves.values()),
            _build_nodes(group_leaves, levels[1:]),
        )
        for name_hash, group_leaves in groups.items()
    ]


def _exponential_draws(seeds: np.ndarray, nodes: list[_Node]) -> np.ndarray:
    """Return an exponential draw for each seed and node, using the node's weight as the rate."""
    hashes = mix64(
        mix64(seeds)[:, None] ^ np.array([node.name for node in nodes], np.uint64)
    )
    return -np.log(((hashes >> 12) + 0.5) / 2.0**52) / [node.weight for node in nodes]


def _select_leaves(seeds: np.ndarray, node: _Node) -> np.ndarray | int:
    """Return each seed's leaf index under `node`, selecting the child with the smallest draw at every level."""
    if isinstance(node.below, int):
        return node.below
    selected_children = _exponential_draws(seeds, node.below).argmin(axis=1)
    leaf_indices = np.empty(len(seeds), np.int64)
    for idx in np.unique(selected_children):
        leaf_indices[selected_children == idx] = _select_leaves(
            seeds[selected_children == idx], node.below[idx]
        )
    return leaf_indices
