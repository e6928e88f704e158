"""A distributed count-min sketch that is sized to its input.

See Cormode and Muthukrishnan, "An improved data stream summary" (2005). The counters are laid out
in small blocks, with all counters of a key in the same block, so a query takes a single join. Blocks are
grouped into shards, each merged by one task. No single process ever holds the entire sketch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.words import find_run_starts
from matchflow.operators.lookup import lookup
from matchflow.scratch import materialize

DEPTH = 3
BLOCK_WIDTH = 64
BLOCKS_PER_SHARD = 256
MAX_COUNT = 127

_BLOCK_CELLS = DEPTH * BLOCK_WIDTH
_SHARD_CELLS = BLOCKS_PER_SHARD * _BLOCK_CELLS
_MAX_BUFFERED_CELLS = 4_000_000


@dataclass(frozen=True)
class CountMinSketch:
    """Estimates key frequencies. Estimates saturate at `MAX_COUNT` and otherwise never undercount.

    Attributes:
        blocks: One row per non-empty block: `block`, `counters` (one byte each) and `load` (key occurrences).
        n_blocks: The number of blocks that keys are hashed to.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def count(cls, df: DataFrame, key: str, keys_per_block: int = 16) -> CountMinSketch:
        """Build a sketch of the keys in each partition, then merge the partial sketches.

        At the default density, about 1% of the keys that occur once are overestimated.
        """
        n_blocks = df.count() // keys_per_block + 1
        cells = F.array(
            *[
                _block_index(key, n_blocks) * _BLOCK_CELLS + cell
                for cell in _cells_in_block(key)
            ]
        )
        sketches = df.select(cells).mapInArrow(
            _sketch_partition, "shard long, cells array<int>, counts array<int>"
        )
        merged = sketches.groupBy("shard").applyInArrow(
            _merge_shard, "block long, counters binary, load long"
        )
        return cls(materialize(merged), n_blocks)

    def with_estimates(self, df: DataFrame, key: str) -> DataFrame:
        """Add `estimate`, the minimum of the key's counters."""
        joined = lookup(
            df.withColumn("block", _block_index(key, self.n_blocks)),
            self.blocks,
            ["block"],
            load="load",
        )
        counters = [
            F.ascii(F.substring("counters", cell + 1, 1).cast("string"))
            for cell in _cells_in_block(key)
        ]
        return joined.select(
            *df.columns, F.zeroifnull(F.least(*counters)).alias("estimate")
        )


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _cells_in_block(key: str) -> list[Column]:
    return [
        row * BLOCK_WIDTH + F.pmod(F.hash(F.lit(row), key), F.lit(BLOCK_WIDTH))
        for row in range(DEPTH)
    ]


def _sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch.column(0).flatten().to_numpy())
        if sum(map(len, buffer)) >= _MAX_BUFFERED_CELLS:
            yield _sparse_sketch(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _sparse_sketch(np.concatenate(buffer))


def _sparse_sketch(cell_indices: np.ndarray) -> pa.RecordBatch:
    """Return the non-zero counters as one row per shard."""
    cells, counts = np.unique(cell_indices, return_counts=True)
    shards, cells = np.divmod(cells, _SHARD_CELLS)
    shard_starts = find_run_starts(shards)
    offsets = np.append(shard_starts, len(cells))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (cells, counts)
    ]
    return pa.record_batch(
        [shards[shard_starts], *list_arrays], ["shard", "cells", "counts"]
    )


def _merge_shard(
    key: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_SHARD_CELLS, np.int64)
    for batch in sketches:
        np.add.at(
            totals,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy().astype(np.int64),
        )
    blocks = totals.reshape(BLOCKS_PER_SHARD, _BLOCK_CELLS)
    nonempty_indices = np.flatnonzero(blocks.any(axis=1))
    counters = np.minimum(blocks[nonempty_indices], MAX_COUNT).astype(np.uint8)
    yield pa.record_batch(
        {
            "block": key[0].as_py() * BLOCKS_PER_SHARD + nonempty_indices,
            "counters": pa.array(map(bytes, counters), pa.binary()),
            "load": blocks[nonempty_indices].sum(axis=1) // DEPTH,
        }
    )
