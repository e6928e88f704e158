"""Randomised SVD of a distributed, row-partitioned sparse matrix.

See Halko, Martinsson and Tropp, "Finding structure with randomness" (2011). Each task multiplies its rows
by a thin basis, and Spark sums the partial products by tile. Only the basis is collected to the driver for
orthogonalisation; its size depends on the column count and the rank, but not on the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_ROW_BATCH_SIZE = 16
_DENSE_BLOCK_ROWS = 512
_TILE_VALUES = 65_536

BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def right_singular_vectors(
    matrix_df: DataFrame,
    n_columns: int,
    rank: int,
    oversampling: int = 16,
    power_steps: int = 1,
    seed: int = 0,
    further: Callable[[np.ndarray], np.ndarray] = np.zeros_like,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` leading non-zero singular values, and their right singular vectors as columns.

    `matrix_df` has two arrays of the same fixed length: zero-based `columns` and their `values`. `further` returns
    the `gram_product` of any remaining matrix rows, which are read only once: power iteration refines the basis on
    `matrix_df` alone, and the Nystrom method derives the vectors from the full matrix's product with that basis.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (n_columns, rank + oversampling), np.float32
    )
    for _ in range(power_steps + 1):
        product = gram_product(matrix_df, basis)
        # The shift makes directions that `matrix_df` does not span depend on the seed rather than on rounding errors.
        basis = np.linalg.qr(
            product + basis * (0.1 * np.linalg.norm(product) / np.linalg.norm(basis))
        ).Q
    product = gram_product(matrix_df, basis) + further(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_nonzero = eigenvalues > 1e-5 * eigenvalues[-1]
    factor = product @ (eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]))
    eigenvalues, eigenvectors = np.linalg.eigh(factor.T @ factor)
    singular_values = np.sqrt(eigenvalues[::-1][:rank])
    return singular_values, factor @ (eigenvectors[:, ::-1][:, :rank] / singular_values)


def sparse_product(
    columns: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply sparse rows by a dense matrix, in small batches so that the operands stay in the CPU cache."""
    product = np.empty((len(columns), 1, dense.shape[1]), np.float32)
    for start in range(0, len(columns), _ROW_BATCH_SIZE):
        row_slice = slice(start, start + _ROW_BATCH_SIZE)
        np.matmul(
            values[row_slice, None, :],
            dense.take(columns[row_slice], axis=0),
            out=product[row_slice],
        )
    return product[:, 0]


def arrow_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of `arrow_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _dense_blocks(
    batch: pa.RecordBatch, n_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of sparse rows, yield its non-zero column indices and its dense transpose over those columns.

    Sorting a block's columns would cost as much as the multiplication, so all blocks are indexed through one lookup table.
    """
    columns = arrow_to_matrix(batch["columns"])
    values = arrow_to_matrix(batch["values"])
    nonzero_idx = np.flatnonzero(values != 0)
    block_idx, row_idx = np.divmod(nonzero_idx // values.shape[1], _ROW_BATCH_SIZE)
    offsets = np.arange(-(-len(batch) // _ROW_BATCH_SIZE) + 1) * n_columns
    slots = offsets[block_idx] + columns.take(nonzero_idx)

    is_used = np.zeros(offsets[-1], bool)
    slot_to_dense = np.empty(offsets[-1], np.int32)
    is_used[slots] = True
    used_slots = np.flatnonzero(is_used)
    slot_to_dense[used_slots] = np.arange(len(used_slots))
    dense = np.zeros((len(used_slots), _ROW_BATCH_SIZE), np.float32)
    np.add.at(
        dense.ravel(),
        slot_to_dense[slots] * _ROW_BATCH_SIZE + row_idx,
        values.take(nonzero_idx),
    )

    bounds = np.searchsorted(used_slots, offsets).tolist()
    used_columns = used_slots % n_columns
    return (
        (used_columns[start:stop], dense[start:stop])
        for start, stop in pairwise(bounds)
    )


def gram_product(
    matrix_df: DataFrame, basis: np.ndarray, preprocess: BatchStep = iter
) -> np.ndarray:
    """Compute `A.T @ A @ basis`. In each task, `preprocess` converts batches of `matrix_df` to rows of `A`."""
    broadcast_basis = matrix_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis)
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_basis = broadcast_basis.value
        product = np.zeros_like(broadcast_basis.value)
        for batch in preprocess(batches):
            for start in range(0, len(batch), _DENSE_BLOCK_ROWS):
                for used_columns, dense in _dense_blocks(
                    batch[start : start + _DENSE_BLOCK_ROWS], len(local_basis)
                ):
                    sums = dense @ (dense.T @ local_basis.take(used_columns, axis=0))
                    sums += product.take(used_columns, axis=0)
                    product[used_columns] = sums
        for start in range(0, product.size, _TILE_VALUES):
            if (tile := product.ravel()[start : start + _TILE_VALUES]).any():
                yield pa.record_batch({"start": [start], "tile": [tile.tobytes()]})

    def sum_tiles(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(tile, np.float32)
            for batch in batches
            for tile in batch["tile"].to_pylist()
        )
        yield pa.record_batch({"start": [key[0].as_py()], "tile": [total.tobytes()]})

    schema = "start long, tile binary"
    tiles_df = (
        matrix_df.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_tiles, schema)
    )
    result = np.zeros(basis.size, np.float32)
    for start, tile in tiles_df.collect():
        result[start : start + _TILE_VALUES] = np.frombuffer(tile, np.float32)
    broadcast_basis.unpersist()
    return result.reshape(basis.shape)
