"""Bit-sliced Hamming distance search that compares a query with 64 fingerprints at a time.

A *block* is 64 consecutive fingerprints. Bit plane `b` of a block is one word holding bit `b` of each
fingerprint, so a single XOR compares that bit of a query with all 64. Distances accumulate in bit-sliced
counters, one word per counter bit, and a block is pruned early once all of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from matchflow.llm.words import expand_counts

BITS = 64
_ALL_ONES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 65_536


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits along the last axis into a word."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all `(i, j)` with `i < j < stops[i]` whose fingerprints differ in at most `radius` bits."""
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).T
    )
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(stops > starts, (stops - 1) // BITS - starts // BITS + 1, 0)
    batch_boundaries = (
        np.flatnonzero(np.diff(np.cumsum(n_blocks) // _COMPARISON_BATCH_SIZE)) + 1
    )
    for batch in np.split(np.arange(len(fingerprints)), batch_boundaries):
        batch_pos, block_offset = expand_counts(n_blocks[batch])
        query_idx = batch[batch_pos]
        block_idx = starts[query_idx] // BITS + block_offset
        lane_masks = _low_bits_mask(
            stops[query_idx] - block_idx * BITS
        ) & ~_low_bits_mask(starts[query_idx] - block_idx * BITS)
        matched_idx, match_masks = _within_radius(
            planes, fingerprints[query_idx], block_idx, lane_masks, radius
        )
        match_row, lane = np.nonzero(unpack_bits(match_masks))
        yield query_idx[matched_idx[match_row]], block_idx[
            matched_idx[match_row]
        ] * BITS + lane


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block. Return the indices and lane masks of comparisons with at least one match."""
    n_counter_bits = max(radius.bit_length(), 1)
    # Bias the counters so they overflow as soon as the distance exceeds the radius.
    bias = 2**n_counter_bits - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_ONES if bias >> i & 1 else 0, np.uint64)
        for i in range(n_counter_bits)
    ]
    active_idx = np.arange(len(queries))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][block_idx] ^ ((queries >> bit) & 1) * _ALL_ONES
            for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at once and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        counter_bits[0], carry = counter_bits[0] ^ partial_sum, (diff_a & diff_b) | (
            counter_bits[0] & partial_sum
        )
        for i in range(1, n_counter_bits):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep_idx = np.flatnonzero(lane_masks)
            active_idx, queries, block_idx, lane_masks = (
                active_idx[keep_idx],
                queries[keep_idx],
                block_idx[keep_idx],
                lane_masks[keep_idx],
            )
            counter_bits = [counter_bit[keep_idx] for counter_bit in counter_bits]
    return active_idx, lane_masks


def _low_bits_mask(counts: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with the lowest `counts` bits set."""
    return np.where(
        counts >= BITS,
        _ALL_ONES,
        ~(_ALL_ONES << np.clip(counts, 0, BITS - 1).astype(np.uint64)),
    )
