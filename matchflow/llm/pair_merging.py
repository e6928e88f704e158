"""BPE merge step: repeatedly merge the adjacent token pair with the lowest rank until no merge applies."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Pre-tokens longer than this many bytes are rare and are merged individually.
_SHORT_PRETOKEN_LENGTH = 32
_NO_RANK = np.iinfo(np.int32).max


def build_merge_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Return a row of `(left, right, merged)` ids for every split of a token into two vocabulary tokens."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
    )
    merges = [
        (ranks[left], ranks[right], rank)
        for left, right, rank in splits
        if left in ranks and right in ranks
    ]
    return np.array(merges, np.int32).reshape(-1, 3)


class PairMerger:
    """Encodes batches of pre-tokens as token ids, given the BPE ranks and their table from `build_merge_table`."""

    def __init__(self, ranks: Mapping[bytes, int], pairs: np.ndarray) -> None:
        self.ranks = ranks
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = pd.Index(pairs[:, 0].astype(np.int64) << 32 | pairs[:, 1])
        self.unions = np.append(pairs[:, 2], np.int32(_NO_RANK))

    def merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the list of token ids for each pre-token. Pre-tokens must be non-empty.

        Pre-tokens with the same token count form the rows of a matrix, so their next merge is one
        vectorized step. They are then batched with the pre-tokens that started with one token fewer.
        """
        pre_tokens = pre_tokens.cast(pa.binary())
        sizes = pc.binary_length(pre_tokens).to_numpy()
        result_idx = [np.flatnonzero(sizes > _SHORT_PRETOKEN_LENGTH)]
        results = [
            pa.array(
                map(self._merge_long, pre_tokens.take(result_idx[0]).to_pylist()),
                pa.list_(pa.int32()),
            )
        ]
        active_idx = np.empty(0, np.int64)
        token_ids = np.empty((0, _SHORT_PRETOKEN_LENGTH), np.int32)
        for width in range(_SHORT_PRETOKEN_LENGTH, 0, -1):
            new_idx = np.flatnonzero(sizes == width)
            data = np.frombuffer(
                pre_tokens.take(new_idx).buffers()[2], np.uint8, len(new_idx) * width
            )
            active_idx = np.append(active_idx, new_idx)
            token_ids = np.vstack([token_ids, self.byte_ids[data].reshape(-1, width)])

            pair_keys = token_ids[:, :-1].astype(np.int64) << 32 | token_ids[:, 1:]
            merge_ranks = np.full(token_ids.shape, _NO_RANK, np.int32)
            merge_ranks[:, :-1] = self.unions[
                self.pairs.get_indexer(pair_keys.ravel())
            ].reshape(pair_keys.shape)
            rows = np.arange(len(token_ids))
            merge_pos = merge_ranks.argmin(axis=1)
            done = merge_ranks[rows, merge_pos] == _NO_RANK
            result_idx.append(active_idx[done])
            results.append(
                pa.ListArray.from_arrays(
                    np.arange(done.sum() + 1) * width, token_ids[done].ravel()
                )
            )

            token_ids[rows, merge_pos] = merge_ranks[rows, merge_pos]
            active_idx = active_idx[~done]
            token_ids = token_ids[
                ~done[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
            ].reshape(len(active_idx), width - 1)
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(result_idx)))

    def _merge_long(self, pre_token: bytes) -> list[int]:
        size, get_rank = len(pre_token), self.ranks.get
        # Tokens form a linked list over byte offsets; an end of 0 marks a token merged into its predecessor.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pre_token[i : i + 2])) is not None
        ]
        heapq.heapify(pairs)
        while pairs:
            _, start, stop = heapq.heappop(pairs)
            middle = ends[start]
            if middle and ends[middle] == stop:
                ends[start], ends[middle], prev_starts[stop] = stop, 0, start
                if (
                    start
                    and (rank := get_rank(pre_token[prev_starts[start] : stop]))
                    is not None
                ):
                    heapq.heappush(pairs, (rank, prev_starts[start], stop))
                if (
                    stop < size
                    and (rank := get_rank(pre_token[start : ends[stop]])) is not None
                ):
                    heapq.heappush(pairs, (rank, start, ends[stop]))
        return [
            self.ranks[pre_token[start:stop]]
            for start, stop in enumerate(ends[:size])
            if stop
        ]
