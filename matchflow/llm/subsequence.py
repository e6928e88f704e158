"""Bit-parallel longest common subsequence (LCS), with each dynamic programming column stored as an integer.

See Hyyrö, "Bit-parallel LCS-length computation revisited" (2004).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return one longest common subsequence as `(left_index, right_index)` pairs."""
    match_masks = defaultdict(int)
    for index, item in enumerate(left):
        match_masks[item] |= 1 << index

    # Bit `i` of a column is 0 when including `left[i]` increases the LCS length.
    shared_indices = [index for index, item in enumerate(right) if item in match_masks]
    columns = [-1]
    for index in shared_indices:
        matched = columns[-1] & match_masks[right[index]]
        columns.append((columns[-1] + matched) | (columns[-1] - matched))

    pairs = []
    row = len(left) - 1
    column = len(shared_indices)
    while row >= 0 and column:
        if columns[column] >> row & 1:
            row -= 1
            continue
        column -= 1
        if columns[column] >> row & 1:
            pairs.append((row, shared_indices[column]))
            row -= 1
    return pairs[::-1]


def match_common_runs(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return `(left_index, right_index)` pairs for the items of `left` in a common run of two or more items.

    Runs can occur anywhere in `right`, in any order. Each bigram occurrence in `right` is matched at most once.
    """
    unmatched_bigrams = defaultdict(list)
    for index, bigram in enumerate(pairwise(right)):
        unmatched_bigrams[bigram].append(index)
    alignment: dict[int, int] = {}
    for index, bigram in enumerate(pairwise(left)):
        if candidates := unmatched_bigrams.get(bigram):
            right_index = (
                alignment[index]
                if alignment.get(index) in candidates
                else candidates[0]
            )
            candidates.remove(right_index)
            alignment.setdefault(index, right_index)
            alignment[index + 1] = right_index + 1
    return list(alignment.items())
