"""A HAT-trie for counting sequences of word ids: a shallow trie with hash containers at the leaves.

See Askitis and Sinha, "HAT-trie: a cache-conscious trie-based data structure for strings" (2007).
Keys are passed in batches, as a matrix with one key per column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from matchflow.llm.words import mix64, hash_rows

_MAX_PROBES = 16


class Container:
    """A fixed-capacity hash table that maps keys to counts."""

    def __init__(self, width: int, slots: int) -> None:
        self.keys = np.zeros((width, slots), np.int32)
        self.counts = np.zeros(slots, np.int64)

    def __len__(self) -> int:
        return np.count_nonzero(self.counts)

    def add(
        self, keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Increment the counts of the keys, and return the keys and counts that could not be inserted."""
        hashes = hash_rows(*keys.astype(np.uint64))
        for _ in range(_MAX_PROBES):
            slot = ((hashes >> 32) * len(self.counts) >> 32).view(np.int64)
            # When several keys collide on a free slot, the last write wins.
            free = np.flatnonzero(self.counts[slot] == 0)
            is_match = np.ones(len(slot), bool)
            for stored, incoming in zip(self.keys, keys):
                stored[slot[free]] = incoming[free]
                is_match &= stored[slot] == incoming
            np.add.at(self.counts, slot, counts * is_match)
            pending = np.flatnonzero(~is_match)
            keys = keys.take(pending, axis=1)
            counts = counts[pending]
            hashes = mix64(hashes[pending])
            if not 0 < len(pending) <= len(self.counts):
                break
        return keys, counts

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the stored keys and their counts."""
        occupied = np.flatnonzero(self.counts)
        return self.keys.take(occupied, axis=1), self.counts[occupied]


class HatTrie:
    """A trie node whose children range-partition the keys by their first id.

    A child is either a container for a range of ids, or a node for the suffixes of the keys that start
    with a single id. An overflowing container bursts in two at its median id, which gets its own node
    if at least a quarter of the keys start with it. The trie therefore deepens only under the most
    frequent words.
    """

    def __init__(self, width: int, slots: int) -> None:
        self.width = width
        self.slots = slots
        # Each child is paired with the inclusive lower bound of its id range.
        self.children: list[tuple[int, Container | HatTrie]] = [
            (0, Container(width, slots))
        ]

    def __len__(self) -> int:
        """Return the number of distinct keys."""
        return sum(len(child) for _, child in self.children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment each key's count by `counts`, which must be positive. Keys may contain duplicates."""
        child_idx = np.searchsorted(
            np.array([min_id for min_id, _ in self.children[1:]], np.int32),
            keys[0],
            side="right",
        )
        order = np.argsort(
            child_idx.astype(np.min_scalar_type(len(self.children))), kind="stable"
        )
        partitions = np.split(
            order, np.cumsum(np.bincount(child_idx, minlength=len(self.children)))
        )
        self.children = [
            updated_child
            for (min_id, child), indices in zip(self.children, partitions)
            for updated_child in self._filled(
                min_id, child, keys.take(indices, axis=1), counts[indices]
            )
        ]

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all distinct keys and their counts."""
        child_entries = []
        for min_id, child in self.children:
            keys, counts = child.entries()
            child_entries.append(
                (
                    (
                        np.insert(keys, 0, min_id, axis=0)
                        if isinstance(child, HatTrie)
                        else keys
                    ),
                    counts,
                )
            )
        return tuple(map(np.hstack, zip(*child_entries)))

    def _filled(
        self,
        min_id: int,
        child: Container | HatTrie,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[tuple[int, Container | HatTrie]]:
        """Insert the keys into `child` and yield it, or yield the children it bursts into on overflow."""
        if isinstance(child, HatTrie):
            child.add(keys[1:], counts)
        elif len((overflow := child.add(keys, counts))[1]):
            yield from self._burst(
                min_id, *map(np.hstack, zip(child.entries(), overflow))
            )
            return
        yield min_id, child

    def _burst(
        self, min_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, Container | HatTrie]]:
        first_ids = keys[0]
        median = int(np.partition(first_ids, len(first_ids) // 2)[len(first_ids) // 2])
        if self.width > 1 and 4 * np.count_nonzero(first_ids == median) >= len(
            first_ids
        ):
            ranges = [
                (min_id, first_ids < median),
                (median, first_ids == median),
                (median + 1, first_ids > median),
            ]
            middle = [HatTrie(self.width - 1, self.slots)]
        else:
            pivot = median + bool(median == first_ids.min())
            ranges = [(min_id, first_ids < pivot), (pivot, first_ids >= pivot)]
            middle = []
        children = [
            Container(self.width, self.slots),
            *middle,
            Container(self.width, self.slots),
        ]
        for (start, in_range), child in zip(ranges, children):
            yield from self._filled(
                start, child, keys.compress(in_range, axis=1), counts[in_range]
            )
