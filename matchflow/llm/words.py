"""Vectorized tokenization and word hashing for Arrow batches of text."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from matchflow.session import using_settings

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The constants of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to about 2 MB, unless the session already sets a limit.

    The arrays derived from a batch use about 30x its size in memory, outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def using_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to about 2 MB for the jobs that run within a `with` block."""
    return using_settings(spark, {_BATCH_BYTES_SETTING: "2m"})


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `size` bytes of `text` each. Individual texts are never split."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = find_run_starts((np.cumsum(lengths) - lengths) // size).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: The UTF-8 bytes of all words, each followed by one space.
        starts: The byte offset of each word in `data`, followed by the length of `data`.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split on runs of the ASCII `separators`, which include the space. A null text has no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        offsets = np.frombuffer(terminated.buffers()[1], np.int32)[
            : len(terminated) + 1
        ]
        normalized = (
            terminated.buffers()[2]
            .to_pybytes()
            .translate(bytes.maketrans(separators, b" " * len(separators)))
        )
        byte_values = np.frombuffer(normalized, np.uint8)[: offsets[-1]]
        in_word = np.concatenate([[False], byte_values != ord(" ")])
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = np.concatenate([[0], np.cumsum(edges[1::2] - edges[::2] + 1)])
        return cls(
            byte_values[in_word[1:] | in_word[:-1]].tobytes(),
            starts,
            np.searchsorted(edges[::2], offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def array(self) -> pa.Array:
        """Return the words as a zero-copy Arrow array, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts) - 1, buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte lanes."""
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_lanes(
            word_idx: np.ndarray | slice, lane_idx: np.ndarray
        ) -> np.ndarray:
            excess_bits = (
                8 * np.maximum(8 * (lane_idx + 1) - lengths[word_idx], 0)
            ).astype(np.uint64)
            lanes = uint64_view[starts[word_idx] + 8 * lane_idx] << excess_bits
            return mix64(lanes + (lane_idx + 1).astype(np.uint64) * _STEP)

        # Most words fit in eight bytes, so only longer words are expanded into additional lanes.
        hashes = hash_lanes(slice(None), np.zeros(1, np.int64))
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, lane_idx = expand_counts((lengths[long_words] - 1) // 8)
        np.add.at(
            hashes,
            long_words[long_word_idx],
            hash_lanes(long_words[long_word_idx], lane_idx + 1),
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every window of `length` words within a single text."""
        text_idx, offsets = expand_counts(np.maximum(self.counts - length + 1, 0))
        return text_idx, self.bounds[text_idx] + offsets

    def between(self, first: int, stop: int) -> bytes:
        """Return the words in `[first, stop)`, each followed by one space."""
        return self.data[self.starts[first] : self.starts[stop]]

    def joined(self, first: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words of each `[first, stop)` range. Ranges must be non-empty."""
        return map(
            self.data.__getitem__,
            map(slice, self.starts[first].tolist(), (self.starts[stop] - 1).tolist()),
        )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each group `i` into `counts[i]` items. Return each item's group index and zero-based position in it."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` consecutive word hashes."""
    ngram_hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngram_hashes *= _STEP
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Combine columns of hashes into one hash per row."""
    return mix64(reduce(lambda acc, hashes: acc * _STEP + hashes, columns))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column differs from the previous row."""
    changed = np.arange(len(columns[0])) == 0
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)
