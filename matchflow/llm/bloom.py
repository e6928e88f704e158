"""A size-bounded blocked Bloom filter over 64-bit hashes. Each hash sets three bits in a single word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHES_PER_WORD = 3


def build_bloom_filter(
    df: DataFrame, hash_rows: Callable[[pa.RecordBatch], np.ndarray], max_bytes: int
) -> np.ndarray:
    """Build a Bloom filter of the row hashes, collecting only its words (at most `max_bytes`) and their indices."""
    n_words = max(min(df.count() // _HASHES_PER_WORD, max_bytes // 8), 1)

    def compute_word_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, masks = _word_indices_and_masks(hash_rows(batch), n_words)
            yield pa.record_batch({"word": indices, "bits": masks.view(np.int64)})

    nonzero_words = (
        df.mapInArrow(compute_word_masks, "word int, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. There are no false negatives; false positives increase as the filter saturates."""
    indices, masks = _word_indices_and_masks(hashes, len(bloom_filter))
    return bloom_filter[indices] & masks == masks


def _word_indices_and_masks(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = ((hashes >> 32) * n_words >> 32).astype(np.int32)
    return indices, 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (
        hashes >> 12 & 63
    )
