"""Splits texts into overlapping word windows and extracts word hash and character n-gram features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchflow.llm.tf_idf import tokenize
from matchflow.llm.words import Words, expand_counts

# Character n-gram lengths in UTF-8 bytes. N-grams include the spaces around a word.
CHAR_NGRAM_BYTES = (4, 6, 8)


@dataclass(frozen=True)
class Windows:
    """Sliding windows that cover every word in a batch of texts. A text without words has no windows.

    Attributes:
        spellings: The distinct lowercase words of the batch.
        text: The index of each window's source text.
        words: One row of indices into `spellings` per window, padded with -1 if the text is too short.
    """

    spellings: pa.Array
    text: np.ndarray
    words: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, length: int, stride: int) -> Windows:
        """Create a window of `length` words every `stride` words, with the last one aligned to the end of the text."""
        words = tokenize(texts)
        encoded = words.array().dictionary_encode()
        last_start = np.maximum(words.counts - length, 0)
        text_idx, window_idx = expand_counts(
            (words.counts > 0) + -(-last_start // stride)
        )
        first = words.bounds[text_idx] + np.minimum(
            window_idx * stride, last_start[text_idx]
        )
        word_ids = np.lib.stride_tricks.sliding_window_view(
            np.pad(encoded.indices.to_numpy(), (0, length)), length
        )[first]
        word_ids[np.arange(length) >= words.counts[text_idx, None]] = -1
        return cls(encoded.dictionary, text_idx, word_ids)


def word_features(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and hash of each word."""
    return np.arange(len(spellings)), Words.split(spellings).hashes()


def character_features(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character n-gram's word index and its bytes packed into an integer, in word order."""
    words = Words.split(spellings)
    sizes = np.diff(words.starts) + 1
    padded = b" " + words.data + bytes(8)
    word_idx, offsets = expand_counts(np.maximum(sizes - min(CHAR_NGRAM_BYTES) + 1, 0))
    packed_bytes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))[
        words.starts[word_idx] + offsets
    ]
    ngrams = np.column_stack(
        [packed_bytes << 8 * (8 - length) for length in CHAR_NGRAM_BYTES]
    )
    in_bounds = np.column_stack(
        [sizes[word_idx] - offsets >= length for length in CHAR_NGRAM_BYTES]
    )
    return (
        np.broadcast_to(word_idx[:, None], in_bounds.shape)[in_bounds],
        ngrams[in_bounds],
    )
