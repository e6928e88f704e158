"""Splits texts into overlapping passages and computes their TF-IDF weights over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.words import NOT_ALPHANUMERIC, Words, slice_batches, expand_counts

TERM_BITS = 20
# Sentinel term id that pads short passages with zero weight. Also keys the total passage count.
TOTAL_COUNT_TERM = 2**TERM_BITS

# Non-ASCII spaces and punctuation: the Latin-1, general, CJK and full-width ranges.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
# Scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping punctuation. In scripts without spaces, each character is a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return Words.split(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 "),
        NOT_ALPHANUMERIC,
    )


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts. Consecutive passages overlap by half, and together they cover every word.

    Attributes:
        word_terms: The hashed term id of each word in `words`.
        text: The index of each passage's source text. The passage covers the words in `[first, stop)`.
        terms: One sorted row of term ids per passage.
        counts: Term frequencies aligned with `terms`, stored at each term's last occurrence in a row; 0 elsewhere.
    """

    words: Words
    word_terms: np.ndarray
    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, length: int) -> Passages:
        """Split texts into passages of `length` words. A shorter text yields one passage, or none if it has no words."""
        words, stride = tokenize(texts), length // 2
        word_terms = (words.hashes() >> (64 - TERM_BITS)).astype(np.int32)
        last_start = np.maximum(words.counts - length, 0)
        text_idx, passage_idx = expand_counts(
            (words.counts > 0) + -(-last_start // stride)
        )
        first = words.bounds[text_idx] + np.minimum(
            passage_idx * stride, last_start[text_idx]
        )
        stop = np.minimum(first + length, words.bounds[text_idx + 1])

        positions = np.arange(length, dtype=np.int16)
        terms = np.lib.stride_tricks.sliding_window_view(
            np.pad(word_terms, (0, length)), length
        )[first]
        terms[positions >= (stop - first)[:, None]] = TOTAL_COUNT_TERM
        terms.sort(axis=1)
        is_boundary = (
            np.diff(terms, axis=1, prepend=np.int32(-1), append=np.int32(-1)) != 0
        )
        run_start = np.maximum.accumulate(is_boundary[:, :-1] * positions, axis=1)
        return cls(
            words,
            word_terms,
            text_idx,
            first,
            stop,
            terms,
            is_boundary[:, 1:] * (positions - run_start + 1),
        )

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return each passage's L2-normalized (1 + log TF) x IDF weights, aligned with `terms`."""
        sublinear_tf = np.append(
            0, 1 + np.log(np.arange(self.terms.shape[1]) + 1)
        ).astype(np.float32)
        weights = sublinear_tf[self.counts] * idf[self.terms]
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)


def compute_idf(texts: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of every term over all passages of the `text` column, and the passage count.

    Counts are pre-aggregated in each task, and at most one row per term is collected to the driver.
    """
    partial_counts = texts.mapInArrow(
        partial(_count_passage_frequencies, length=length), "term int, passages long"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    passage_counts = np.zeros(TOTAL_COUNT_TERM + 1)
    passage_counts[totals["term"].to_numpy()] = totals["passages"].to_numpy()
    idf = 1 + np.log(
        (1 + passage_counts[TOTAL_COUNT_TERM]) / (1 + passage_counts[:TOTAL_COUNT_TERM])
    )
    return np.append(idf, 0).astype(np.float32), int(passage_counts[TOTAL_COUNT_TERM])


def _count_passage_frequencies(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Count the passages that contain each term. The total passage count is emitted under `TOTAL_COUNT_TERM`."""
    totals = np.zeros(TOTAL_COUNT_TERM + 1, np.int64)
    for batch in slice_batches(batches):
        passages = Passages.cut(batch["text"], length)
        totals[:TOTAL_COUNT_TERM] += np.bincount(
            passages.terms[passages.counts > 0], minlength=TOTAL_COUNT_TERM
        )[:TOTAL_COUNT_TERM]
        totals[TOTAL_COUNT_TERM] += len(passages.terms)
    terms = np.flatnonzero(totals)
    yield pa.record_batch([terms.astype(np.int32), totals[terms]], ["term", "passages"])
