"""A latent semantic space shared by a corpus and a benchmark, with a size bound independent of both."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.randomised_svd import (
    BatchStep,
    matrix_to_arrow,
    arrow_to_matrix,
    gram_product,
    right_singular_vectors,
    sparse_product,
)
from matchflow.llm.tf_idf import TOTAL_COUNT_TERM, Passages
from matchflow.llm.words import slice_batches
from matchflow.scratch import materialize, scratch_scope

# If the vocabulary exceeds this size, multiple terms share a matrix column.
MAX_COLUMNS = 16_384
# Number of most frequent corpus terms that get a column even if they are absent from the benchmark.
COMMON_TERMS = 4096


class LatentSpace(NamedTuple):
    """The sorted vocabulary (`terms`) and its latent vectors (`loadings`), ending in a zero row for all other terms."""

    terms: np.ndarray
    loadings: np.ndarray

    def rows_of_terms(self) -> np.ndarray:
        """Return a lookup array from term id to row index in `loadings`."""
        return _term_column_indices(self.terms)

    def project(self, term_rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Project passages into the latent space, given the row indices and weights of their terms."""
        return sparse_product(term_rows, weights, self.loadings)


def make_weighting_step(idf: Broadcast, length: int) -> BatchStep:
    """Return a batch step that splits `text` into passages and emits their `terms` and TF-IDF `values`."""

    def compute_tf_idf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            passages = Passages.cut(batch["text"], length)
            if len(passages.terms):
                yield pa.record_batch(
                    {
                        "terms": matrix_to_arrow(passages.terms),
                        "values": matrix_to_arrow(passages.weights(idf.value)),
                    }
                )

    return compute_tf_idf


def sample_passages(
    texts_df: DataFrame, idf: Broadcast, length: int, size: int, sample_modulus: int
) -> DataFrame:
    """Sample up to `size` distinct weighted passages from about 1 in `sample_modulus` texts, to evaluate a space."""
    sampled_df = texts_df.filter(F.xxhash64("text") % sample_modulus == 0)
    passages_df = sampled_df.mapInArrow(
        make_weighting_step(idf, length), "terms array<int>, values array<float>"
    )
    return passages_df.distinct().orderBy(F.xxhash64("terms")).limit(size)


@scratch_scope()
def fit_space(
    item_passages: DataFrame,
    corpus: DataFrame,
    idf: np.ndarray,
    rank: int,
    weigh: BatchStep = iter,
    n_passages: int | None = None,
) -> LatentSpace:
    """Fit a randomised SVD on item and corpus passages, scaling the corpus so it does not outweigh the items.

    `corpus` contains either weighted passages, or rows that `weigh` converts into `n_passages` weighted
    passages on the fly, without materializing them.
    """
    corpus_weight = min(
        item_passages.count()
        / max(corpus.count() if n_passages is None else n_passages, 1),
        1,
    )
    item_terms = (
        item_passages.select(F.explode("terms")).distinct().toArrow()[0].to_numpy()
    )
    common_terms = np.argsort(idf[:TOTAL_COUNT_TERM], kind="stable")[:COMMON_TERMS]
    terms = np.setdiff1d(
        np.append(item_terms, common_terms[idf[common_terms] < idf.max()]),
        TOTAL_COUNT_TERM,
    )
    n_columns = min(len(terms), MAX_COLUMNS)

    def to_sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_to_column = _term_column_indices(terms)
        for batch in batches:
            columns = term_to_column[arrow_to_matrix(batch["terms"])]
            values = arrow_to_matrix(batch["values"]) * (columns < n_columns)
            yield pa.record_batch(
                {
                    "columns": matrix_to_arrow(columns % n_columns),
                    "values": matrix_to_arrow(values),
                }
            )

    def corpus_gram_product(basis: np.ndarray) -> np.ndarray:
        return corpus_weight * gram_product(
            corpus, basis, lambda batches: to_sparse_rows(weigh(batches))
        )

    # Each SVD task sends a full-size product matrix, so rebalance to avoid more partitions than the data needs.
    passages_df = item_passages.select("terms", "values").hint("rebalance")
    matrix_df = materialize(
        passages_df.mapInArrow(
            to_sparse_rows, "columns array<int>, values array<float>"
        )
    )
    _, loadings = right_singular_vectors(
        matrix_df, n_columns, rank, further=corpus_gram_product
    )
    return LatentSpace(terms, np.pad(loadings, [(0, 1), (0, 0)]))


def _term_column_indices(terms: np.ndarray) -> np.ndarray:
    columns = np.full(TOTAL_COUNT_TERM + 1, min(len(terms), MAX_COLUMNS), np.int32)
    columns[terms] = np.arange(len(terms)) % MAX_COLUMNS
    return columns
