"""BM25 retrieval with integer scores, using term-at-a-time evaluation with accumulator pruning.

Each index segment is searched using corpus-wide statistics, starting with the rarest term. Once the
remaining terms cannot raise a new document to the k-th highest partial score, no more accumulators
are created, and the long posting lists of common terms are only probed for the remaining candidates.
Pruning does not change the results.
See Moffat and Zobel, "Self-indexing inverted files" (1996), and Turtle and Flood (1995).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.columns import stash_columns, text_or_empty
from matchflow.llm.inverted_index import ANY_TERM, extract_terms
from matchflow.llm.ranking import top_n_per_group
from matchflow.operators.pairs import tiled_join
from matchflow.scratch import materialize

_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class RankingConfig:
    """BM25 scoring parameters and result limits.

    A term's weight is floor(1000 ln((2 N + 2) / (2 df + 1))), for a corpus of N documents and L total
    terms. A document with n terms has length normalization m = 100 - b + (b n N) div L. Each distinct
    query term contributes its weight times (10^9 tf) div (1000 tf + k1 m) to the document's score.

    Attributes:
        top: Maximum number of documents returned per query.
        k1_tenths: BM25 term frequency saturation parameter k1, in tenths.
        b_percent: BM25 document length normalization parameter b, as a percentage.
        block_bytes: Size in bytes of the query terms processed per task, and the broadcast threshold.
            Larger query sets are joined to the index with a shuffle; the result is the same.
    """

    top: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    block_bytes: int = 8_000_000


class TermScores(NamedTuple):
    """A term's score contributions (`gains`) at ascending document positions (`places`), and their maximum."""

    places: np.ndarray
    gains: np.ndarray
    bound: int


def search(
    index: DataFrame, queries: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return each query's top documents with a positive score as `item_id`, 1-based `rank`, `doc_id` and `score`.

    `index` comes from `inverted_index.build_inverted_index`. `queries` has `item_id` and `text`, which
    is not truncated. Ties are broken by ascending document id, nulls last. Rows sharing an `item_id`,
    including null, form a single query. A query returns no results if its text is null, none of its
    terms are indexed, or the index is empty.
    """
    if config.top < 1 or config.k1_tenths < 0 or not 0 <= config.b_percent <= 100:
        raise ValueError("top must be positive, k1 not negative, and b from 0 to 100")
    terms = F.explode(
        F.array_distinct(F.array_append(extract_terms(text_or_empty()), ANY_TERM))
    ).alias("term")
    query_terms = materialize(
        stash_columns(queries, "item_id", "text").select("item_id", terms).distinct()
    )
    row_bytes = (
        F.octet_length(F.concat_ws("", F.col("item_id").cast("string"), "term"))
        + _BYTES_PER_ROW
    )
    n_blocks = (
        query_terms.agg(F.sum(row_bytes)).first()[0] or 0
    ) // config.block_bytes + 1

    filtered_index = (
        index.join(F.broadcast(query_terms), "term", "left_semi")
        if n_blocks == 1
        else index
    )
    frequencies = materialize(
        filtered_index.groupBy("term").agg(
            F.sum("df").alias("df"), F.sum("total").alias("total")
        )
    )
    _, n_docs, n_terms = frequencies.filter(F.col("term") == ANY_TERM).first() or (
        ANY_TERM,
        0,
        0,
    )
    weighted_terms = (
        query_terms.groupBy(
            F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block"), "term"
        )
        .agg(F.collect_list(F.struct("item_id"))["item_id"].alias("items"))
        .join(frequencies.drop("total"), "term")
        .withColumn(
            "weight", F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
        )
    )
    postings = index.drop("df", "total")
    if n_blocks == 1:
        matched_postings = postings.join(F.broadcast(weighted_terms), "term")
    else:
        matched_postings = tiled_join(
            postings, materialize(weighted_terms), ["term"], ["segment"], ["block"]
        )

    def search_segment(segment: pa.Table) -> pa.Table:
        return _search_segment(segment, n_docs, n_terms, config)

    schema = f"item_id {query_terms.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    segment_hits = matched_postings.groupBy("segment", "block").applyInArrow(
        search_segment, schema
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = top_n_per_group(
        segment_hits, "item_id", order, config.top, spread_by="doc_id"
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def accumulate_scores(
    terms: Sequence[TermScores], n_docs: int, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and exact scores of the unpruned documents, which include the `top_k` best and any ties."""
    scores = np.zeros(n_docs, np.int64)
    term_iter = iter(terms)
    remaining_bound = total_bound = sum(term.bound for term in terms)
    threshold = 1
    for positions, contributions, bound in term_iter:
        scores[positions] += contributions
        remaining_bound -= bound
        # Partial scores cannot exceed the sum of the processed bounds, so the k-th largest score is
        # only needed once that sum exceeds the remaining bound.
        if remaining_bound < total_bound - remaining_bound:
            threshold = _kth_largest(scores, top_k, threshold)
            if remaining_bound < threshold:
                break

    candidates = np.flatnonzero(scores >= threshold - remaining_bound)
    scores = scores[candidates]
    for positions, contributions, bound in term_iter:
        idx = np.minimum(positions.searchsorted(candidates), len(positions) - 1)
        scores += contributions[idx] * (positions[idx] == candidates)
        remaining_bound -= bound
        threshold = _kth_largest(scores, top_k, threshold)
        keep_mask = scores >= threshold - remaining_bound
        candidates = candidates[keep_mask]
        scores = scores[keep_mask]
    return candidates, scores


def _kth_largest(scores: np.ndarray, k: int, lower_bound: int) -> int:
    eligible_scores = scores[scores >= lower_bound]
    return (
        int(np.partition(eligible_scores, -k)[-k])
        if len(eligible_scores) >= k
        else lower_bound
    )


def _search_segment(
    postings: pa.Table, n_docs: int, n_terms: int, config: RankingConfig
) -> pa.Table:
    """Return the top documents in one index segment for each query in one block."""
    # `ANY_TERM` has the highest document frequency, so its row sorts last.
    (postings,) = (
        postings.sort_by([("df", "ascending"), ("term", "descending")])
        .combine_chunks()
        .to_batches()
    )
    doc_ids = postings["doc_ids"][-1].values
    lengths = postings["tfs"][-1].as_py()
    postings = postings[:-1]
    terms = _compute_term_scores(postings, lengths, n_docs, n_terms, config)
    doc_id_ranks = pc.rank(doc_ids).to_numpy()

    query_ids = postings["items"].flatten().dictionary_encode(null_encoding="encode")
    query_idx = query_ids.indices.to_numpy()
    term_idx = postings["items"].value_parent_indices().to_numpy()
    positions, scores = [], []
    for query_term_idx in np.split(
        term_idx[np.argsort(query_idx, kind="stable")],
        np.cumsum(np.bincount(query_idx))[:-1],
    ):
        candidates, candidate_scores = accumulate_scores(
            [terms[i] for i in query_term_idx], len(lengths), config.top
        )
        top_idx = np.lexsort([doc_id_ranks[candidates], -candidate_scores])[
            : config.top
        ]
        positions.append(candidates[top_idx])
        scores.append(candidate_scores[top_idx])
    return pa.table(
        {
            "item_id": query_ids.dictionary.take(
                np.repeat(np.arange(len(positions)), list(map(len, positions)))
            ),
            "doc_id": doc_ids.take(np.concatenate(positions)),
            "score": np.concatenate(scores),
        }
    )


def _compute_term_scores(
    postings: pa.RecordBatch,
    lengths: list[int],
    n_docs: int,
    n_terms: int,
    config: RankingConfig,
) -> list[TermScores]:
    b = config.b_percent
    norms = config.k1_tenths * np.array(
        [100 - b + b * length * n_docs // n_terms for length in lengths]
    )
    positions, tfs = (
        postings[name].flatten().to_numpy().astype(np.int64)
        for name in ("places", "tfs")
    )
    sizes = postings["places"].value_lengths().to_numpy()
    contributions = np.repeat(postings["weight"].to_numpy(), sizes) * (
        10**9 * tfs // (1000 * tfs + norms[positions])
    )
    spans = map(slice, np.cumsum(sizes) - sizes, np.cumsum(sizes))
    return [
        TermScores(positions[span], contributions[span], int(contributions[span].max()))
        for span in spans
    ]
