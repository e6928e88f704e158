"""An inverted index partitioned by document into segments of bounded size.

Each segment is built in the task that reads its documents, so no text is shuffled, and the postings
of a term that occurs in every document are spread across all segments.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.columns import stash_columns, text_or_empty
from matchflow.llm.words import NOT_ALPHANUMERIC, Words, slice_batches, find_run_starts
from matchflow.scratch import materialize

INDEX_SCHEMA = "segment long, term string, df long, total long, places array<int>, tfs array<int>, doc_ids array<long>"
# Sentinel term whose postings list every document in the segment with its length. Only this term has `doc_ids`.
ANY_TERM = ""


class _Postings(NamedTuple):
    """Postings for a batch of documents, as parallel arrays of term index, document index and term frequency."""

    terms: pa.Array
    doc_ids: pa.Array
    term: np.ndarray
    place: np.ndarray
    tf: np.ndarray


def extract_terms(text: Column) -> Column:
    """Tokenize on ASCII punctuation, control characters and whitespace, lower-casing only A-Z."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), 0
    )


def build_inverted_index(
    docs: DataFrame, segment_postings: int = 2_000_000
) -> DataFrame:
    """Index the full text of each document, tokenized as in `extract_terms`.

    Returns a scratch table, which can also be written out and read back, with one row per `segment` and
    `term`: `df` is the document frequency, `places` the documents' indices within the segment, `tfs` their
    term frequencies and `total` the sum of `tfs`. A segment is flushed once it reaches `segment_postings`.

    Every row is a document, including duplicates and rows with a null id. Null texts, empty texts and
    other texts without terms are not indexed. A very long text needs about 30 times its size in memory in
    one task. Only `doc_id` and `text` are read, and an empty input produces an empty index.
    """
    texts_df = stash_columns(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    return materialize(
        texts_df.mapInArrow(
            partial(_build_segments, size=segment_postings), INDEX_SCHEMA
        )
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Buffer postings and yield them as segments, each identified by the id of its last row."""
    chunks: list[_Postings] = []
    for batch in slice_batches(batches, min(size, 2_000_000)):
        segment_id = batch["row"][-1].as_py()
        if len((postings := _build_postings(batch)).doc_ids):
            chunks.append(postings)
        if chunks and sum(len(chunk.tf) for chunk in chunks) >= size:
            yield _build_segment(segment_id, chunks)
            chunks = []
    if chunks:
        yield _build_segment(segment_id, chunks)


def _build_postings(batch: pa.RecordBatch) -> _Postings:
    words = Words.split(pc.ascii_lower(batch["text"]), NOT_ALPHANUMERIC)
    encoded = words.array().dictionary_encode()
    doc_lengths = words.counts[words.counts > 0]
    doc_indices = np.arange(len(doc_lengths))
    term_doc_pairs = encoded.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        doc_indices, doc_lengths
    )
    term_doc_pairs, tf = np.unique(term_doc_pairs, return_counts=True)
    return _Postings(
        pa.concat_arrays(
            [
                pc.ascii_rtrim(encoded.dictionary, " ").cast(pa.string()),
                pa.array([ANY_TERM]),
            ]
        ),
        batch["doc_id"].filter(words.counts > 0),
        np.append(
            term_doc_pairs >> 32, np.full(len(doc_indices), len(encoded.dictionary))
        ).astype(np.int32),
        np.append(term_doc_pairs & 0xFFFFFFFF, doc_indices).astype(np.int32),
        np.append(tf, doc_lengths).astype(np.int32),
    )


def _build_segment(segment_id: int, chunks: list[_Postings]) -> pa.RecordBatch:
    terms = pa.concat_arrays([chunk.terms for chunk in chunks]).dictionary_encode()
    term_id_maps = np.split(
        terms.indices.to_numpy(), np.cumsum([len(chunk.terms) for chunk in chunks])
    )
    doc_offsets = np.cumsum(
        [0, *(len(chunk.doc_ids) for chunk in chunks)], dtype=np.int32
    )
    term_ids = np.concatenate(
        [id_map[chunk.term] for chunk, id_map in zip(chunks, term_id_maps)]
    )
    order = np.argsort(term_ids, kind="stable")
    doc_indices = np.concatenate(
        [doc_offset + chunk.place for chunk, doc_offset in zip(chunks, doc_offsets)]
    )[order]
    tf = np.concatenate([chunk.tf for chunk in chunks])[order]

    offsets = np.append(find_run_starts(term_ids[order]), len(term_ids))
    doc_ids = pa.ListArray.from_arrays(
        [0, doc_offsets[-1]], pa.concat_arrays([chunk.doc_ids for chunk in chunks])
    )
    return pa.record_batch(
        {
            "segment": np.full(len(terms.dictionary), segment_id),
            "term": terms.dictionary,
            "df": np.diff(offsets),
            "total": np.add.reduceat(tf, offsets[:-1], dtype=np.int64),
            "places": pa.ListArray.from_arrays(offsets, doc_indices),
            "tfs": pa.ListArray.from_arrays(offsets, tf),
            "doc_ids": doc_ids.take(
                pc.if_else(pc.equal(terms.dictionary, ANY_TERM), 0, None)
            ),
        }
    )
