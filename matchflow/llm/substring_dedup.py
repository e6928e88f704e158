"""Removes passages that already occur in an earlier document, using a count-min sketch as a prefilter.

1. Every word window is counted in a count-min sketch, keyed by its *anchor* (minimizer): the minimum
   hash of the shorter n-grams it contains. Identical windows have the same anchor, so counts are never
   underestimated. Consecutive windows usually share an anchor, and each such *segment* is counted once,
   which makes the sketch and its lookups about 18x smaller.
2. Only segments with an estimated count of two or more are extracted from the texts. Identical segments
   are deduplicated, regardless of the number of copies. The remaining windows are grouped by a 128-bit
   digest of their words to find the first document that contains each one.
3. The duplicate windows in all later documents are merged into spans and removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import bind_value
from matchflow.llm.columns import (
    KEY_TYPE,
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from matchflow.llm.count_min import CountMinSketch
from matchflow.llm.words import (
    WHITE_SPACE,
    Words,
    hash_ngrams,
    limit_batch_bytes,
    find_run_starts,
)
from matchflow.operators.lookup import lookup
from matchflow.scratch import materialize, release
from matchflow.session import using_settings

_KEY_FIELD = f"key {KEY_TYPE}"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_MAX_ID = 2**63 - 1
_LOW_DISK_SETTINGS = {
    # Each step materializes its output, so its shuffle files are no longer needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, keys_per_block: int = 16
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    in the original input, before any removal. Adds these columns:

    - `n_words`, `n_removed`: the number of words in the text, and the number removed.
    - `removed_spans`: the removed words as zero-based, half-open `(first, stop)` ranges.
    - `kept_text`: the text without the removed words and their trailing whitespace.

    A null text stays null and has no words. Duplicates within a document, or between rows with the same
    id, are kept. Null ids sort last. `keys_per_block` trades sketch size against false positives to check
    in the second pass; it does not affect the result. Each text is processed whole, so a very long one
    needs about 30x its size in memory in a single task.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    limit_batch_bytes(docs.sparkSession)
    keyed_docs = stash_columns(docs, "doc_id", "text").withColumn("key", document_key())
    with using_settings(docs.sparkSession, _LOW_DISK_SETTINGS):
        candidates = _find_candidate_segments(
            keyed_docs.select("key", text_or_empty().alias("text")),
            window,
            keys_per_block,
        )
        duplicate_spans = _find_duplicate_spans(candidates, window)
        release(candidates)

    remove_spans_udf = F.arrow_udf(
        _remove_spans, "struct<n_words: long, n_removed: long, kept_text: string>"
    )
    results = (
        keyed_docs.join(duplicate_spans, "key", "left")
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
        .withColumn(
            "cut", remove_spans_udf(F.col("text").cast("string"), "removed_spans")
        )
        .select("*", "cut.*")
    )
    return restore_columns(
        results, docs, "n_words", "n_removed", "removed_spans", "kept_text"
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, keys_per_block: int
) -> DataFrame:
    """Return the segments that the sketch estimates to occur more than once, with their `text`."""
    schema = f"{_KEY_FIELD}, anchor long, first int, stop int"
    segments = materialize(
        texts.mapInArrow(partial(_segment_by_anchor, window=window), schema)
    )
    sketch = CountMinSketch.count(segments, "anchor", keys_per_block)
    repeated = sketch.with_estimates(segments, "anchor").filter("estimate > 1")
    ranges_by_doc = materialize(
        repeated.groupBy("key").agg(
            _collect_sorted_set(F.struct("first", "stop")).alias("stretches")
        )
    )
    release(segments, sketch.blocks)
    extract = partial(_extract_segments, window=window)
    candidates = materialize(
        texts.join(ranges_by_doc, "key").mapInArrow(
            extract, f"{_KEY_FIELD}, first int, stop int, text string"
        )
    )
    release(ranges_by_doc)
    return candidates


def _find_duplicate_spans(candidates: DataFrame, window: int) -> DataFrame:
    """Return, for each document, the spans that also occur in an earlier document.

    Among identical segments, all windows are removed from every copy outside the earliest document. That
    document only has windows removed if they occur in a different segment of an even earlier document.
    """
    doc_rank = F.coalesce("key.doc_id", F.lit(_MAX_ID))
    text_hash = F.unhex(F.sha2("text", 256)).alias("wording")
    deduplicated = candidates.groupBy("text").agg(
        F.min(doc_rank).alias("holder"), F.count("*").alias("copies")
    )
    distinct_segments = materialize(
        deduplicated.withColumn("number", F.monotonically_increasing_id())
    )
    duplicate_windows = _find_duplicate_windows(
        distinct_segments.select("number", "holder", "text"), window
    )
    segment_lookup = materialize(
        distinct_segments.select(text_hash, "number", "holder", "copies").join(
            duplicate_windows, "number", "left"
        )
    )
    release(distinct_segments, duplicate_windows)

    last_start = F.col("stop") - 1
    covering_starts = F.array_append(
        F.sequence("first", last_start, F.lit(window)), last_start
    )
    duplicate_starts = F.when(doc_rank > F.col("holder"), covering_starts).otherwise(
        F.transform("places", lambda offset: F.col("first") + offset)
    )
    joined = lookup(
        candidates.select("key", "first", "stop", text_hash),
        segment_lookup,
        ["wording"],
        load="copies",
    )
    spans = bind_value(
        _collect_sorted_set(F.col("place")),
        lambda starts: _merge_windows_into_spans(starts, window),
    ).alias("removed_spans")
    duplicate_spans = materialize(
        joined.select("key", F.explode(duplicate_starts).alias("place"))
        .groupBy("key")
        .agg(spans)
    )
    release(segment_lookup)
    return duplicate_spans


def _find_duplicate_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return, per segment `number`, the offsets (`places`) of windows whose digest also occurs with a smaller `holder`."""
    schema = "number long, holder long, place int, digest_high long, digest_low long"
    windows = segments.mapInArrow(partial(_hash_windows, window=window), schema)
    digest_stats = windows.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("holder").alias("owner"),
        F.max("holder").alias("latest"),
        F.count("*").alias("uses"),
    )
    first_occurrences = materialize(
        digest_stats.filter("owner < latest").drop("latest")
    )
    duplicates = lookup(
        windows, first_occurrences, _DIGEST_COLUMNS, load="uses"
    ).filter("holder > owner")
    offsets_by_segment = materialize(
        duplicates.groupBy("number").agg(F.collect_list("place").alias("places"))
    )
    release(first_occurrences)
    return offsets_by_segment


def _collect_sorted_set(value: Column) -> Column:
    return F.sort_array(F.collect_set(value))


def _merge_windows_into_spans(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans, given their sorted start positions."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start - F.get(starts, i - 1) > window, F.lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(F.get(starts, i + 1) - start > window, F.lit(True)),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("first"), (last + window).alias("stop")
        ),
    )


def _segment_by_anchor(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor. Those windows start in `[first, stop)`."""
    ngram_size = (window + 2) // 3
    for batch in batches:
        words = Words.split(batch["text"])
        text_idx, first_word = words.windows(window)
        anchors = _sliding_minimum(
            hash_ngrams(words.hashes(), ngram_size), window - ngram_size + 1
        )[first_word]
        run_starts = find_run_starts(text_idx, anchors)
        first = first_word[run_starts] - words.bounds[text_idx[run_starts]]
        stop = first + np.diff(run_starts, append=len(text_idx))
        columns = [
            anchors[run_starts].view(np.int64),
            first.astype(np.int32),
            stop.astype(np.int32),
        ]
        yield pa.record_batch(
            [batch["key"].take(text_idx[run_starts]), *columns],
            ["key", "anchor", "first", "stop"],
        )


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.split(batch["text"])
        text_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()
        first, stop = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        segment_bytes = words.joined(
            words.bounds[text_idx] + first, words.bounds[text_idx] + stop + window - 1
        )
        segment_texts = pa.array(segment_bytes, pa.binary()).cast(batch["text"].type)
        yield pa.record_batch(
            [batch["key"].take(text_idx), first, stop, segment_texts],
            ["key", "first", "stop", "text"],
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.split(batch["text"])
        text_idx, first = words.windows(window)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, words.joined(first, first + window))),
            np.int64,
        )
        passthrough = {
            name: batch[name].take(text_idx) for name in ("number", "holder")
        }
        offsets = (first - words.bounds[text_idx]).astype(np.int32)
        yield pa.record_batch(
            {
                **passthrough,
                "place": offsets,
                "digest_high": digests[::2],
                "digest_low": digests[1::2],
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_texts = texts.cast(pa.binary()).to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            kept_texts[row] = _remove_byte_ranges(kept_texts[row], row_spans)
            removed_counts[row] = sum(
                span["stop"] - span["first"] for span in row_spans
            )
    columns = [
        Words.split(texts).counts,
        removed_counts,
        pa.array(kept_texts, pa.binary()).cast(texts.type),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])


def _remove_byte_ranges(text: bytes, word_spans: list[dict[str, int]]) -> bytes:
    is_space = np.isin(np.frombuffer(b" " + text, np.uint8), list(WHITE_SPACE))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(
            word_offsets[span[field]]
            for span in word_spans
            for field in ("first", "stop")
        ),
        len(text),
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
