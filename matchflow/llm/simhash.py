"""Groups near-duplicate documents by the Hamming distance of their SimHash fingerprints.

See Charikar (2002) and Manku et al., "Detecting near-duplicates for web crawling" (2007).

Fingerprints are deduplicated first, so exact copies cost one row. Two fingerprints within `radius` bits
agree on at least one of any `radius + 1` disjoint sets of bits, which defines the buckets. Oversized buckets
are split recursively on their remaining free bits until all fit the size limit; no matching pair is lost.
`bit_slices` compares the fingerprints within each bucket, and only a spanning forest of the edges is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.bit_slices import BITS, find_close_pairs, pack_bits
from matchflow.llm.bypass import split_by_key
from matchflow.llm.columns import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from matchflow.llm.words import Words, limit_batch_bytes, find_run_starts, expand_counts
from matchflow.operators.components import connected_components
from matchflow.operators.lookup import lookup
from matchflow.operators.union_find import find_component_roots
from matchflow.scratch import materialize, release

_BUCKET_KEYS = ["mask", "pattern"]


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, max_bucket: int = 4096
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the minimum `doc_id` in its connected component.

    Texts are lower-cased (A-Z) and split on ASCII whitespace. A fingerprint bit is set if it is set in more
    than half of the XXH64 hashes (seed 42) of the `shingle`-word n-grams; a tie leaves it clear. A shorter
    text forms a single shingle. Null, empty and blank texts have fingerprint 0 and are matched normally.
    Long texts are processed in full and need about 30 times their size in memory in one task.
    Two fingerprints are connected if they differ in at most `radius` bits.

    Duplicate rows get the same result. A row with a null id can connect other rows but never provides the
    component id, so a group with only null ids has a null `component_id`. `max_bucket` limits the number of
    fingerprints compared pairwise in one bucket; it does not affect the result.
    """
    keyed_df = stash_columns(docs, "doc_id", "text").withColumn("key", document_key())
    members_df = _group_members(keyed_df, shingle, radius, max_bucket).distinct()
    return restore_columns(
        keyed_df.join(members_df, "key"), docs, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, max_bucket: int = 4096
) -> DataFrame:
    """Keep one row per `group_near_duplicates` group, with its columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and exact
    duplicates are kept only once.
    """
    keyed_df = stash_columns(docs, "doc_id", "text").withColumn("key", document_key())
    key_counts_df = (
        _group_members(keyed_df, shingle, radius, max_bucket)
        .groupBy("key", "is_keeper")
        .count()
    )
    duplicate_keys_df = materialize(key_counts_df.filter("count > 1 OR NOT is_keeper"))
    candidates_df, unique_df = split_by_key(keyed_df, duplicate_keys_df)
    deduped_df = candidates_df.dropDuplicates(["key"]).join(
        duplicate_keys_df.filter("NOT is_keeper"), "key", "left_anti"
    )
    return restore_columns(unique_df.unionByName(deduped_df), docs)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges between distinct `fingerprint` values that give the same components as all pairs within `radius` bits."""
    if not 0 <= radius < BITS or max_bucket < 2**radius:
        raise ValueError(
            "the radius must be 0 to 63, and max_bucket at least 2 ** radius"
        )
    buckets_df = (
        _assign_buckets(fingerprints_df, radius, max_bucket)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    return buckets_df.mapInArrow(
        partial(_compare_within_buckets, radius=radius), "one long, other long"
    )


def _group_members(
    keyed_df: DataFrame, shingle: int, radius: int, max_bucket: int
) -> DataFrame:
    limit_batch_bytes(keyed_df.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_fingerprints(texts, shingle).view(np.int64))

    members_df = materialize(
        keyed_df.select("key", fingerprint_udf(text_or_empty()).alias("fingerprint"))
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("has_no_id"), "key")
    fingerprints_df = materialize(
        members_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, radius, max_bucket)
    )
    roots_df = components_df.select("component", "component").distinct()
    linked_df = materialize(
        fingerprints_df.join(
            components_df.union(roots_df).toDF("fingerprint", "component"),
            "fingerprint",
        )
    )
    component_stats_df = linked_df.groupBy("component").agg(
        F.min("first").alias("eldest"), F.count("*").alias("size")
    )
    min_keys_df = lookup(
        linked_df.select("fingerprint", "component"),
        component_stats_df,
        ["component"],
        load="size",
    )
    canonical_key = F.coalesce("eldest", "first")["key"].alias("keeper")
    canonical_df = materialize(
        fingerprints_df.join(min_keys_df, "fingerprint", "left").select(
            "fingerprint", "n", canonical_key
        )
    )
    release(fingerprints_df, linked_df)
    return lookup(members_df, canonical_df, ["fingerprint"], load="n").select(
        "key",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("is_keeper"),
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = Words.split(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle + 1, words.counts > 0)
    text_idx, shingle_idx = expand_counts(n_shingles)
    starts = words.bounds[text_idx] + shingle_idx
    shingles = words.joined(
        starts, np.minimum(starts + shingle, words.bounds[text_idx + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, [42] * len(text_idx)),
        "<u8",
        len(text_idx),
    )

    # Build a per-text histogram for each byte of the hashes, then derive the per-bit counts from the histograms.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pack_bits(2 * np.hstack(bit_counts) > n_shingles[:, None]).ravel()


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Assign fingerprints to buckets keyed by a bit `mask` and the masked value, `pattern`.

    Every split fixes more bits, and a bucket with `k` free bits holds at most `2 ** k` fingerprints.
    """
    oversized_df, masks, bucket_dfs = (
        fingerprints_df.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        extended_masks = F.array(
            *[F.lit(_extend_mask(mask, radius + 1)) for mask in masks]
        )
        extensions_by_mask = F.map_from_arrays(
            F.lit(np.array(masks, np.int64)), extended_masks
        )
        bucketed_df = oversized_df.select(
            "fingerprint", F.explode(extensions_by_mask[F.col("mask")]).alias("mask")
        )
        bucketed_df = bucketed_df.withColumn(
            "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_counts_df = materialize(
            bucketed_df.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket)
        )
        # Safe to collect: there are at most (radius + 1) ** splits distinct masks, regardless of the data.
        masks = [
            row.mask for row in oversized_counts_df.select("mask").distinct().collect()
        ]
        if masks:
            counted_df = materialize(
                lookup(bucketed_df, oversized_counts_df, _BUCKET_KEYS, load="count")
            )
            oversized_df = counted_df.filter("count IS NOT NULL")
            bucketed_df = counted_df.filter("count IS NULL").drop("count")
        bucket_dfs.append(bucketed_df)
        release(oversized_counts_df)
    return reduce(DataFrame.unionByName, bucket_dfs)


def _extend_mask(mask: int, n_subsets: int) -> np.ndarray:
    """Return `n_subsets` extensions of `mask`, each adding a disjoint subset of the free bits."""
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    subset_masks = np.array(
        [
            sum(1 << bit for bit in free_bits[idx::n_subsets])
            for idx in range(n_subsets)
        ],
        np.uint64,
    )
    return subset_masks.view(np.int64) | mask


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket of a sorted partition.

    The last bucket of each batch is buffered, because it may continue in the next batch.
    """
    buffered_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered_rows,
                [batch[name].to_numpy() for name in (*_BUCKET_KEYS, "fingerprint")],
            ]
        )
        complete_buckets, buffered_rows = np.hsplit(
            rows, find_run_starts(*rows[:2])[-1:]
        )
        yield _build_spanning_edges(*complete_buckets, radius)
    yield _build_spanning_edges(*buffered_rows, radius)


def _build_spanning_edges(
    masks: np.ndarray, patterns: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    bucket_bounds = np.append(find_run_starts(masks, patterns), len(fingerprints))
    roots = np.arange(len(fingerprints))
    for src, dst in find_close_pairs(
        fingerprints.view(np.uint64),
        np.repeat(bucket_bounds[1:], np.diff(bucket_bounds)),
        radius,
    ):
        roots = find_component_roots(roots[src], roots[dst], len(fingerprints))[roots]
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        [fingerprints[is_non_root], fingerprints[roots[is_non_root]]], ["one", "other"]
    )
