"""Encodes sorted runs of key counts as compressed blocks, which are shuffled and then merged per partition."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from matchflow.llm.words import find_run_starts

BLOCK_SCHEMA = "part int, first string, keys binary, entries binary"

_ENTRIES_PER_BLOCK = 2048
_MERGE_BUFFER_BYTES = 1_000_000
_ENTRY_DTYPE = np.dtype([("length", "<i4"), ("count", "<i8")])


def encode_blocks(
    partition_ids: np.ndarray, keys: pa.LargeStringArray, counts: np.ndarray
) -> pa.RecordBatch:
    """Encode entries sorted by partition and key as blocks. Each belongs to one partition and stores its first key."""
    compress = zstandard.ZstdCompressor(1).compress
    offsets = np.frombuffer(keys.buffers()[1], np.int64, len(keys) + 1, 8 * keys.offset)
    key_bytes = memoryview(keys.buffers()[2])
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["length"], entries["count"] = np.diff(offsets), counts
    starts = find_run_starts(
        partition_ids, np.arange(len(partition_ids)) // _ENTRIES_PER_BLOCK
    )
    spans = list(zip(starts, [*starts[1:], len(partition_ids)]))
    return pa.record_batch(
        {
            "part": partition_ids[starts].astype(np.int32),
            "first": keys.take(starts).cast(pa.string()),
            "keys": [
                compress(key_bytes[offsets[start] : offsets[stop]])
                for start, stop in spans
            ],
            "entries": [
                compress(entries[start:stop].tobytes()) for start, stop in spans
            ],
        }
    )


def merge_runs(blocks: DataFrame, min_count: int) -> DataFrame:
    """Sum `count` by `key` across all runs and keep totals of at least `min_count`. Equal keys must share a `part`.

    Each partition's blocks are read in order of their first key. Keys that sort before the most recent
    first key are final and can be emitted, so only about one block per run is buffered at a time.
    """
    sorted_blocks = blocks.repartition("part").sortWithinPartitions("part", "first")
    return sorted_blocks.mapInArrow(
        partial(_merge_partition, min_count=min_count), "key string, count long"
    )


def _merge_partition(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.Table] = []
    for batch in batches:
        starts = find_run_starts(
            np.cumsum(pc.binary_length(batch["keys"]).to_numpy()) // _MERGE_BUFFER_BYTES
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            buffered.append(_decode_blocks(blocks := batch[start:stop]))
            if sum(map(len, buffered)) >= 2 * len(buffered[0]):
                entries = pa.concat_tables(buffered)
                in_earlier_partition = pc.less(entries["part"], blocks["part"][-1])
                is_complete = pc.or_(
                    in_earlier_partition, pc.less(entries["key"], blocks["first"][-1])
                )
                yield from _sum_counts_by_key(entries.filter(is_complete), min_count)
                buffered = [entries.filter(pc.invert(is_complete))]
    if buffered:
        yield from _sum_counts_by_key(pa.concat_tables(buffered), min_count)


def _decode_blocks(blocks: pa.RecordBatch) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    key_chunks, entry_chunks = (
        list(map(decompress, blocks[name].to_pylist())) for name in ("keys", "entries")
    )
    entries = np.frombuffer(b"".join(entry_chunks), _ENTRY_DTYPE)
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(entries["length"]))),
        pa.py_buffer(b"".join(key_chunks)),
    ]
    return pa.table(
        {
            "part": np.repeat(
                blocks["part"].to_numpy(),
                [len(chunk) // _ENTRY_DTYPE.itemsize for chunk in entry_chunks],
            ),
            "key": pa.Array.from_buffers(pa.large_string(), len(entries), buffers).cast(
                pa.string()
            ),
            "count": entries["count"].copy(),
        }
    )


def _sum_counts_by_key(entries: pa.Table, min_count: int) -> Iterator[pa.RecordBatch]:
    if len(entries):
        keys = entries["key"].combine_chunks().dictionary_encode()
        totals = np.zeros(len(keys.dictionary), np.int64)
        np.add.at(totals, keys.indices.to_numpy(), entries["count"].to_numpy())
        yield pa.record_batch({"key": keys.dictionary, "count": totals}).filter(
            totals >= min_count
        )
