"""Byte-level BPE tokenisation with a given rank table, for texts of any length.

Each text is split into overlapping chunks that are pre-tokenised in parallel. A chunk may start inside
a pre-token and be split incorrectly at first, but it agrees with the previous chunk from their first shared
boundary onwards. These shared boundaries (seams) delimit pieces that are encoded independently.
If two chunks share no boundary, as in a long run of dashes, they are merged up to the next seam that is an anchor.
A text that fits in one chunk is a single piece and is never shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.lists import bind_value
from matchflow.llm.columns import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from matchflow.llm.pair_merging import PairMerger, build_merge_table
from matchflow.llm.words import limit_batch_bytes

# The pre-tokenisation regex that corresponds to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maps a split pattern to a regex for its anchors: positions where a pre-token ends regardless of where it started.
ANCHOR_PATTERNS = {
    SPLIT_PATTERN: r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?=\s)"
}
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Boundaries this close to the end of a chunk may depend on the text that follows the chunk.
_LOOKAHEAD = 3


def read_ranks(
    directory: str | None = None, filename: str = DEFAULT_RANK_FILE
) -> dict[bytes, int]:
    """Read a file with a base64 token and its rank on each line, by default from `TOKENIZER_DIR`."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    chunk: int = 16_384,
    overlap: int = 256,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `token_ids` by pre-tokenising the text with `pattern` and merging by `ranks`, without special tokens.

    Null and empty texts produce no tokens. Ties between pairs are merged leftmost first. Duplicate rows and
    null ids are encoded normally. `chunk` and `overlap` are measured in characters and do not affect the
    result. `ranks` must contain every single byte, and all its other tokens must be reachable by merges.
    `pattern` must match all text and must not use lookbehind. If it has no entry in `ANCHOR_PATTERNS`, the
    rest of a text becomes a single piece once two chunks share no boundary.
    """
    if not 0 < overlap <= chunk // 2:
        raise ValueError("the overlap must be positive and at most half a chunk")
    limit_batch_bytes(docs.sparkSession)
    encode_piece = _make_piece_encoder(
        docs.sparkSession.sparkContext.broadcast(
            (dict(ranks), build_merge_table(ranks))
        ),
        pattern,
    )
    stashed = stash_columns(docs, "doc_id", "text").withColumn("text", text_or_empty())
    fits_in_chunk = F.length("text") <= chunk
    short_docs = stashed.filter(fits_in_chunk).withColumn(
        "token_ids", encode_piece("text", F.lit(0), F.length("text"))
    )

    long_docs = stashed.filter(~fits_in_chunk).withColumn("key", document_key())
    pieces = split_at_pretoken_boundaries(
        long_docs.select("key", "text"), chunk, overlap, pattern
    )
    encoded = pieces.select(
        "key",
        F.struct("piece", encode_piece("text", "start", "stop").alias("ids")).alias(
            "part"
        ),
    )
    doc_tokens = encoded.groupBy("key").agg(
        F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("token_ids")
    )
    return restore_columns(short_docs, docs, "token_ids").union(
        restore_columns(long_docs.join(doc_tokens, "key"), docs, "token_ids")
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add `decoded`, the concatenated raw bytes of `token_ids`, which may not be valid UTF-8.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, decodes to null.
    """
    limit_batch_bytes(encoded.sparkSession)
    token_by_rank = {rank: token for token, rank in ranks.items()}
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]
    )

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(broadcast_tokens.value, pa.binary())
        for id_lists in batches:
            ids = id_lists.values.fill_null(-1).to_numpy()
            token_bytes = tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays(id_lists.offsets, token_bytes), b""
            )
            yield pc.if_else(id_lists.is_valid(), joined, None)

    return restore_columns(
        stash_columns(encoded, "token_ids").withColumn(
            "decoded", decode_ids("token_ids")
        ),
        encoded,
        "decoded",
    )


def split_at_pretoken_boundaries(
    texts: DataFrame, chunk: int, overlap: int, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Split each `key`'s `text` into numbered pieces that start and end at true pre-token boundaries.

    Each `piece` covers the character range [`start`, `stop`) of its `text`. Trailing context is kept
    because the pattern uses lookahead.
    """

    @F.arrow_udf("struct<head: array<int>, tail: array<int>, anchors: array<int>>")
    def find_overlap_boundaries(chunks: pa.Array) -> pa.Array:
        boundaries = [
            _boundaries_in_overlaps(text, chunk, overlap, pattern)
            for text in chunks.to_pylist()
        ]
        return pa.array(
            boundaries,
            pa.struct(dict.fromkeys(["head", "tail", "anchors"], pa.list_(pa.int32()))),
        )

    def with_overlaps(bodies: Column) -> Column:
        return F.transform(
            bodies,
            lambda body, i: F.concat_ws(
                "", body, F.get(bodies, i + 1).substr(1, overlap)
            ),
        )

    bodies = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}+"), 0)
    exploded = texts.select(
        "key", F.posexplode(bind_value(bodies, with_overlaps)).alias("number", "text")
    )
    chunks = exploded.groupBy("key", "number").agg(F.first("text").alias("text"))

    # The window shuffles only the boundary offsets by key; the chunk text stays in its partition.
    chunk_index = F.col("number")
    seam = F.col("seam")
    chunk_window = Window.partitionBy("key").orderBy("number")
    next_head = F.lead("ends.head").over(chunk_window)
    # An anchor is always a true boundary. Any other seam is valid only if the preceding chunk started at a true boundary.
    seam_validity = F.when(F.col("anchor").isNotNull(), True).when(seam.isNull(), False)
    seams = (
        chunks.select("key", "number", find_overlap_boundaries("text").alias("ends"))
        .withColumn("anchor", F.array_min(F.array_intersect("ends.anchors", next_head)))
        .withColumn(
            "seam",
            F.coalesce(
                "anchor", F.array_min(F.array_intersect("ends.tail", next_head))
            ),
        )
        .select(
            "key",
            "number",
            F.when(
                F.last(seam_validity, ignorenulls=True).over(chunk_window), seam
            ).alias("seam"),
        )
        .withColumn("start", F.lag(seam, default=0).over(chunk_window))
        .withColumn(
            "piece",
            F.max(F.when(F.col("start").isNotNull(), chunk_index)).over(chunk_window),
        )
        .withColumn("stop", (chunk_index - F.col("piece") + 1) * chunk + seam)
    )
    chunks_with_seams = chunks.join(seams, ["key", "number"])
    is_complete_piece = F.expr("start IS NOT NULL AND stop IS NOT NULL")
    body = (
        F.when(seam.isNull(), F.substring("text", 1, chunk))
        .otherwise(F.col("text"))
        .alias("body")
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(chunk_index, body)))["body"], ""
    ).alias("text")
    merged_pieces = (
        chunks_with_seams.filter(~is_complete_piece)
        .groupBy("key", "piece")
        .agg(merged_text, F.max("start").alias("start"), F.max("stop").alias("stop"))
        .withColumn("stop", F.coalesce("stop", F.length("text")))
    )
    return (
        chunks_with_seams.filter(is_complete_piece)
        .select(*merged_pieces.columns)
        .union(merged_pieces)
    )


def _make_piece_encoder(vocabulary: Broadcast, pattern: str) -> Callable[..., Column]:
    @F.arrow_udf("array<int>")
    def encode_piece(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        find_all = regex.compile(pattern).findall
        merger = PairMerger(*vocabulary.value)

        def pre_tokenise(text: str, start: int, stop: int) -> list[str]:
            pre_tokens = find_all(text, start, concurrent=False)
            trailing_chars = len(text) - stop
            while trailing_chars > 0:
                trailing_chars -= len(pre_tokens.pop())
            return pre_tokens

        for columns in batches:
            pieces = pa.array(
                map(pre_tokenise, *(column.to_pylist() for column in columns)),
                pa.list_(pa.string()),
            )
            dict_encoded = pieces.values.dictionary_encode()
            ids = merger.merge(dict_encoded.dictionary).take(dict_encoded.indices)
            yield pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    return encode_piece


def _boundaries_in_overlaps(
    text: str, chunk: int, overlap: int, pattern: str
) -> tuple[list[int], ...]:
    """Return a chunk's pre-token boundaries in its leading and trailing overlaps, and the anchors in the trailing one.

    Offsets are relative to the start of each overlap.
    """
    boundaries = np.cumsum([0, *map(len, regex.findall(pattern, text))])
    stable = boundaries[boundaries <= len(text) - _LOOKAHEAD]
    matches = (
        regex.finditer(ANCHOR_PATTERNS[pattern], text, pos=chunk)
        if pattern in ANCHOR_PATTERNS
        else ()
    )
    anchors = [match.start() - chunk for match in matches]
    return (
        stable[stable <= overlap].tolist(),
        (stable[stable >= chunk] - chunk).tolist(),
        anchors,
    )
