"""Computes exact counts of frequent phrases (word n-grams) in a corpus, using one HAT-trie per task.

The word sequence starting at each text position is inserted as one trie key, so a phrase's count is
the sum over its subtree. When the trie is full it is spilled: the entire subtree under each short
prefix is written to the sorted run for that prefix's partition. Spark shuffles the runs by partition,
and a task merges each partition's runs.

The first pass counts unigrams and bigrams. Every bigram in a frequent phrase is itself frequent, so the
second pass counts only those longer phrases whose bigrams all pass a Bloom filter of frequent bigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.bloom import build_bloom_filter, might_contain
from matchflow.llm.columns import stash_columns, text_or_empty
from matchflow.llm.hat_trie import HatTrie
from matchflow.llm.language_id import UNDETERMINED
from matchflow.llm.sorted_runs import BLOCK_SCHEMA, encode_blocks, merge_runs
from matchflow.llm.words import Words, slice_batches, hash_rows, using_small_batches
from matchflow.scratch import union_materialized, materialize
from matchflow.session import shuffle_partitions

SEGMENT_DELIMITER_PATTERN = r"[.,;:!?\x0A-\x0D]"

# Padding id for key positions past the end of a segment.
_END_ID = 0
# Partition by the language and first three words to avoid skew from common words and bigrams.
_PREFIX_LENGTH = 4


@dataclass(frozen=True)
class CountingLimits:
    """Memory limits for phrase counting. They do not affect the resulting counts.

    Attributes:
        burst_size: Maximum number of keys in one hash container.
        spill_size: Combined number of keys and vocabulary words at which a task spills its trie.
        filter_bytes: Maximum size in bytes of the broadcast Bloom filter of frequent bigrams.
    """

    burst_size: int = 65_536
    spill_size: int = 400_000
    filter_bytes: int = 32_000_000


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return the `count` of each `phrase` of up to `max_words` words occurring at least `min_count` times in a `lang`.

    Each full text is lowercased (A-Z only), split into segments on `SEGMENT_DELIMITER_PATTERN`, then
    into words on spaces and tabs. Phrases do not cross segments, and overlapping occurrences are all
    counted. The row with `n_words` = 0 holds the total word count. A null `lang` becomes `und`, a null
    text has no words, and rows are not deduplicated. A very long text needs about 40 times its size
    in memory in a single task.
    """
    if min_count < 1 or max_words < 2 or limits.burst_size < 1:
        raise ValueError(
            "min_count and burst_size must be positive, and max_words at least 2"
        )
    # Each key is prefixed with its language, encoded as a single word.
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    tagged_df = stash_columns(docs, "text", "lang").select(
        F.concat(F.lit("="), F.url_encode(lang)).alias("tag"),
        text_or_empty().alias("text"),
    )

    def count_ngrams(lengths: range, pairs: Broadcast | None) -> DataFrame:
        n_parts = 4 * shuffle_partitions(docs.sparkSession)
        count_partition = partial(
            _count_and_spill,
            lengths=lengths,
            pairs=pairs,
            n_parts=n_parts,
            limits=limits,
        )
        merged = merge_runs(
            tagged_df.mapInArrow(count_partition, BLOCK_SCHEMA), min_count
        )
        with using_small_batches(docs.sparkSession):
            return materialize(
                merged.withColumn("n_words", F.regexp_count("key", F.lit(" ")) - 1)
            )

    count_dfs = [count_ngrams(range(3), None)]
    if max_words > 2:
        pairs = build_bloom_filter(
            count_dfs[0].filter("n_words = 2"), _pair_hashes, limits.filter_bytes
        )
        count_dfs.append(
            count_ngrams(
                range(3, max_words + 1), docs.sparkSession.sparkContext.broadcast(pairs)
            )
        )
    tag, phrase = (F.split("key", " ", 2)[i] for i in range(2))
    return union_materialized(count_dfs).select(
        F.url_decode(F.substr(tag, F.lit(2))).alias("lang"),
        F.rtrim(phrase).alias("phrase"),
        "n_words",
        "count",
    )


def _count_and_spill(
    batches: Iterator[pa.RecordBatch],
    lengths: range,
    pairs: Broadcast | None,
    n_parts: int,
    limits: CountingLimits,
) -> Iterator[pa.RecordBatch]:
    trie = None
    for batch in slice_batches(batches):
        keys, batch_vocabulary = _build_trie_keys(batch, lengths, pairs and pairs.value)
        if not keys.size:
            continue
        if trie is None:
            trie = HatTrie(len(keys), limits.burst_size)
            vocabulary = batch_vocabulary[: _END_ID + 1]
        # Existing word ids stay stable because dictionary encoding assigns ids in order of first appearance.
        used_ids = np.flatnonzero(np.bincount(keys.ravel()))
        encoded = pa.concat_arrays(
            [vocabulary, batch_vocabulary.take(used_ids)]
        ).dictionary_encode()
        id_map = np.zeros(len(batch_vocabulary), np.int32)
        id_map[used_ids], vocabulary = (
            encoded.indices[len(vocabulary) :],
            encoded.dictionary,
        )
        trie.add(id_map[keys], np.ones(keys.shape[1], np.int64))
        if len(trie) + len(vocabulary) >= limits.spill_size:
            entries, trie = trie.entries(), None
            yield _build_sorted_runs(*entries, vocabulary, lengths, n_parts)
    if trie is not None:
        yield _build_sorted_runs(*trie.entries(), vocabulary, lengths, n_parts)


def _build_trie_keys(
    batch: pa.RecordBatch, lengths: range, pairs: np.ndarray | None
) -> tuple[np.ndarray, pa.Array]:
    """Return a dictionary-encoded key (language tag, then words) per phrase start, and the batch vocabulary."""
    segments = pc.split_pattern_regex(
        pc.ascii_lower(batch["text"]), SEGMENT_DELIMITER_PATTERN
    )
    words = Words.split(segments.flatten(), b" \t")
    padding = pa.array([""], pa.large_string())
    encoded = pa.concat_arrays(
        [padding, Words.split(batch["tag"]).array(), words.array()]
    ).dictionary_encode()
    _, doc_tag_ids, word_ids = np.split(encoded.indices.to_numpy(), [1, 1 + len(batch)])
    tag_ids = np.repeat(
        doc_tag_ids[segments.value_parent_indices().to_numpy()], words.counts
    )

    is_last = np.zeros(len(word_ids), bool)
    is_last[words.bounds[words.bounds > 0] - 1] = True
    if pairs is not None:
        hashes = np.insert(_word_hashes(encoded.dictionary), _END_ID, 0)
        is_last |= ~might_contain(
            pairs,
            hash_rows(hashes[tag_ids], hashes[word_ids], hashes[np.roll(word_ids, -1)]),
        )
    last_positions = np.flatnonzero(is_last)
    max_lengths = np.repeat(
        last_positions + 1, np.diff(last_positions, prepend=-1)
    ) - np.arange(len(word_ids))
    starts = np.flatnonzero(max_lengths >= lengths.start)
    word_columns = [
        word_ids.take(starts + offset, mode="clip") * (offset < max_lengths[starts])
        for offset in range(lengths[-1])
    ]
    return np.stack([tag_ids[starts], *word_columns]), encoded.dictionary


def _build_sorted_runs(
    keys: np.ndarray,
    counts: np.ndarray,
    vocabulary: pa.Array,
    lengths: range,
    n_parts: int,
) -> pa.RecordBatch:
    """Sum trie subtrees into counts for phrases of the given `lengths`, and return one sorted run per partition."""
    # Every word has a trailing space, so sorting keys word by word matches the order of the concatenated strings.
    vocab_order = pc.sort_indices(vocabulary).to_numpy()
    sorted_vocab, keys = (
        vocabulary.take(vocab_order),
        np.argsort(vocab_order).astype(np.int32)[keys],
    )
    order = _argsort_keys(keys, len(sorted_vocab))
    keys, counts = keys.take(order, axis=1), counts[order]

    sums = np.zeros(keys.T.shape, np.int64)
    is_subtree_start = np.zeros(len(counts), bool)
    for depth, column in enumerate(keys):
        is_subtree_start |= np.diff(column, prepend=-1) != 0
        if depth in lengths:
            starts = np.flatnonzero(is_subtree_start)
            sums[starts, depth] = np.add.reduceat(counts, starts) * (
                column[starts] != _END_ID
            )
    row, depth = np.nonzero(sums)
    phrases = [
        column[row] * (position <= depth) for position, column in enumerate(keys)
    ]

    hashes = np.insert(_word_hashes(sorted_vocab), _END_ID, 0)
    partition_ids = (
        hash_rows(*[hashes[column] for column in phrases[:_PREFIX_LENGTH]]) % n_parts
    )
    order = np.argsort(partition_ids.astype(np.min_scalar_type(n_parts)), kind="stable")
    key_strings = pc.binary_join_element_wise(
        *[sorted_vocab.take(column[order]) for column in phrases], sorted_vocab[_END_ID]
    )
    return encode_blocks(partition_ids[order], key_strings, sums[row, depth][order])


def _argsort_keys(keys: np.ndarray, base: int) -> np.ndarray:
    """Lexicographically argsort keys of integers below `base`, packing them into 64 bits to minimize sort passes."""
    codes = np.zeros(keys.shape[1], np.int64)
    for column in keys:
        if codes.max() >= 2**62 // base:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * base + column
    return np.argsort(codes)


def _pair_hashes(pairs: pa.RecordBatch) -> np.ndarray:
    return hash_rows(*_word_hashes(pairs["key"]).reshape(-1, 3).T)


def _word_hashes(strings: pa.Array) -> np.ndarray:
    return Words.split(strings, b" ").hashes()
