"""Detects verbatim or paraphrased benchmark contamination in documents using latent semantic retrieval.

1. Split documents and items into passages and weight them by TF-IDF, using frequencies from all documents.
2. Fit a shared latent space with a distributed randomised SVD over all item and document passages.
3. Project every document passage into that space and compare it with the items by cosine similarity.
4. Verify each candidate by computing the longest common subsequence with the item, both overall and
   clause by clause, and by searching for the item's answer nearby.

Items of only a few words have no distinctive latent vector, so they are matched exactly instead.
The item passages are the query set. They are broadcast in blocks of bounded size, and only the hits are kept.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matchflow.llm.bypass import split_by_key
from matchflow.llm.columns import restore_columns, stash_columns, text_or_empty
from matchflow.llm.latent_space import LatentSpace, fit_space, make_weighting_step
from matchflow.llm.randomised_svd import matrix_to_arrow, arrow_to_matrix
from matchflow.llm.subsequence import match_common_runs, longest_common_subsequence
from matchflow.llm.tf_idf import Passages, compute_idf, tokenize
from matchflow.llm.words import Words, hash_ngrams, slice_batches
from matchflow.operators.lookup import lookup
from matchflow.operators.running import total, with_running_aggregates
from matchflow.scratch import union_materialized, materialize, release

_SCORE_BATCH_SIZE = 500_000
_KEY_TYPE = "struct<hash: long, checksum: long>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search settings and thresholds for leak detection. In scripts without spaces, each character is a word.

    Attributes:
        passage_words: Document passage length in words. Item passages are twice as long.
        rank: Maximum number of dimensions in the latent space.
        min_cosine: Minimum cosine similarity for a candidate pair of passages.
        min_overlap: Minimum fraction of an item passage that must appear within a window of twice its length,
            in order or as reordered clauses. Applies to both word count and IDF weight, so stop words
            alone cannot satisfy it.
        min_overlap_with_answer: Overlap threshold used when the item's answer appears nearby.
        min_words: Minimum number of matching words. Shorter items must match in full.
        max_chance: Short items whose probability of a chance match at any given position exceeds this value
            are ignored as ordinary language. The default never excludes items of six or more words.
        min_quote: Number of consecutive matching words that counts as a leak regardless of overlap.
            Doubled when all the words are single characters.
        closing_words: Number of trailing words used as the answer for an item that has none, treating it
            as a completion task.
        block_bytes: Text size of the item passages broadcast together (with `rank` floats each) for one
            pass over the documents. Does not affect the result.
    """

    passage_words: int = 32
    rank: int = 256
    min_cosine: float = 0.25
    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.4
    min_words: int = 8
    max_chance: float = 1e-8
    min_quote: int = 13
    closing_words: int = 5
    block_bytes: int = 4_000_000


class ItemBlock(NamedTuple):
    """A block of item passages, each with its `item_id`, `words`, `word_weights` and answer digest.

    Attributes:
        passages: Passages retrieved by their latent `vectors`.
        phrases: Passages matched exactly, indexed by length and then by the hash of their terms.
    """

    passages: list[dict]
    vectors: np.ndarray
    phrases: dict[int, dict[int, list[dict]]]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a `leaks` column with the best match for each benchmark item found anywhere in the text.

    `benchmark` has `item_id`, `text` and optionally `answer`. Each leak has `item_id`, `overlap`, `cosine`
    (null for short items matched exactly), `has_answer`, and the `first_word` and `stop_word` of the match,
    as zero-based offsets into the lower-cased words without punctuation. Leaks are sorted by item, and
    ties go to the earliest match.

    Null or empty texts have no leaks. Items without words and empty benchmarks match nothing. Benchmark
    rows that share an id, including null, are treated as one item. Only `text` is read from the documents,
    so duplicate rows get the same result. A very long text needs about 30 times its size in memory in one task.
    """
    keyed_df = _with_text_key(docs)
    leaks_df = _leaks_by_key(keyed_df, benchmark, search)
    candidates_df, clean_df = split_by_key(keyed_df, leaks_df)
    annotated_df = lookup(candidates_df, leaks_df, ["key"], load="copies").unionByName(
        clean_df, allowMissingColumns=True
    )
    return restore_columns(
        annotated_df.withColumn("leaks", F.coalesce("leaks", F.array())), docs, "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return, unchanged, the rows in which `find_leaks` finds no leaks."""
    keyed_df = _with_text_key(docs)
    leaks_df = _leaks_by_key(keyed_df, benchmark, search).drop("leaks")
    candidates_df, clean_df = split_by_key(keyed_df, leaks_df)
    unmatched_df = (
        lookup(candidates_df, leaks_df, ["key"], load="copies")
        .where("copies IS NULL")
        .drop("copies")
    )
    return restore_columns(clean_df.union(unmatched_df), docs)


def _with_text_key(docs: DataFrame) -> DataFrame:
    key = F.struct(
        F.xxhash64(text_or_empty()), F.crc32(text_or_empty().cast("binary"))
    ).cast(_KEY_TYPE)
    return stash_columns(docs, "text").withColumn("key", key)


def _leaks_by_key(
    keyed_df: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return the `key`, `leaks` and row count (`copies`) of each distinct contaminated text."""
    sc = keyed_df.sparkSession.sparkContext
    texts_df = keyed_df.select("key", text_or_empty().alias("text"))
    idf_weights, n_passages = compute_idf(texts_df.select("text"), search.passage_words)
    idf = sc.broadcast(idf_weights)
    items_df = _build_item_passages(benchmark, idf, search)
    leak_type = DataType.fromDDL(
        f"struct<item_id: {items_df.schema['item_id'].dataType.simpleString()}, overlap: double, "
        "cosine: double, has_answer: boolean, first_word: long, stop_word: long>"
    )
    hit_dfs = []
    if block_ids := items_df.select("block").distinct().collect():
        weighting_step = make_weighting_step(idf, search.passage_words)
        space = fit_space(
            items_df,
            texts_df.select("text"),
            idf_weights,
            search.rank,
            weighting_step,
            n_passages,
        )
        broadcast_space = sc.broadcast(tuple(space))
        for (block_id,) in block_ids:
            block = sc.broadcast(
                tuple(
                    _build_item_block(
                        items_df.where(F.col("block") == block_id), space, search
                    )
                )
            )
            find_hits = partial(
                _find_hits,
                block=block,
                space=broadcast_space,
                idf=idf,
                search=search,
                leak=leak_type,
            )
            hit_dfs.append(
                materialize(
                    texts_df.mapInArrow(
                        find_hits, f"key {_KEY_TYPE}, leak {leak_type.simpleString()}"
                    )
                )
            )
            block.unpersist()
    else:
        hit_dfs.append(
            materialize(
                texts_df.select("key", F.lit(None).cast(leak_type).alias("leak")).limit(
                    0
                )
            )
        )

    best_leak = F.min_by(
        "leak", F.struct(-F.col("leak.overlap"), "leak.first_word", "leak")
    ).alias("leak")
    leaks_df = materialize(
        union_materialized(hit_dfs)
        .groupBy("key", "leak.item_id")
        .agg(best_leak, F.count("*").alias("copies"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("leak")).alias("leaks"),
            F.min("copies").alias("copies"),
        )
    )
    release(items_df, *hit_dfs)
    return leaks_df


def _build_item_passages(
    benchmark: DataFrame, idf: Broadcast, search: LeakSearchConfig
) -> DataFrame:
    """Split items into TF-IDF weighted passages and assign each a `block`. A long item may span several blocks."""
    if "answer" not in map(str.lower, benchmark.columns):
        benchmark = benchmark.withColumn("answer", F.lit(None))
    items_df = stash_columns(benchmark, "item_id", "text", "answer").select(
        "item_id", text_or_empty().alias("text"), F.col("answer").cast("string")
    )
    schema = (
        f"item_id {items_df.schema['item_id'].dataType.simpleString()}, answer binary, answer_words int, words binary, "
        "word_terms array<int>, word_weights array<float>, terms array<int>, values array<float>"
    )
    passages_df = materialize(
        items_df.distinct().mapInArrow(
            partial(_split_items_into_passages, idf=idf, search=search), schema
        )
    )
    passage_size = F.greatest(F.octet_length("words"), F.lit(search.rank))
    keyed_df = passages_df.withColumns(
        {"all": F.lit(0), "turn": F.xxhash64("item_id", "words", "answer")}
    )
    offsets_df = with_running_aggregates(
        keyed_df, ["all"], ["turn"], offset=total(passage_size)
    )
    block_id = F.floor(F.col("offset") / search.block_bytes).alias("block")
    blocked_df = materialize(offsets_df.select(*passages_df.columns, block_id))
    release(passages_df)
    return blocked_df


def _split_items_into_passages(
    batches: Iterator[pa.RecordBatch], idf: Broadcast, search: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        passages = Passages.cut(batch["text"], 2 * search.passage_words)
        words, answer_words = passages.words, tokenize(batch["answer"])
        suffix_starts = np.maximum(
            words.bounds[1:] - search.closing_words, words.bounds[:-1]
        )
        answers = [
            answer_words.between(*answer_words.bounds[i : i + 2])
            or words.between(suffix_starts[i], words.bounds[i + 1])
            for i in range(len(batch))
        ]
        word_terms = [
            passages.word_terms[start:stop]
            for start, stop in zip(passages.first, passages.stop)
        ]
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(passages.text),
                "answer": pa.array(
                    map(xxhash.xxh128_digest, answers), pa.binary()
                ).take(passages.text),
                "answer_words": pa.array(
                    [answer.count(b" ") for answer in answers], pa.int32()
                ).take(passages.text),
                "words": pa.array(
                    words.joined(passages.first, passages.stop), pa.binary()
                ),
                "word_terms": pa.array(word_terms, pa.list_(pa.int32())),
                "word_weights": pa.array(
                    [idf.value[terms] for terms in word_terms], pa.list_(pa.float32())
                ),
                "terms": matrix_to_arrow(passages.terms),
                "values": matrix_to_arrow(passages.weights(idf.value)),
            }
        )


def _build_item_block(
    items_df: DataFrame, space: LatentSpace, search: LeakSearchConfig
) -> ItemBlock:
    table = items_df.toArrow()
    terms, values = (
        arrow_to_matrix(table[name].combine_chunks()) for name in ("terms", "values")
    )
    passages = table.drop_columns(["terms", "values"]).to_pylist()
    query_indices, phrases = [], defaultdict(dict)
    for i, passage in enumerate(passages):
        word_terms = np.array(passage.pop("word_terms"), np.uint64)
        # IDF = 1 - log(fraction of passages containing the word).
        chance_match_prob = math.prod(
            math.exp(1 - idf) / search.passage_words for idf in passage["word_weights"]
        )
        if len(word_terms) >= search.min_words:
            query_indices.append(i)
        elif chance_match_prob <= search.max_chance:
            phrases[len(word_terms)].setdefault(
                hash_ngrams(word_terms, len(word_terms)).item(), []
            ).append(passage)
    vectors = space.project(
        space.rows_of_terms()[terms[query_indices]], values[query_indices]
    )
    return ItemBlock([passages[i] for i in query_indices], vectors, dict(phrases))


def _find_hits(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    space: Broadcast,
    idf: Broadcast,
    search: LeakSearchConfig,
    leak: DataType,
) -> Iterator[pa.RecordBatch]:
    """Yield the best match for each matching pair of a text and an item in the block."""
    items = ItemBlock(*block.value)
    latent_space = LatentSpace(*space.value)
    term_to_row = latent_space.rows_of_terms()
    for batch in slice_batches(batches):
        passages = Passages.cut(batch["text"], search.passage_words)
        candidates = _find_candidate_pairs(
            term_to_row[passages.terms],
            passages.weights(idf.value),
            latent_space,
            items,
            search.min_cosine,
        )
        best_matches: dict[tuple, dict] = {}
        for text_idx, match in chain(
            _verify_candidates(passages, candidates, items, search),
            _find_exact_matches(passages, items, search),
        ):
            best_matches[text_idx, match["item_id"]] = min(
                match,
                best_matches.get((text_idx, match["item_id"]), match),
                key=_match_sort_key,
            )
        if best_matches:
            matches = pa.array(list(best_matches.values()), to_arrow_type(leak))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(
                        [text_idx for text_idx, _ in best_matches]
                    ),
                    "leak": matches,
                }
            )


def _match_sort_key(match: dict) -> tuple:
    return (
        -match["overlap"],
        match["first_word"],
        match["cosine"] or 0,
        match["has_answer"],
        match["stop_word"],
    )


def _find_candidate_pairs(
    term_rows: np.ndarray,
    weights: np.ndarray,
    space: LatentSpace,
    items: ItemBlock,
    min_cosine: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield `(passage index, item passage index, cosine)` for pairs that reach `min_cosine`.

    Projection drops rare words that are absent from the benchmark, so a single shared word could make a
    passage parallel to an item. To prevent this, the passage's norm is clamped to at least the item's norm.
    """
    if not items.passages:
        return
    item_norms = np.maximum(np.linalg.norm(items.vectors, axis=1), 1e-6)
    scaled_items = np.ascontiguousarray((items.vectors / item_norms[:, None] ** 2).T)
    batch_size = _SCORE_BATCH_SIZE // max(scaled_items.shape) + 1
    for start in range(0, len(term_rows), batch_size):
        vectors = space.project(
            term_rows[start : start + batch_size], weights[start : start + batch_size]
        )
        scores = vectors @ scaled_items
        passage_idx, item_idx = np.divmod(
            np.flatnonzero(scores >= min_cosine), scores.shape[1]
        )
        cosine = scores[passage_idx, item_idx] * np.minimum(
            item_norms[item_idx] / np.linalg.norm(vectors[passage_idx], axis=1), 1
        )
        is_similar = cosine >= min_cosine
        yield from zip(
            (start + passage_idx[is_similar]).tolist(),
            item_idx[is_similar].tolist(),
            cosine[is_similar].tolist(),
        )


def _verify_candidates(
    passages: Passages,
    candidates: Iterator[tuple[int, int, float]],
    items: ItemBlock,
    search: LeakSearchConfig,
) -> Iterator[tuple[int, dict]]:
    """Verify the spans around each candidate. Spans are aligned to a fixed stride so adjacent candidates share checks."""
    span_cosines: dict[tuple[int, int, int], float] = {}
    for passage_idx, item_idx, cosine in candidates:
        text_idx, length = int(passages.text[passage_idx]), len(
            items.passages[item_idx]["word_weights"]
        )
        first, stop = (
            int(offsets[passage_idx] - passages.words.bounds[text_idx])
            for offsets in (passages.first, passages.stop)
        )
        stride = (length + 1) // 2
        for start in range(max(first - length, 0) // stride * stride, stop, stride):
            span_cosines[text_idx, start, item_idx] = max(
                cosine, span_cosines.get((text_idx, start, item_idx), 0)
            )
    for (text_idx, start, item_idx), cosine in span_cosines.items():
        length = 2 * len(items.passages[item_idx]["word_weights"])
        if match := _verify_span(
            passages.words, text_idx, start, length, items.passages[item_idx], search
        ):
            yield text_idx, match | {"cosine": round(min(cosine, 1.0), 3)}


def _verify_span(
    words: Words,
    text_idx: int,
    start: int,
    length: int,
    item: dict,
    search: LeakSearchConfig,
) -> dict | None:
    text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
    item_words = item["words"].split()
    weights = item["word_weights"]
    span_words = words.between(
        text_start + start, min(text_start + start + length, text_end)
    ).split()
    alignment = max(
        longest_common_subsequence(item_words, span_words),
        match_common_runs(item_words, span_words),
        key=len,
    )
    if len(alignment) < min(max(search.min_words, 1), len(item_words)):
        return None
    overlap = min(
        len(alignment) / len(item_words),
        sum(weights[pos] for pos, _ in alignment) / sum(weights),
    )
    first = start + min(pos for _, pos in alignment)
    stop = start + max(pos for _, pos in alignment) + 1

    answer_len = item["answer_words"]
    radius = search.passage_words
    answer_starts = range(
        text_start + max(first - radius - answer_len, 0),
        min(text_start + stop + radius, text_end - answer_len) + 1,
    )
    has_answer = any(
        xxhash.xxh128_digest(words.between(pos, pos + answer_len)) == item["answer"]
        for pos in answer_starts
    )
    threshold = search.min_overlap_with_answer if has_answer else search.min_overlap
    if overlap < threshold and not _has_shared_ngram(
        item_words, span_words, search.min_quote
    ):
        return None
    return dict(
        item_id=item["item_id"],
        overlap=overlap,
        has_answer=has_answer,
        first_word=first,
        stop_word=stop,
    )


def _has_shared_ngram(
    item_words: list[bytes], span_words: list[bytes], length: int
) -> bool:
    def find_shared_ngrams(n: int) -> set[tuple[bytes, ...]]:
        ngram_sets = [
            {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
            for words in (item_words, span_words)
        ]
        return ngram_sets[0] & ngram_sets[1]

    return any(
        len(b"".join(ngram).decode()) > length for ngram in find_shared_ngrams(length)
    ) or bool(find_shared_ngrams(2 * length))


def _find_exact_matches(
    passages: Passages, items: ItemBlock, search: LeakSearchConfig
) -> Iterator[tuple[int, dict]]:
    bounds = passages.words.bounds
    for length, items_by_hash in items.phrases.items():
        hashes = hash_ngrams(passages.word_terms.astype(np.uint64), length)
        for pos in np.flatnonzero(
            np.isin(hashes, np.fromiter(items_by_hash, np.uint64))
        ).tolist():
            text_idx = int(np.searchsorted(bounds, pos, side="right")) - 1
            for item in items_by_hash[hashes[pos].item()]:
                if match := _verify_span(
                    passages.words,
                    text_idx,
                    pos - int(bounds[text_idx]),
                    length,
                    item,
                    search,
                ):
                    yield text_idx, match | {"cosine": None}
