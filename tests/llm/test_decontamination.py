"""Test leak detection on contaminated and clean synthetic text, and its components against brute force."""

from difflib import SequenceMatcher
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from matchflow.llm.latent_space import fit_space, sample_passages
from matchflow.llm.queries import benchmark_leaks
from matchflow.llm.randomised_svd import gram_product, right_singular_vectors
from matchflow.llm.subsequence import longest_common_subsequence
from matchflow.llm.tf_idf import Passages, compute_idf
from matchflow.llm.words import Words, mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    STOP_WORDS,
    TextGenerator,
    create_documents_df,
    stored,
)
from tests.support import collect_by_key, create_df

ITEMS_SCHEMA = "item_id long, text string"


def perturb_words(generator, words, fraction):
    """Apply a random deletion, substitution or insertion to a fraction of the words."""
    edit_positions = set(
        generator.sample(range(len(words)), int(fraction * len(words)))
    )
    edits = [
        generator.choice([[], generator.words(1), [word, *generator.words(1)]])
        for word in words
    ]
    return [
        new_word
        for i, word in enumerate(words)
        for new_word in (edits[i] if i in edit_positions else [word])
    ]


def embed_in_random_text(generator, words):
    return " ".join(
        [
            *generator.words(generator.randrange(150)),
            *words,
            *generator.words(generator.randrange(150)),
        ]
    )


def collect_leaked_pairs(result):
    return {
        (doc_id, leak["item_id"])
        for doc_id, leaks in collect_by_key(result, "doc_id", "leaks").items()
        for leak in leaks
    }


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abcd", max_size=80), st.text("abce", max_size=80))
def test_lcs_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for col, right_char in enumerate(right):
            row.append(
                prev_row[col] + 1
                if left_char == right_char
                else max(row[-1], prev_row[col + 1])
            )
    pairs = longest_common_subsequence(left, right)
    assert len(pairs) == row[-1]
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_randomised_svd_matches_dense_svd(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.standard_normal((300, 40))
        * 0.7 ** np.arange(40)
        @ np.linalg.qr(rng.standard_normal((40, 40))).Q
    )
    matrix_df = create_df(
        spark,
        "columns array<int>, values array<float>",
        [(list(range(40)), row) for row in matrix.tolist()],
    )
    values, vectors = right_singular_vectors(
        matrix_df.repartition(4), 40, rank=5, oversampling=5
    )
    exact = np.linalg.svd(matrix)
    assert values == pytest.approx(exact.S[:5], rel=1e-3)
    assert np.abs(exact.Vh[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-2)


def test_gram_product_includes_all_rows_and_skips_padding(spark):
    rng = np.random.default_rng(2)
    columns = rng.integers(0, 40, (1301, 12))
    basis = rng.standard_normal((40, 5), np.float32)
    columns[500:1100] = 0
    values = rng.random(columns.shape) * (columns > 0)
    matrix = np.array([np.bincount(*row, minlength=40) for row in zip(columns, values)])
    expected = matrix.T @ matrix @ basis
    # Only padding uses column 0, so multiplying any padding would propagate NaN into the product.
    basis[0] = np.nan
    matrix_df = create_df(
        spark,
        "columns array<int>, values array<float>",
        zip(columns.tolist(), values.tolist()),
    )
    assert gram_product(matrix_df.coalesce(1), basis) == pytest.approx(
        expected, abs=1e-3
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é病", min_size=1, max_size=40)))
def test_word_hash_is_sum_of_mixed_8_byte_lanes(words):
    def reference_hash(word):
        lanes = [
            int.from_bytes(bytes(lane).rjust(8, b"\0"), "little")
            for lane in batched(word.encode(), 8)
        ]
        salted_lanes = [
            (lane + position * 0x9E3779B97F4A7C15) % 2**64
            for position, lane in enumerate(lanes, start=1)
        ]
        return mix64(np.array(salted_lanes, np.uint64)).sum()

    assert Words.split(pa.array([" ".join(words), None])).hashes().tolist() == list(
        map(reference_hash, words)
    )


def test_recall_against_exhaustive_search_when_rank_is_below_benchmark_size(spark):
    generator = TextGenerator(1)
    items = [
        generator.words(generator.choice([15, 25, 40, 60, 120])) for _ in range(160)
    ]
    injected_leaks = {doc_id: generator.randrange(len(items)) for doc_id in range(100)}
    texts = [
        embed_in_random_text(
            generator, perturb_words(generator, items[item_id], doc_id % 2 * 0.3)
        )
        for doc_id, item_id in injected_leaks.items()
    ]
    docs = create_documents_df(
        spark,
        [*texts, *EDGE_CASE_TEXTS, *(generator.text(6) for _ in range(40))],
        partitions=8,
    )
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(item_id, " ".join(words)) for item_id, words in enumerate(items)],
    )

    detected = collect_leaked_pairs(
        find_leaks(docs, benchmark, LeakSearchConfig(rank=64))
    )
    exhaustive = collect_leaked_pairs(
        find_leaks(docs, benchmark, LeakSearchConfig(rank=64, min_cosine=-2))
    )
    assert detected <= exhaustive <= set(injected_leaks.items())
    assert len(detected) >= 0.95 * len(injected_leaks)
    assert {pair for pair in injected_leaks.items() if pair[0] % 2 == 0} <= detected


def brute_force_leaked_pairs(texts, items):
    """Return (document, item) pairs that share a 13-gram, or 55% of the item's words in order or as trigrams."""

    def ngrams(words, size):
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    def is_leak(words, item):
        if len({*words} & {*item} - {*STOP_WORDS}) < 3:
            return False
        doc_trigrams = set(ngrams(words, 3))
        covered_positions = {
            start + offset
            for start, trigram in enumerate(ngrams(item, 3))
            if trigram in doc_trigrams
            for offset in range(3)
        }
        windows = (
            words[start : start + 2 * len(item)] for start in range(0, len(words), 5)
        )
        blocks_per_window = (
            SequenceMatcher(None, item, window, autojunk=False).get_matching_blocks()
            for window in windows
        )
        in_order_count = max(
            sum(block.size for block in blocks) for blocks in blocks_per_window
        )
        return set(ngrams(words, 13)) & set(ngrams(item, 13)) or max(
            len(covered_positions), in_order_count
        ) >= 0.55 * len(item)

    pairs = product(enumerate(map(str.split, texts)), enumerate(items))
    return {
        (doc_id, item_id)
        for (doc_id, words), (item_id, item) in pairs
        if is_leak(words, item)
    }


def test_default_recall_against_brute_force_for_quotes_paraphrases_and_reordered_clauses(
    spark,
):
    generator = TextGenerator(4)
    items = [generator.words(generator.randrange(20, 60)) for _ in range(60)]
    injected_leaks = [
        *[item[5:18] for item in items],
        *[perturb_words(generator, item, 0.25) for item in items],
        *[
            sum(list(batched(item, generator.randint(3, 10)))[::-1], ())
            for item in items
        ],
    ]
    texts = [
        embed_in_random_text(generator, words)
        for words in [*injected_leaks, *[[]] * 60]
    ]
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(item_id, " ".join(words)) for item_id, words in enumerate(items)],
    )
    detected = collect_leaked_pairs(
        find_leaks(create_documents_df(spark, texts), benchmark)
    )
    expected = brute_force_leaked_pairs(texts, items)
    assert detected <= {(doc_id, doc_id % 60) for doc_id in range(180)}
    for leak_type in range(3):
        expected_for_type = {pair for pair in expected if pair[0] // 60 == leak_type}
        assert len(expected_for_type) >= 58 and len(
            detected & expected_for_type
        ) >= 0.9 * len(expected_for_type)


def test_short_items_require_full_match_and_unsegmented_items_match_by_character(spark):
    generator = TextGenerator(5)
    question = "What is the capital of the state"
    passage = "川は山から海へ流れます。魚はどこに住んでいますか。答えは湖です。"
    texts = [
        embed_in_random_text(generator, [snippet])
        for snippet in (
            f"{question.upper()}?",
            "What is the capital of a state",
            passage,
        )
    ]
    texts += [
        f"昨日の話です、{passage.replace('魚', '鳥')}以上。",
        "今日は晴れです。明日は雨が降りますか。",
        "what is",
        "the capital of the state",
    ]
    benchmark = create_df(spark, ITEMS_SCHEMA, [(0, question), (1, passage)])
    assert collect_leaked_pairs(
        find_leaks(create_documents_df(spark, texts, partitions=1), benchmark)
    ) == {(0, 0), (2, 1), (3, 1)}


def test_corpus_only_terms_embed_near_cooccurring_benchmark_terms(spark):
    generator = TextGenerator(6)
    topics = [[f"{topic}{i}" for i in range(12)] for topic in ("sea", "law", "art")]
    texts = [
        " ".join(generator.sample(topic, 6)) for topic in topics for _ in range(40)
    ]
    corpus = create_documents_df(spark, texts)
    items = create_documents_df(spark, [" ".join(topic[:6]) for topic in topics])
    idf = spark.sparkContext.broadcast(compute_idf(corpus, 8)[0])
    space = fit_space(
        *(sample_passages(df, idf, 8, 100, 1) for df in (items, corpus)),
        idf.value,
        rank=3,
    )
    passages = Passages.cut(pa.array(["sea9 sea10", "sea0 sea1", "law0 law1"]), 8)
    vectors = space.project(
        space.rows_of_terms()[passages.terms], passages.weights(idf.value)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert unit_vectors[1:] @ unit_vectors[0] == pytest.approx([1, 0], abs=0.05)


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    generator, fitted_spaces = TextGenerator(7), []
    texts = [
        f"item{i % 2} only{i} {generator.choice(['left', 'right'])}"
        for i in range(3000)
    ]
    benchmark = create_df(spark, ITEMS_SCHEMA, [(0, "item0 left"), (1, "item1 right")])

    def fit_space_spy(*args):
        fitted_spaces.append(fit_space(*args))
        return fitted_spaces[-1]

    monkeypatch.setattr("matchflow.llm.decontamination.fit_space", fit_space_spy)
    find_leaks(create_documents_df(spark, texts), benchmark, LeakSearchConfig(rank=4))
    unique_terms = Passages.cut(
        pa.array([f"only{i}" for i in range(3000)]), 2
    ).word_terms
    norms = np.linalg.norm(
        fitted_spaces[0].loadings[fitted_spaces[0].rows_of_terms()[unique_terms]],
        axis=1,
    )
    assert norms.min() > 1e-3 * np.median(norms) > 0


def test_loose_paraphrase_requires_answer_match_but_long_quote_does_not(spark):
    generator = TextGenerator(2)
    question = [f"term{i}" for i in range(30)]
    paraphrase = [word if i % 2 else "other" for i, word in enumerate(question)]
    texts = [
        embed_in_random_text(generator, [*paraphrase, "Answer:", answer])
        for answer in ("Forty-two.", "forty-twofold", "unknown")
    ]
    texts += [
        embed_in_random_text(generator, question[5 : 5 + length]) for length in (12, 13)
    ]
    benchmark = create_df(
        spark,
        "item_id string, text string, answer string",
        [("q1", " ".join(question), "forty two")],
    )
    leaks = collect_by_key(
        find_leaks(
            create_documents_df(spark, [*texts, generator.text(400)]), benchmark
        ),
        "doc_id",
        "leaks",
    )
    assert [(leak["item_id"], leak["has_answer"]) for leak in leaks[0]] == [
        ("q1", True)
    ]
    assert [len(leaks[doc_id]) for doc_id in range(1, 6)] == [0, 0, 0, 1, 0]


def test_handles_small_blocks_edge_case_items_casing_punctuation_and_leak_at_end_of_long_text(
    spark,
):
    generator = TextGenerator(3)
    items = [generator.words(30) for _ in range(6)]
    rows = [(item_id or None, " ".join(words)) for item_id, words in enumerate(items)]
    benchmark = create_df(
        spark, ITEMS_SCHEMA, [*rows, rows[1], (7, None), (8, "?!"), (9, "the of")]
    )
    texts = [
        " ".join(generator.words(50_000) + items[1]),
        "“" + "”, “".join(items[0] + items[4]).upper(),
        "the of",
        None,
    ]
    docs = create_documents_df(spark, texts)
    config = LeakSearchConfig(block_bytes=500)
    leaks = collect_by_key(find_leaks(docs, benchmark, config), "doc_id", "leaks")
    spans = {
        doc_id: [
            (leak["item_id"], leak["first_word"], leak["stop_word"])
            for leak in leaks[doc_id]
        ]
        for doc_id in leaks
    }
    assert spans == {
        0: [(1, 50_000, 50_030)],
        1: [(None, 0, 30), (4, 30, 60)],
        2: [],
        3: [],
    }
    assert collect_by_key(find_leaks(docs, benchmark), "doc_id", "leaks") == leaks
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4


def test_report_flags_exactly_the_sample_documents_that_quote_benchmark_items(
    spark, sample_dir
):
    def ngrams(text):
        words = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        return {tuple(words[start : start + 12]) for start in range(len(words) - 11)}

    benchmark_ngrams = set().union(
        *(ngrams(item["text"]) for item in stored(sample_dir, "benchmark"))
    )
    expected = {
        row["doc_id"]: bool(ngrams(row["text"]) & benchmark_ngrams)
        for row in stored(sample_dir, "documents")
    }
    assert any(expected.values())
    assert (
        collect_by_key(benchmark_leaks(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
