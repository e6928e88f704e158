"""Test substring deduplication against brute force, and the count-min sketch against exact counts."""

from collections import Counter

import pytest

from matchflow.llm.count_min import MAX_COUNT, CountMinSketch
from matchflow.llm.queries import repeated_passages
from matchflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    sha256,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, create_df, collect_rows


def brute_force_dedup_words(docs, window):
    """For each `(rank, text)`, yield the words not covered by an n-gram that also occurs at a lower rank."""

    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    min_ranks = {}
    for rank, text in docs:
        for _, ngram in enumerate_ngrams(split_words(text)):
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    for rank, text in docs:
        removed_positions = {
            start + offset
            for start, ngram in enumerate_ngrams(split_words(text))
            if min_ranks[ngram] < rank
            for offset in range(window)
        }
        yield [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]


@pytest.mark.usefixtures("spread_out")
def test_report_matches_brute_force(spark, tmp_path):
    generator = TextGenerator(1)
    shared_passages = [generator.words(count) for count in (49, 50, 51, 130)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generator.words(60) * 2),
        " ".join(generator.words(30_000) + shared_passages[3]),
    ]
    for _ in range(60):
        words = (
            generator.words(generator.randrange(3))
            + generator.choice(shared_passages)
            + generator.words(generator.choice([0, 1, 40]))
        )
        texts.append(
            generator.choice([" ", "\n", " \t"]).join(
                words + generator.choice(shared_passages)[generator.randrange(70) :]
            )
        )
    texts += texts[21:25]

    expected = [
        dict(
            doc_id=doc_id,
            n_words=n_words,
            n_removed=n_words - len(kept_words),
            kept_sha256=sha256(" ".join(kept_words)),
        )
        for doc_id, kept_words in enumerate(
            brute_force_dedup_words(list(enumerate(texts)), 50)
        )
        for n_words in [len(split_words(texts[doc_id]))]
    ]
    assert sum(0 < row["n_removed"] < row["n_words"] for row in expected) > 20
    assert_same_rows(repeated_passages(spark, write_corpus(tmp_path, texts)), expected)


@pytest.mark.parametrize("window, keys_per_block", [(1, 16), (6, 10**6)])
def test_handles_short_windows_saturated_sketch_and_null_or_duplicate_ids(
    spark, window, keys_per_block
):
    generator = TextGenerator(2)
    docs = [
        (
            generator.choice([None, *range(-5, 20)]),
            " ".join(generator.choices("abc", k=30)),
        )
        for _ in range(60)
    ]
    docs += docs[:5]
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, text) for doc_id, text in docs
    ]
    result = collect_rows(
        remove_repeated_passages(
            create_df(spark, "doc_id int, text string", docs), window, keys_per_block
        )
    )
    assert Counter(
        (row["doc_id"], *split_words(row["kept_text"])) for row in result
    ) == Counter(
        (doc_id, *kept_words)
        for (doc_id, _), kept_words in zip(
            docs, brute_force_dedup_words(ranked_docs, window)
        )
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(1, "a b c"), (2, " é\ty\na  b c\nz\n\nend a b c"), (3, None)],
    )
    result = collect_by_key(remove_repeated_passages(docs, window=3), "doc_id")
    assert [result[doc_id]["kept_text"] for doc_id in (1, 2, 3)] == [
        "a b c",
        " é\ty\nz\n\nend ",
        None,
    ]
    assert result[2]["removed_spans"] == [
        {"first": 2, "stop": 5},
        {"first": 7, "stop": 10},
    ]


def test_merged_sketches_never_underestimate_and_rarely_overestimate(spark):
    keys = [*range(20_000), *range(500), *[7] * 10_000]
    keys_df = create_df(spark, "key long", [(key,) for key in keys]).repartition(5)
    estimates = collect_by_key(
        CountMinSketch.count(keys_df, "key").with_estimates(keys_df, "key"),
        "key",
        "estimate",
    )
    assert all(
        estimates[key] >= min(count, MAX_COUNT) for key, count in Counter(keys).items()
    )
    assert sum(estimates[key] > 1 for key in range(500, 20_000)) < 400
