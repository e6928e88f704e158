"""Test phrase counts and collocations against brute force, and the HAT-trie and sorted-run merge in isolation."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm import collocations
from matchflow.llm.collocations import mine_collocations
from matchflow.llm.hat_trie import HatTrie
from matchflow.llm.phrase_counts import CountingLimits, count_phrases
from matchflow.llm.queries import top_collocations
from matchflow.llm.sorted_runs import encode_blocks, merge_runs
from matchflow.session import using_settings
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, ascii_lower, stored
from tests.support import assert_same_rows, collect_by_key, create_df, collect_rows

TEXTS_SCHEMA = "text string, lang string"
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}


def count_ngrams(rows, max_words=5):
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    return counts


def brute_force_collocations(rows, min_count, top_k, nested_percent=100):
    counts = count_ngrams(rows)
    candidates = {
        (lang, words): count
        for (lang, words), count in counts.items()
        if len(words) > 1 and count >= min_count
    }
    nested = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 100 * count >= nested_percent * counts[lang, words[start:stop]]
    }
    scored = []
    for (lang, words), count in candidates.items():
        splits, total_words = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ], counts[lang, ()]
        left, right = min(
            splits,
            key=lambda split: 1000 * count * total_words // (split[0] * split[1]),
        )
        if (lang, words) not in nested:
            scored.append(
                (
                    lang,
                    -(1000 * count * total_words // (left * right)),
                    -count,
                    " ".join(words).encode(),
                    left,
                    right,
                    total_words,
                )
            )
    ranks, result = Counter(), []
    for lang, neg_score, neg_count, phrase, left, right, total_words in sorted(scored):
        ranks[lang] += 1
        row = dict(
            lang=lang,
            rank=ranks[lang],
            phrase=phrase.decode(),
            a=-neg_count,
            l=left,
            r=right,
            n=total_words,
            score=-neg_score,
        )
        result += [row] * (ranks[lang] <= top_k)
    return result


@pytest.fixture(scope="module")
def awkward_rows():
    generator = TextGenerator(1)
    fragments = [
        "a",
        "A",
        "a\x01",
        "a\x1f",
        "ab",
        "É",
        "é",
        "￮",
        "😀",
        "-",
        "new york city",
        "as a matter of fact so",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ", ",
        ".",
        "?!",
        "\n",
        "\x0b",
        "\r",
        "\xa0",
        ";:",
    ]
    texts = [
        "".join(
            generator.choice(fragments) + generator.choice(separators)
            for _ in range(generator.randrange(60))
        )
        for _ in range(200)
    ]
    rows = [
        (text, generator.choice(["en", "en", "und", None, "", "a b+%é"]))
        for text in texts + EDGE_CASE_TEXTS
    ]
    return rows + rows[:30] + [("so " * 40_000 + "in the very end, " * 9, "en")]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.tuples(*[st.integers(0, 5)] * 3), max_size=60), max_size=5),
    st.integers(1, 8),
)
def test_trie_matches_counter_and_containers_stay_within_burst_size(
    batches, burst_size
):
    def iter_containers(node):
        for _, child in node.children:
            yield from iter_containers(child) if isinstance(child, HatTrie) else [child]

    trie = HatTrie(3, burst_size)
    expected = Counter(key for batch in batches for key in batch)
    for batch in batches:
        trie.add(
            np.array(batch, np.int32).reshape(-1, 3).T, np.ones(len(batch), np.int64)
        )
    keys, counts = trie.entries()
    assert dict(zip(map(tuple, keys.T.tolist()), counts)) == expected
    assert len(trie) == len(counts) == len(expected)
    assert max(map(len, iter_containers(trie))) <= burst_size


def test_merge_runs_sums_counts_per_key_across_blocks(spark):
    generator = TextGenerator(2)
    blocks = []
    expected = Counter()
    for _ in range(5):
        keys = sorted(
            map(str, generator.sample(range(30_000), 12_000)),
            key=lambda key: (int(key) % 2, key),
        )
        partition_ids = np.array([int(key) % 2 for key in keys])
        blocks.append(
            encode_blocks(
                partition_ids,
                pa.array(keys, pa.large_string()),
                np.full(len(keys), 2**40),
            )
        )
        expected.update(dict.fromkeys(keys, 2**40))
    with using_settings(spark, SMALL_ARROW_BATCH_CONF):
        merged = merge_runs(
            spark.createDataFrame(pa.Table.from_batches(blocks)), min_count=2**41
        )
        assert_same_rows(
            merged,
            [
                dict(key=key, count=count)
                for key, count in expected.items()
                if count >= 2**41
            ],
        )


@pytest.mark.parametrize(
    "limits",
    [CountingLimits(), CountingLimits(burst_size=4, spill_size=60, filter_bytes=8)],
)
def test_phrase_counts_are_exact_regardless_of_burst_and_spill_limits(
    spark, awkward_rows, limits
):
    expected = [
        dict(lang=lang, phrase=" ".join(words), n_words=len(words), count=count)
        for (lang, words), count in count_ngrams(awkward_rows).items()
        if count >= 4
    ]
    with using_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_same_rows(
            count_phrases(
                create_df(spark, TEXTS_SCHEMA, awkward_rows).repartition(3),
                4,
                5,
                limits,
            ),
            expected,
        )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("top, percent", [(10_000, 100), (25, 80)])
def test_collocations_match_brute_force(spark, awkward_rows, top, percent):
    result = mine_collocations(
        create_df(spark, TEXTS_SCHEMA, awkward_rows),
        min_count=3,
        top=top,
        nested_percent=percent,
    )
    assert_same_rows(result, brute_force_collocations(awkward_rows, 3, top, percent))


def test_excludes_phrases_that_only_occur_nested_in_longer_phrases(spark):
    rows = [("New York City", "en")] * 3 + [("New York", "en")]
    rows_by_phrase = collect_by_key(
        mine_collocations(create_df(spark, TEXTS_SCHEMA, rows), min_count=3), "phrase"
    )
    assert {
        phrase: (row["rank"], row["l"], row["r"], row["score"])
        for phrase, row in rows_by_phrase.items()
    } == {
        "new york": (1, 4, 4, 2750),
        "new york city": (2, 4, 3, 2750),
    }


def test_scores_are_exact_when_products_overflow_int64(spark, monkeypatch):
    total_words = 10**15 + 37
    left = 10**13 + 1
    right = 10**12 + 3
    phrase_count = 10**11 + 7
    counts = [
        ("en", "", 0, total_words),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, phrase_count),
    ]
    counts_df = create_df(
        spark, "lang string, phrase string, n_words int, count long", counts
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert [row["score"] for row in collect_rows(mine_collocations(counts_df))] == [
        1000 * phrase_count * total_words // (left * right)
    ]


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_collocations(
        [(row["text"], row["lang"]) for row in stored(sample_dir, "documents")],
        100,
        2000,
    )
    assert expected
    assert_same_rows(top_collocations(spark, sample_dir), expected)
