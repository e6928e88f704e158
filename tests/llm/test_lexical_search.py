"""Test BM25 search against brute-force scoring of every document for every query."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm.inverted_index import build_inverted_index
from matchflow.llm.lexical_search import (
    RankingConfig,
    TermScores,
    accumulate_scores,
    search,
)
from matchflow.llm.queries import best_documents_per_item
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    create_documents_df,
    stored,
)
from tests.support import assert_same_rows, create_df, collect_rows


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_bm25(docs, items, top_k=50, k1=20, b=50):
    docs = [
        (doc_id, counts, counts.total())
        for doc_id, text in docs
        if (counts := Counter(terms(text)))
    ]
    total_length = sum(doc_length for *_, doc_length in docs)
    doc_freq = Counter(term for _, counts, _ in docs for term in counts)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
        )
        for term in doc_freq
    }
    terms_by_item, result = defaultdict(set), []
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))
    for item_id, query_terms in terms_by_item.items():
        scored = []
        for doc_id, tf, doc_length in docs:
            length_norm = 100 - b + b * doc_length * len(docs) // total_length
            score = sum(
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_terms & tf.keys()
            )
            scored += [(-score, doc_id is None, doc_id)] * (score > 0)
        ranked = enumerate(sorted(scored)[:top_k], start=1)
        result += [
            dict(item_id=item_id, rank=rank, doc_id=doc_id, score=-neg_score)
            for rank, (neg_score, _, doc_id) in ranked
        ]
    return result


def as_gains(postings):
    doc_indices = sorted(postings)
    return TermScores(
        np.array(doc_indices),
        np.array([postings[doc_index] for doc_index in doc_indices]),
        max(postings.values()),
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(0, 6), min_size=1), max_size=7
    ),
    st.integers(1, 5),
)
def test_candidates_have_exact_scores_and_include_top_k_with_ties(postings, top_k):
    exact_scores = +sum(map(Counter, postings), Counter())
    threshold = min(sorted(exact_scores.values())[-top_k:], default=0)
    candidates = dict(zip(*accumulate_scores(list(map(as_gains, postings)), 12, top_k)))
    assert {
        doc_index: score
        for doc_index, score in exact_scores.items()
        if score >= threshold
    }.items() <= candidates.items()
    assert candidates.items() <= exact_scores.items()


def test_common_term_creates_no_accumulators_but_still_affects_ranking():
    rare_postings = {3: 100, 7: 100}
    common_postings = dict.fromkeys(range(1000), 1) | {7: 2}
    assert dict(
        zip(
            *accumulate_scores(
                [as_gains(rare_postings), as_gains(common_postings)], 1000, 2
            )
        )
    ) == {3: 101, 7: 102}


@pytest.mark.parametrize(
    "segment_postings, ranking",
    [
        (10**6, RankingConfig(top=7)),
        (300, RankingConfig(top=7, block_bytes=2000)),
        (300, RankingConfig(300, k1_tenths=12, b_percent=75)),
    ],
)
def test_search_matches_brute_force_across_segment_and_block_sizes(
    spark, segment_postings, ranking
):
    generator = TextGenerator(1)
    syllables = ["ka", "Lo", "É", "7"]
    duplicate_text = generator.line(12, syllables)
    texts = (
        [generator.line(generator.randrange(1, 50), syllables) for _ in range(150)]
        + [duplicate_text] * 30
        + EDGE_CASE_TEXTS
    )
    docs = list(zip(generator.sample(range(-200, 200), len(texts)), texts))
    docs += [
        *docs[:5],
        (None, duplicate_text),
        (None, "lonely"),
        (2**62, f"{generator.text(2000)} needle"),
    ]
    items = [
        (f"q{i}", generator.line(generator.randrange(1, 25), syllables))
        for i in range(20)
    ]
    items += [
        (None, duplicate_text),
        ("q1", "Needle_again"),
        ("odd", None),
        ("rare", "lonely unheard"),
        ("none", "?!"),
    ]
    items += [("odd", text) for text in EDGE_CASE_TEXTS]
    index = build_inverted_index(
        create_df(spark, "doc_id long, text string", docs).repartition(3),
        segment_postings,
    )
    assert (index.select("segment").distinct().count() > 3) == (segment_postings == 300)
    assert_same_rows(
        search(index, create_df(spark, "item_id string, text string", items), ranking),
        brute_force_bm25(
            docs, items, ranking.top, ranking.k1_tenths, ranking.b_percent
        ),
    )


def test_persisted_index_is_searchable_and_empty_inputs_return_no_rows(spark, tmp_path):
    build_inverted_index(
        create_documents_df(spark, ["b a", "c", None, "a a"])
    ).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    queries = create_df(spark, "item_id int, text string", [(1, "A")])
    assert [
        row["doc_id"] for row in collect_rows(search(index, queries).orderBy("rank"))
    ] == [3, 0]
    assert search(index, queries.limit(0)).isEmpty()
    assert search(
        build_inverted_index(create_documents_df(spark, [None, "..."])), queries
    ).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in stored(sample_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in stored(sample_dir, "benchmark")]
    result = best_documents_per_item(spark, sample_dir)
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result, brute_force_bm25(docs, items))
