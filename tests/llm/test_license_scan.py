"""Test license phrase matching against brute force, and fuzzy matching on deliberately corrupted notices."""

import re

import pytest

from matchflow.llm.license_scan import scan_licenses
from matchflow.llm.license_templates import CORE_PHRASES, TEMPLATES, exact_template
from matchflow.llm.queries import license_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    create_documents_df,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows

NOTICES = {
    template.label: template.text for template in TEMPLATES if template.min_score < 1
}


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_findings(doc_id, text):
    words = split_words(text)
    matches = [
        (start, template.label)
        for template in CORE_PHRASES
        for phrase_words in [template.text.split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    return dict(
        doc_id=doc_id,
        n_words=len(words),
        n_base=len(matches),
        first_word=min(matches)[0] if matches else None,
        last_word=max(matches)[0] if matches else None,
        base_labels=",".join(sorted({label for _, label in matches})),
    )


@pytest.mark.usefixtures("spread_out")
def test_core_phrases_match_brute_force(spark, tmp_path):
    generator = TextGenerator(1)
    fragments = [
        "under the",
        "MIT",
        "License,",
        "Apache License",
        "version 2.0",
        "version",
        "CC BY-NC",
        "cc_by",
        "nc",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 5_000,
        generator.text(800) + "\nCC-BY-NC",
        "cc by nc",
        "under the mit licenses",
    ]
    texts += [" ".join(generator.choices(fragments, k=80)) for _ in range(60)]
    expected = [compute_expected_findings(*doc) for doc in enumerate(texts)]
    result = collect_rows(license_labels(spark, write_corpus(tmp_path, texts)))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in result], expected
    )
    assert all(
        (row["labels"], row["score"]) == (row["base_labels"], row["n_base"] > 0)
        for row in result
    )


def test_each_notice_is_located_and_distinguished_from_similar_licenses(spark):
    texts = [f"{'filler ' * 7}{text.upper()} and more" for text in NOTICES.values()]
    matches_by_doc = collect_by_key(
        scan_licenses(create_documents_df(spark, texts)), "doc_id", "licenses"
    )
    for doc_id, (label, text) in enumerate(NOTICES.items()):
        expected_span = dict(
            first_word=7,
            stop_word=7 + len(split_words(text)),
            label=label,
            template=f"{label} notice",
            score=1.0,
        )
        assert [
            span
            for span in matches_by_doc[doc_id]
            if span["template"].endswith("notice")
        ] == [expected_span]


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    words = split_words(NOTICES["mit"])
    edited = [
        *words[:10],
        "kindly",
        "and",
        "gladly",
        *words[10:25],
        "program",
        *words[26:40],
        *words[42:],
    ]
    reordered = [
        word
        for start in reversed(range(0, len(words), 6))
        for word in words[start : start + 6]
    ]
    middle_replaced = [*words[:5], *["filler"] * (len(words) - 10), *words[-5:]]
    texts = [
        " ".join(variant)
        for variant in (edited, edited * 2, words[:20], reordered, middle_replaced)
    ]
    matches_by_doc = collect_by_key(
        scan_licenses(create_documents_df(spark, texts)), "doc_id", "licenses"
    )
    edited_length = len(edited)
    assert [
        (span["first_word"], span["stop_word"], span["score"])
        for span in matches_by_doc[0]
    ] == [(0, edited_length, 1 - 6 / edited_length)]
    assert [span["first_word"] for span in matches_by_doc[1]] == [0, edited_length]
    assert matches_by_doc[2] == matches_by_doc[3] == matches_by_doc[4] == []


def test_rejects_templates_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            create_documents_df(spark, []), [exact_template("mit license", "mit")]
        )
