"""Test quality metrics against a pure-Python reference, and line rules on synthetic pages."""

import re
from collections import Counter

from matchflow.llm.quality_rules import (
    LINE_RULES,
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from matchflow.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    stored,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, create_df, collect_rows

LINES = {
    "A plain sentence.": None,
    "“Is it quoted?”\r": None,
    "It costs $5 & a 10% tip.": None,
    "これは文です。": None,
    "One sentence ends here. The next one goes on and is cut off in the": None,
    "   ": None,
    "Home | About us | Contact": "navigation",
    "Home > Shop > Garden tools.": "navigation",
    "This site uses COOKIES.": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!! NOW!! BEST!! PRICE!! EVER!!": "punctuation",
    "win$$$ big*** now###.": "punctuation",
}


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return dict(
        doc_id=doc_id,
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=len(re.findall("[#*$%&|<>]", text or "")),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=n_repeat_words,
        base_failed=len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_python_reference(spark, tmp_path):
    generator = TextGenerator(1)
    repeated_line = generator.line(15)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.line(19),
        generator.line(20),
        generator.text(2_000) + "\n" + repeated_line * 3,
        "ha " * 50_000,
    ]
    texts += [
        f"{repeated_line}\n{generator.line(gap_words)}\n{repeated_line}"
        for gap_words in (69, 70)
    ]
    texts += [
        "".join(generator.choices(["a ", "b ", "\n", "#<"], [9, 9, 3, 1], k=200))
        for _ in range(30)
    ]
    expected = [compute_expected_metrics(*doc) for doc in enumerate(texts)]
    result = collect_rows(quality_verdicts(spark, write_corpus(tmp_path, texts)))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in result], expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in result)


def test_each_line_triggers_only_the_expected_rule(spark):
    for line, row in collect_by_key(
        assess_quality(create_documents_df(spark, LINES)), "text"
    ).items():
        assert [rule for rule in LINE_RULES if row[f"n_{rule}_lines"]] == [
            rule for rule in [LINES[line]] if rule
        ], line
        assert row["clean_text"] == ("" if LINES[line] else line)


def test_filter_cleans_documents_and_rejects_those_over_max_lost_share(spark):
    body = TextGenerator(2).line(30)[:149] + "."
    menu = "Home | News | " + "x" * 136
    rows = [
        (1, f"{menu}\n{body}\n\n", 0),
        (2, f"{menu}x\n{body}", 0),
        (3, body, None),
        (4, None, 0),
    ]
    docs = create_df(spark, "doc_id long, text string, n_chars long", rows)
    filtered_df = filter_by_quality(docs, QualityRules(max_lost_share=0.5))
    assert_same_rows(
        filtered_df,
        [
            dict(doc_id=1, text=f"{body}\n\n", n_chars=152),
            dict(doc_id=3, text=body, n_chars=None),
        ],
    )


def test_verdicts_match_labels(spark, sample_dir):
    verdicts = collect_by_key(quality_verdicts(spark, sample_dir), "doc_id")
    labelled_verdicts = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in stored(sample_dir, "labels")
    ]
    high_quality_kept = [
        row["kept"]
        for quality, row in labelled_verdicts
        if quality and not row["base_failed"]
    ]
    low_quality_kept = [
        row["kept"] for quality, row in labelled_verdicts if not quality
    ]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.05 * len(low_quality_kept)
