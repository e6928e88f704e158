"""Contract tests for all operators and stages: nulls, duplicates, column name collisions and empty tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchflow.llm import byte_bpe, chat_format
from matchflow.llm.collocations import mine_collocations
from matchflow.llm.decontamination import find_leaks
from matchflow.llm.inverted_index import build_inverted_index
from matchflow.llm.language_id import fit_dictionaries, identify_languages
from matchflow.llm.lexical_search import search
from matchflow.llm.license_scan import scan_licenses
from matchflow.llm.quality_rules import assess_quality
from matchflow.llm.secret_scan import scan_secrets
from matchflow.llm.sharding import ShardTree, assign_shards
from matchflow.llm.simhash import group_near_duplicates
from matchflow.llm.substring_dedup import remove_repeated_passages
from matchflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, write_corpus
from tests.support import assert_same_rows, create_df, collect_rows

BENCHMARK_ITEM = TextGenerator(1).line(30)
OPERATORS = {
    "leaks": lambda docs: find_leaks(
        docs,
        create_df(
            docs.sparkSession, "item_id long, text string", [(1, BENCHMARK_ITEM)]
        ),
    ),
    "kept_text": remove_repeated_passages,
    "language": lambda docs: identify_languages(docs, fit_dictionaries(docs)),
    "slot": lambda docs: assign_shards(docs, ShardTree.even(3)),
    "token_ids": lambda docs: byte_bpe.encode(docs, byte_bpe.read_ranks()),
    "kept": assess_quality,
    "fingerprint": group_near_duplicates,
    "licenses": scan_licenses,
    "findings": scan_secrets,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id > 5 AS toxic"))
    ),
}
RANKING_OPERATORS = {
    "collocations": lambda docs: mine_collocations(docs, min_count=20),
    "search": lambda docs: search(
        build_inverted_index(docs), docs.withColumnRenamed("doc_id", "item_id")
    ),
}
INTERNAL_COLUMN_NAMES = [
    "key",
    "words",
    "count",
    "first",
    "start",
    "position",
    "gaps",
    "_salt",
    "_slice",
    "_column_0",
    "a.b c",
]
INTERNAL_COLUMN_NAMES += [
    "score",
    "rank",
    "term",
    "phrase",
    "tag",
    "row",
    "label",
    "size",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    # The credential is fake.
    mixed_text = (
        f"{TextGenerator(2).text(200)} Under the MIT license, token={'0a' * 10}."
    )
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (doc_id, text, "xx")
        for doc_id in (None, None, 20, 20)
        for text in (mixed_text, BENCHMARK_ITEM, None)
    ]
    docs = create_df(spark, "doc_id long, text string, lang string", rows).coalesce(2)
    return docs.select(
        "*",
        *[F.lit("mine").alias(name) for name in [*INTERNAL_COLUMN_NAMES, *OPERATORS]],
    )


def run_on_empty_and_nonempty(transform, docs):
    def run(df):
        result = transform(df)
        return result.dtypes, collect_rows(result)

    dtypes, rows = run(docs)
    assert run(docs.where("false")) == (dtypes, [])
    return dtypes, rows


@pytest.mark.parametrize("result", OPERATORS)
def test_operators_preserve_rows_and_overwrite_only_output_columns(odd_docs, result):
    dtypes, rows = run_on_empty_and_nonempty(OPERATORS[result], odd_docs)
    passthrough_columns = [name for name in odd_docs.columns if name != result]
    assert [name for name, _ in dtypes][: len(odd_docs.columns)] == odd_docs.columns
    assert Counter(tuple(map(row.get, passthrough_columns)) for row in rows) == Counter(
        tuple(map(row.get, passthrough_columns)) for row in collect_rows(odd_docs)
    )
    assert all(row[result] != "mine" for row in rows)


@pytest.mark.parametrize("name", RANKING_OPERATORS)
def test_rankings_ignore_other_columns(odd_docs, name):
    _, rows = run_on_empty_and_nonempty(RANKING_OPERATORS[name], odd_docs)
    assert rows
    assert_same_rows(
        RANKING_OPERATORS[name](odd_docs.select("doc_id", "text", "lang")), rows
    )


@pytest.mark.parametrize(
    "stage, n_rows", list(zip(dict(corpus_pipeline.STAGES), [8, 10, 18, 22, 22]))
)
def test_stages_preserve_input_columns(spark, tmp_path, odd_docs, stage, n_rows):
    corpus_dir = write_corpus(tmp_path, [], benchmark=[BENCHMARK_ITEM])
    dtypes, rows = run_on_empty_and_nonempty(
        lambda docs: dict(corpus_pipeline.STAGES)[stage](spark, docs, corpus_dir),
        odd_docs,
    )
    assert len(rows) == n_rows
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert dtypes == odd_docs.dtypes or stage == corpus_pipeline.STAGES[-1][0]


def test_native_operators_avoid_python_udfs_and_quality_rules_avoid_shuffles(
    odd_docs, capsys
):
    turns = odd_docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "lang AS role", "text"
    )
    assess_quality(odd_docs).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    scan_secrets(odd_docs).explain()
    chat_format.format_chats(chat_format.events_from_turns(turns)).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
