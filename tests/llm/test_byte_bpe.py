"""Test that byte-level BPE encoding matches tiktoken and that decoding round-trips exactly."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm import byte_bpe
from matchflow.llm.pair_merging import PairMerger, build_merge_table
from matchflow.llm.queries import token_round_trip
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, sha256, write_corpus
from tests.support import assert_same_rows, create_df, collect_rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "r",
    "e",
    " ",
    "  ",
    "\n",
    "\n\n",
    "word",
    "é",
    "42",
    "!",
    "😀",
    " ",
    "a" * 12,
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def build_tiktoken_encoder(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_pair_merging_matches_tiktoken(ranks):
    encode_unsplit = build_tiktoken_encoder(ranks, "(?s).+")
    merger = PairMerger(ranks, build_merge_table(ranks))
    assert merger.merge(pa.array(list(ranks))).to_pylist() == [
        [rank] for rank in ranks.values()
    ]

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(st.text("aeth no.=é😀", min_size=1, max_size=60) | st.text(min_size=1))
    )
    def assert_matches_tiktoken(texts):
        assert merger.merge(pa.array(texts, pa.string())).to_pylist() == list(
            map(encode_unsplit, texts)
        )

    assert_matches_tiktoken()


def test_round_trip_report_matches_tiktoken(spark, tmp_path, ranks):
    long_text = TextGenerator(1).text(900)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        long_text,
        long_text,
        long_text[:16_384],
        long_text[:16_385],
        "ab" * 20_000 + long_text,
        "😀é" * 20_000,
    ]
    non_null_texts = [text or "" for text in texts]
    expected = [
        dict(
            doc_id=doc_id,
            n_tokens=len(ids),
            ids_sha256=sha256(" ".join(map(str, ids))),
            decoded_sha256=sha256(non_null_texts[doc_id]),
        )
        for doc_id, ids in enumerate(map(build_tiktoken_encoder(ranks), non_null_texts))
    ]
    assert_same_rows(token_round_trip(spark, write_corpus(tmp_path, texts)), expected)


@pytest.mark.parametrize(
    "chunk, overlap, pattern",
    [
        (16, 8, byte_bpe.SPLIT_PATTERN),
        (41, 20, byte_bpe.SPLIT_PATTERN),
        (24, 12, r"(?s)\p{L}{1,5}|\s+|."),
    ],
)
def test_encoding_is_independent_of_chunk_boundaries(
    spark, ranks, chunk, overlap, pattern
):
    generator = TextGenerator(chunk)
    rows = [
        (
            generator.choice([None, 1, 2]),
            "".join(generator.choices(EDGE_CASE_FRAGMENTS, k=generator.randrange(120))),
        )
        for _ in range(300)
    ]
    rows += rows[:20]
    reference_encode = build_tiktoken_encoder(ranks, pattern)
    assert_same_rows(
        byte_bpe.encode(
            create_df(spark, "doc_id long, text string", rows),
            ranks,
            chunk,
            overlap,
            pattern,
        ),
        [
            dict(doc_id=doc_id, text=text, token_ids=reference_encode(text))
            for doc_id, text in rows
        ],
    )


def test_regular_text_resynchronises_at_every_chunk_boundary(spark):
    text = TextGenerator(4).text(40)[:4_950]
    texts_df = create_df(spark, "key int, text string", [(1, text)])
    pieces = collect_rows(
        byte_bpe.split_at_pretoken_boundaries(texts_df, chunk=100, overlap=40).orderBy(
            "piece"
        )
    )
    assert len(pieces) == 50
    assert (
        "".join(piece["text"][piece["start"] : piece["stop"]] for piece in pieces)
        == text
    )


def test_splitting_resynchronises_after_long_pretoken_spans_chunk_boundary(
    spark, ranks
):
    base_text = TextGenerator(5).text(7000)[:1_000_000]
    text = base_text[:16_300] + "=" * 400 + base_text[16_700:]
    pieces = collect_rows(
        byte_bpe.split_at_pretoken_boundaries(
            create_df(spark, "key int, text string", [(1, text)]), 16_384, 256
        )
    )
    assert (len(text), len(pieces)) == (1_000_000, 61)
    assert max(len(piece["text"]) for piece in pieces) == 2 * 16_384 + 256
    (row,) = collect_rows(
        byte_bpe.encode(
            create_df(spark, "doc_id long, text string", [(1, text)]), ranks
        )
    )
    assert row["token_ids"] == build_tiktoken_encoder(ranks)(text)


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, ranks):
    token_id_lists = [
        [],
        None,
        [ranks[b"\xf0"], ranks[b"a"]],
        [10**6],
        [-1],
        [None],
        [ranks[b" the"]],
    ]
    decoded = byte_bpe.decode(
        create_df(
            spark, "token_ids array<int>", [(ids,) for ids in token_id_lists]
        ).coalesce(1),
        ranks,
    )
    assert [row["decoded"] for row in collect_rows(decoded)] == [
        b"",
        None,
        b"\xf0a",
        None,
        None,
        None,
        b" the",
    ]
