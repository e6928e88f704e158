"""Detects license text in documents using n-gram diagonal voting.

Each word trigram in a document is hashed and joined to an index of template trigrams. A match votes
for its *diagonal*: the word position in the document at which the template would start. An exact copy
puts all its votes on one diagonal, while an inserted or deleted word shifts later votes to an adjacent
one. Nearby diagonals are therefore merged into a span, which is verified against its template by
word-level edit distance.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.llm.columns import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from matchflow.llm.license_templates import TEMPLATES, LicenseTemplate
from matchflow.llm.words import NOT_ALPHANUMERIC
from matchflow.scratch import materialize

NGRAM_SIZE = 3
MAX_TEMPLATE_CHARS = 2_000_000

# Maps ASCII uppercase letters to lowercase and word separators to spaces.
_NORMALIZATION_MAP = (
    string.ascii_uppercase + NOT_ALPHANUMERIC.decode(),
    string.ascii_lowercase + " " * len(NOT_ALPHANUMERIC),
)
# Maximum number of consecutive words a fuzzy match may insert or delete.
_MAX_DIAGONAL_DRIFT = 8


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each document's full text and add `n_words` and `licenses`, the verified spans sorted by position.

    Words are lowercased (A-Z only) runs of letters, digits and non-ASCII characters. Each span has
    `first_word` and `stop_word` (0-based, end-exclusive), `label`, `template` and `score`. The score is
    1 minus the word-level edit distance to the template divided by the longer of the two lengths. When
    several fuzzy templates match at one position, only the highest-scoring are kept, including ties.

    Null and empty texts have no words or spans. Duplicate rows and rows with null ids are scanned normally.
    The templates are broadcast, so their combined length is limited to `MAX_TEMPLATE_CHARS` characters.
    """
    template_df = _build_template_df(docs.sparkSession, templates)
    keyed_df = stash_columns(docs, "doc_id", "text").withColumn("key", document_key())
    votes = materialize(_collect_diagonal_votes(keyed_df, template_df))
    spans = _best_match_per_position(
        _verify_spans(_merge_diagonals(votes.dropna(subset=["template"])), template_df)
    )
    span = F.struct("first_word", "stop_word", "label", "template", "score")
    licenses_df = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("licenses")
    )
    counted_df = keyed_df.join(
        votes.groupBy("key").agg(F.max("n_words").cast("long").alias("n_words")), "key"
    )
    scanned_df = counted_df.join(licenses_df, "key", "left").withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )
    return restore_columns(scanned_df, docs, "n_words", "licenses")


def _build_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"there must be templates, of at most {MAX_TEMPLATE_CHARS} characters together"
        )
    if len({template.name for template in templates}) < len(templates):
        raise ValueError("the templates' names must differ")
    if any(
        len(
            template.text.translate(str.maketrans(*_NORMALIZATION_MAP)).encode().split()
        )
        < NGRAM_SIZE
        for template in templates
    ):
        raise ValueError(f"a template needs at least {NGRAM_SIZE} words")
    df = spark.createDataFrame(
        pa.Table.from_pylist([template._asdict() for template in templates])
    )
    return df.select(
        F.col("name").alias("template"),
        "label",
        "min_score",
        _normalized_words().alias("words"),
    )


def _normalized_words() -> Column:
    return F.array_remove(
        F.split(F.translate(text_or_empty(), *_NORMALIZATION_MAP), " "), ""
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per n-gram, with its position (`place`) and hash (`gram`).

    An input row with fewer than `NGRAM_SIZE` words yields a single row with a null `place`.
    """
    positions = F.when(
        F.size("words") >= NGRAM_SIZE,
        F.sequence(F.lit(0), F.size("words") - NGRAM_SIZE),
    )
    ngram = [F.get("words", F.col("place") + offset) for offset in range(NGRAM_SIZE)]
    return df.withColumn("place", F.explode_outer(positions)).withColumn(
        "gram", F.xxhash64(*ngram)
    )


def _collect_diagonal_votes(df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return each vote with its diagonal. Documents without votes still get a row with their `n_words`.

    Each vote carries the words up to the furthest possible next vote, which avoids shuffling the full text.
    """
    is_fuzzy = F.col("min_score") < 1
    drift = F.when(
        is_fuzzy, F.least(F.floor(F.size("words") / 4), F.lit(_MAX_DIAGONAL_DRIFT))
    ).otherwise(0)
    ngram_index = _explode_ngrams(template_df).select(
        "gram",
        "template",
        F.col("place").alias("offset"),
        drift.cast("int").alias("drift"),
        F.least(F.size("words") - NGRAM_SIZE + 1, F.when(is_fuzzy, 2)).alias("quorum"),
    )
    # Use a generator so the key and words are evaluated once per document rather than once per n-gram.
    tokenized_df = df.select(
        F.inline(F.array(F.struct("key", _normalized_words().alias("words"))))
    )
    vote = F.struct(
        "place",
        F.slice("words", F.col("place") + 1, NGRAM_SIZE + F.col("drift")).alias(
            "words"
        ),
    )
    return (
        _explode_ngrams(tokenized_df)
        .join(F.broadcast(ngram_index), "gram", "left")
        .filter(F.col("template").isNotNull() | (F.zeroifnull("place") == 0))
        .withColumns(
            {
                "diagonal": F.col("place") - F.col("offset"),
                "vote": vote,
                "n_words": F.size("words"),
            }
        )
        .select("key", "n_words", "template", "drift", "quorum", "diagonal", "vote")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Count votes per diagonal, merge diagonals within the template's drift, and reconstruct each span's words."""
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "drift"
    )
    bands = (
        votes.groupBy("key", "template", "drift", "quorum", "diagonal")
        .agg(F.collect_set("vote").alias("votes"))
        .filter(F.size("votes") >= F.col("quorum"))
        .withColumn("opens_band", is_band_start)
        .withColumn("band", F.count_if("opens_band").over(diagonal_window))
        .groupBy("key", "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )

    def slice_to_next_vote(vote: Column, i: Column) -> Column:
        return F.slice(
            vote["words"],
            1,
            F.coalesce(
                F.get("votes", i + 1)["place"] - vote["place"], F.lit(NGRAM_SIZE)
            ),
        )

    span = F.struct(
        F.array_min("votes.place").cast("long").alias("first_word"),
        (F.array_max("votes.place") + NGRAM_SIZE).cast("long").alias("stop_word"),
        F.flatten(F.transform("votes", slice_to_next_vote)).alias("found"),
    )
    return bands.select("key", "template", F.inline(F.array(span)))


def _verify_spans(spans: DataFrame, template_df: DataFrame) -> DataFrame:
    def encode_words(col_name: str) -> Column:
        """Encode each word as one character so that `levenshtein` computes word-level edit distance."""
        codes = F.transform(
            col_name,
            lambda word: F.lpad(
                F.hex(0x10000 + F.array_position("alphabet", word)), 8, "0"
            ),
        )
        return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")

    sizes = F.size("found"), F.size("words")
    distance = F.when(F.col("found") == F.col("words"), 0).otherwise(
        F.levenshtein(encode_words("found"), encode_words("words"))
    )
    passes_length_filter = F.least(*sizes) >= F.col("min_score") * F.greatest(*sizes)
    return (
        spans.join(
            F.broadcast(template_df.withColumn("alphabet", F.array_distinct("words"))),
            "template",
        )
        .withColumn(
            "score", F.when(passes_length_filter, 1 - distance / F.greatest(*sizes))
        )
        .filter(F.col("score") >= F.col("min_score"))
    )


def _best_match_per_position(spans: DataFrame) -> DataFrame:
    """Drop spans that score lower than a nearby fuzzy match.

    Notices in the same license family differ by only a word or two, so one notice matches all their templates.
    """
    position_window = (
        Window.partitionBy("key")
        .orderBy("first_word")
        .rangeBetween(-_MAX_DIAGONAL_DRIFT, _MAX_DIAGONAL_DRIFT)
    )
    best_fuzzy_score = F.max(F.when(F.col("min_score") < 1, F.col("score"))).over(
        position_window
    )
    return spans.withColumn("best", best_fuzzy_score).filter(
        F.col("score") >= F.zeroifnull("best")
    )
