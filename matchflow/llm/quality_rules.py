"""Cleans documents line by line, then rejects those that lose too much. Built-in functions only, no shuffle.

The line rules follow Raffel et al., "Exploring the limits of transfer learning" (2020), and Penedo et
al., "The RefinedWeb dataset" (2023).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import bind_value, array_sum
from matchflow.llm.columns import (
    restore_columns,
    restore_columns_with_text,
    stash_columns,
    split_words,
    text_or_empty,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEATED_PUNCTUATION_PATTERN = "[!?](?=[!?])"
_MENU_SEPARATOR_PATTERN = r"[|»›·•]|\s[>/]\s"
# A line without any of these, as most are, needs none of the three searches above.
_ANY_PUNCTUATION_PATTERN = "[#*$%&|<>!?»›·•/]"
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]]*+"""


@dataclass(frozen=True)
class QualityRules:
    """When a line fails, and when a document does.

    Attributes:
        menu_item_words: A line of three or more separated items, of at most this many words on average, is navigation.
        boilerplate: Lower-case phrases that mark a line of at most `boilerplate_words` words as boilerplate.
        marks_per_word: Most symbols and repeated `!` or `?` that a line may have per word, beyond the first two.
        open_ended_words: A line must end like a sentence, or hold a sentence and have at least this many words.
        max_lost_share: The share of its lines' characters that a document may lose.
        min_words: The words that a document needs.
        max_repeat_percent: How many of 100 words may lie in repeated runs of `repeat_window` words.
    """

    menu_item_words: int = 3
    boilerplate: tuple[str, ...] = (
        "accept cookies",
        "add to cart",
        "all rights reserved",
        "back to top",
        "click here",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "share on facebook",
        "skip to content",
        "subscribe to our newsletter",
        "terms of use",
        "uses cookies",
    )
    boilerplate_words: int = 20
    marks_per_word: float = 0.3
    open_ended_words: int = 10
    max_lost_share: float = 0.3
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measure every whole text, clean its lines and give a verdict. Adds these columns:

    - `n_words`, `word_chars`, `n_symbols`: runs between ASCII white space, their characters, and the `#*$%&|<>`.
    - `n_dup_lines`, `n_repeat_words`: lines equal to an earlier one, and words in runs that occur twice or more.
    - `base_failed`: whether the text as it came has too few words or too many repeated ones.
    - `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`: lines by the first rule that they fail.
    - `clean_text`, `lost_share`: the text without those lines, and their share of the characters.
    - `kept`: not `base_failed`, and no more lost than allowed. A value exactly at a limit passes.

    Lines without a word stay and do not count. Null and empty texts measure 0, clean to the empty
    text and are rejected. Nothing but `text` is read, so repeated rows get the same result.
    """
    rows = stash_columns(docs, "text")
    assessed = _apply_quality_rules(rows, rules)
    return restore_columns(assessed, docs, *assessed.columns[len(rows.columns) :])


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `assess_quality` keeps, with their own columns and the cleaned text."""
    return restore_columns_with_text(
        _apply_quality_rules(stash_columns(docs, "text"), rules).filter("kept"),
        docs,
        "clean_text",
    )


def _apply_quality_rules(rows: DataFrame, rules: QualityRules) -> DataFrame:
    def measures(lines: Column) -> Column:
        words = bind_value(
            F.flatten(lines["words"]),
            lambda found: _word_metrics(found, rules.repeat_window),
        )
        return F.struct(words.alias("of_words"), _line_metrics(lines).alias("of_lines"))

    judged = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: _evaluate_line(line, rules)
    )
    # A generator computes the measures once, however many filters and columns use them.
    measured = rows.select("*", F.inline(F.transform(F.array(judged), measures)))
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        measured.select(*rows.columns, "of_words.*", "of_lines.*")
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share),
        )
    )


def _evaluate_line(text: Column, rules: QualityRules) -> Column:
    """The line's `text`, `words` and counted `marks`, and the `fault` that removes it, if any."""

    def with_fault(line: Column) -> Column:
        n_words = F.size(line["words"])
        marks = line["marks"]
        is_menu = (marks["cuts"] >= 2) & (
            n_words - marks["cuts"] <= rules.menu_item_words * (marks["cuts"] + 1)
        )
        phrases = F.array(*map(F.lit, rules.boilerplate))
        is_stock = bind_value(
            F.lower(text),
            lambda lowered: F.exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        is_noisy = (
            marks["symbols"] + marks["repeated"] > 2 + rules.marks_per_word * n_words
        )
        is_prose = F.get(line["words"], n_words - 1).rlike(
            rf"{_SENTENCE_END_PATTERN}\z"
        ) | (
            (n_words >= rules.open_ended_words)
            & text.rlike(rf"{_SENTENCE_END_PATTERN}\s")
        )
        fault = (
            F.when(n_words == 0, None)
            .when(is_menu, "navigation")
            .when((n_words <= rules.boilerplate_words) & is_stock, "boilerplate")
            .when(is_noisy | ~is_prose, "punctuation")
        )
        return line.withField("fault", fault)

    patterns = {
        "symbols": _SYMBOL_PATTERN,
        "repeated": _REPEATED_PUNCTUATION_PATTERN,
        "cuts": _MENU_SEPARATOR_PATTERN,
    }
    counts = F.struct(
        *[
            F.regexp_count(text, F.lit(pattern)).alias(name)
            for name, pattern in patterns.items()
        ]
    )
    found = F.when(text.rlike(_ANY_PUNCTUATION_PATTERN), counts).otherwise(
        F.struct(*[F.lit(0).alias(name) for name in patterns])
    )
    return bind_value(
        F.struct(
            text.alias("text"), split_words(text).alias("words"), found.alias("marks")
        ),
        with_fault,
    )


def _line_metrics(lines: Column) -> Column:
    worded = F.filter(lines, lambda line: F.size(line["words"]) > 0)["text"]
    failed = F.filter(lines, lambda line: line["fault"].isNotNull())
    passed = F.filter(lines, lambda line: line["fault"].isNull())

    def characters(texts: Column) -> Column:
        return array_sum(F.transform(texts, lambda text: F.length(text)))

    def failures(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda line: line["fault"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    return F.struct(
        array_sum(lines["marks"]["symbols"]).alias("n_symbols"),
        (F.size(worded) - F.size(F.array_distinct(worded)))
        .cast("long")
        .alias("n_dup_lines"),
        *map(failures, LINE_RULES),
        F.when(F.size(failed) > 0, characters(failed["text"]) / characters(worded))
        .otherwise(0)
        .alias("lost_share"),
        F.array_join(passed["text"], "\n").alias("clean_text"),
    )


def _word_metrics(words: Column, window: int) -> Column:
    repeats = F.when(
        _may_have_repeated_ngrams(words, window),
        _count_words_in_repeated_ngrams(words, window),
    ).otherwise(0)
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeats.alias("n_repeat_words"),
    )


def _may_have_repeated_ngrams(words: Column, length: int) -> Column:
    """Whether two windows agree in a hash of every other word. Most texts are cleared by this cheaper test."""
    steps = range(1, length, 2)

    def signatures(hashes: Column) -> Column:
        def signature(head: Column, at: Column) -> Column:
            return reduce(
                lambda mixed, step: F.shiftleft(mixed, 3).bitwiseXOR(
                    F.get(hashes, at + step)
                ),
                steps,
                head,
            )

        return F.transform(_ngram_starts(hashes, length), signature)

    signed = bind_value(F.transform(words, lambda word: F.xxhash64(word)), signatures)
    return F.size(F.array_distinct(signed)) <= F.size(words) - length


def _count_words_in_repeated_ngrams(words: Column, length: int) -> Column:
    """Sort the windows so that equal ones are neighbours, and count the words under those that have a twin."""

    def window(head: Column, at: Column) -> Column:
        # Inside a lambda, `slice` would copy all the words for every window.
        run = F.array(head, *[F.get(words, at + step) for step in range(1, length)])
        return F.struct(F.array_join(run, " ").alias("words"), at.alias("place"))

    def places_of_twins(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["words"].isin(
                F.get(ordered, at - 1)["words"], F.get(ordered, at + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["place"])

    def covered(places: Column) -> Column:
        return array_sum(
            F.transform(
                places,
                lambda place, at: F.least(F.get(places, at + 1) - place, F.lit(length)),
            )
        )

    return bind_value(
        bind_value(
            F.sort_array(F.transform(_ngram_starts(words, length), window)),
            places_of_twins,
        ),
        covered,
    )


def _ngram_starts(values: Column, length: int) -> Column:
    return F.slice(values, 1, F.greatest(F.size(values) - length + 1, F.lit(0)))
