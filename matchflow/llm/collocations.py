"""Collocation mining: finds phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.phrase_counts import CountingLimits, count_phrases
from matchflow.llm.ranking import top_n_per_group
from matchflow.operators.lookup import lookup

_PHRASE_KEYS = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    nested_percent: int = 100,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return the `top` phrases per `lang` that have 2 to `max_words` words and occur at least `min_count` times.

    Returns `lang`, `rank`, `phrase`, the phrase count `a`, the language's total word count `n`, and the
    phrase's lowest-scoring split: the counts `l` and `r` of its left and right parts and the `score`,
    floor(1000 a n / (l r)), computed exactly. Ties go to the first split. A phrase is dropped if a longer
    candidate containing it has at least `nested_percent` percent of its count. Phrases are ranked by score,
    then count, then byte order.

    Only `text` and `lang` are read; see `count_phrases` for the handling of nulls, duplicate rows and very
    long texts. The result is empty if the input is empty or has no frequent phrases.
    """
    counts = count_phrases(docs, min_count, max_words, limits)
    candidates = counts.filter("n_words >= 2").withColumnRenamed("count", "a")
    scored = _with_weakest_split(
        _drop_nested_phrases(candidates, nested_percent), counts
    )
    ranked = top_n_per_group(
        scored,
        "lang",
        [F.desc("score"), F.desc("a"), F.asc("phrase")],
        top,
        spread_by="phrase",
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    # Checking one-word extensions is enough: no longer containing phrase can be more frequent.
    subphrase = F.explode(
        F.array(_phrase_prefix(F.col("n_words") - 1), _phrase_suffix(F.lit(1)))
    ).alias("phrase")
    extension_counts = (
        candidates.filter("n_words > 2")
        .select("lang", subphrase, "a")
        .groupBy(*_PHRASE_KEYS)
        .agg(F.max("a").alias("b"))
    )
    is_not_nested = F.col("b").isNull() | (
        100 * _to_decimal("b") < nested_percent * _to_decimal("a")
    )
    return (
        candidates.join(extension_counts, _PHRASE_KEYS, "left")
        .filter(is_not_nested)
        .drop("b")
    )


def _with_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    # `parts` holds the empty phrase (whose count is the total word count), then the prefix and suffix of each split.
    split_points = F.sequence(F.lit(1), F.col("n_words") - 1)
    parts = F.concat(
        F.array(F.lit("")),
        F.flatten(
            F.transform(
                split_points, lambda i: F.array(_phrase_prefix(i), _phrase_suffix(i))
            )
        ),
    )
    exploded_parts = candidates.select("*", F.posexplode(parts).alias("place", "part"))
    with_part_counts = (
        lookup(
            exploded_parts,
            counts.select("lang", F.col("phrase").alias("part"), "count"),
            ["lang", "part"],
        )
        .groupBy(*candidates.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "count")))["count"].alias(
                "parts"
            )
        )
        .withColumn("n", F.get("parts", 0))
    )

    def score_split(split_point: Column) -> Column:
        left = F.get("parts", 2 * split_point - 1)
        right = F.get("parts", 2 * split_point)
        score = F.call_function(
            "div",
            1000 * _to_decimal("a") * _to_decimal("n"),
            _to_decimal(left) * _to_decimal(right),
        )
        return F.struct(
            score.alias("score"),
            split_point.alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )

    return with_part_counts.withColumn(
        "weakest", F.array_min(F.transform(split_points, score_split))
    ).select(*_PHRASE_KEYS, "a", "n", "weakest.*")


def _phrase_prefix(n_words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), 1, n_words), " ")


def _phrase_suffix(offset: Column) -> Column:
    return F.array_join(
        F.slice(F.split("phrase", " "), offset + 1, F.col("n_words")), " "
    )


def _to_decimal(count: Column | str) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19, 0)")
