"""Size-bounded stratified sampling of labelled texts, for models that are trained in a single process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.scratch import materialize, scratch_scope

MAX_LABELS = 100_000


def sampling_columns() -> list[Column]:
    """Return the hash (`draw`) and byte length (`size`) of `text`. Sampling on these avoids shuffling the text."""
    return [
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"),
        F.octet_length("text").alias("size"),
    ]


@scratch_scope()
def sample_texts(
    texts: DataFrame,
    lots: DataFrame,
    texts_per_label: int,
    bytes_per_label: int,
    max_bytes: int,
) -> dict[object, list[str]]:
    """Sample the distinct non-null `texts` with the smallest hashes for each label, up to the given limits.

    `lots` holds the `label` and `sampling_columns` of each labelled text. Texts are never truncated. With many
    labels, the per-label budget shrinks to keep the total within `max_bytes`. A text that alone exceeds its
    label's budget is skipped, unless the label has no shorter one. The sample does not depend on ids, row order
    or duplicates. Labels are ordered by descending text count.

    Raises `ValueError` if there are more than `MAX_LABELS` labels, or if one text per label would exceed `max_bytes`.
    """
    hashes_df = materialize(lots.select("label", "draw", "size").dropna().distinct())
    label_stats_df = materialize(
        hashes_df.groupBy("label").agg(
            F.count("*").alias("texts"), F.min("size").alias("shortest")
        )
    )
    n_labels, min_bytes = label_stats_df.agg(
        F.count("*"), F.zeroifnull(F.sum("shortest"))
    ).first()
    if n_labels > MAX_LABELS or min_bytes > max_bytes:
        raise ValueError(
            f"one whole text for each of {n_labels} labels does not fit in {max_bytes} bytes"
        )
    spare_bytes = (max_bytes - min_bytes) // max(n_labels, 1)
    byte_budget = F.greatest(
        "shortest", F.least(F.col("shortest") + spare_bytes, F.lit(bytes_per_label))
    ).alias("share")
    eligible_df = hashes_df.join(
        F.broadcast(label_stats_df.select("label", byte_budget)), "label"
    ).filter("size <= share")

    # Hashes are uniform, so the smallest ones fall in a known range. Prefilter on it so that only a few rows need ranking.
    is_candidate = F.col("draw") / 2.0**63 * F.col("count") <= 2 * texts_per_label + 50
    label_window = Window.partitionBy("label").orderBy("draw")
    selected_df = (
        eligible_df.join(F.broadcast(eligible_df.groupBy("label").count()), "label")
        .filter(is_candidate)
        .withColumns(
            {
                "rank": F.row_number().over(label_window),
                "used": F.sum("size").over(label_window),
            }
        )
        .filter((F.col("rank") <= texts_per_label) & (F.col("used") <= F.col("share")))
    )
    sampled_df = texts.select("text", *sampling_columns()).join(
        F.broadcast(selected_df), ["draw", "size"]
    )
    sample = {
        row.label: []
        for row in sorted(
            label_stats_df.collect(), key=lambda row: (-row.texts, row.label)
        )
    }
    for row in sorted(sampled_df.select("draw", "text", "label").distinct().collect()):
        sample[row.label].append(row.text)
    return sample
