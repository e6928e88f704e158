"""Scores texts for toxicity by running a bidirectional recurrent network over overlapping word windows.

The network is trained in numpy on a bounded sample of labelled texts. The model is a few megabytes
regardless of corpus size, so scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.columns import restore_columns, stash_columns, text_or_empty
from matchflow.llm.sampling import sampling_columns, sample_texts
from matchflow.llm.toxicity_model import Hyperparameters, ToxicityModel, train
from matchflow.llm.words import slice_batches


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 2000,
    bytes_per_label: int = 4_000_000,
    hyperparams: Hyperparameters = Hyperparameters(),
) -> ToxicityModel:
    """Train on a sample of whole texts, limited to `texts_per_label` texts and `bytes_per_label` bytes per label.

    `labels` maps a subset of `doc_id`s to `toxic`, 0 or 1. Null ids, labels and texts are ignored, and
    texts are deduplicated within each label. The model does not depend on row order. If only one label
    occurs, it is predicted for every text that has words; with an empty table, nothing is scored as toxic.
    """
    if not 0 < hyperparams.stride <= hyperparams.window:
        raise ValueError("the stride must be positive and at most a window")
    texts = stash_columns(docs, "doc_id", "text").select(
        "doc_id", F.col("text").cast("string")
    )
    doc_labels = stash_columns(labels, "doc_id", "toxic").select(
        "doc_id", F.col("toxic").try_cast("boolean").alias("label")
    )
    labelled = texts.select("doc_id", *sampling_columns()).join(
        doc_labels.distinct(), "doc_id"
    )
    sample = sample_texts(
        texts, labelled, texts_per_label, bytes_per_label, max_bytes=2 * bytes_per_label
    )
    clean = sample.get(False, [])
    toxic = sample.get(True, [])
    return train(
        pa.array(clean + toxic, pa.string()),
        np.repeat([False, True], [len(clean), len(toxic)]),
        hyperparams,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, from 0 to 1: the maximum score over all windows of the text, rounded to four decimals.

    Also adds `n_windows` and `worst_window`, the zero-based index of the first top-scoring window. A text
    that is null, empty or has no words has no windows and scores 0. Texts are never truncated, so a very
    long one needs about 40x its size in memory in a single task. Only `text` is read, so duplicate rows
    get the same result.
    """
    hyperparams = model.recipe
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.embeddings, model.weights)
    )

    @F.arrow_udf("struct<score: double, worst_window: long, n_windows: long>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        executor_model = ToxicityModel(hyperparams, *broadcast_params.value)
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield executor_model.judge(batch["text"])

    scored = (
        stash_columns(docs, "text")
        .withColumn("verdict", score_batches(text_or_empty()))
        .select("*", "verdict.*")
    )
    return restore_columns(
        scored.withColumnRenamed("score", "toxicity"),
        docs,
        "toxicity",
        "worst_window",
        "n_windows",
    )
