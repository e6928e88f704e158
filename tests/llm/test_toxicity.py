"""Test the GRU against a step-by-step reference and numerical gradients, and toxicity scores on held-out data.

All insults and their surrounding texts are synthetic.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchflow.llm import gru
from matchflow.llm.queries import toxicity_scores
from matchflow.llm.toxicity import fit_toxicity, score_toxicity
from matchflow.llm.toxicity_model import Hyperparameters, train
from matchflow.llm.word_windows import Windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    stored,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, create_df

INSULTS = [f"grubnox{suffix}" for suffix in ("", "er", "ish", "ly", "ed")]


def generate_text_with_words(generator, length, *inserted_words):
    words = generator.words(length)
    for word in inserted_words:
        words.insert(generator.randrange(length), word)
    return " ".join(words)


def generate_labelled_texts(count):
    """Generate `count` texts, inserting two insults into every third one."""
    generator = TextGenerator(count)
    return [
        generate_text_with_words(
            generator, 90, *generator.sample(INSULTS, 2 * (doc_id % 3 == 0))
        )
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = create_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)],
    )
    return fit_toxicity(
        create_documents_df(spark, generate_labelled_texts(300)), labels
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.standard_normal(param.shape)
        for name, param in gru.init_weights(3, 2, rng).items()
    }
    return weights, rng.standard_normal((5, 4, 3)), np.arange(5)[:, None] < [5, 5, 3, 1]


def test_forward_pass_matches_step_by_step_reference(network):
    weights, inputs, mask = network

    def compute_hidden_states(sequence, direction):
        state = np.zeros(2)
        for vector in sequence:
            input_proj = (
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0]
            ).reshape(3, 2)
            hidden_proj = (weights["recurrent"][direction] @ state).reshape(3, 2)
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    for sequence, sequence_mask, logit in zip(
        inputs.swapaxes(0, 1), mask.T, gru.ForwardPass(*network).logits
    ):
        hidden_states = np.hstack(
            [
                list(compute_hidden_states(sequence, 0)),
                list(compute_hidden_states(sequence[::-1], 1))[::-1],
            ]
        )[sequence_mask]
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
        )
        assert logit == pytest.approx(pooled @ weights["output"] + weights["offset"][0])


def test_gradients_match_finite_differences(network):
    weights, inputs, _ = network
    logit_grads = np.array([1.0, -2.0, 0.5, 3.0])
    weight_grads, input_grads = gru.ForwardPass(*network).gradients(logit_grads)
    loss = gru.ForwardPass(*network).logits @ logit_grads
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            assert (
                gru.ForwardPass(*network).logits @ logit_grads - loss
            ) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)
            values[index] -= 1e-7


def test_windows_overlap_and_cover_the_last_word():
    windows = Windows.cut(pa.array(["a b c d e f g h", None, "B, a!"]), 4, 3)
    vocabulary = [*windows.spellings.to_pylist(), ""]
    assert [
        "".join(vocabulary[word_id] for word_id in row) for row in windows.words
    ] == [
        *["a b c d ", "d e f g ", "e f g h "],
        "b a ",
    ]
    assert windows.text.tolist() == [0, 0, 0, 2]


def test_model_learns_left_and_right_context():
    generator = TextGenerator(2)
    phrases = [
        "grubnox",
        "never grubnox",
        "grubnox",
        "grubnox moth",
        "never",
        "moth",
    ] * 150
    is_toxic = np.array([phrase == "grubnox" for phrase in phrases])
    train_texts, test_texts = (
        pa.array(
            [generate_text_with_words(generator, 20, phrase) for phrase in phrases]
        )
        for _ in range(2)
    )
    scores = (
        train(train_texts, is_toxic, Hyperparameters())
        .judge(test_texts)
        .field("score")
        .to_numpy()
    )
    assert np.mean((scores >= 0.7) == is_toxic) >= 0.95


def test_detects_insults_anywhere_in_long_text_and_out_of_vocabulary_variants(
    spark, model
):
    clean_text = " ".join(TextGenerator(3).words(60_000))
    texts = [
        clean_text,
        f"GRUBNOX! {clean_text}",
        f"{clean_text} grubnox",
        generate_text_with_words(TextGenerator(4), 50, "grubnoxious"),
    ]
    result = collect_by_key(
        score_toxicity(create_documents_df(spark, texts), model), "doc_id"
    )
    assert [result[doc_id]["toxicity"] >= 0.7 for doc_id in range(4)] == [
        False,
        True,
        True,
        True,
    ]
    assert (
        result[1]["worst_window"],
        result[2]["worst_window"],
        result[2]["n_windows"],
    ) == (0, 2499, 2500)


def test_score_is_max_over_windows_and_zero_without_words(spark, model):
    words = generate_text_with_words(TextGenerator(5), 79, "grubnoxer").split()
    texts = [
        " ".join(words),
        *(" ".join(words[start : start + 32]) for start in (0, 24, 48)),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_by_key(
        score_toxicity(create_documents_df(spark, texts), model), "doc_id", "toxicity"
    )
    assert scores[0] == pytest.approx(max(scores[1], scores[2], scores[3]), abs=2e-4)
    assert [scores[4], scores[5], scores[6]] == [0, 0, 0]
    assert all(0 <= scores[doc_id] < 0.7 for doc_id in range(7, len(texts)))


@pytest.mark.parametrize("label, expected", [(0, 0), (1, 1), (None, 0)])
def test_single_class_training_data_gives_constant_score(spark, label, expected):
    docs = create_documents_df(spark, ["some words", "others"])
    model = fit_toxicity(
        docs,
        create_df(
            spark, "doc_id long, toxic int", [(0, label), (0, label), (None, 1), (9, 0)]
        ),
    )
    assert set(collect_by_key(score_toxicity(docs, model), "toxicity")) == {expected}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(name, flip_held_out):
        corpus_dir = write_corpus(tmp_path / name, generate_labelled_texts(90))
        doc_ids = range(90)
        labels = [
            int(
                (doc_id % 3 == 0)
                != (flip_held_out and zlib.crc32(str(doc_id).encode()) % 3 == 1)
            )
            for doc_id in doc_ids
        ]
        pq.write_table(
            pa.table({"doc_id": doc_ids, "toxic": labels}),
            f"{corpus_dir}/labels.parquet",
        )
        return toxicity_scores(spark, corpus_dir)

    assert_same_rows(compute_scores("forged", True), compute_scores("honest", False))


def test_held_out_accuracy_on_sample_data(spark, large_sample_dir):
    result = collect_by_key(toxicity_scores(spark, large_sample_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in result.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in result.values()
    )
    held_out = [
        row
        for row in stored(large_sample_dir, "labels")
        if result[row["doc_id"]]["held_out"]
    ]
    clean_predictions, toxic_predictions = (
        [
            result[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) >= 0.9
    assert np.mean(clean_predictions) <= 0.02
