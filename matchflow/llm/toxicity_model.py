"""The toxicity network: embeddings of words and characters in front of the recurrent network, and its training.

A label belongs to a whole text, though a few words may have earned it. So training alternates between
finding each text's worst windows and learning the text's label from them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchflow.llm import gru
from matchflow.llm.word_windows import Windows, character_features, word_features
from matchflow.llm.words import find_run_starts, expand_counts

_FEATURE_EXTRACTORS = (word_features, character_features)
_WINDOWS_PER_BATCH = 512
_TEXTS_PER_BATCH = 64
# The log-likelihood ratio up to which a feature's leaning towards one label is put down to chance.
_NOISE_THRESHOLD = 5.0


@dataclass(frozen=True)
class Hyperparameters:
    """The network's shape and its training.

    Attributes:
        window: The words that the network reads at once. A window starts every `stride` words.
        vocabulary: The most words, and the most character runs, that get an embedding.
        embedding: The size of either embedding. `hidden` is that of each direction's state.
        searches: How often the worst windows are sought. `steps` batches of `batch` texts follow each time.
        rate: The step size of the network. `embedding_rate` is that of the embeddings.
    """

    window: int = 32
    stride: int = 24
    vocabulary: int = 30_000
    embedding: int = 8
    hidden: int = 8
    searches: int = 3
    steps: int = 100
    batch: int = 48
    rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """For words and for character runs the known `features` and their `embeddings`, and the network's `weights`."""

    recipe: Hyperparameters
    features: list[np.ndarray]
    embeddings: list[np.ndarray]
    weights: gru.Weights

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Each text's `score`, that of its worst window, the number of that window, and how many it has."""
        windows = Windows.cut(texts, self.recipe.window, self.recipe.stride)
        logits = self.logits(self.vectors(self.known(windows.spellings)), windows.words)
        starts = find_run_starts(windows.text)
        worst = np.lexsort([-logits, windows.text])[starts]
        counts = np.bincount(windows.text, minlength=len(texts))
        scores = np.zeros(len(texts))
        numbers = np.zeros(len(texts), np.int64)
        scores[counts > 0], numbers[counts > 0] = (
            gru.sigmoid(logits[worst].astype(float)),
            worst - starts,
        )
        columns = [scores.round(4), pa.array(numbers, mask=counts == 0), counts]
        return pa.StructArray.from_arrays(
            columns, ["score", "worst_window", "n_windows"]
        )

    def known(self, spellings: pa.Array) -> list[FeatureBags]:
        """For either input, the rows of its embedding that each word has."""
        bags = []
        for extract, features in zip(_FEATURE_EXTRACTORS, self.features):
            word, hashes = extract(spellings)
            rows = (
                pc.index_in(hashes, value_set=pa.array(features))
                .fill_null(-1)
                .to_numpy()
            )
            bags.append(
                FeatureBags(
                    np.bincount(word[rows >= 0], minlength=len(spellings) + 1),
                    rows[rows >= 0],
                )
            )
        return bags

    def vectors(self, known: list[FeatureBags]) -> np.ndarray:
        """What the network is fed for each word: its own embedding, beside that of its characters."""
        return np.hstack(
            [bags.pooled(table) for bags, table in zip(known, self.embeddings)]
        )

    def logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """The network's verdict on each window."""
        logits = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            some = windows[start : start + _WINDOWS_PER_BATCH].T
            logits[start : start + _WINDOWS_PER_BATCH] = gru.ForwardPass(
                self.weights, vectors.take(some, 0), some >= 0
            ).logits
        return logits


@dataclass(frozen=True)
class FeatureBags:
    """A bag of `items` for each word in turn, with their `sizes`. A last, empty bag stands for no word."""

    sizes: np.ndarray
    items: np.ndarray

    def of(self, words: np.ndarray) -> FeatureBags:
        """The bags of some words."""
        word, place = expand_counts(self.sizes[words])
        return FeatureBags(
            self.sizes[words],
            self.items[(np.cumsum(self.sizes) - self.sizes)[words][word] + place],
        )

    def pooled(self, table: np.ndarray) -> np.ndarray:
        """The sum of each bag's rows of `table`, over the root of their number."""
        word = np.repeat(np.arange(len(self.sizes)), self.sizes)
        sums = [
            np.bincount(word, column[self.items], len(self.sizes))
            for column in table.T.copy()
        ]
        return (np.column_stack(sums) * self._scale()).astype(np.float32)

    def descend(self, table: np.ndarray, step: np.ndarray) -> None:
        """Move the rows of `table` against a gradient by `pooled`."""
        np.subtract.at(
            table,
            self.items,
            np.repeat(step * self._scale(), self.sizes, axis=0).astype(np.float32),
        )

    def _scale(self) -> np.ndarray:
        return np.maximum(self.sizes, 1)[:, None] ** -0.5


def train(
    texts: pa.Array, is_toxic: np.ndarray, recipe: Hyperparameters
) -> ToxicityModel:
    """Fit a model to whole texts. Without words under both labels, it gives every window the one label seen, or 0."""
    random = np.random.default_rng(recipe.seed)
    windows = Windows.cut(texts, recipe.window, recipe.stride)
    features, embeddings = zip(
        *[
            _init_embeddings(extract, windows, is_toxic, recipe)
            for extract in _FEATURE_EXTRACTORS
        ]
    )
    weights = gru.init_weights(2 * recipe.embedding, recipe.hidden, random)
    model = ToxicityModel(recipe, list(features), list(embeddings), weights)
    starts = find_run_starts(windows.text)
    counts = np.diff(starts, append=len(windows.text))
    labels = is_toxic[windows.text[starts]]
    if labels.all() or not labels.any():
        weights["output"][:], weights["offset"][:] = 0, 10 if labels.any() else -10
        return model

    known = model.known(windows.spellings)
    optimiser = gru.Adam(weights)
    chances = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
    for search in range(recipe.searches):
        vectors = model.vectors(known)
        badness = (
            model.logits(vectors, windows.words)
            if search
            else vectors.sum(axis=1)[windows.words].max(axis=1)
        )
        ranked = np.lexsort([-badness, windows.text])
        for _ in range(recipe.steps):
            # A text stands in a batch with its worst window and a random one.
            some = random.choice(len(starts), recipe.batch, p=chances)
            shown = ranked[starts[some] + [[0], [1]] * random.integers(counts[some])]
            _train_step(
                model, optimiser, known, windows.words[shown], labels[some], 0.5**search
            )
    return model


def _train_step(
    model: ToxicityModel,
    optimiser: gru.Adam,
    known: list[FeatureBags],
    windows: np.ndarray,
    labels: np.ndarray,
    pace: float,
) -> None:
    """One step on the cross-entropy of each text's worst window. `windows` is by choice, text and word."""
    steps = windows.reshape(-1, windows.shape[-1]).T
    words, places = np.unique(steps, return_inverse=True)
    known = [bags.of(words) for bags in known]
    run = gru.ForwardPass(model.weights, model.vectors(known)[places], steps >= 0)
    logits = run.logits.reshape(windows.shape[:2])
    errors = (gru.sigmoid(logits) - labels) * (
        np.arange(len(logits))[:, None] == logits.argmax(axis=0)
    )
    by_weights, by_inputs = run.gradients(errors.ravel() / len(labels))
    optimiser.step(by_weights, pace * model.recipe.rate)
    by_words = np.column_stack(
        [
            np.bincount(places.ravel(), column)
            for column in by_inputs.reshape(places.size, -1).T
        ]
    )
    for bags, table, gradient in zip(
        known, model.embeddings, np.hsplit(by_words, len(known))
    ):
        bags.descend(table, pace * model.recipe.embedding_rate * gradient)


def _init_embeddings(
    extract, windows: Windows, is_toxic: np.ndarray, recipe: Hyperparameters
) -> tuple[np.ndarray, np.ndarray]:
    """The features that say most about the label, and embeddings that start from how much each speaks for toxicity.

    From random ones, the network would learn the sample by heart before it found the few words that matter.
    """
    word, hashes = extract(windows.spellings)
    coded = pa.array(hashes).dictionary_encode()
    bags = FeatureBags(
        np.bincount(word, minlength=len(windows.spellings) + 1),
        coded.indices.to_numpy(),
    )
    texts_with = np.zeros((2, len(coded.dictionary)))
    for some in np.split(
        np.arange(len(windows.text)),
        find_run_starts(windows.text // _TEXTS_PER_BATCH)[1:],
    ):
        held = bags.of(windows.words[some].ravel())
        pairs = np.sort(
            np.repeat(np.repeat(windows.text[some], recipe.window), held.sizes) << 32
            | held.items
        )
        pairs = pairs[find_run_starts(pairs)]
        np.add.at(
            texts_with.reshape(-1),
            is_toxic[pairs >> 32] * texts_with.shape[1] + (pairs & 0xFFFFFFFF),
            1.0,
        )

    expected = np.outer(texts_with.sum(axis=1), texts_with.sum(axis=0)) / max(
        texts_with.sum(), 1
    )
    evidence = (texts_with * np.log((texts_with + 1e-9) / (expected + 1e-9))).sum(
        axis=0
    )
    repeated = np.flatnonzero(texts_with.sum(axis=0) > 2)
    chosen = repeated[
        np.argsort(-evidence[repeated], kind="stable")[: recipe.vocabulary]
    ]
    table = np.zeros((len(chosen), recipe.embedding), np.float32)
    lift = np.log(
        (texts_with[1] + 0.5)
        / (expected[1] + 0.5)
        * (expected[0] + 0.5)
        / (texts_with[0] + 0.5)
    )
    table[:, 0] = (
        np.maximum(lift, 0)
        * (1 - _NOISE_THRESHOLD / np.maximum(evidence, _NOISE_THRESHOLD))
    )[chosen]
    return coded.dictionary.to_numpy()[chosen], table
