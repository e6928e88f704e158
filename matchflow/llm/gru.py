"""A bidirectional GRU with attention pooling, including backpropagation.

See Cho et al. (2014) for the GRU and Yang et al. (2016) for the pooling. Internal arrays have shape
(step, direction, feature, sequence), so that every time step operates on long contiguous rows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Each direction has blocks for the reset gate, update gate and candidate state."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.standard_normal(shape, np.float32) / shape[-1] ** 0.5
        for name, shape in shapes.items()
    }
    return weights | {
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over a batch of sequences, with the result stored in `logits`."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> None:
        """`inputs` has shape (step, sequence, feature). Steps where `mask` is false get zero attention."""
        self.weights = weights
        n_hidden = weights["recurrent"].shape[-1]
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self.states = np.zeros(
            (len(inputs) + 1, 2, n_hidden, inputs.shape[1]), inputs.dtype
        )
        self.steps = []
        for step_input, state, next_state in zip(
            self.inputs, self.states, self.states[1:]
        ):
            input_proj = weights["input"] @ step_input.mT + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            recurrent_term = hidden_proj[:, -n_hidden:]
            candidate = np.tanh(input_proj[:, -n_hidden:] + reset * recurrent_term)
            np.add(candidate, update * (state - candidate), out=next_state)
            self.steps.append((reset, update, recurrent_term, candidate))

        self.outputs = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, weights["attention"] @ self.outputs, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.pooled = np.einsum("tn,tfn->fn", self.attention, self.outputs)
        self.logits = weights["output"] @ self.pooled + weights["offset"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `grad_logits` and return the loss gradients with respect to the weights and inputs."""
        weights = self.weights
        n_hidden = self.states.shape[2]
        grad_step_logits = self.attention * grad_logits
        grad_scores = grad_step_logits * (
            weights["output"] @ (self.outputs - self.pooled)
        )
        grad_outputs = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        grad_states = np.stack(
            [grad_outputs[:, :n_hidden], grad_outputs[::-1, n_hidden:]], axis=1
        )

        grad_input_proj = []
        grad_hidden_proj = []
        grad_state = 0
        for step, (reset, update, recurrent_term, candidate) in reversed(
            list(enumerate(self.steps))
        ):
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (self.states[step] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * recurrent_term * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_reset, grad_update, grad_candidate * reset], axis=1
                )
            )
            grad_state = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[-1]
            )

        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_hidden_proj = np.stack(grad_hidden_proj[::-1])
        grad_inputs = grad_input_proj.mT @ weights["input"]
        grad_weights = {
            "input": (grad_input_proj @ self.inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ self.states[:-1].mT).sum(axis=0),
            "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tn,tfn->f", grad_scores, self.outputs),
            "output": self.pooled @ grad_logits,
            "offset": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights, self.steps = weights, 0
        self.moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step."""
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
