"""A small bidirectional LSTM in NumPy for binary sequence labelling.

Sequences are concatenated into one matrix without padding. Each time step processes both directions
of all active sequences as a single batch.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_DIRECTIONS = np.array([[0], [1]])
_SEQUENCE_BATCH_SIZE = 32


class Example(NamedTuple):
    """A training sequence with one feature row and one label (1, 0, or NaN if unknown) per element."""

    features: np.ndarray
    labels: np.ndarray


class _Step(NamedTuple):
    rows: np.ndarray
    state: np.ndarray
    memory: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    squashed: np.ndarray


class BiLstm(NamedTuple):
    """An embedding layer, one LSTM per direction, and a linear readout over the embedding and both hidden states."""

    embedding: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray

    @classmethod
    def initial(
        cls, num_features: int, units: int, rng: np.random.Generator
    ) -> "BiLstm":
        shapes = [
            (num_features, units),
            (2, units, 4 * units),
            (2, units, 4 * units),
            (2, 1, 4 * units),
            (3 * units,),
        ]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row of ``features``, which holds sequences of the given lengths."""
        return self._forward(features, lengths) @ self.readout

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute gradients of the cross-entropy loss summed over known labels, using backpropagation through time."""
        units, cache = self.embedding.shape[1], []
        outputs = self._forward(features, lengths, cache)
        d_logits = np.nan_to_num(_sigmoid(outputs @ self.readout) - labels)
        embedded = outputs[:, :units]
        d_outputs = d_logits[None, :, None] * self.readout.reshape(3, 1, units)

        d_gates = np.zeros((2, len(features), 4 * units), outputs.dtype)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), units), outputs.dtype
        )
        d_recurrent = np.zeros_like(self.recurrent)
        for step in reversed(cache):
            num_active = step.rows.shape[1]
            input_gate, forget_gate, output_gate = _split_gates(step.gates)
            d_hidden = (
                d_outputs[_DIRECTIONS + 1, step.rows] + d_hidden_next[:, :num_active]
            )
            d_cell = d_cell_next[:, :num_active] + d_hidden * output_gate * (
                1 - step.squashed**2
            )
            d_step = np.concatenate(
                [
                    d_cell * step.candidate,
                    d_cell * step.memory,
                    d_hidden * step.squashed,
                    d_cell * input_gate,
                ],
                axis=2,
            ) * np.concatenate(
                [step.gates * (1 - step.gates), 1 - step.candidate**2], axis=2
            )
            d_gates[_DIRECTIONS, step.rows] = d_step
            d_recurrent += step.state.mT @ d_step
            d_hidden_next[:, :num_active], d_cell_next[:, :num_active] = (
                d_step @ self.recurrent.mT,
                d_cell * forget_gate,
            )

        d_embedded = (d_outputs[0] + (d_gates @ self.inputs.mT).sum(axis=0)) * (
            1 - embedded**2
        )
        d_bias = d_gates.sum(axis=1, keepdims=True)
        return BiLstm(
            features.T @ d_embedded,
            embedded.T @ d_gates,
            d_recurrent,
            d_bias,
            d_logits @ outputs,
        )

    def _forward(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        cache: list[_Step] | None = None,
    ) -> np.ndarray:
        embedded = np.tanh(features @ self.embedding)
        units = embedded.shape[1]
        input_projection = embedded @ self.inputs + self.gate_bias
        hidden_states = np.zeros((2, *embedded.shape), embedded.dtype)
        hidden = cell = np.zeros((2, len(lengths), units), embedded.dtype)

        # Sort by descending length so the active sequences always form a prefix of the batch.
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[order]
        start_rows = np.stack([ends - lengths[order], ends - 1])
        strides = np.array([[1], [-1]])
        for t, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        ):
            rows = start_rows[:, :num_active] + t * strides
            hidden = hidden[:, :num_active]
            cell = cell[:, :num_active]
            preactivations = (
                input_projection[_DIRECTIONS, rows] + hidden @ self.recurrent
            )
            gates = _sigmoid(preactivations[..., :-units])
            candidate = np.tanh(preactivations[..., -units:])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            new_cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(new_cell)
            if cache is not None:
                cache.append(_Step(rows, hidden, cell, gates, candidate, cell_tanh))
            hidden, cell = output_gate * cell_tanh, new_cell
            hidden_states[_DIRECTIONS, rows] = hidden
        return np.hstack([embedded, *hidden_states])


def train(
    examples: Sequence[Example], units: int = 24, steps: int = 500, seed: int = 0
) -> BiLstm:
    """Train with Adam on length-bucketed mini-batches, decaying the learning rate linearly towards zero."""
    rng = np.random.default_rng(seed)
    model = BiLstm.initial(examples[0].features.shape[1], units, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    lengths = np.array([len(example.labels) for example in examples])
    batches = []
    for step in range(1, steps + 1):
        if not batches:
            order = np.argsort(lengths * rng.uniform(0.6, 1.4, len(lengths)))
            batches = np.array_split(order, -(-len(order) // _SEQUENCE_BATCH_SIZE))
        batch_indices = batches.pop(rng.integers(len(batches)))
        features, labels = map(
            np.concatenate, zip(*(examples[i] for i in batch_indices))
        )
        gradients = model.gradients(features, lengths[batch_indices], labels)
        scale = 1 / max(
            len(batch_indices),
            math.sqrt(sum(float((gradient**2).sum()) for gradient in gradients)),
        )
        learning_rate = 0.02 * (1 - step / (steps + 1))
        for weights, gradient, m, v in zip(
            model, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient * scale - m)
            v += 0.01 * ((gradient * scale) ** 2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    units = gates.shape[-1] // 3
    return gates[..., :units], gates[..., units:-units], gates[..., -units:]
