"""A bidirectional LSTM in NumPy for binary classification of each element of a sequence.

Sequences are packed instead of padded: time step `t` processes the t-th element of all sequences
that are long enough, so one very long sequence does not multiply the work for the others.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from climatally.llm.arrays import lengths_to_offsets, element_row_indices, span_indices
from climatally.llm.learning import ModelWeights, sigmoid

_DIRECTION_INDEX = np.arange(2)[:, None]


@dataclass(frozen=True)
class _ForwardCache:
    """Forward-pass values cached for backpropagation. A leading axis of size 2 is the direction."""

    order: np.ndarray
    steps: list[tuple[int, int]]
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    scores: np.ndarray


class BiLSTM:
    """A dense layer, one LSTM layer in each direction, and a logistic output over both."""

    def __init__(
        self, n_features: int, width: int, random: np.random.Generator
    ) -> None:
        shapes = {
            "embed": (n_features, width),
            "input": (2, width, 4 * width),
            "recurrent": (2, width, 4 * width),
            "output": (2, width, 1),
        }
        weights = {
            name: random.normal(0, size[-2] ** -0.5, size)
            for name, size in shapes.items()
        }
        weights |= {"embed_bias": np.zeros(width), "output_bias": np.zeros(1)}
        # Gate order: input, forget, output, candidate. A forget bias of 1 helps retain cell state.
        weights["gate_bias"] = np.tile(np.repeat([0, 1, 0, 0], width), (2, 1, 1))
        self.weights: ModelWeights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict a probability for each row of `features`, which holds concatenated sequences."""
        return sigmoid(self._forward(features, lengths).scores)

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> ModelWeights:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        cache = self._forward(features, lengths)
        weights = self.weights
        d_logits = (sigmoid(cache.scores) - labels) / len(labels)
        packed_d_logits = d_logits[cache.order][:, :, None]
        d_states = packed_d_logits * weights["output"].mT
        d_cells = np.zeros_like(cache.cells)
        d_gates = np.empty_like(cache.gates)
        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        tanh_cells = np.tanh(cache.cells)
        prev_cells = _previous_step_values(cache.cells, cache.steps)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        local_grads = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                prev_cells * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        for step, (start, end) in reversed(list(enumerate(cache.steps))):
            curr = np.s_[:, start:end]
            d_cell = d_cells[curr] + d_states[curr] * d_state_d_cell[curr]
            d_gates[curr] = (
                np.concatenate([d_cell, d_cell, d_states[curr], d_cell], 2)
                * local_grads[curr]
            )
            if step:
                prev_start = cache.steps[step - 1][0]
                prev = np.s_[:, prev_start : prev_start + end - start]
                d_cells[prev] = d_cell * forget_gate[curr]
                d_states[prev] += d_gates[curr] @ weights["recurrent"].mT
        d_embedded = _unpack_and_sum(d_gates @ weights["input"].mT, cache.order) * (
            1 - cache.embedded**2
        )
        return {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": cache.embedded[cache.order].mT @ d_gates,
            "recurrent": _previous_step_values(cache.states, cache.steps).mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": cache.states.mT @ packed_d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, features: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        weights, (order, steps) = self.weights, _build_packing_order(lengths)
        embedded = np.tanh(features @ weights["embed"] + weights["embed_bias"])
        width = embedded.shape[1]
        gates = embedded[order] @ weights["input"] + weights["gate_bias"]
        cells, states = np.empty((2, 2, *embedded.shape), embedded.dtype)
        cell = state = np.zeros((2, len(lengths), width), embedded.dtype)
        for start, end in steps:
            step_gates = gates[:, start:end]
            step_gates += state[:, : end - start] @ weights["recurrent"]
            step_gates[..., :-width] = sigmoid(step_gates[..., :-width])
            step_gates[..., -width:] = np.tanh(step_gates[..., -width:])
            input_gate, forget_gate, output_gate, candidate = (
                step_gates[..., n * width : (n + 1) * width] for n in range(4)
            )
            cells[:, start:end] = cell = (
                forget_gate * cell[:, : end - start] + input_gate * candidate
            )
            states[:, start:end] = state = output_gate * np.tanh(cell)
        logits = (
            _unpack_and_sum(states @ weights["output"], order)[:, 0]
            + weights["output_bias"]
        )
        return _ForwardCache(order, steps, embedded, gates, cells, states, logits)


def _build_packing_order(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the packed row order for each direction and the (start, end) range of each step."""
    offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step = element_row_indices(batch_sizes)
    sequence = longest_first[span_indices(np.zeros_like(batch_sizes), batch_sizes)]
    order = np.stack([offsets[sequence] + step, offsets[sequence + 1] - 1 - step])
    return order, list(pairwise(lengths_to_offsets(batch_sizes).tolist()))


def _unpack_and_sum(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Restore the input row order and sum over both directions."""
    unpacked = np.empty_like(values)
    unpacked[_DIRECTION_INDEX, order] = values
    return unpacked.sum(axis=0)


def _previous_step_values(
    values: np.ndarray, steps: list[tuple[int, int]]
) -> np.ndarray:
    starts, ends = np.array(steps).T
    prev_values = np.zeros_like(values)
    prev_values[:, ends[0] :] = values[
        :, span_indices(starts[:-1], (ends - starts)[1:])
    ]
    return prev_values
