"""A small bidirectional LSTM that outputs one logit per sequence item, with backpropagation and Adam in NumPy.

Sequences are concatenated into one matrix and delimited by their lengths. Each timestep processes only the active
sequences, so shorter ones need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from bidloom.llm.arrays import lengths_to_offsets

_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class BiLstm:
    """A dense layer, an LSTM per direction, and an output layer over all three. Gate order is i, f, o, g."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> BiLstm:
        """Initialize a network with small random weights."""
        shapes = {"dense": (input_size, hidden_size), "read_out": (3 * hidden_size,)}
        shapes |= {
            f"{direction}_{part}": (hidden_size, 4 * hidden_size)
            for direction in _DIRECTIONS
            for part in ("input", "state")
        }
        weights = {
            name: rng.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        gate_bias = np.repeat(np.float32([0, 1, 0, 0]), hidden_size)
        return cls(
            weights
            | {f"{direction}_bias": gate_bias.copy() for direction in _DIRECTIONS}
        )

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``inputs``. Each depends on its entire sequence and on no other sequence."""
        dense = np.tanh(inputs @ self.weights["dense"])
        return (
            np.hstack(
                [
                    dense,
                    *(
                        self._run(direction, dense, lengths)
                        for direction in _DIRECTIONS
                    ),
                ]
            )
            @ self.weights["read_out"]
        )

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss. Items with a NaN label serve only as context."""
        dense = np.tanh(inputs @ self.weights["dense"])
        tapes = {direction: [] for direction in _DIRECTIONS}
        features = np.hstack(
            [
                dense,
                *(
                    self._run(direction, dense, lengths, tapes[direction])
                    for direction in _DIRECTIONS
                ),
            ]
        )
        d_logits = np.nan_to_num(
            _sigmoid(features @ self.weights["read_out"]) - labels
        ) / max(len(labels), 1)
        grads = {"read_out": d_logits @ features}
        d_dense, *d_states = np.split(
            np.outer(d_logits, self.weights["read_out"]), 3, axis=1
        )
        for direction, d_state in zip(_DIRECTIONS, d_states):
            d_preacts, prev_states = self._unroll(
                direction, tapes[direction], d_state, len(lengths)
            )
            grads[f"{direction}_input"], grads[f"{direction}_state"] = (
                dense.T @ d_preacts,
                prev_states.T @ d_preacts,
            )
            grads[f"{direction}_bias"] = d_preacts.sum(axis=0)
            d_dense = d_dense + d_preacts @ self.weights[f"{direction}_input"].T
        return grads | {"dense": inputs.T @ (d_dense * (1 - dense**2))}

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        steps: int,
        lr: float,
    ) -> BiLstm:
        """Train on (inputs, lengths, labels) batches using AdamW with linear learning rate decay."""
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches):
            for name, grad in self.gradients(*batch).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-7)
                )
                self.weights[name] -= (
                    lr * (1 - step / (steps + 1)) * (update + 0.05 * self.weights[name])
                )
        return self

    def _run(
        self,
        direction: str,
        dense: np.ndarray,
        lengths: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Compute the hidden states in one direction. ``tape`` records each step's activations for backpropagation."""
        hidden_size = dense.shape[1]
        input_proj = (
            dense @ self.weights[f"{direction}_input"]
            + self.weights[f"{direction}_bias"]
        )
        states = np.empty_like(dense)
        state = cell = np.zeros((len(lengths), hidden_size), dense.dtype)
        for rows in _iter_timesteps(lengths, direction):
            prev_state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            preacts = input_proj[rows] + prev_state @ self.weights[f"{direction}_state"]
            gates = _sigmoid(preacts[:, : 3 * hidden_size])
            candidate = np.tanh(preacts[:, 3 * hidden_size :])
            cell = (
                gates[:, :hidden_size] * candidate
                + gates[:, hidden_size : 2 * hidden_size] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            states[rows] = state = gates[:, 2 * hidden_size :] * tanh_cell
            if tape is not None:
                tape.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
        return states

    def _unroll(
        self, direction: str, tape: list, d_states: np.ndarray, n_sequences: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time. Return each item's gate pre-activation gradients and previous hidden state."""
        n_items, hidden_size = d_states.shape
        d_preacts = np.zeros((n_items, 4 * hidden_size), d_states.dtype)
        prev_states = np.zeros_like(d_states)
        d_state_next, d_cell_next = np.zeros(
            (2, n_sequences, hidden_size), d_states.dtype
        )
        for rows, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(tape):
            n_active = len(rows)
            d_state = d_states[rows] + d_state_next[:n_active]
            d_cell = (
                d_state * gates[:, 2 * hidden_size :] * (1 - tanh_cell**2)
                + d_cell_next[:n_active]
            )
            d_gates = (
                np.hstack([d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell])
                * gates
                * (1 - gates)
            )
            grad = np.hstack(
                [d_gates, d_cell * gates[:, :hidden_size] * (1 - candidate**2)]
            )
            d_preacts[rows], prev_states[rows] = grad, prev_state
            d_state_next[:n_active] = grad @ self.weights[f"{direction}_state"].T
            d_cell_next[:n_active] = d_cell * gates[:, hidden_size : 2 * hidden_size]
        return d_preacts, prev_states


def _iter_timesteps(lengths: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield each timestep's row indices. Longer sequences come first, so the active ones always form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    starts, stride = (
        (offsets[:-1][order], 1)
        if direction == "forward"
        else (offsets[1:][order] - 1, -1)
    )
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, n_active in enumerate(active_counts):
        yield starts[:n_active] + stride * step


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
