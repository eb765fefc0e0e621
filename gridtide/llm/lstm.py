"""A small bidirectional LSTM in NumPy for binary sequence labelling.

A batch is a feature matrix of concatenated sequences plus an array of their lengths. Each timestep
advances only the sequences that are still active, so no padding or truncation is needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np

Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class BiLstm:
    """An embedding layer, forward and backward LSTMs, and a linear output layer over all three."""

    def __init__(
        self, n_inputs: int, width: int = 24, seed: int = 0, dtype: type = np.float32
    ):
        rng = np.random.default_rng(seed)
        weights = {
            "embed": rng.normal(0, 0.05, (n_inputs, width)),
            "embed_bias": np.zeros(width),
            "input": rng.normal(0, width**-0.5, (2, width, 4 * width)),
            "recurrent": rng.normal(0, 0.5 * width**-0.5, (2, width, 4 * width)),
            "gate_bias": np.zeros((2, 4 * width)),
            "out": rng.normal(0, 0.1, 3 * width),
            "out_bias": np.zeros(1),
        }
        self.width = width
        self.weights = {name: value.astype(dtype) for name, value in weights.items()}

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit of each input row, given its whole sequence."""
        return self._read_out(self._states(inputs, lengths, tapes=None))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean binary cross-entropy, ignoring rows labelled -1."""
        tapes = ([], [])
        width = self.width
        weights = self.weights
        states = self._states(inputs, lengths, tapes)
        is_labelled = labels >= 0
        d_logits = (sigmoid(self._read_out(states)) - labels) * is_labelled
        d_logits = (d_logits / max(is_labelled.sum(), 1)).astype(states.dtype)
        grads = {name: np.zeros_like(value) for name, value in weights.items()}
        grads["out"], grads["out_bias"] = d_logits @ states, d_logits.sum(keepdims=True)

        embedded = states[:, :width]
        d_embedded, *d_hidden = np.hsplit(np.outer(d_logits, weights["out"]), 3)
        for direction, tape in enumerate(tapes):
            d_gates, grads["recurrent"][direction] = self._unroll(
                direction, tape, d_hidden[direction]
            )
            grads["input"][direction], grads["gate_bias"][direction] = (
                embedded.T @ d_gates,
                d_gates.sum(0),
            )
            d_embedded = d_embedded + d_gates @ weights["input"][direction].T
        d_embedded *= 1 - embedded**2
        grads["embed"], grads["embed_bias"] = inputs.T @ d_embedded, d_embedded.sum(0)
        return grads

    def fit(self, batches: Iterable[Batch], learning_rate: float = 0.02) -> None:
        """Take one Adam step per (inputs, lengths, labels) batch, with learning rate decay."""
        first_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step, batch in enumerate(batches, 1):
            step_size = (
                learning_rate
                / (1 + step / 100)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return states @ self.weights["out"] + self.weights["out_bias"]

    def _states(
        self, inputs: np.ndarray, lengths: np.ndarray, tapes: tuple | None
    ) -> np.ndarray:
        """Return each row's embedding concatenated with its forward and backward hidden states."""
        width, weights = self.width, self.weights
        embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        outputs = np.zeros((2, *embedded.shape), embedded.dtype)
        for direction in (0, 1):
            projected = (
                embedded @ weights["input"][direction] + weights["gate_bias"][direction]
            )
            hidden = cell = np.zeros((len(lengths), width), embedded.dtype)
            for rows in _iter_step_indices(lengths, backwards=bool(direction)):
                h_prev = hidden[: len(rows)]
                c_prev = cell[: len(rows)]
                preact = projected[rows] + h_prev @ weights["recurrent"][direction]
                gates = sigmoid(preact[:, : 3 * width])
                candidate = np.tanh(preact[:, 3 * width :])
                i_gate = gates[:, :width]
                f_gate = gates[:, width:-width]
                o_gate = gates[:, -width:]
                cell = i_gate * candidate + f_gate * c_prev
                tanh_cell = np.tanh(cell)
                outputs[direction, rows] = hidden = o_gate * tanh_cell
                if tapes:
                    tapes[direction].append(
                        (
                            rows,
                            h_prev,
                            c_prev,
                            i_gate,
                            f_gate,
                            o_gate,
                            candidate,
                            tanh_cell,
                        )
                    )
        return np.hstack([embedded, *outputs])

    def _unroll(
        self, direction: int, tape: list, d_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time, returning the gate and recurrent weight gradients."""
        recurrent = self.weights["recurrent"][direction]
        d_gates = np.zeros((len(d_outputs), 4 * self.width), d_outputs.dtype)
        h_prev_all = np.zeros_like(d_outputs)
        d_hidden_next, d_cell_next = np.zeros(
            (2, len(tape[0][0]), self.width), d_outputs.dtype
        )
        for (
            rows,
            h_prev,
            c_prev,
            i_gate,
            f_gate,
            o_gate,
            candidate,
            tanh_cell,
        ) in reversed(tape):
            n = len(rows)
            d_hidden = d_outputs[rows] + d_hidden_next[:n]
            d_cell = d_hidden * o_gate * (1 - tanh_cell**2) + d_cell_next[:n]
            d_preact = np.hstack(
                [
                    d_cell * candidate * i_gate * (1 - i_gate),
                    d_cell * c_prev * f_gate * (1 - f_gate),
                    d_hidden * tanh_cell * o_gate * (1 - o_gate),
                    d_cell * i_gate * (1 - candidate**2),
                ]
            )
            d_gates[rows], h_prev_all[rows] = d_preact, h_prev
            d_hidden_next[:n], d_cell_next[:n] = d_preact @ recurrent.T, d_cell * f_gate
        return d_gates, h_prev_all.T @ d_gates


def _iter_step_indices(lengths: np.ndarray, backwards: bool) -> Iterator[np.ndarray]:
    """Yield the row indices for each timestep, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    sizes = lengths[order]
    n_active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    for step, n in enumerate(n_active):
        yield ends[:n] - 1 - step if backwards else ends[:n] - sizes[:n] + step
