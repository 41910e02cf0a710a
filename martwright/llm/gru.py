"""A gated recurrent unit (GRU) network over symbols, with a class-factored softmax.

The cell follows Cho et al. (2014) and the output layer follows Mikolov et al., "Extensions of
Recurrent Neural Network Language Model" (2011): the probability of a symbol is that of its class
times its probability within the class. Activation matrices have one column per text position.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np

from martwright.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
    slice_by_size,
)

# End-of-text symbol. As an input, it starts the next text and resets the hidden state to zero.
END = 0

_POSITIONS_PER_WINDOW = 12_000
# Logits up to this magnitude can be exponentiated and summed in float32 without a max shift.
_SAFE_LOGIT = 70


@dataclass(frozen=True)
class Layout:
    """The hidden size and class boundaries (each class's start offset, then the symbol count)."""

    hidden: int
    class_bounds: np.ndarray

    def shapes(self) -> list[tuple[int, int]]:
        """Return the weight matrix shapes. With ``hidden + 1`` columns, the last one is the bias."""
        dim = self.hidden
        n_symbols = int(self.class_bounds[-1])
        n_classes = len(self.class_bounds) - 1
        cell_shapes = [(dim, n_symbols), (3 * dim, dim + 1), (3 * dim, dim)]
        return [*cell_shapes, (n_classes, dim + 1), (n_symbols, dim + 1)]


class Network:
    """A GRU whose weight matrices are views of one flat array, updated and serialized together."""

    def __init__(self, layout: Layout, weights: np.ndarray | None = None):
        shapes = layout.shapes()
        offsets = lengths_to_offsets(np.array([math.prod(shape) for shape in shapes]))
        self.layout = layout
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        matrices = map(np.reshape, np.split(self.weights, offsets[1:-1]), shapes)
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_symbol,
        ) = matrices
        self.class_of = parent_indices(np.diff(layout.class_bounds)).astype(np.int16)

    @classmethod
    def from_counts(cls, layout: Layout, counts: np.ndarray, seed: int) -> "Network":
        """Initialize a network to predict the unigram distribution. Counts must be positive."""
        network = cls(layout)
        rng = np.random.default_rng(seed)
        for matrix in (network.embeddings, network.from_input, network.from_state):
            matrix[:] = rng.normal(0, layout.hidden**-0.5, matrix.shape)
        network.to_class[:, -1] = np.log(
            np.bincount(network.class_of, counts) / counts.sum()
        )
        network.to_symbol[:, -1] = np.log(counts / counts.sum())
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text. Every text must end with ``END``.

        Texts are batched longest first and processed one window of time steps at a time. Hidden
        states carry over between windows, so windowing does not affect the result.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        inputs = np.roll(symbols, 1)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        state = self.blank_state(len(lengths))
        totals = np.zeros(len(lengths))
        for steps in slice_by_size(batch_sizes, _POSITIONS_PER_WINDOW):
            seq_indices = concat_ranges(0, batch_sizes[steps])
            positions = (
                starts[seq_indices] + steps.start + parent_indices(batch_sizes[steps])
            )
            states, state = self._read(inputs[positions], batch_sizes[steps], state)
            log_probs = self._predict(states, symbols[positions])
            totals += np.bincount(order[seq_indices], log_probs, len(totals))
        return totals

    def blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.layout.hidden, batch_size), self.weights.dtype)

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final hidden state for a ``(n_steps, batch_size)`` window.

        The loss is the targets' negative log-likelihood. No gradient flows into the initial state.
        """
        dim, (n_steps, batch_size) = self.layout.hidden, inputs.shape
        gradient = Network(self.layout, np.zeros_like(self.weights))
        symbols, tape = inputs.ravel().astype(np.intp), []
        states, last_state = self._read(
            symbols, np.full(n_steps, batch_size), state, tape
        )
        d_states = np.empty_like(states[:dim])
        loss = -self._predict(states, targets.ravel(), gradient, d_states).sum()

        d_input_proj = np.empty((n_steps, 3 * dim, batch_size), states.dtype)
        d_state = self.blank_state(batch_size)
        recurrent_weights_t = self.from_state.T.copy()
        for d_proj in d_input_proj[::-1]:
            columns, state_mask, prev_state, gates, recurrent_term, candidate = (
                tape.pop()
            )
            d_gates = d_proj[: 2 * dim]
            d_candidate = d_proj[2 * dim :]
            d_state += d_states[:, columns]
            d_prev = d_state * gates[dim:]
            d_state -= d_prev
            d_state *= 1 - candidate * candidate
            np.multiply(d_state, recurrent_term, out=d_gates[:dim])
            np.multiply(d_prev, prev_state - candidate, out=d_gates[dim:])
            d_gates *= gates - 1
            # The reset gate scales the candidate's recurrent term but not its input term.
            np.multiply(d_state, gates[:dim], out=d_candidate)
            gradient.from_state += d_proj @ prev_state.T
            d_prev += recurrent_weights_t @ d_proj
            d_candidate[:], d_state = d_state, (
                d_prev if state_mask is None else d_prev * state_mask
            )

        embedded = (
            self._embed(symbols)
            .reshape(dim + 1, n_steps, batch_size)
            .transpose(1, 2, 0)
        )
        gradient.from_input += (d_input_proj @ embedded).sum(axis=0)
        d_embedded = np.empty((dim, n_steps, batch_size))
        d_embedded.transpose(1, 0, 2)[:] = (
            self.from_input[:, :dim].T.copy() @ d_input_proj
        )
        for row, d_row in zip(gradient.embeddings, d_embedded):
            row += np.bincount(symbols, d_row.ravel(), len(row))
        return loss, gradient.weights, last_state

    def _embed(self, symbols: np.ndarray) -> np.ndarray:
        embedded = np.ones((self.layout.hidden + 1, len(symbols)), self.weights.dtype)
        self.embeddings.take(symbols, axis=1, out=embedded[:-1], mode="clip")
        return embedded

    def _read(
        self,
        inputs: np.ndarray,
        batch_sizes: np.ndarray,
        state: np.ndarray,
        tape: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return all hidden states and the final state.

        Time step ``t`` advances only the first ``batch_sizes[t]`` sequences.
        """
        dim = self.layout.hidden
        input_proj = self.from_input @ self._embed(inputs)
        offsets = lengths_to_offsets(batch_sizes)
        states = np.ones((dim + 1, len(inputs)), input_proj.dtype)
        text_start_flags = np.logical_or.reduceat(inputs == END, offsets[:-1]).tolist()
        with np.errstate(over="ignore"):
            for columns, has_text_start in zip(iter_slices(offsets), text_start_flags):
                prev_state, state_mask = state[:, : columns.stop - columns.start], None
                if has_text_start:
                    state_mask = (inputs[columns] != END).astype(input_proj.dtype)
                    prev_state = prev_state * state_mask
                h_proj, x_proj = (
                    self.from_state @ prev_state,
                    input_proj[:, columns].copy(),
                )
                gates, recurrent_term, candidate = (
                    h_proj[: 2 * dim],
                    h_proj[2 * dim :],
                    x_proj[2 * dim :],
                )
                gates += x_proj[: 2 * dim]
                np.exp(gates, out=gates)
                gates += 1
                np.reciprocal(gates, out=gates)
                recurrent_term *= gates[:dim]
                candidate += recurrent_term
                np.tanh(candidate, out=candidate)
                state = prev_state - candidate
                state *= gates[dim:]
                state += candidate
                states[:dim, columns] = state
                if tape is not None:
                    tape.append(
                        (
                            columns,
                            state_mask,
                            prev_state,
                            gates,
                            recurrent_term,
                            candidate,
                        )
                    )
        return states, state

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: "Network | None" = None,
        d_states: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each target's log-probability, filling in the gradient buffers if provided."""
        classes = self.class_of[targets]
        bounds = self.layout.class_bounds
        # Hidden states lie in [-1, 1], so the weights alone bound the logits.
        max_logit = np.abs(np.vstack([self.to_class, self.to_symbol])).sum(axis=1).max()
        softmax = partial(
            _softmax, shift=max_logit > _SAFE_LOGIT, to_errors=gradient is not None
        )
        logits = self.to_class @ states
        log_probs = softmax(
            logits, classes * np.intp(len(classes)) + np.arange(len(classes))
        )
        if gradient is not None:
            gradient.to_class += logits @ states.T
            np.matmul(self.to_class[:, :-1].T, logits, out=d_states)

        # Only targets in multi-symbol classes need the second softmax, and only over their class.
        positions = np.flatnonzero((np.diff(bounds) > 1)[classes])
        positions = positions[np.argsort(classes[positions], kind="stable")]
        classes, counts = classes[positions], np.bincount(classes[positions])
        flat_indices = (targets[positions] - bounds[classes]) * counts[
            classes
        ] + concat_ranges(0, counts)
        grouped = states.take(positions, axis=1)
        symbol_log_probs = np.empty(len(positions), states.dtype)
        for rows, columns in zip(
            iter_slices(bounds), iter_slices(lengths_to_offsets(counts))
        ):
            weights = self.to_symbol[rows]
            class_states = grouped[:, columns]
            logits = weights @ class_states
            symbol_log_probs[columns] = softmax(logits, flat_indices[columns])
            if gradient is not None:
                np.matmul(logits, class_states.T, out=gradient.to_symbol[rows])
                np.matmul(weights[:, :-1].T, logits, out=class_states[:-1])
        log_probs[positions] += symbol_log_probs
        if gradient is not None:
            for d_row, d_grouped in zip(d_states, grouped):
                d_row[positions] += d_grouped
        return log_probs


class Trainer:
    """Trains a network in place using Adam and truncated backpropagation through time."""

    def __init__(self, network: Network, learning_rate: float, window: int):
        self.network = network
        self.learning_rate = learning_rate
        self.window = window
        self.mean, self.square = np.zeros((2, len(network.weights)), np.float32)
        self.updates = 0

    def learn(self, symbols: np.ndarray, batch_size: int) -> None:
        """Train on concatenated texts, split into ``batch_size`` parallel sequences.

        Each sequence carries its hidden state across windows.
        """
        shape = (batch_size, math.ceil(len(symbols) / batch_size))
        # Pad the last sequence by wrapping around to the start of the first.
        inputs, targets = (
            np.resize(stream, shape).T for stream in (np.roll(symbols, 1), symbols)
        )
        state = self.network.blank_state(batch_size)
        for start in range(0, len(inputs), self.window):
            steps = slice(start, start + self.window)
            _, gradient, state = self.network.backpropagate(
                inputs[steps], targets[steps], state
            )
            self._update(gradient / (batch_size * self.window))

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(1.0, np.linalg.norm(gradient))
        self.updates += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = (
            self.learning_rate
            * math.sqrt(1 - 0.99**self.updates)
            / (1 - 0.9**self.updates)
        )
        self.network.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-4)


def _softmax(
    logits: np.ndarray, chosen: np.ndarray, shift: bool, to_errors: bool
) -> np.ndarray:
    """Return the log-softmax of one entry per column, selected by the flat indices in ``chosen``.

    Overwrites ``logits``. If ``to_errors`` is set, it holds the loss gradient for each logit.
    """
    if shift:
        logits -= logits.max(axis=0)
    target_logits = logits.take(chosen)
    sum_exp = np.add.reduce(np.exp(logits, out=logits))
    if to_errors:
        logits /= sum_exp
        logits.ravel()[chosen] -= 1
    return target_logits - np.log(sum_exp)
