"""A GRU language model with a class-factored softmax (Cho et al., 2014; Goodman, 2001).

Symbol ``s`` is member ``s % members`` of class ``s // members``, and its probability is
``P(class) * P(member | class)``. Each prediction therefore needs ``classes + members`` logits, not their product.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# End-of-document symbol. As an input, it starts the next document from a zero hidden state.
END = 0

_SCORING_WINDOW = 8_192
_MAX_LOGIT_WEIGHT = 2.0


class Weights(NamedTuple):
    """Views into the flat weight vector. Gate order is update, reset, candidate; output biases are in the last row."""

    embedding: np.ndarray
    from_input: np.ndarray
    gate_bias: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


@dataclass(frozen=True)
class Gru:
    """The GRU architecture. Weights are passed as one flat float32 vector, which is easy to serialize and average."""

    classes: int = 64
    members: int = 32
    hidden: int = 24

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    def _shapes(self) -> list[tuple[int, ...]]:
        dim = self.hidden
        gate_shapes = [(3, dim, dim), (3, 1, dim), (3, dim, dim)]
        return [
            (self.symbols, dim),
            *gate_shapes,
            (dim + 1, self.classes),
            (self.classes, dim + 1, self.members),
        ]

    def unpack(self, flat: np.ndarray) -> Weights:
        parts = np.split(
            flat, np.cumsum([np.prod(shape) for shape in self._shapes()])[:-1]
        )
        return Weights(
            *[
                part.reshape(shape)
                for part, shape in zip(parts, self._shapes(), strict=True)
            ]
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return random initial weights that predict exactly the given unigram distribution in every context."""
        flat = np.zeros(sum(np.prod(shape) for shape in self._shapes()), np.float32)
        weights = self.unpack(flat)
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, 0.1, weights.embedding.shape)
        for matrix in (weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, 0.5 / np.sqrt(self.hidden), matrix.shape)
        # Spread update-gate biases from short to long timescales, so some units can retain language or topic.
        weights.gate_bias[0] = np.linspace(-1, 3, self.hidden)
        freq_by_class = frequencies.reshape(self.classes, self.members)
        weights.to_class[-1] = np.log(freq_by_class.sum(axis=1) / freq_by_class.sum())
        weights.to_member[:, -1] = np.log(
            freq_by_class / freq_by_class.sum(axis=1, keepdims=True)
        )
        return flat

    def log_likelihoods(
        self, flat: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-likelihood of each full document ``symbols[offsets[i]:offsets[i + 1]]``.

        Documents are batched in descending length order, and hidden states carry over between scoring windows.
        """
        weights = self.unpack(flat)
        lengths = np.diff(offsets)
        gate_inputs = weights.embedding @ weights.from_input + weights.gate_bias
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0)), "left"
        ).tolist()
        starts = offsets[order]
        totals = np.zeros(len(lengths))
        state = np.zeros((len(order), self.hidden), flat.dtype)
        previous = np.full(len(order), END)
        window = []
        size = 0
        doc_indices = np.arange(len(order))
        for t, batch_size in enumerate(batch_sizes):
            state = _forward_step(
                weights,
                gate_inputs.take(previous[:batch_size], axis=1),
                state[:batch_size],
            )[0]
            previous = symbols[starts[:batch_size] + t]
            window.append((state, previous, doc_indices[:batch_size]))
            size += batch_size
            if size >= _SCORING_WINDOW or t == len(batch_sizes) - 1:
                states, targets, target_docs = map(
                    np.concatenate, zip(*window, strict=True)
                )
                softmax = _HierarchicalSoftmax(weights, states, targets)
                totals += np.bincount(
                    target_docs[softmax.order], softmax.log_probabilities(), len(totals)
                )
                window, size = [], 0
        return totals[np.argsort(order)]

    def gradient(
        self,
        flat: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over one (time, batch) window, and the final hidden state.

        Backpropagation is truncated at the start of the window: no gradient flows through the initial state.
        """
        weights = self.unpack(flat)
        flat_grad = np.zeros_like(flat)
        grads, (seq_len, batch_size), dim = (
            self.unpack(flat_grad),
            inputs.shape,
            self.hidden,
        )
        embedded = weights.embedding[inputs.ravel()]
        gate_inputs = (embedded @ weights.from_input + weights.gate_bias).reshape(
            3, seq_len, batch_size, dim
        )
        doc_starts = [np.flatnonzero(row == END) for row in inputs]
        prev_states, activations = [], []
        for t in range(seq_len):
            state = state.copy()
            state[doc_starts[t]] = 0
            prev_states.append(state)
            activations.append(_forward_step(weights, gate_inputs[:, t], state))
            state = activations[-1][0]

        softmax = _HierarchicalSoftmax(
            weights, np.concatenate([step[0] for step in activations]), targets.ravel()
        )
        d_output = softmax.backpropagate(grads).reshape(seq_len, batch_size, dim)
        d_gates = np.empty_like(gate_inputs)
        d_candidate = np.empty_like(d_output)
        recurrent_weights_t = np.ascontiguousarray(
            weights.from_state.transpose(0, 2, 1)
        )
        d_carry = 0
        for t in reversed(range(seq_len)):
            next_state, (update, reset), candidate, recurrent = activations[t]
            d_state = d_output[t] + d_carry
            d_skip = d_state * update
            d_state -= d_skip
            np.multiply(d_state, next_state - candidate, out=d_gates[0, t])
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate[t])
            np.multiply(d_candidate[t], reset, out=d_gates[2, t])
            np.multiply(d_gates[2, t], recurrent * (1 - reset), out=d_gates[1, t])
            d_carry = d_skip + (d_gates[:, t] @ recurrent_weights_t).sum(axis=0)
            d_carry[doc_starts[t]] = 0

        d_gates = d_gates.reshape(3, -1, dim)
        grads.from_state[:] = np.concatenate(prev_states).T @ d_gates
        d_gates[2] = d_candidate.reshape(-1, dim)
        grads.from_input[:] = embedded.T @ d_gates
        grads.gate_bias[:] = np.ones((1, inputs.size), flat.dtype) @ d_gates
        d_embedded = (d_gates @ weights.from_input.transpose(0, 2, 1)).sum(axis=0)
        order = np.argsort(
            inputs.ravel().astype(np.uint16 if self.symbols <= 2**16 else np.int64),
            kind="stable",
        )
        group_starts = np.flatnonzero(np.diff(inputs.ravel()[order], prepend=-1))
        grads.embedding[inputs.ravel()[order[group_starts]]] = np.add.reduceat(
            d_embedded[order], group_starts
        )
        return flat_grad / inputs.size, state


class Trainer:
    """Trains a GRU on symbol streams using truncated backpropagation through time and Adam."""

    def __init__(
        self,
        network: Gru,
        weights: np.ndarray,
        rate: float,
        lanes: int,
        window: int = 16,
    ):
        self.network = network
        self.weights = weights.copy()
        self.rate = rate
        self.lanes, self.window = lanes, window
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated documents, split into a batch of ``lanes`` stateful sequences."""
        shape = (self.lanes, -(-len(symbols) // self.lanes))
        inputs, targets = (
            np.resize(stream, shape).T for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.lanes, self.network.hidden), np.float32)
        for start in range(0, len(inputs), self.window):
            timesteps = slice(start, start + self.window)
            gradient, state = self.network.gradient(
                self.weights, inputs[timesteps], targets[timesteps], state
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        gradient /= max(float(np.linalg.norm(gradient)), 1.0)
        # The epsilon keeps the moment estimates of unused weights from decaying into subnormal floats, which are slow.
        gradient += 1e-12
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self.rate * (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
        # Hidden states lie in [-1, 1], so clipping the output weights prevents overflow in the softmax.
        weights = self.network.unpack(self.weights)
        for matrix in (weights.to_class[:-1], weights.to_member[:, :-1]):
            np.clip(matrix, -_MAX_LOGIT_WEIGHT, _MAX_LOGIT_WEIGHT, out=matrix)


def _forward_step(
    weights: Weights, gate_inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state and, for backpropagation, both gates, the candidate and its recurrent term."""
    recurrent = state @ weights.from_state
    gates = np.tanh((gate_inputs[:2] + recurrent[:2]) * 0.5) * 0.5 + 0.5
    candidate = np.tanh(gate_inputs[2] + gates[1] * recurrent[2])
    return candidate + gates[0] * (state - candidate), gates, candidate, recurrent[2]


class _HierarchicalSoftmax:
    """Class and member softmaxes for a batch of states. Rows are sorted by target class for one matmul per class."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        class_size = weights.to_member.shape[2]
        self.weights = weights
        self.order = np.argsort(
            (targets // class_size).astype(np.uint16), kind="stable"
        )
        self.targets = np.divmod(targets[self.order], class_size)
        self.states = np.ones((len(states), states.shape[1] + 1), states.dtype)
        self.states[:, :-1] = states[self.order]
        class_offsets = np.searchsorted(
            self.targets[0], np.arange(len(weights.to_member) + 1)
        ).tolist()
        self.runs = [
            (class_id, slice(start, end))
            for class_id, (start, end) in enumerate(
                zip(class_offsets, class_offsets[1:], strict=False)
            )
            if end > start
        ]
        member_logits = np.empty((len(states), class_size), states.dtype)
        for class_id, rows in self.runs:
            np.dot(
                self.states[rows], weights.to_member[class_id], out=member_logits[rows]
            )
        self.odds = [
            np.exp(logits, out=logits)
            for logits in (self.states @ weights.to_class, member_logits)
        ]
        self.sums = [
            exp_logits @ np.ones(exp_logits.shape[1], exp_logits.dtype)
            for exp_logits in self.odds
        ]

    def log_probabilities(self) -> np.ndarray:
        rows = np.arange(len(self.states))
        return sum(
            np.log(exp_logits[rows, target] / normalizer)
            for exp_logits, normalizer, target in zip(
                self.odds, self.sums, self.targets, strict=True
            )
        )

    def backpropagate(self, grads: Weights) -> np.ndarray:
        """Write the output-layer gradients to ``grads`` and return the hidden-state gradients in input order."""
        for exp_logits, normalizer, target in zip(
            self.odds, self.sums, self.targets, strict=True
        ):
            exp_logits /= normalizer[:, None]
            exp_logits[np.arange(len(exp_logits)), target] -= 1
        d_class_logits, d_member_logits = self.odds
        grads.to_class[:] = self.states.T @ d_class_logits
        d_sorted_states = d_class_logits @ self.weights.to_class[:-1].T
        for class_id, rows in self.runs:
            np.dot(
                self.states[rows].T,
                d_member_logits[rows],
                out=grads.to_member[class_id],
            )
            d_sorted_states[rows] += (
                d_member_logits[rows] @ self.weights.to_member[class_id, :-1].T
            )
        d_states = np.empty_like(d_sorted_states)
        d_states[self.order] = d_sorted_states
        return d_states
