"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Arrays have shape (step, feature, window), so each time step is one matrix product over a batch of windows. Gates use
the inverse square root unit (ISRU), x / sqrt(1 + x * x), which is shaped like tanh but much cheaper to compute.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from ordermill.llm.arrays import code_points
from ordermill.llm.pii.patterns import KINDS, Span

# BIO tagging: 0 is outside any span. For kind k, 2k + 1 is the begin tag and 2k + 2 is the inside tag.
NUM_TAGS = 1 + 2 * len(KINDS)

# Letters are lowercased. Digits, whitespace and non-ASCII characters each collapse to a single symbol.
_SYMBOLS = np.array(
    [
        ord("0" if c.isdigit() else " " if c.isspace() else c.lower())
        for c in map(chr, range(128))
    ]
)
PADDING = ord(" ")


def encode_symbols(text: str) -> np.ndarray:
    return _SYMBOLS.astype(np.uint8).take(code_points(text), mode="clip")


def spans_to_tags(length: int, spans: Sequence[Span]) -> np.ndarray:
    tags = np.zeros(length, np.uint8)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start : min(start + 1, end)] -= 1
    return tags


class Network(NamedTuple):
    """BiLSTM-CRF weights. ``gates`` and ``outputs`` hold one matrix per direction."""

    embedding: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, embedding_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> Self:
        """Create a randomly initialised network.

        The rows of ``gates`` are input, forget, output and candidate; its columns are hidden, bias and embedding.
        """
        gates = rng.normal(0, 0.2, (2, 4 * hidden_dim, hidden_dim + 1 + embedding_dim))
        gates[:, hidden_dim : 2 * hidden_dim, hidden_dim] = np.linspace(
            0, 1.5, hidden_dim
        )
        outputs = rng.normal(0, 0.2, (2, NUM_TAGS, hidden_dim + 1))
        params = (
            rng.normal(0, 1, (embedding_dim, len(_SYMBOLS))),
            gates,
            outputs,
            np.zeros((NUM_TAGS, NUM_TAGS)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def emissions(
        self, symbols: np.ndarray, caches: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Compute tag scores at each (step, window). If given, ``caches`` store activations for :meth:`gradients`."""
        (seq_len, batch_size), hidden_dim = symbols.shape, self.outputs.shape[2] - 1
        scores = np.zeros((seq_len, NUM_TAGS, batch_size), self.gates.dtype)
        for direction, steps in enumerate((range(seq_len), reversed(range(seq_len)))):
            inputs = np.zeros((self.gates.shape[2], batch_size), scores.dtype)
            inputs[hidden_dim] = 1
            cell = np.zeros((hidden_dim, batch_size), scores.dtype)
            for step in steps:
                self.embedding.take(
                    symbols[step], axis=1, out=inputs[hidden_dim + 1 :], mode="clip"
                )
                gates = _isru(self.gates[direction] @ inputs)
                gates[: 3 * hidden_dim] += 1
                gates[: 3 * hidden_dim] *= 0.5
                in_gate, forget_gate, out_gate, candidate = gates.reshape(
                    4, hidden_dim, batch_size
                )
                prev_cell = cell
                cell = forget_gate * cell + in_gate * candidate
                cell_act = _isru(cell)
                if caches:
                    caches[direction].append(
                        (step, inputs.copy(), gates, prev_cell, cell_act)
                    )
                np.multiply(out_gate, cell_act, out=inputs[:hidden_dim])
                scores[step] += self.outputs[direction] @ inputs[: hidden_dim + 1]
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Self]:
        """Compute the mean loss per window and its gradients using backpropagation through time.

        The loss is the CRF negative log-likelihood plus a per-character cross-entropy. The second term encourages
        confident emission scores on ordinary text, so most of it can skip Viterbi decoding.
        """
        caches = [], []
        scores = self.emissions(symbols, caches)
        targets = (tags[:, None] == np.arange(NUM_TAGS)[:, None]).astype(scores.dtype)
        crf_loss, crf_grads, transition_grads = _crf_loss_and_gradients(
            scores, self.transitions, targets
        )
        char_loss, char_grads, _ = _crf_loss_and_gradients(
            scores, np.zeros_like(self.transitions), targets
        )
        d_scores = (crf_grads + char_grads).astype(scores.dtype)

        hidden_dim = self.outputs.shape[2] - 1
        batch_size = symbols.shape[1]
        grads = Network(*(np.zeros_like(param) for param in self[:3]), transition_grads)
        d_embedded = np.zeros((len(self.embedding), *symbols.shape), scores.dtype)
        for direction, cache in enumerate(caches):
            d_hidden = d_cell = np.zeros((hidden_dim, batch_size), scores.dtype)
            grads.outputs[direction, :, hidden_dim] = d_scores.sum(axis=(0, 2))
            for step, inputs, gates, prev_cell, cell_act in reversed(cache):
                in_gate, forget_gate, out_gate, candidate = gates.reshape(
                    4, hidden_dim, batch_size
                )
                grads.outputs[direction, :, :hidden_dim] += (
                    d_scores[step] @ (out_gate * cell_act).T
                )
                d_hidden = (
                    d_hidden
                    + self.outputs[direction, :, :hidden_dim].T @ d_scores[step]
                )
                d_cell = d_cell + d_hidden * out_gate * _isru_derivative(cell_act)
                d_gates = np.concatenate(
                    [
                        d_cell * candidate,
                        d_cell * prev_cell,
                        d_hidden * cell_act,
                        d_cell * in_gate,
                    ]
                )
                d_gates[: 3 * hidden_dim] *= (
                    _isru_derivative(2 * gates[: 3 * hidden_dim] - 1) / 2
                )
                d_gates[3 * hidden_dim :] *= _isru_derivative(candidate)
                grads.gates[direction] += d_gates @ inputs.T
                d_inputs = self.gates[direction].T @ d_gates
                d_embedded[:, step] += d_inputs[hidden_dim + 1 :]
                d_hidden = d_inputs[:hidden_dim]
                d_cell = d_cell * forget_gate
        grads.embedding[:] = [
            np.bincount(symbols.ravel(), row.ravel(), len(_SYMBOLS))
            for row in d_embedded
        ]
        return (crf_loss + char_loss) / batch_size, Network(
            *(grad / batch_size for grad in grads)
        )


def _isru(values: np.ndarray) -> np.ndarray:
    norms = values * values
    norms += 1
    return np.divide(values, np.sqrt(norms, out=norms), out=norms)


def _isru_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`_isru` from its output."""
    complement = np.abs(1 - activations * activations)
    return complement * np.sqrt(complement)


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of one-hot ``targets`` and its gradients for scores and transitions.

    Uses the scaled forward-backward algorithm.
    """
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for step in range(len(exp_scores)):
        if step:
            alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(axis=0)
        alpha[step] /= scales[step]
    exp_scores /= scales
    for step in reversed(range(1, len(exp_scores))):
        beta[step - 1] = exp_transitions @ (exp_scores[step] * beta[step])

    expected_counts = exp_transitions * np.tensordot(
        alpha[:-1], exp_scores[1:] * beta[1:], ([0, 2], [0, 2])
    )
    observed_counts = np.tensordot(targets[:-1], targets[1:], ([0, 2], [0, 2]))
    loss = (
        np.log(scales).sum()
        - (scores * targets).sum()
        - (transitions * observed_counts).sum()
    )
    return loss, alpha * beta - targets, expected_counts - observed_counts
