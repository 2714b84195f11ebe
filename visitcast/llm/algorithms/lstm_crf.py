"""A character-level bidirectional LSTM with a linear-chain CRF output layer (Lample et al., 2016), in NumPy.

Tags use the BIO scheme: 0 is O (outside), and entity type k has tags 2k + 1 (B, begin) and 2k + 2 (I, inside). Arrays
have the sequence position as their first axis and the window as their last, so each step processes a batch of windows.
"""

from collections.abc import Iterable
from dataclasses import dataclass, fields
from typing import Self

import numpy as np

# Vocabulary size: ASCII plus one shared symbol for all other characters.
N_SYMBOLS = 129
EMBEDDING_SIZE = 10
HIDDEN_SIZE = 14

_FORBIDDEN_SCORE = -1e4
_MAX_GRADIENT_NORM = 5.0


@dataclass
class LstmCrf:
    """BiLSTM-CRF model. Gate weights are stacked as input, forget, output and candidate; the last column is the bias."""

    embeddings: np.ndarray  # axes: feature, symbol
    gates: np.ndarray  # axes: direction, gate, (embedding, hidden state, bias)
    emissions: np.ndarray  # axes: direction, tag, (hidden state, bias)
    transitions: np.ndarray  # axes: previous tag, next tag

    @classmethod
    def untrained(cls, n_entity_types: int, seed: int = 0) -> Self:
        """Initialise random weights, with the forget gate and O tag biases set to 1."""
        normal = np.random.default_rng(seed).normal
        n_tags = 2 * n_entity_types + 1
        gates = normal(0, 0.25, (2, 4 * HIDDEN_SIZE, EMBEDDING_SIZE + HIDDEN_SIZE + 1))
        gates[:, HIDDEN_SIZE : 2 * HIDDEN_SIZE, -1] = 1
        emissions = normal(0, 0.2, (2, n_tags, HIDDEN_SIZE + 1))
        emissions[:, 0, -1] = 1
        # Digits share an initial embedding, as do letters, so the model generalises within each character class.
        char_classes = [
            1 if chr(symbol).isdigit() else 2 if chr(symbol).isalpha() else symbol + 3
            for symbol in range(128)
        ]
        embeddings = normal(0, 1, (EMBEDDING_SIZE, N_SYMBOLS + 3))[
            :, [*char_classes, 2]
        ]
        return cls(
            *(
                np.float32(array)
                for array in (embeddings, gates, emissions, np.zeros((n_tags, n_tags)))
            )
        )

    def weights(self) -> list[np.ndarray]:
        """Return the weight arrays in the same order as ``gradients``."""
        return [getattr(self, field.name) for field in fields(self)]

    def tag_scores(
        self, symbols: np.ndarray, activations: list | None = None
    ) -> np.ndarray:
        """Compute emission scores per position and tag, optionally recording ``activations`` for backpropagation."""
        seq_len, n_windows = symbols.shape

        def allocate_buffer(n_features: int) -> np.ndarray:
            # Interleave the directions so any feature slice is contiguous in memory, which is much faster in NumPy.
            return np.empty((n_features, 2, n_windows), self.gates.dtype).swapaxes(0, 1)

        inputs = np.zeros_like(allocate_buffer(self.gates.shape[2]))
        inputs[:, -1] = 1
        embedded = inputs[:, :EMBEDDING_SIZE].swapaxes(0, 1)
        hidden = inputs[:, EMBEDDING_SIZE:-1]
        bidirectional_symbols = np.stack((symbols, symbols[::-1]), axis=1)
        cell = np.zeros_like(hidden)
        scores = np.zeros((seq_len, len(self.transitions), n_windows), self.gates.dtype)
        for step in range(seq_len):
            self.embeddings.take(
                bidirectional_symbols[step], axis=1, out=embedded, mode="clip"
            )
            # Compute all gates with a single tanh call: (1 + tanh(x)) / 2 = sigmoid(2x).
            gates = np.matmul(self.gates, inputs, out=allocate_buffer(4 * HIDDEN_SIZE))
            np.tanh(gates, out=gates)
            gates[:, : 3 * HIDDEN_SIZE] += 1
            gates[:, : 3 * HIDDEN_SIZE] *= 0.5
            if activations is not None:
                activations.append((inputs.copy(), gates, cell))
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * cell
            cell += input_gate * candidate
            np.multiply(output_gate, np.tanh(cell), out=hidden)
            forward, backward = self.emissions @ inputs[:, EMBEDDING_SIZE:]
            scores[step] += forward
            scores[seq_len - 1 - step] += backward
        if activations is not None:
            activations.append((inputs, None, cell))
        return scores

    def has_span(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the windows whose best tag sequence contains a non-O tag."""
        transitions = self._allowed_transitions() - self.transitions[0, 0]
        # The maximum over entity types is an upper bound on span scores, so it cheaply prunes most windows.
        bio_slices = slice(1), slice(1, None, 2), slice(2, None, 2)
        max_transitions = np.array(
            [
                [
                    transitions[prev_tags, next_tags].max(initial=_FORBIDDEN_SCORE)
                    for next_tags in bio_slices
                ]
                for prev_tags in bio_slices
            ]
        )
        span_mask = _outscores_outside_path(
            np.stack(
                [
                    scores[:, tags].max(axis=1, initial=_FORBIDDEN_SCORE)
                    for tags in bio_slices
                ],
                1,
            ),
            max_transitions,
        )
        span_mask[span_mask] = _outscores_outside_path(
            scores.compress(span_mask, axis=2), transitions
        )
        return span_mask

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window using Viterbi decoding."""
        transitions = self._allowed_transitions()
        best_scores = np.empty_like(scores)
        best_scores[0] = scores[0]
        for position in range(1, len(scores)):
            step_scores = (
                best_scores[position - 1][:, None] + transitions[:, :, None]
            ).max(axis=0) + scores[position]
            best_scores[position] = step_scores - step_scores[0]
        tags = np.empty((len(scores), scores.shape[2]), np.int8)
        tags[-1] = best_scores[-1].argmax(axis=0)
        for position in reversed(range(len(scores) - 1)):
            tags[position] = (
                best_scores[position] + transitions[:, tags[position + 1]]
            ).argmax(axis=0)
        return tags

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean negative log-likelihood of ``tags`` per window and its gradients with respect to ``weights``."""
        activations: list = []
        loss, d_scores, d_transitions = self._crf_gradients(
            self.tag_scores(symbols, activations), tags
        )
        d_gates, d_emissions = np.zeros_like(self.gates), np.zeros_like(self.emissions)
        d_embedded = np.zeros((EMBEDDING_SIZE, *symbols.shape), self.gates.dtype)
        d_hidden = d_cell = 0
        for step in reversed(range(len(symbols))):
            (inputs, gates, prev_cell), (outputs, _, cell) = (
                activations[step],
                activations[step + 1],
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            d_output = d_scores[[step, -1 - step]]
            tanh_cell = np.tanh(cell)
            d_emissions += d_output @ outputs[:, EMBEDDING_SIZE:].swapaxes(1, 2)
            d_hidden = d_hidden + self.emissions[:, :, :-1].swapaxes(1, 2) @ d_output
            d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
            d_preactivations = np.concatenate(
                (
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_hidden * tanh_cell,
                    d_cell * input_gate,
                ),
                axis=1,
            )
            sigmoid_gates = gates[:, : 3 * HIDDEN_SIZE]
            d_preactivations *= np.concatenate(
                (2 * sigmoid_gates * (1 - sigmoid_gates), 1 - candidate**2), axis=1
            )
            d_gates += d_preactivations @ inputs.swapaxes(1, 2)
            d_inputs = self.gates.swapaxes(1, 2) @ d_preactivations
            d_embedded[:, step] += d_inputs[0, :EMBEDDING_SIZE]
            d_embedded[:, -1 - step] += d_inputs[1, :EMBEDDING_SIZE]
            d_hidden = d_inputs[:, EMBEDDING_SIZE:-1]
            d_cell = d_cell * forget_gate
        d_embeddings = np.array(
            [np.bincount(symbols.ravel(), row.ravel(), N_SYMBOLS) for row in d_embedded]
        )
        n_windows = symbols.shape[1]
        return loss / n_windows, [
            gradient / n_windows
            for gradient in (d_embeddings, d_gates, d_emissions, d_transitions)
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per batch of symbols and tags."""
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights))
            for weights in self.weights()
        ]
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            _, gradients = self.gradients(*batch)
            norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
            for weights, gradient, (first_moment, second_moment) in zip(
                self.weights(), gradients, moments
            ):
                gradient = gradient / max(1, norm / _MAX_GRADIENT_NORM)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weights -= (
                    lr
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                )

    def _allowed_transitions(self) -> np.ndarray:
        """Return transition scores masked so that an I tag can only follow a B or I tag of the same entity type."""
        prev_tag, next_tag = np.indices(self.transitions.shape)
        is_invalid = (
            (next_tag > 0)
            & (next_tag % 2 == 0)
            & (prev_tag != next_tag)
            & (prev_tag != next_tag - 1)
        )
        return np.where(is_invalid, _FORBIDDEN_SCORE, self.transitions)

    def _crf_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the total loss and its score and transition gradients with the scaled forward-backward algorithm."""
        transitions = self._allowed_transitions().astype(np.float64)
        exp_transitions = np.exp(transitions)
        potentials = np.exp(scores.astype(np.float64))
        forward = np.empty_like(potentials)
        backward = np.ones_like(potentials)
        scales = np.empty_like(potentials[:, :1])
        for position, potential in enumerate(potentials):
            unscaled = (
                potential * (exp_transitions.T @ forward[position - 1])
                if position
                else potential
            )
            scales[position] = unscaled.sum(axis=0)
            forward[position] = unscaled / scales[position]
        potentials /= scales
        for position in reversed(range(1, len(scores))):
            backward[position - 1] = exp_transitions @ (
                potentials[position] * backward[position]
            )

        one_hot_tags = (
            tags[:, None] == np.arange(len(exp_transitions))[:, None]
        ).astype(np.float64)
        observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(
            axis=0
        )
        expected_counts = exp_transitions * (
            forward[:-1] @ (potentials * backward)[1:].swapaxes(1, 2)
        ).sum(axis=0)
        loss = (
            np.log(scales).sum()
            - (one_hot_tags * scores).sum()
            - (observed_counts * transitions).sum()
        )
        return (
            float(loss),
            (forward * backward - one_hot_tags).astype(scores.dtype),
            expected_counts - observed_counts,
        )


def _outscores_outside_path(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the windows where some path outscores the all-O path. Assumes the O-to-O score is zero."""
    relative_scores = scores - scores[:, :1]
    best_scores = relative_scores[0]
    for step_scores in relative_scores[1:]:
        best_scores = (best_scores[:, None] + transitions[:, :, None]).max(
            axis=0
        ) + step_scores
    return best_scores.max(axis=0) > 0


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[:, start : start + HIDDEN_SIZE]
        for start in range(0, 4 * HIDDEN_SIZE, HIDDEN_SIZE)
    ]
