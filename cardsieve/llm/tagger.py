"""A character-level bidirectional LSTM with a CRF layer, in NumPy.

Based on Lample et al., "Neural Architectures for Named Entity Recognition" (2016). The network is
small and uses clipped linear activations, so it is fast enough to run on every character of a
corpus. Arrays are laid out as (time, feature, window).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cardsieve.llm.arrays import lengths_to_offsets, concat_ranges

OUTSIDE_TAG = 0
N_SYMBOLS = 256
PADDING = ord("\n")

_WINDOWS_AT_ONCE = 1024


@dataclass(frozen=True)
class TaggerTrainingConfig:
    """Network dimensions and Adam training hyperparameters."""

    embedding_size: int = 8
    hidden_size: int = 12
    steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Tagger:
    """A character-level sequence tagger. `OUTSIDE_TAG` marks characters outside any span.

    For each direction, `gates` maps the previous hidden state, the character embedding and a bias
    input of 1 to the input, forget and output gates and the candidate cell state.
    `transitions[a, b]` is the score for a transition from tag `a` to tag `b`.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_tags: int,
        config: TaggerTrainingConfig = TaggerTrainingConfig(),
        dtype=np.float32,
    ) -> Self:
        rng = np.random.default_rng(config.seed)
        hidden_size = config.hidden_size
        gates = rng.normal(
            0, 0.05, (2, 4 * hidden_size, hidden_size + config.embedding_size + 1)
        )
        gates[:, :, -1] = np.repeat([0.5, 0.8, 0.7, 0.0], hidden_size)
        weights = (
            rng.normal(0, 0.5, (config.embedding_size, N_SYMBOLS)),
            gates,
            rng.normal(0, 0.3, (2, n_tags, hidden_size)),
            2.0 * (np.arange(n_tags)[:, None] == OUTSIDE_TAG),
            np.eye(n_tags),
        )
        return cls(*(weight.astype(dtype) for weight in weights))

    @classmethod
    def fit(
        cls,
        symbols: np.ndarray,
        tags: np.ndarray,
        n_tags: int,
        config: TaggerTrainingConfig = TaggerTrainingConfig(),
    ) -> Self:
        """Train by maximising the likelihood of `tags` on equal-length windows, one per column."""
        tagger = cls.untrained(n_tags, config)
        rng = np.random.default_rng(config.seed)
        weights = list(vars(tagger).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        # Gates need a lower learning rate: the rate used for the other weights would saturate them.
        learning_rates = config.learning_rate * np.array([1, 0.25, 2, 1, 1])
        optimizer_state = list(
            zip(weights, first_moments, second_moments, learning_rates)
        )
        for step in range(1, config.steps + 1):
            batch = rng.integers(symbols.shape[1], size=config.batch_size)
            _, gradients = tagger.loss_and_gradients(symbols[:, batch], tags[:, batch])
            grad_norm = np.sqrt(
                sum(np.vdot(gradient, gradient) for gradient in gradients)
            )
            lr_decay = min(1, 2 * (1 - step / (config.steps + 1)))
            for gradient, (weight, first_moment, second_moment, lr) in zip(
                gradients, optimizer_state
            ):
                gradient /= max(grad_norm, 1)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                grad_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
                weight -= lr * lr_decay * first_moment / (1 - 0.9**step) / grad_rms
            # Clip the transition scores so that emissions dominate, which keeps decoding cheap.
            tagger.transitions.clip(-1.5, 1.5, out=tagger.transitions)
        return tagger

    def tag(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        core: int = 448,
        margin: int = 32,
    ) -> np.ndarray:
        """Predict tags for whole texts, where text `i` is `symbols[offsets[i]:offsets[i + 1]]`.

        The network runs on overlapping windows of `core` characters, with `margin` characters of
        context on each side. Each character is scored by the window whose core contains it. A
        single Viterbi path is then decoded per text, so a span may cross any number of windows.
        """
        lengths = np.diff(offsets)
        n_windows = -(-lengths // core)
        text_indices = np.repeat(np.arange(len(lengths)), n_windows)
        core_offsets = core * concat_ranges(0, n_windows)
        pad_width = core + margin
        padded = np.insert(symbols, np.repeat(offsets, pad_width), PADDING)
        windows = np.lib.stride_tricks.sliding_window_view(padded, core + 2 * margin)
        starts = offsets[text_indices] + core_offsets
        sizes = np.minimum(lengths[text_indices] - core_offsets, core)

        positions = [np.empty(0, np.int64)]
        scores = [np.empty((0, len(self.transitions)), np.float32)]
        for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            batch_windows = windows[
                starts[batch] + pad_width * (text_indices[batch] + 1) - margin
            ]
            core_scores = self.scores(np.ascontiguousarray(batch_windows.T))[
                margin : margin + core
            ]
            needs_decoding = self._is_open(core_scores) & (
                np.arange(core)[:, None] < sizes[batch]
            )
            window, timestep = np.nonzero(needs_decoding.T)
            positions.append(starts[batch][window] + timestep)
            scores.append(core_scores[timestep, :, window])

        positions = np.concatenate(positions)
        is_sequence_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
            positions, offsets
        )
        sequence_offsets = np.append(np.flatnonzero(is_sequence_start), len(positions))
        tags = np.full(len(symbols), OUTSIDE_TAG, np.uint8)
        tags[positions] = viterbi_decode(
            np.concatenate(scores), sequence_offsets, self.transitions
        )
        return tags

    def scores(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the emission score of each tag at each position in a batch of windows.

        If `cache` is given, the intermediate values needed for backpropagation are appended to it.
        """
        n_steps, n_windows = symbols.shape
        hidden_size = self.readout.shape[2]
        dtype = self.gates.dtype
        embedded = self.embeddings.take(symbols, axis=1)
        inputs = np.zeros((2, self.gates.shape[2], n_windows), dtype)
        inputs[:, -1] = 1
        hidden = inputs[:, :hidden_size]
        cell = np.zeros((2, hidden_size, n_windows), dtype)
        activations = np.empty((2, 4 * hidden_size, n_windows), dtype)
        gates, (input_gate, forget_gate, output_gate, candidate) = activations[
            :, :-hidden_size
        ], np.split(activations, 4, axis=1)
        scores = np.tile(self.tag_bias, (n_steps, 1, n_windows))
        for step in range(n_steps):
            inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
                embedded[:, step],
                embedded[:, ~step],
            )
            np.matmul(self.gates, inputs, out=activations)
            gates.clip(0, 1, out=gates)
            candidate.clip(-1, 1, out=candidate)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            cell.clip(-1, 1, out=cell)
            if cache is not None:
                cache.append((inputs.copy(), activations.copy(), prev_cell, cell))
            np.multiply(output_gate, cell, out=hidden)
            forward_scores, backward_scores = self.readout @ hidden
            scores[step] += forward_scores
            scores[~step] += backward_scores
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list]:
        """Return the negative log-likelihood of `tags` and its gradients, in field order."""
        cache, hidden_size = [], self.readout.shape[2]
        scores = self.scores(symbols, cache)
        loss, grad_scores, grad_transitions = _crf_loss(scores, tags, self.transitions)
        inputs, activations, prev_cell, cell = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(
            activations, 4, axis=2
        )
        grad_direction_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_outputs = self.readout.mT @ grad_direction_scores

        clip_min = np.repeat([0, -1], [3 * hidden_size, hidden_size])[:, None]
        grad_gates = np.concatenate([candidate, prev_cell, cell, input_gate], axis=2)
        grad_gates *= (clip_min < activations) & (activations < 1)
        is_cell_unclipped = np.abs(cell) < 1
        recurrent_weights = self.gates[:, :, :hidden_size].mT.copy()
        grad_hidden_next = grad_cell_next = 0
        for step in reversed(range(len(symbols))):
            grad_hidden = grad_outputs[step] + grad_hidden_next
            grad_cell = (
                grad_hidden * output_gate[step] + grad_cell_next
            ) * is_cell_unclipped[step]
            grad_gates[step] *= np.concatenate(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            grad_hidden_next = recurrent_weights @ grad_gates[step]
            grad_cell_next = grad_cell * forget_gate[step]

        grad_inputs = self.gates[:, :, hidden_size:-1].mT @ grad_gates
        grad_embedded = (grad_inputs[:, 0] + grad_inputs[::-1, 1]).transpose(1, 0, 2)
        return loss, [
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), N_SYMBOLS)
                    for row in grad_embedded
                ]
            ),
            (grad_gates @ inputs.mT).sum(axis=0),
            (grad_direction_scores @ (output_gate * cell).mT).sum(axis=0),
            grad_scores.sum(axis=(0, 2))[:, None],
            grad_transitions,
        ]

    def _is_open(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that need Viterbi decoding.

        A position is pruned if `OUTSIDE_TAG` leads by more than any two transitions could offset.
        """
        max_incoming_gain = (self.transitions - self.transitions[:, [OUTSIDE_TAG]]).max(
            axis=0
        )
        max_outgoing_gain = (self.transitions - self.transitions[OUTSIDE_TAG]).max(
            axis=1
        )
        return (scores + (max_incoming_gain + max_outgoing_gain)[:, None]).max(
            axis=1
        ) > scores[:, OUTSIDE_TAG]


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for a batch of sequences, with `OUTSIDE_TAG` before and after each."""
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    n_active = len(lengths) - lengths_to_offsets(np.bincount(lengths))[1:-1]
    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    best_scores[:, OUTSIDE_TAG] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for step, n in enumerate(n_active):
        candidate_scores = best_scores[:n, :, None] + transitions
        backpointers[starts[:n] + step] = candidate_scores.argmax(axis=1)
        best_scores[:n] = candidate_scores.max(axis=1) + scores[starts[:n] + step]
    current_tags = (best_scores + transitions[:, OUTSIDE_TAG]).argmax(axis=1)
    tags = np.empty(len(scores), np.uint8)
    for step, n in reversed(list(enumerate(n_active))):
        tags[starts[:n] + step] = current_tags[:n]
        current_tags[:n] = backpointers[starts[:n] + step, current_tags[:n]]
    return tags


def _crf_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using forward-backward."""
    n_steps, n_tags, _ = scores.shape
    one_hot_tags = (tags[:, None] == np.arange(n_tags)[:, None]).astype(float)
    exp_scores = np.exp(scores.astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty(tags.shape)
    for step in range(n_steps):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale[step] = forward[step].sum(axis=0)
        forward[step] /= scale[step]
    exp_scores /= scale[:, None]
    for step in range(n_steps - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot_tags).astype(scores.dtype),
        expected_transitions - observed_transitions,
    )
