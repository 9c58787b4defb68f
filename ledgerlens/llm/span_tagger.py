"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Texts are arrays of small character numbers. Training takes windows with a label per character;
tagging lays overlapping windows over stretches of any length and finds the likeliest labels of each whole stretch.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
#: The middle of a window whose scores are used; the rest is context that neighbours overlap with.
OWN = 32
MARGIN = (WINDOW - OWN) // 2
#: Characters whose scores are held at a time.
CELLS = 1 << 20

#: Character numbers: 0 is padding, 1 white space, 2 any digit, 3 any letter beyond ASCII; the others have their own.
CHARACTERS = np.zeros(256, np.uint8)
CHARACTERS[:33], CHARACTERS[48:58], CHARACTERS[128:] = 1, 2, 3
OWN_NUMBER = [c for c in range(33, 127) if not (48 <= c < 58 or 65 <= c <= 90)]
CHARACTERS[OWN_NUMBER] = np.arange(4, 4 + len(OWN_NUMBER))
CHARACTERS[65:91] = CHARACTERS[97:123]
ALPHABET = 4 + len(OWN_NUMBER)


def character_numbers(data: bytes) -> np.ndarray:
    """One number per code point of a UTF-8 text."""
    raw = np.frombuffer(data, np.uint8)
    return CHARACTERS[raw[(raw & 0xC0) != 0x80]]


class Tagger:
    """``weights``: input (per direction, character and gate), recurrent, output, label bias, transitions."""

    def __init__(self, labels: int, hidden: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = [rng.normal(0, scale, shape).astype(np.float32) for scale, shape in (
            (0.2, (2, ALPHABET, 4 * hidden)), (hidden ** -0.5, (2, hidden, 4 * hidden)), (hidden ** -0.5, (2, hidden, labels)),
            (0, (labels,)), (0, (labels, labels)))]
        self.weights[0][..., hidden:2 * hidden] += 1  # remember at first

    def states(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (direction, time, window, unit), the second direction read backwards."""
        inputs, recurrent = self.weights[:2]
        n, length, h = len(windows), windows.shape[1], self.hidden
        both = np.stack([windows.T, windows.T[::-1]])
        state, cell = np.zeros((2, 2, n, h), np.float32)
        out, steps = np.empty((2, length, n, h), np.float32), []
        for t in range(length):
            z = np.matmul(state, recurrent)
            z[0] += inputs[0][both[0, t]]
            z[1] += inputs[1][both[1, t]]
            z[..., :3 * h] *= 0.5
            np.tanh(z, out=z)
            z[..., :3 * h] = 0.5 * z[..., :3 * h] + 0.5
            keep, forget, show, new = (z[..., k * h:(k + 1) * h] for k in range(4))
            before, cell = cell, forget * cell + keep * new
            bent = np.tanh(cell)
            steps.append((z, before, bent, state))
            state = show * bent
            out[:, t] = state
        return out, steps

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """How well each label fits each character (window, time, label)."""
        out, _ = self.states(windows)
        return self.label_scores(out)

    def label_scores(self, out: np.ndarray) -> np.ndarray:
        _, _, output, bias, _ = self.weights
        return (out[0] @ output[0] + out[1, ::-1] @ output[1] + bias).transpose(1, 0, 2)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the negative log-likelihood of ``labels``, per window."""
        inputs, recurrent, output, _, moves = self.weights
        out, steps = self.states(windows)
        errors, move_errors = crf_errors(self.label_scores(out), moves, labels)
        errors = errors.transpose(1, 0, 2) / len(windows)
        both = np.stack([errors, errors[::-1]])
        d_output = np.matmul(out.reshape(2, -1, self.hidden).transpose(0, 2, 1), both.reshape(2, -1, both.shape[-1]))
        d_out = np.matmul(both, output.transpose(0, 2, 1)[:, None])
        d_gates = np.empty((2, len(steps), len(windows), 4 * self.hidden), np.float32)
        d_state, d_cell = np.zeros((2, *steps[0][1].shape), np.float32)
        for t in range(windows.shape[1] - 1, -1, -1):
            z, before, bent, _ = steps[t]
            keep, forget, show, new = np.split(z, 4, axis=-1)
            d_state = d_state + d_out[:, t]
            d_cell = d_cell + d_state * show * (1 - bent * bent)
            d_gates[:, t] = np.concatenate([d_cell * new * keep * (1 - keep), d_cell * before * forget * (1 - forget),
                                            d_state * bent * show * (1 - show), d_cell * keep * (1 - new * new)], axis=-1)
            d_state, d_cell = np.matmul(d_gates[:, t], recurrent.transpose(0, 2, 1)), d_cell * forget
        flat = d_gates.reshape(2, -1, 4 * self.hidden)
        states = np.stack([s[3] for s in steps], 1).reshape(2, -1, self.hidden)
        given = np.eye(len(inputs[0]), dtype=np.float32)[np.stack([windows.T, windows.T[::-1]]).reshape(2, -1)]
        d_inputs, d_recurrent = np.matmul(given.transpose(0, 2, 1), flat), np.matmul(states.transpose(0, 2, 1), flat)
        return [d_inputs, d_recurrent, d_output, errors.sum((0, 1)), move_errors / len(windows)]

    def fit(self, windows: np.ndarray, labels: np.ndarray, rounds: int, batch: int = 128, rate: float = 0.01,
            seed: int = 2) -> Tagger:
        """Train by Adam on ``rounds`` random batches with a falling rate."""
        rng = np.random.default_rng(seed)
        mean, spread = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, rounds + 1):
            rows = rng.integers(0, len(windows), batch)
            pace = rate * (1 - (step - 1) / rounds)
            for w, g, m, s in zip(self.weights, self.gradients(windows[rows], labels[rows]), mean, spread):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        return self

    def tag(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each whole stretch.

        Windows overlap; each character takes its scores from the window that has it in its middle, and
        one Viterbi pass over the stretch reconciles them, so nothing is cut where windows meet.
        """
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(stretches)
        order = sorted(range(len(stretches)), key=lambda k: len(stretches[k]))
        while order:
            longest = -(-len(stretches[order[-1]]) // OWN) * OWN
            group = order[-max(1, CELLS // max(longest, 1)):]
            del order[-len(group):]
            if longest:
                padded = np.zeros((len(group), MARGIN + longest + MARGIN), np.uint8)
                for row, k in enumerate(group):
                    padded[row, MARGIN:MARGIN + len(stretches[k])] = stretches[k]
                windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW, 1)[:, ::OWN].reshape(-1, WINDOW)
                scores = np.concatenate([self.scores(windows[i:i + 2048])[:, MARGIN:MARGIN + OWN]
                                         for i in range(0, len(windows), 2048)]).reshape(len(group), longest, -1)
                for k, labels in zip(group, best_labels(scores, self.weights[4])):
                    found[k] = labels[:len(stretches[k])]
        return found


def crf_errors(scores: np.ndarray, moves: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus given labels, and the same for the transitions."""
    n, length, kinds = scores.shape
    fit, move = np.exp(scores - scores.max(-1, keepdims=True)), np.exp(moves)
    ahead, behind = np.empty_like(fit), np.ones_like(fit)
    ahead[:, 0] = fit[:, 0] / fit[:, 0].sum(-1, keepdims=True)
    for t in range(1, length):
        a = (ahead[:, t - 1] @ move) * fit[:, t]
        ahead[:, t] = a / a.sum(-1, keepdims=True)
    for t in range(length - 2, -1, -1):
        b = (behind[:, t + 1] * fit[:, t + 1]) @ move.T
        behind[:, t] = b / b.sum(-1, keepdims=True)
    expected = ahead * behind
    expected /= expected.sum(-1, keepdims=True)
    pairs = ahead[:, :-1, :, None] * move * (fit * behind)[:, 1:, None, :]
    pairs /= pairs.sum((-1, -2), keepdims=True)
    given = np.zeros_like(moves)
    np.add.at(given, (labels[:, :-1], labels[:, 1:]), 1)
    return expected - np.eye(kinds, dtype=np.float32)[labels], pairs.sum((0, 1)) - given


def best_labels(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest sequence of labels of each row, by Viterbi."""
    n, length, _ = scores.shape
    best, came = scores[:, 0], np.empty(scores.shape, np.uint8)
    for t in range(1, length):
        ways = best[:, :, None] + moves
        came[:, t] = ways.argmax(1)
        best = ways.max(1) + scores[:, t]
    labels, rows = np.empty((n, length), np.int64), np.arange(n)
    labels[:, -1] = best.argmax(-1)
    for t in range(length - 1, 0, -1):
        labels[:, t - 1] = came[rows, t, labels[:, t]]
    return labels
