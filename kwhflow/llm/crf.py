"""A linear-chain conditional random field over hashed features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BEGIN, INSIDE, OUTSIDE = range(3)
LABELS = 3


@dataclass(frozen=True)
class Crf:
    """`weights` scores each feature for each label, `moves` each label after another."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, size: int, steps: int = 80,
            rate: float = 0.1, decay: float = 1e-3) -> Crf:
        """Maximise the likelihood of labelled sequences, all padded to one length.

        `features` holds, per sequence and token, the numbers of the active features below `size`.
        Gradients come from the forward-backward algorithm, steps from Adam.
        """
        count, longest, _ = features.shape
        inside = np.arange(longest) < lengths[:, None]
        gold = np.eye(LABELS)[labels] * inside[..., None]
        both = inside[:, 1:]
        gold_moves = np.einsum("ntk,ntl->kl", gold[:, :-1], gold[:, 1:])
        weights, moves = np.zeros((size, LABELS)), np.zeros((LABELS, LABELS))
        state = [np.zeros_like(a) for a in (weights, weights, moves, moves)]
        for step in range(1, steps + 1):
            scores = weights[features].sum(axis=2)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, longest):
                step_in = _log_sum(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
                forward[:, t] = np.where(inside[:, t, None], step_in, forward[:, t - 1])
            for t in range(longest - 2, -1, -1):
                step_out = _log_sum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
                backward[:, t] = np.where(inside[:, t + 1, None], step_out, 0)
            total = _log_sum(forward[:, -1], 1)[:, None, None]
            chance = np.exp(forward + backward - total) * inside[..., None]
            pairs = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[..., None])
            difference = (gold - chance).reshape(-1, LABELS)
            by_weight = np.stack([np.bincount(features.reshape(-1), np.repeat(difference[:, k], features.shape[2]), size)
                                  for k in range(LABELS)], axis=1)
            by_move = gold_moves - (pairs * both[..., None, None]).sum(axis=(0, 1))
            for value, gradient, (mean, square) in ((weights, by_weight / count - decay * weights, state[:2]),
                                                    (moves, by_move / count - decay * moves, state[2:])):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return cls(weights, moves)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best labels for the tokens' label scores, by the Viterbi algorithm.

        A token whose lead for `outside` exceeds all that other moves could gain is outside on the best
        path, whatever its neighbours are. Such tokens cut the text; only what lies between is searched.
        """
        labels = np.full(len(scores), OUTSIDE)
        most = 2 * (self.moves.max() - self.moves.min())
        open_tokens = np.flatnonzero(scores[:, OUTSIDE] - scores[:, :OUTSIDE].max(axis=1) <= most)
        for run in np.split(open_tokens, np.flatnonzero(np.diff(open_tokens) > 1) + 1):
            if len(run):
                start, end = max(run[0] - 1, 0), min(run[-1] + 2, len(scores))
                labels[start:end] = self._viterbi(scores[start:end], run[0] > 0, end > run[-1] + 1)
        return labels

    def _viterbi(self, scores: np.ndarray, outside_first: bool, outside_last: bool) -> list[int]:
        best, back = scores[0].copy(), []
        if outside_first:
            best[:OUTSIDE] = -np.inf
        for own in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + own
        path = [OUTSIDE if outside_last else int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - most).sum(axis=axis)) + most.squeeze(axis)
