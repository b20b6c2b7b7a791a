"""A character tagger in NumPy: bidirectional LSTM with conditional-random-field transitions."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Scores ``tags`` tags for sequences of ``symbols`` different symbols."""

    symbols: int
    tags: int
    hidden: int = 24
    seed: int = 5
    weights: dict[str, np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        rng, h = np.random.default_rng(self.seed), self.hidden
        self.weights = {"out": rng.normal(0, 0.2, (2 * h, self.tags)), "bias": np.zeros(self.tags),
                        "step": np.zeros((self.tags, self.tags))}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (self.symbols, 4 * h))
            self.weights[f"{way}_in"][:, h:2 * h] += 1             # remember at first
            self.weights[f"{way}_state"] = rng.normal(0, 0.2, (h, 4 * h))

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction for ``x`` (sequence, time), and what its gradient needs."""
        h = self.hidden
        given, state = self.weights[f"{way}_in"][x], self.weights[f"{way}_state"]
        out, cell, trace = np.zeros((len(x), h)), np.zeros((len(x), h)), []
        states = np.empty((*x.shape, h))
        for t in range(x.shape[1]):
            z = given[:, t] + out @ state
            gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            let, keep, show = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            before, last = cell, out
            cell = keep * cell + let * new
            shown = np.tanh(cell)
            out = show * shown
            states[:, t] = out
            trace.append((let, keep, show, new, before, shown, last))
        return states, trace

    def _slope(self, x: np.ndarray, way: str, trace: list, above: np.ndarray) -> dict[str, np.ndarray]:
        state = self.weights[f"{way}_state"]
        g_state, g_given = np.zeros_like(state), np.empty((*x.shape, 4 * self.hidden))
        d_out, d_cell = np.zeros((len(x), self.hidden)), np.zeros((len(x), self.hidden))
        for t in range(x.shape[1] - 1, -1, -1):
            let, keep, show, new, before, shown, last = trace[t]
            d_out = d_out + above[:, t]
            d_cell = d_cell + d_out * show * (1 - shown ** 2)
            z = np.concatenate([d_cell * new * let * (1 - let), d_cell * before * keep * (1 - keep),
                                d_out * shown * show * (1 - show), d_cell * let * (1 - new ** 2)], 1)
            g_state += last.T @ z
            g_given[:, t] = z
            d_out, d_cell = z @ state.T, d_cell * keep
        one_hot = np.eye(self.symbols)[x.ravel()]
        g_in = one_hot.T @ g_given.reshape(len(one_hot), -1)
        return {f"{way}_in": g_in, f"{way}_state": g_state}

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Score of every tag at every place, before transitions."""
        ahead, back = self._run(x, "ahead")[0], self._run(x[:, ::-1], "back")[0][:, ::-1]
        return np.concatenate([ahead, back], 2) @ self.weights["out"] + self.weights["bias"]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags ``y`` and its slopes."""
        ahead, trace = self._run(x, "ahead")
        back, trace_back = self._run(x[:, ::-1], "back")
        both = np.concatenate([ahead, back[:, ::-1]], 2)
        score, step = both @ self.weights["out"] + self.weights["bias"], self.weights["step"]
        n, length = x.shape
        left, right = np.empty_like(score), np.zeros_like(score)
        left[:, 0] = score[:, 0]
        for t in range(1, length):
            left[:, t] = score[:, t] + _logsumexp(left[:, t - 1, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            right[:, t] = _logsumexp(step + (score[:, t + 1] + right[:, t + 1])[:, None], 2)
        total = _logsumexp(left[:, -1], 1)
        chance = np.exp(left + right - total[:, None, None])
        pairs = np.exp(left[:, :-1, :, None] + step + (score + right)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
        rows, times = np.arange(n)[:, None], np.arange(length)
        loss = (total - score[rows, times, y].sum(1) - step[y[:, :-1], y[:, 1:]].sum(1)).mean()
        chance[rows, times, y] -= 1
        np.add.at(pairs, (y[:, :-1], y[:, 1:]), -1)
        d = chance / n
        above = d @ self.weights["out"].T
        slopes = {"out": np.tensordot(both, d, ((0, 1), (0, 1))), "bias": d.sum((0, 1)), "step": pairs / n}
        slopes |= self._slope(x, "ahead", trace, above[..., :self.hidden])
        slopes |= self._slope(x[:, ::-1], "back", trace_back, above[:, ::-1, self.hidden:])
        return float(loss), slopes

    def fit(self, x: np.ndarray, y: np.ndarray, passes: int = 8, batch: int = 64, rate: float = 0.02) -> Tagger:
        """Adam over shuffled batches, with a rate that falls to nothing."""
        rng = np.random.default_rng(self.seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        steps, n = max(1, passes * -(-len(x) // batch)), 0
        for _ in range(passes):
            order = rng.permutation(len(x))
            for low in range(0, len(x), batch):
                n += 1
                _, slopes = self.gradient(x[order[low:low + batch]], y[order[low:low + batch]])
                norm = np.sqrt(sum((g ** 2).sum() for g in slopes.values()))
                for k, g in slopes.items():
                    g = g / max(1, norm / 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    size = rate * (1 - n / steps)
                    self.weights[k] -= size * (mean[k] / (1 - 0.9 ** n)) / (np.sqrt(square[k] / (1 - 0.99 ** n)) + 1e-8)
        return self

    def best(self, score: np.ndarray) -> np.ndarray:
        """The most likely tags for one sequence of emission scores."""
        step, came = self.weights["step"], np.zeros(score.shape, int)
        value = score[0]
        for t in range(1, len(score)):
            ways = value[:, None] + step
            came[t] = ways.argmax(0)
            value = ways.max(0) + score[t]
        tags = [int(value.argmax())]
        for t in range(len(score) - 1, 0, -1):
            tags.append(int(came[t, tags[-1]]))
        return np.array(tags[::-1])
