"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

import numpy as np

KINDS = ["email", "ip", "card", "phone"]
#: 0 is outside; kind k begins with 2k + 1 and goes on with 2k + 2.
TAGS = 1 + 2 * len(KINDS)
WINDOW = 64


def character_codes(text: np.ndarray) -> np.ndarray:
    """Code points as input symbols: ASCII as it is, letters and digits each folded, others as 127."""
    codes = np.minimum(text, 127).astype(np.int64)
    codes[(codes >= ord("0")) & (codes <= ord("9"))] = ord("0")
    codes[(codes >= ord("a")) & (codes <= ord("z"))] = ord("a")
    codes[(codes >= ord("A")) & (codes <= ord("Z"))] = ord("A")
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags windows of characters. Parameters are plain arrays, so the model travels with a task."""

    def __init__(self, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {"out": rng.normal(0, 0.1, (2 * hidden, TAGS)), "out_bias": np.zeros(TAGS),
                  "steps": np.zeros((TAGS, TAGS))}
        for way in ("right", "left"):
            self.p[f"in_{way}"] = rng.normal(0, 0.3, (128, 4 * hidden))
            self.p[f"again_{way}"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
            self.p[f"in_{way}"][:, hidden:2 * hidden] += 1.0
        self.p = {name: value.astype(np.float32) for name, value in self.p.items()}

    def _run(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states for codes (time, batch), with what the backward pass needs."""
        size, h = self.hidden, np.zeros((codes.shape[1], self.hidden), dtype=np.float32)
        c, states, kept = h, np.empty((*codes.shape, self.hidden), dtype=np.float32), []
        for t, code in enumerate(codes):
            gates = self.p[f"in_{way}"][code] + h @ self.p[f"again_{way}"]
            opened, new = _sigmoid(gates[:, :3 * size]), np.tanh(gates[:, 3 * size:])
            before, c = c, opened[:, size:2 * size] * c + opened[:, :size] * new
            bent = np.tanh(c)
            kept.append((h, before, opened, new, bent))
            h = states[t] = opened[:, 2 * size:] * bent
        return states, kept

    def emissions(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        right, kept_right = self._run(codes, "right")
        left, kept_left = self._run(codes[::-1], "left")
        both = np.concatenate([right, left[::-1]], axis=2)
        return both @ self.p["out"] + self.p["out_bias"], (both, kept_right, kept_left)

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row of ``windows`` (character codes)."""
        scores, _ = self.emissions(windows.T)
        best, back = scores[0], []
        for score in scores[1:]:
            ways = best[:, :, None] + self.p["steps"]
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + score
        tags = [best.argmax(axis=1)]
        rows = np.arange(len(windows))
        for pointer in reversed(back):
            tags.append(pointer[rows, tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood; codes and tags are (time, batch)."""
        scores, (both, kept_right, kept_left) = self.emissions(codes)
        steps, (length, batch) = self.p["steps"], codes.shape
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for score in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + steps, 1) + score)
        for score in scores[:0:-1]:
            behind.append(_log_sum(steps + (score + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + steps + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
        g = {"steps": pairs.sum(axis=(0, 1))}
        np.subtract.at(g["steps"], (tags[:-1].ravel(), tags[1:].ravel()), 1)
        d_scores[np.arange(length)[:, None], np.arange(batch), tags] -= 1
        g["out"] = np.einsum("tbh,tbk->hk", both, d_scores)
        g["out_bias"] = d_scores.sum(axis=(0, 1))
        d_both = d_scores @ self.p["out"].T
        self._back(g, "right", codes, kept_right, d_both[:, :, :self.hidden])
        self._back(g, "left", codes[::-1], kept_left, d_both[::-1, :, self.hidden:])
        return {name: value / batch for name, value in g.items()}

    def _back(self, g: dict, way: str, codes: np.ndarray, kept: list, d_states: np.ndarray) -> None:
        size, again = self.hidden, self.p[f"again_{way}"]
        g_in, g_again = np.zeros_like(self.p[f"in_{way}"]), np.zeros_like(again)
        d_h = d_c = np.zeros_like(d_states[0])
        for t in range(len(codes) - 1, -1, -1):
            h, before, opened, new, bent = kept[t]
            take, keep, show = opened[:, :size], opened[:, size:2 * size], opened[:, 2 * size:]
            d_h = d_h + d_states[t]
            d_c = d_c + d_h * show * (1 - bent ** 2)
            gates = np.concatenate([d_c * new, d_c * before, d_h * bent], axis=1) * opened * (1 - opened)
            gates = np.concatenate([gates, d_c * take * (1 - new ** 2)], axis=1)
            np.add.at(g_in, codes[t], gates)
            g_again += h.T @ gates
            d_h, d_c = gates @ again.T, d_c * keep
        g[f"in_{way}"], g[f"again_{way}"] = g_in, g_again

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 240, batch: int = 48, rate: float = 0.02) -> None:
        """Fit to labelled windows by Adam on random batches."""
        rng = np.random.default_rng(2)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            found = self._gradients(windows[rows].T, tags[rows].T)
            norm = np.sqrt(sum(float((v ** 2).sum()) for v in found.values()))
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, value in found.items():
                value = value * min(1.0, 5 / max(norm, 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * value
                square[name] = 0.99 * square[name] + 0.01 * value ** 2
                self.p[name] = (self.p[name] - pace * (mean[name] / (1 - 0.9 ** step))
                                / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
