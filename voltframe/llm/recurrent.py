"""A bidirectional gated recurrent network over bytes that labels every position, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The network reads words; longer ones are cut into parts of this many bytes.
SPAN = 16
#: Zero bytes fill up shorter words and leave no trace in the states.
PAD = 0
#: Words whose labels a task keeps; a full store is emptied, so memory stays bounded.
KEPT = 100_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


@dataclass
class Network:
    """Weights of both reading directions (first axis) and of the shared output layer."""

    embed: np.ndarray   # 2 * 256, 3 * hidden: input part of both gates and of the candidate
    turn: np.ndarray    # 2, hidden, 3 * hidden: the same for the previous state
    out: np.ndarray     # 2 * hidden + 1, classes; the last row is the bias

    @classmethod
    def start(cls, classes: int, hidden: int, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(draw(512, 3 * hidden), draw(2, hidden, 3 * hidden), draw(2 * hidden + 1, classes))

    def states(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, (span, rows, 2 * hidden), of ``codes`` (rows, span)."""
        hidden = self.turn.shape[1]
        rows, span = codes.shape
        read = np.stack([codes, codes[:, ::-1]]).astype(np.int64)
        real = (read != PAD).astype(np.float32)[..., None]
        read[1] += 256
        h = np.zeros((2, rows, hidden), np.float32)
        out = np.empty((span, rows, 2 * hidden), np.float32)
        for t in range(span):
            x = self.embed[read[:, :, t]]
            g = h @ self.turn
            gates = _sigmoid(x[..., :2 * hidden] + g[..., :2 * hidden])
            reset, keep = gates[..., :hidden], gates[..., hidden:]
            new = np.tanh(x[..., 2 * hidden:] + reset * g[..., 2 * hidden:])
            if trace is not None:
                trace.append((h, reset, keep, new, g[..., 2 * hidden:], real[:, :, t]))
            h = (new + keep * (h - new)) * real[:, :, t]
            out[t, :, :hidden] = h[0]
            out[span - 1 - t, :, hidden:] = h[1]
        return out

    def labels(self, states: np.ndarray) -> np.ndarray:
        """Class probabilities at every position."""
        p = states @ self.out[:-1]
        p += self.out[-1]
        p -= p.max(axis=-1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(axis=-1, keepdims=True)
        return p

    def gradients(self, codes: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted cross-entropy of all positions, by backpropagation through time."""
        hidden, trace = self.turn.shape[1], []
        rows, span = codes.shape
        states = self.states(codes, trace)
        error = self.labels(states)
        error[:, np.arange(rows), wanted] -= 1
        error *= (weight[:, None] * (codes != PAD)).T[:, :, None] / weight.sum() / span
        flat = states.reshape(-1, 2 * hidden)
        d_out = np.vstack([flat.T @ error.reshape(len(flat), -1), error.sum(axis=(0, 1))[None]])
        back = error @ self.out[:-1].T
        d_turn, d_input = np.zeros_like(self.turn), np.empty((span, 2, rows, 3 * hidden), np.float32)
        carry = np.zeros((2, rows, hidden), np.float32)
        for t in reversed(range(span)):
            before, reset, keep, new, turned, real = trace[t]
            dh = (carry + np.stack([back[t, :, :hidden], back[span - 1 - t, :, hidden:]])) * real
            d_new = dh * (1 - keep) * (1 - new * new)
            d_keep = dh * (before - new) * keep * (1 - keep)
            d_reset = d_new * turned * reset * (1 - reset)
            d_input[t] = np.concatenate([d_reset, d_keep, d_new], axis=2)
            d_state = np.concatenate([d_reset, d_keep, d_new * reset], axis=2)
            d_turn += before.transpose(0, 2, 1) @ d_state
            carry = dh * keep + d_state @ self.turn.transpose(0, 2, 1)
        d_embed = np.zeros_like(self.embed)
        for way, read in enumerate((codes, codes[:, ::-1])):
            one_hot = np.zeros((256, rows * span), np.float32)
            one_hot[read.T.ravel(), np.arange(rows * span)] = 1
            d_embed[256 * way:256 * way + 256] = one_hot @ d_input[:, way].reshape(rows * span, -1)
        return [d_embed, d_turn, d_out]


def train(codes: np.ndarray, wanted: np.ndarray, classes: int, hidden: int = 8, steps: int = 400,
          rows: int = 128, rate: float = 0.03, seed: int = 7) -> Network:
    """Fits a network to stretches ``codes`` with class numbers ``wanted``; classes weigh the same."""
    net = Network.start(classes, hidden, seed)
    weights = [net.embed, net.turn, net.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = 1 / np.maximum(np.bincount(wanted, minlength=classes), 1)
    rng = np.random.default_rng(seed)
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(codes), rows)
        now = rate * (1 - step / (steps + 1))
        for w, g, m, s in zip(weights, net.gradients(codes[pick], wanted[pick], share[wanted[pick]].astype(np.float32)),
                              mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
    return net


def padded(words: list[bytes], span: int = SPAN) -> np.ndarray:
    """Codes of words of at most ``span`` bytes, one row each."""
    return np.frombuffer(b"".join(w.ljust(span, b"\0") for w in words), np.uint8).reshape(-1, span)


def parts(text: bytes) -> list[bytes]:
    """The words of a whole text, long ones in parts."""
    words = text.split()
    if max(map(len, words), default=0) <= SPAN:
        return words
    return [w[a:a + SPAN] for w in words for a in range(0, len(w), SPAN)]


class Reader:
    """Labels texts with a network; a word met before keeps its labels, which depend on the word alone."""

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.sums = np.zeros((0, self.net.out.shape[1]), np.float32)

    def learn(self, words: set[bytes]) -> None:
        if len(self.place) > KEPT:
            self.forget()
        new = sorted(words - self.place.keys(), key=len)
        found = [self.sums]
        for a in range(0, len(new), 1024):
            part = new[a:a + 1024]
            codes = padded(part, len(part[-1]))
            found.append(np.einsum("tbk,bt->bk", self.net.labels(self.net.states(codes)),
                                   (codes != PAD).astype(np.float32)))
        self.place.update(zip(new, range(len(self.sums), len(self.sums) + len(new))))
        self.sums = np.concatenate(found)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean label probabilities over all positions in words of each text; each text has a word."""
        split = [parts(t) for t in texts]
        self.learn(set().union(*split))
        at = np.fromiter((i for words in split for i in map(self.place.__getitem__, words)), np.int64)
        starts = np.cumsum([0] + [len(words) for words in split[:-1]])
        total = np.add.reduceat(self.sums[at], starts, axis=0, dtype=np.float64)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
