"""A small convolutional network over characters, in numpy.

It looks at a short value and the text around it and gives the probability that
the value is of the wanted kind. A convolution of learned character vectors is
followed by a maximum over each segment (before, value, after), a mean over the
value, and one linear layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters that the network sees before and after a value, and of the value at once.
BEFORE, INSIDE, AFTER = 24, 48, 8
REACH = 5
SEGMENTS = (slice(0, BEFORE), slice(BEFORE, BEFORE + INSIDE), slice(BEFORE + INSIDE, BEFORE + INSIDE + AFTER))
CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \n\"'`:=@.,;/\\+-_#$%&|<>(){}[]"
#: Code 0 stands for no character and 1 for any that is not listed.
CODE = {c: i for i, c in enumerate(CHARACTERS, 2)}
VECTOR, FILTERS = 10, 24
VIEWS_AT_ONCE = 2048


def views(before: str, value: str, after: str) -> np.ndarray:
    """A row of character codes for every ``INSIDE`` characters of the value, each with the same surroundings."""
    codes = lambda s: [CODE.get(c, 1) for c in s]
    out = np.zeros((max(1, -(-len(value) // INSIDE)), BEFORE + INSIDE + AFTER), dtype=np.uint8)
    before, after = before[-BEFORE:], after[:AFTER]
    out[:, BEFORE - len(before) : BEFORE] = codes(before)
    out[:, BEFORE + INSIDE : BEFORE + INSIDE + len(after)] = codes(after)
    for k, row in enumerate(out):
        part = codes(value[k * INSIDE : (k + 1) * INSIDE])
        row[BEFORE : BEFORE + len(part)] = part
    return out


@dataclass
class CharacterNetwork:
    """Weights of the network; some 10 KB."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    #: Slope and offset that turn an output into a probability.
    scale: tuple[float, float] = (1.0, 0.0)

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        padded = np.pad(codes, ((0, 0), (REACH // 2, REACH // 2)))
        seen = self.vectors[padded]
        near = np.concatenate([seen[:, k : k + codes.shape[1]] for k in range(REACH)], axis=2)
        active = np.maximum(near @ self.filters + self.bias, 0)
        pooled = [active[:, s].max(axis=1) for s in SEGMENTS] + [active[:, SEGMENTS[1]].mean(axis=1)]
        return padded, near, active, np.concatenate([*pooled, np.ones((len(codes), 1), np.float32)], axis=1)

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[i : i + VIEWS_AT_ONCE])[-1] @ self.out for i in range(0, len(codes), VIEWS_AT_ONCE)]
        return np.concatenate([np.zeros(0, np.float32), *parts])

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        slope, offset = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.outputs(codes).astype(np.float64) + offset, -50, 50)))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss, by ``vectors``, ``filters``, ``bias`` and ``out``."""
        padded, near, active, pooled = self._forward(codes)
        wrong = (1 / (1 + np.exp(-np.clip(pooled @ self.out, -50, 50))) - labels).astype(np.float32) / len(codes)
        back = wrong[:, None] * self.out[None, :-1]
        d_active = np.zeros_like(active)
        rows, columns = np.arange(len(codes))[:, None], np.arange(FILTERS)[None]
        for i, s in enumerate(SEGMENTS):
            d_active[rows, s.start + active[:, s].argmax(axis=1), columns] += back[:, i * FILTERS : (i + 1) * FILTERS]
        d_active[:, SEGMENTS[1]] += back[:, None, len(SEGMENTS) * FILTERS :] / INSIDE
        d_active *= active > 0
        d_near = d_active @ self.filters.T
        d_seen = np.zeros((*padded.shape, VECTOR), np.float32)
        for k in range(REACH):
            d_seen[:, k : k + codes.shape[1]] += d_near[:, :, k * VECTOR : (k + 1) * VECTOR]
        flat = padded.ravel()
        d_vectors = np.stack([np.bincount(flat, d_seen[:, :, v].ravel(), len(self.vectors)) for v in range(VECTOR)], axis=1)
        d_vectors[0] = 0
        d_filters = near.reshape(-1, near.shape[2]).T @ d_active.reshape(-1, FILTERS)
        return [d_vectors.astype(np.float32), d_filters, d_active.sum(axis=(0, 1)), pooled.T @ wrong]


def train(codes: np.ndarray, labels: np.ndarray, epochs: int = 14, batch: int = 128, rate: float = 0.02, seed: int = 7) -> CharacterNetwork:
    """Fit a network with Adam; the same rows give the same network."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = CharacterNetwork(
        normal(len(CHARACTERS) + 2, VECTOR), normal(REACH * VECTOR, FILTERS), np.zeros(FILTERS, np.float32), np.zeros(4 * FILTERS + 1, np.float32)
    )
    net.vectors[0] = 0
    weights = [net.vectors, net.filters, net.bias, net.out]
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(codes))
        for at in range(0, len(order), batch):
            some, step = order[at : at + batch], step + 1
            for w, g, m, v in zip(weights, net.gradients(codes[some], labels[some]), mean, spread, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate / (1 + epoch) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def calibrated(net: CharacterNetwork, codes: np.ndarray, labels: np.ndarray) -> CharacterNetwork:
    """Scale outputs so that probabilities match the labels of rows that the network was not trained on."""
    x = net.outputs(codes).astype(np.float64)
    # targets short of 0 and 1 keep the slope finite where outputs part the labels perfectly
    good, bad = labels.sum(), len(labels) - labels.sum()
    y = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    slope, offset = 1.0, 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -50, 50)))
        w = p * (1 - p) + 1e-9
        a = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-3]])
        move = np.linalg.solve(a, [((y - p) * x).sum(), (y - p).sum()])
        slope, offset = slope + float(np.clip(move[0], -1, 1)), offset + float(np.clip(move[1], -1, 1))
    return CharacterNetwork(net.vectors, net.filters, net.bias, net.out, (max(slope, 1e-3), offset))
