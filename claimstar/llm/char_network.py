"""A small convolutional network over characters, in numpy.

It judges a marked part of a short text: characters and the mark are embedded, a
layer of filters slides over them, and the filters' greatest and mean answers give
one score. Trained by Adam on labelled windows. Copies trained on different windows
can be put together as their mean and go on from there.
"""

from __future__ import annotations

import numpy as np

#: Characters: 32-126 stand for themselves, 1 for white space, 2 for all others, 0 for nothing.
CODES = 127
EMBEDDED, WIDTH, FILTERS = 16, 5, 32
#: Windows of one training step.
BATCH = 128


class CharNetwork:
    """Scores windows given as two arrays: character codes and marks of 0 or 1."""

    def __init__(self, seed: int = 0):
        pick = np.random.default_rng(seed)
        shapes = {"embed": (CODES, EMBEDDED), "filters": (WIDTH * (EMBEDDED + 1), FILTERS), "shift": (FILTERS,),
                  "out": (2 * FILTERS,), "bias": (1,)}
        self.weights = {k: (pick.standard_normal(s) * (0.1 if len(s) > 1 else 0)).astype(np.float32) for k, s in shapes.items()}
        self.weights["out"] += (pick.standard_normal(2 * FILTERS) * 0.1).astype(np.float32)
        self.mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.step = 0.0

    def packed(self) -> np.ndarray:
        """Weights and the state of their training as one vector, of which means can be taken."""
        return np.concatenate([v.ravel() for d in (self.weights, self.mean, self.square) for v in d.values()] + [[self.step]]).astype(float)

    def unpack(self, vector: np.ndarray) -> CharNetwork:
        at = 0
        for d in (self.weights, self.mean, self.square):
            for k, v in d.items():
                d[k], at = vector[at : at + v.size].reshape(v.shape).astype(np.float32), at + v.size
        self.step = float(vector[at])
        return self

    def _forward(self, codes: np.ndarray, marks: np.ndarray):
        w = self.weights
        x = np.concatenate([w["embed"][codes], marks[..., None].astype(np.float32)], axis=2)
        n, length, depth = x.shape
        # (windows, places, WIDTH * depth): what each filter sees at each place.
        seen = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).transpose(0, 1, 3, 2).reshape(n, length - WIDTH + 1, WIDTH * depth)
        answers = np.maximum(seen @ w["filters"] + w["shift"], 0)
        pooled = np.concatenate([answers.max(1), answers.mean(1)], axis=1)
        return seen, answers, pooled, pooled @ w["out"] + w["bias"]

    def scores(self, codes: np.ndarray, marks: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[i : i + 512], marks[i : i + 512])[3] for i in range(0, len(codes), 512)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def _gradients(self, codes, marks, labels, counts=1):
        w = self.weights
        seen, answers, pooled, scores = self._forward(codes, marks)
        off = ((1 / (1 + np.exp(-scores))) - labels).astype(np.float32) * counts / len(labels)
        back = off[:, None] * w["out"]
        places = answers.shape[1]
        down = np.repeat(back[:, None, FILTERS:] / places, places, axis=1)
        rows, columns = np.indices((len(codes), FILTERS))
        down[rows, answers.argmax(1), columns] += back[:, :FILTERS]
        down *= answers > 0
        to_seen = (down @ w["filters"].T).reshape(len(codes), places, WIDTH, EMBEDDED + 1)[..., :EMBEDDED]
        embed = np.zeros_like(w["embed"])
        for k in range(WIDTH):
            np.add.at(embed, codes[:, k : k + places], to_seen[:, :, k])
        return {"embed": embed, "filters": np.tensordot(seen, down, axes=([0, 1], [0, 1])), "shift": down.sum((0, 1)),
                "out": off @ pooled, "bias": off.sum(keepdims=True)}

    def train(self, codes: np.ndarray, marks: np.ndarray, labels: np.ndarray, counts: np.ndarray,
              seed: tuple[int, ...], rate: float = 0.004) -> CharNetwork:
        """Read all windows once, in an order drawn by the seed. counts: how much each one counts."""
        order = np.random.default_rng(seed).permutation(len(codes))
        for at in range(0, len(order), BATCH):
            chosen, self.step = order[at : at + BATCH], self.step + 1
            for k, g in self._gradients(codes[chosen], marks[chosen], labels[chosen], counts[chosen]).items():
                self.mean[k] += 0.1 * (g - self.mean[k])
                self.square[k] += 0.01 * (g * g - self.square[k])
                self.weights[k] -= (rate * (self.mean[k] / (1 - 0.9**self.step))
                                    / (np.sqrt(self.square[k] / (1 - 0.99**self.step)) + 1e-8)).astype(np.float32)
        return self
