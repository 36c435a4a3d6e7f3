"""Training helpers for the small models: a bounded sample of rows, and gradient steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def lowest_draws(rows: DataFrame, total: int, limit: int) -> list[Row]:
    """The ``limit`` distinct rows with the lowest ``draw``, a 64-bit hash, in order.

    ``total`` is about the number of rows that ``rows`` was chosen from. Only rows below a share
    of all hashes are ordered, so the driver gets some multiple of ``limit`` rows at most,
    however many there are; the share grows until enough are found.
    """
    share = 2 * limit / max(total, 1)
    while True:
        below = rows if share >= 1 else rows.where(F.col("draw") < int(share * 2**64) - 2**63)
        found = below.distinct().orderBy("draw", *(c for c in rows.columns if c != "draw")).limit(limit).collect()
        if len(found) == limit or share >= 1:
            return found
        share *= 8


class Adam:
    """Adam steps over a dictionary of float arrays, which are changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(self.weights[k].dtype)
