"""Isotonic calibration of scores to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps between the lowest and highest score told apart.
STEPS = 2_000


class Isotonic:
    """A non-decreasing map from scores to the share of positive labels,
    interpolated between the pooled blocks."""

    def __init__(self, scores: np.ndarray, positives: np.ndarray, counts: np.ndarray):
        blocks: list[list[float]] = []
        for score, positive, count in zip(scores, positives, counts, strict=True):
            blocks.append([score * count, positive, count])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
        self.centres = np.array([b[0] / b[2] for b in blocks])
        self.shares = np.array([b[1] / b[2] for b in blocks])

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.centres, self.shares) if len(self.centres) else np.zeros(len(scores))


def fit_isotonic(scored: DataFrame) -> Isotonic:
    """From ``scored(raw double, label int)``; only one row per step of the
    score range reaches the driver.  Without rows every score maps to 0."""
    low, high = scored.agg(F.min("raw"), F.max("raw")).first()
    width = ((high - low) / STEPS or 1.0) if low is not None else 1.0
    steps = (
        scored.groupBy(F.floor((F.col("raw") - F.lit(low)) / width).alias("step"))
        .agg(F.avg("raw").alias("raw"), F.sum("label").alias("positives"), F.count("*").alias("n"))
        .orderBy("step").toPandas()
    )
    return Isotonic(steps["raw"].to_numpy(float), steps["positives"].to_numpy(float), steps["n"].to_numpy(float))
