"""Text quality from document statistics.

A Gaussian-kernel ridge classifier, with the kernel approximated by random
Fourier features (Rahimi and Recht, 2007): every task adds its rows to the
normal equations, the sums are solved once, and isotonic calibration turns the
ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .calibration import fit_isotonic
from .labels import held_out, learnable, sample_about
from .stored import stored
from .words import NOT_ALNUM, WHITE, split_words, text_slices

#: Labelled rows, at most, that the classifier is fitted on (about).
MAX_ROWS = 100_000
FOURIER_FEATURES, RIDGE = 256, 1e-3
#: Score from which a text counts as good.
GOOD = 0.3

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_SYMBOL = NOT_ALNUM & ~WHITE
_STOP = np.isin(np.arange(256), list(b".,"))
_CLASSES = (_UPPER, _DIGIT, _SYMBOL, _STOP, WHITE, np.arange(256) == 10, np.arange(256) >= 128)
N_STATISTICS = len(_CLASSES) + 8


def statistics(texts: pa.Array) -> np.ndarray:
    """Per text: size, shares of character classes, and how long, varied,
    repetitive and symbol-laden its words are."""
    words = split_words(texts)
    n_texts, offsets, text = len(words.offsets) - 1, words.offsets, words.text
    size = np.maximum(1, np.diff(offsets))
    count = lambda index, weights=None: np.bincount(index, weights, minlength=n_texts)
    n_words = count(text)
    shares = []
    for chosen in _CLASSES:
        sums = np.concatenate([[0], np.cumsum(chosen[words.data])])
        shares.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
    order = np.lexsort((words.hash, text))
    same = (np.diff(words.hash[order]) == 0) & (np.diff(text[order]) == 0)
    again = (np.diff(words.hash) == 0) & (np.diff(text) == 0)
    length = (words.end - words.start).astype(float)
    per_word = np.maximum(1, n_words)
    mean = count(text, length) / per_word
    symbols = [_SYMBOL[words.data[words.end - 1]], _SYMBOL[words.data[words.start]], length == 1]
    return np.stack(
        [
            np.log1p(n_words), *shares, mean,
            np.sqrt(np.maximum(0, count(text, length**2) / per_word - mean**2)),
            count(text[1:][again]) / per_word, count(text[order][1:][same]) / per_word,
            *(count(text[s]) / per_word for s in symbols),
        ],
        axis=1,
    )


def text_statistics(text: Column) -> Column:
    """``array<double>`` of a text's statistics; null is the empty text."""

    @F.arrow_udf("array<double>")
    def found(texts: pa.Array) -> pa.Array:
        parts = [statistics(part.column(0)) for part in text_slices(pa.record_batch([texts], ["text"]))]
        table = np.concatenate([np.zeros((0, N_STATISTICS)), *parts])
        ends = np.arange(len(table) + 1, dtype=np.int32) * N_STATISTICS
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()))

    return found(text)


class FourierRidge:
    """Linear weights on random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(11)
        self.mean, self.spread = mean, np.maximum(spread, 1e-9)
        self.frequencies = rng.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, FOURIER_FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        self.weights = np.zeros(FOURIER_FEATURES + 1)

    def features(self, statistics: pd.Series) -> np.ndarray:
        x = np.stack(statistics.to_numpy()) if len(statistics) else np.zeros((0, N_STATISTICS))
        x = np.clip((x - self.mean) / self.spread, -8, 8)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.column_stack([waves, np.ones(len(x))])

    def equations(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The task's share of the normal equations, as one row."""
        total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for batch in batches:
            z = self.features(batch["statistics"])
            total += z.T @ np.column_stack([z, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    def solve(self, sums: np.ndarray, rows: int) -> None:
        ridge = RIDGE * max(1, rows) * np.eye(len(self.weights)) / FOURIER_FEATURES
        self.weights = np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1])


def score(statistics: Column, ridge: FourierRidge, calibrate=lambda raw: raw) -> Column:
    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(calibrate(ridge.features(rows) @ ridge.weights))

    return scored(statistics)


def train(rows: DataFrame, max_rows: int = MAX_ROWS):
    """Fit on ``rows(statistics, label)`` and return a function from a column of
    statistics to a column of probabilities.  Without rows all scores are 0."""
    rows = stored(sample_about(rows.where("label is not null").select("statistics", "label"), "statistics", max_rows), "labelled")
    values = rows.select(F.posexplode("statistics"))
    moments = values.groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").toPandas().to_numpy(float)
    ridge = FourierRidge(moments[:, 1], moments[:, 2]) if len(moments) else FourierRidge(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
    shape = (FOURIER_FEATURES + 1, FOURIER_FEATURES + 2)
    # The rows are few by now, so their sums are as many as these tasks.
    sums = rows.repartition(8).mapInPandas(ridge.equations, "sums binary").collect()
    ridge.solve(sum((np.frombuffer(r["sums"]).reshape(shape) for r in sums), np.zeros(shape)), rows.count())
    isotonic = fit_isotonic(rows.select(score(F.col("statistics"), ridge).alias("raw"), "label"))
    return lambda statistics: score(statistics, ridge, isotonic)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside
    the held-out fifth: doc_id, held_out, score and predicted."""
    docs = read_table(spark, folder, "documents").select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    docs = stored(docs, "statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    probability = train(docs.where(learnable(F.col("doc_id"))).join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), probability(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
