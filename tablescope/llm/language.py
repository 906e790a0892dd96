"""Language identification by word frequencies with character n-gram backoff.

A word seen in training scores its log frequency in each language.  An unseen
word falls back to its character n-grams, longest known length first.  The
sums over a text, tempered by its length, give the language and a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .labels import held_out, learnable, sample_about

#: Labelled documents, at most, that the frequencies are learned from (about).
MAX_DOCUMENTS = 8_000
#: Words and n-grams, at most, that the model keeps for each language.
MAX_WORDS, MAX_GRAMS = 60_000, 30_000
GRAM_SIZES = (4, 3, 2, 1)
#: Words of evidence at which a text's score stops growing.
FULL_EVIDENCE = 12
#: Unseen words whose scores a task remembers.
REMEMBERED = 200_000
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str) -> list[str]:
    padded = f"<{word}>"
    return [padded[i : i + n] for n in GRAM_SIZES for i in range(len(padded) - n + 1)]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            counts.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
    for lang, words in counts.items():
        grams: Counter = Counter()
        for word, n in words.items():
            for gram in _grams(word):
                grams[gram] += n
        for is_word, found in ((True, words), (False, grams)):
            if found:
                yield pd.DataFrame({"lang": lang, "is_word": is_word, "unit": list(found), "n": list(found.values())})


class LanguageModel:
    """Log frequencies per language of words and of character n-grams."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        self.words = self._table(counts[counts["is_word"]])
        self.grams = self._table(counts[~counts["is_word"]])

    def _table(self, counts: pd.DataFrame) -> tuple[list[str], np.ndarray]:
        wide = counts.pivot_table(index="unit", columns="lang", values="n", aggfunc="sum", fill_value=0)
        wide = wide.reindex(columns=self.languages, fill_value=0).to_numpy(np.float64) + 0.5
        return sorted(counts["unit"].unique()), np.log(wide / wide.sum(axis=0)).astype(np.float32)


class Scorer(dict):
    """Row of each word in ``scores``; words looked up for the first time are
    scored by their n-grams and remembered."""

    def __init__(self, model: LanguageModel):
        words, known = model.words
        super().__init__(zip(words, range(len(words)), strict=True))
        self.languages, self.n_known = model.languages, len(words)
        self.scores = np.concatenate([known, np.zeros((REMEMBERED, len(self.languages)), np.float32)])
        self.grams = dict(zip(model.grams[0], model.grams[1], strict=True))
        self.unseen: list[str] = []

    def __missing__(self, word: str) -> int:
        row = self.n_known + len(self.unseen)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self._backoff(word)
        self.unseen.append(word)
        self[word] = row
        return row

    def _backoff(self, word: str) -> np.ndarray | float:
        padded = f"<{word}>"
        for n in GRAM_SIZES:
            found = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i : i + n])) is not None]
            if found:
                return sum(found) / len(found)
        return 0.0

    def forget(self) -> None:
        """Keep memory bounded between texts."""
        if len(self.unseen) > REMEMBERED:
            for word in self.unseen:
                del self[word]
            self.unseen.clear()

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall(text.lower()) if text else []
        # Fractions and raised digits look like parts of words, but aren't letters.
        if not self.languages or not any(letter.isalpha() for word in words for letter in word):
            return UNDETERMINED, 0.0
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.scores[rows].sum(axis=0, dtype=np.float64)
        self.forget()
        odds = np.exp((total - total.max()) * min(1.0, FULL_EVIDENCE / len(words)))
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of about ``max_documents`` rows;
    rows without either are left out.  No rows give a model that answers
    ``und`` for every text."""
    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = (
        sample_about(rows, "text", max_documents)
        .mapInPandas(_count, "lang string, is_word boolean, unit string, n long")
        .groupBy("lang", "is_word", "unit")
        .agg(F.sum("n").alias("n"))
    )
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "unit"))
    )
    most = F.when(F.col("is_word"), MAX_WORDS).otherwise(MAX_GRAMS)
    return LanguageModel(ranked.where((F.col("rank") <= MAX_WORDS) & (F.col("rank") <= most)).drop("rank").toPandas())


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """``struct<lang_pred string, score double>`` for each text.  ``und`` with
    score 0 is the answer for null, for the empty text and for a text without
    a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang_pred", "score"])

    return scored(text)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the
    held-out fifth.  Returns doc_id, held_out, lang_pred and score."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(learnable(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
