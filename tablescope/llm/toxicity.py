"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read a clause word by word and weigh its attacks: one for
attacks on a target, one for negation, one for reported speech.  Composed, they
are a single machine whose arcs multiply the weights of its parts.  What counts
as an insult is learned from labelled texts, as words and as word beginnings;
the other classes are short word lists.  The strongest clause scores the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .calibration import fit_isotonic
from .labels import held_out, learnable, sample_about
from .stored import stored

#: Labelled texts, at most, that insults are learned from (about), and insults kept.
MAX_TEXTS, MAX_INSULTS = 20_000, 5_000
#: Log odds, less two standard errors, from which a word counts as an insult.
MIN_WEIGHT = 1.2
#: Letters of a word beginning that may be learned in place of whole words.
BEGINNINGS = range(4, 9)
#: Score from which a text counts as toxic.
TOXIC = 0.5
_REMEMBERED = 300_000

_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")

#: Word classes beside insults, in English, German, French and Spanish.
THREATS = "kill hurt destroy beat crush töten vernichten schlagen tuer détruire frapper matar destruir golpear"
#: Spanish joins the object to the verb.
AIMED_THREATS = "matarte mataros matarlos destruirte destruiros destruirlos golpearte golpearos golpearlos"
TARGETS = (
    "you your he him she her they them du dich dir ihr euch ihn ihm sie ihnen "
    "tu te toi vous lui ils eux tú ti os usted ustedes ellos"
)
NEGATIONS = "not never isn aren nicht nie kein keine pas jamais ne nunca jamás"
REPORTING = "said says wrote called claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"

INSULT, THREAT, AIMED_THREAT, TARGET, NEGATION, REPORT, OTHER = CLASSES = range(7)
_LISTS = {THREAT: THREATS, AIMED_THREAT: AIMED_THREATS, TARGET: TARGETS, NEGATION: NEGATIONS, REPORT: REPORTING}
_THREAT_WEIGHT = 1.0


@dataclass
class Transducer:
    """From state and word class to the next state and the weight of an attack
    there.  Every clause starts in state 0."""

    step: np.ndarray
    weight: np.ndarray

    def __matmul__(self, other: "Transducer") -> "Transducer":
        """Composition: both read the same words and their weights multiply."""
        n = len(other.step)
        pairs = [(a, b) for a in range(len(self.step)) for b in range(n)]
        step = np.array([self.step[a] * n + other.step[b] for a, b in pairs])
        return Transducer(step, np.array([self.weight[a] * other.weight[b] for a, b in pairs]))


def _transducer(arcs: list[dict[int, int]], weights: list[dict[int, float]]) -> Transducer:
    """Arcs that aren't named stay in their state, weights that aren't are 1."""
    step = np.array([[arc.get(c, i) for c in CLASSES] for i, arc in enumerate(arcs)])
    return Transducer(step, np.array([[w.get(c, 1.0) for c in CLASSES] for w in weights]))


def _negated() -> Transducer:
    """States are the words since a negation (0 for none near) and what threat
    waits for its target: none, a plain one, or only negated ones."""
    none, plain, negated = range(3)
    arcs, weights = [], []
    for waiting in (none, plain, negated):
        for near in range(3):
            threat = plain if waiting == plain or not near else negated
            after = {c: {THREAT: threat, TARGET: none, AIMED_THREAT: none}.get(c, waiting) for c in CLASSES}
            arcs.append({c: 3 * after[c] + (1 if c == NEGATION else (0, 2, 0)[near]) for c in CLASSES})
            weights.append({INSULT: 0.7, THREAT: 0.0, AIMED_THREAT: 0.0} if near else {})
            weights[-1][TARGET] = float(waiting != negated)
    return _transducer(arcs, weights)


#: An attack weighs more after its target.  A threat counts at once there, and
#: otherwise waits (state 2) and counts when its target follows.
AIMED = _transducer(
    [{TARGET: 1, THREAT: 2, AIMED_THREAT: 1}, {}, {TARGET: 1, AIMED_THREAT: 1}],
    [{THREAT: 0.0, TARGET: 0.0}, {INSULT: 1.25, TARGET: 0.0}, {THREAT: 0.0}],
)
#: An attack at most two words after a negation weighs less.
NEGATED = _negated()
#: What somebody is said to have said weighs less.
REPORTED = _transducer([{REPORT: 1}, {}], [{}, {INSULT: 0.7, THREAT: 0.5, AIMED_THREAT: 0.5, TARGET: 0.5}])
GRAMMAR = reduce(lambda a, b: a @ b, (AIMED, NEGATED, REPORTED))


class Lexicon(dict):
    """Class and weight of each word; ``None`` ends a clause."""

    def __init__(self, insults: dict[str, float]):
        super().__init__({mark: None for mark in ".!?;:\n"})
        self.insults = insults
        self.listed = {word: kind for kind, words in _LISTS.items() for word in words.split()}

    def __missing__(self, word: str) -> tuple[int, float]:
        begun = (self.insults.get(word[:n] + "-", 0.0) for n in BEGINNINGS if n < len(word))
        weight = max(self.insults.get(word, 0.0), *begun, 0.0)
        kind = INSULT if weight else self.listed.get(word, OTHER)
        found = self[word] = (kind, weight or _THREAT_WEIGHT * (kind in (THREAT, AIMED_THREAT)))
        return found

    def score(self, text: str | None) -> float:
        """Weight of the strongest clause, and a little for every other one."""
        tokens = [self[t] for t in _TOKEN.findall(text.lower())] if text else []
        if len(self) > _REMEMBERED:
            self.__init__(self.insults)
        if not any(t and t[1] for t in tokens):
            return 0.0
        clauses, state = [0.0], 0
        for token in tokens:
            if token is None:
                clauses.append(0.0)
                state = 0
            else:
                # A target has no weight of its own but that of the threat that waits for it.
                weight = _THREAT_WEIGHT if token[0] == TARGET else token[1]
                clauses[-1] += weight * GRAMMAR.weight[state, token[0]] if weight else 0.0
                state = GRAMMAR.step[state, token[0]]
        return 0.9 * max(clauses) + 0.1 * sum(clauses)


def _units(text: str) -> set[str]:
    """Words of a text and, marked by a hyphen, what longer words begin with."""
    words = {t for t in _TOKEN.findall(text.lower()) if t[0].isalpha()}
    return words | {w[:n] + "-" for w in words for n in BEGINNINGS if n < len(w)}


def _count_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"], strict=True):
            (toxic if label else clean).update(_units(text))
    if units := sorted(toxic | clean):
        yield pd.DataFrame({"unit": units, "toxic": [toxic[u] for u in units], "clean": [clean[u] for u in units]})


def learn_insults(rows: DataFrame) -> dict[str, float]:
    """Words and beginnings far more common in toxic rows of ``rows(text,
    label)``, with their weights."""
    total = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(a / (total.get(1, 0) + 1)) - F.log(b / (total.get(0, 0) + 1))
    units = (
        rows.mapInPandas(_count_units, "unit string, toxic long, clean long")
        .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic > 2").select("unit", (odds - 2 * F.sqrt(1 / a + 1 / b)).alias("weight"))
    )
    best = units.where(F.col("weight") > MIN_WEIGHT).orderBy(F.desc("weight"), "unit").limit(MAX_INSULTS).collect()
    return {r["unit"]: r["weight"] for r in best}


def clause_score(spark: SparkSession, insults: dict[str, float], text: Column) -> Column:
    """The grammar's score of each text; 0 for null, empty and harmless ones."""
    shared = spark.sparkContext.broadcast(insults)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(shared.value)
        for texts in batches:
            yield pd.Series([lexicon.score(t) for t in texts], dtype=float)

    return scored(text)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside
    the held-out fifth: doc_id, held_out, score and predicted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where("toxic is not null").where(learnable(F.col("doc_id")))
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    # At most about MAX_TEXTS small rows, so every task can hold them.
    sample = F.broadcast(sample_about(labels, "doc_id", MAX_TEXTS))
    insults = learn_insults(docs.where("text is not null").join(sample, "doc_id").select("text", "label"))
    raw = stored(docs.select("doc_id", clause_score(spark, insults, F.col("text")).alias("raw")), "scores")
    isotonic = fit_isotonic(raw.join(labels, "doc_id").select("raw", "label"))
    calibrated = F.pandas_udf(lambda scores: pd.Series(isotonic(scores.to_numpy())), "double")
    scored = raw.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), calibrated("raw").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
