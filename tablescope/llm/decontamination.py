"""Benchmark passages in training documents, found by spaced seeds.

A seed is the hash of a few words at fixed places of a short window; the places
between them may hold anything, so a passage with changed words still shares
seeds with its source.  Seeds of the benchmark are looked up in every document,
and around each hit the two texts are compared word by word.

The benchmark is the small side: it is shared with all tasks in blocks of
bounded size, and a larger benchmark takes more blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import NOT_ALNUM, Words, mix, powers, split_words, text_slices

#: Windows of eight words; a 1 marks a place that must agree.
MASKS = ("11110110", "11011011", "10111101")
#: Share of equal words within an overlap, and words that an overlap needs; an
#: item with fewer words must be there as a whole.
SIMILARITY, MIN_OVERLAP = 0.8, 13
#: Benchmark words that one block shares with the tasks, at most (about).
BLOCK_WORDS = 2_000_000
_FILTER_BITS = 24

_OVERLAP = pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("n_equal", pa.int32())])


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the marked words of the window that starts at each word."""
    n = max(0, len(hashes) - len(mask) + 1)
    up = powers(1)[0]
    total = np.full(n, int(mask, 2), np.uint64)
    for place in (i for i, mark in enumerate(mask) if mark == "1"):
        total += hashes[place : place + n] * up[place + 1]
    return mix(total)


def normalised_words(texts: pa.Array) -> Words:
    """Words in lower case, split at everything in ASCII but letters and digits."""
    return split_words(pc.utf8_lower(texts), NOT_ALNUM)


def best_overlap(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """Start and end of the longest stretch in which that share is equal."""
    level = np.concatenate([[0.0], np.cumsum(equal - similarity)]) + np.arange(len(equal) + 1) * 1e-9
    lowest = np.minimum.accumulate(level)
    start = np.searchsorted(-lowest, -level, side="left")
    longest = int((np.arange(len(level)) - start).argmax())
    return int(start[longest]), longest


class Benchmark:
    """Word hashes and seeds of a block of benchmark items."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids = ids
        words = normalised_words(pa.array(texts, pa.string()))
        self.bounds, self.hash = words.bounds(), words.hash
        self.seeds, self.at, self.known = [], [], []
        for mask in MASKS:
            inside = words.text[len(mask) - 1 :] == words.text[: max(0, len(words.text) - len(mask) + 1)]
            at = np.flatnonzero(inside)
            found = seeds(words.hash, mask)[at]
            order = np.argsort(found, kind="stable")
            self.seeds.append(found[order])
            self.at.append(at[order])
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[found >> np.uint64(64 - _FILTER_BITS)] = True
            self.known.append(known)

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` and in the benchmark that share a seed."""
        here, there = [], []
        for mask, sought, at, known in zip(MASKS, self.seeds, self.at, self.known, strict=True):
            found = seeds(hashes, mask)
            place = np.flatnonzero(known[found >> np.uint64(64 - _FILTER_BITS)])
            first = np.searchsorted(sought, found[place], side="left")
            n = np.searchsorted(sought, found[place], side="right") - first
            here.append(np.repeat(place, n))
            there.append(at[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return np.concatenate(here), np.concatenate(there)

    def overlaps(self, words: Words) -> list[list[dict]]:
        """For each text, its longest overlap with each item found in it."""
        found: list[dict] = [{} for _ in range(len(words.offsets) - 1)]
        bounds = words.bounds()
        here, there = self.hits(words.hash)
        item = np.searchsorted(self.bounds, there, side="right") - 1
        text = words.text[here] if len(here) else here
        # An item laid over a text starts at one place, however many seeds agree.
        for t, i, start in np.unique(np.stack([text, item, here - there + self.bounds[item]], 1), axis=0).tolist():
            source = self.hash[self.bounds[i] : self.bounds[i + 1]]
            low, high = max(start, bounds[t]), min(start + len(source), bounds[t + 1])
            equal = words.hash[low:high] == source[low - start : high - start]
            a, b = best_overlap(equal, SIMILARITY)
            if b - a >= min(MIN_OVERLAP, len(source)) and b - a > found[t].get(i, {"n_words": 0})["n_words"]:
                found[t][i] = {
                    "item_id": self.ids[i], "first_word": int(low + a - bounds[t]), "n_words": b - a, "n_equal": int(equal[a:b].sum()),
                }
        return [list(items.values()) for items in found]


def overlaps(benchmark: DataFrame, text: Column) -> Column:
    """``array<struct<item_id, first_word, n_words, n_equal>>``: the passages of
    ``benchmark(item_id, text)`` that a text holds, one entry per item.

    Null and empty texts hold none.  Items of fewer than eight words are too
    short to be told from ordinary prose and match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = F.length("text") / 4
    blocks = 1 + int((items.agg(F.sum(size)).first()[0] or 0) // BLOCK_WORDS)
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return F.concat(*[_block_overlaps(items.where(block == b), text) for b in range(blocks)])


def _block_overlaps(items: DataFrame, text: Column) -> Column:
    rows = items.collect()
    shared = items.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))
    made: list[Benchmark] = []

    @F.arrow_udf("array<struct<item_id: bigint, first_word: int, n_words: int, n_equal: int>>")
    def found(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Benchmark(*shared.value))
        parts = text_slices(pa.record_batch([texts], ["text"]))
        rows = [row for part in parts for row in made[0].overlaps(normalised_words(part.column(0)))]
        return pa.array(rows, pa.list_(_OVERLAP))

    return found(text)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that overlap: doc_id, item_id, the
    overlap's first word in the document, its length and its equal words."""
    found = overlaps(read_table(spark, folder, "benchmark"), F.col("text"))
    return read_table(spark, folder, "documents").select("doc_id", F.inline(found))
