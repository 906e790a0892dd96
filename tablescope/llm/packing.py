"""Packing tokenised documents into fixed-length training sequences.

Documents become token ids with an end mark; longer ones than a sequence are
cut.  Which lengths share a sequence depends only on how many pieces have each
length, so the plan is made once for the whole corpus from that histogram (at
most one row per possible length), as patterns with a repeat count.  Pieces are
then numbered within their length and take their places in parallel.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .stored import stored

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary was built to cut text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDE_SPACE = re.compile(r"\s\s")
#: tiktoken gives up on a million white-space characters in a row; texts with
#: half as many go to the slower library.
_LONG_SPACE = 500_000
_LONG_SPACE_RUN = re.compile(rf"\s{{{_LONG_SPACE}}}")
#: Words whose ids a task remembers.
_REMEMBERED = 300_000
#: Pieces of one length numbered together in one window.
_NUMBERED_TOGETHER = 50_000


class Encoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    A single space before a word always starts a token, so texts are cut there
    and each distinct word is encoded once.  Texts with wider white space are
    encoded whole, and so are those that hold an added token of the vocabulary,
    such as ``<|endoftext|>``, which has an id of its own.  Added tokens are
    listed in the JSON file beside the ranks.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.described = os.path.splitext(vocabulary)[0] + ".json"
        with open(self.described, encoding="utf-8") as described:
            added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
        self.added = tuple(added)
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self._fast = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def ids(self, text: str, added: bool = False) -> list[int]:
        """Token ids of ``text``; strings of added tokens count as such, or as
        plain text."""
        if len(text) >= _LONG_SPACE and _LONG_SPACE_RUN.search(text):
            slow = tokenizers.Tokenizer.from_file(self.described)
            slow.encode_special_tokens = not added
            return slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all") if added else self._fast.encode_ordinary(text)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._whole(" " + word)
        return ids

    def _whole(self, text: str, added: bool = False) -> bytes:
        return np.array(self.ids(text, added), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self._whole(text, added=True)
        if _WIDE_SPACE.search(text) or text.endswith(" "):
            return self._whole(text)
        first, *rest = text.split(" ")
        if len(self) > _REMEMBERED:
            self.clear()
        return self._whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def _pieces(vocabulary: str, size: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(vocabulary).encode, np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, copy, text in zip(batch["doc_id"], batch["copy"], batch["text"], strict=True):
                ids = encode(text or "") + end
                n = len(ids) // 4
                start, stop = 0, (n - 1) % size + 1
                for piece in range(-(-n // size)):
                    rows.append((doc_id, copy, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop = stop, stop + size
            found = pd.DataFrame(rows, columns=["doc_id", "copy", "piece", "start", "length", "ids_crc32"])
            found["doc_id"] = found["doc_id"].astype("Int64")
            yield found

    return cut


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id, copy, piece, start, length, ids_crc32``.

    A document has its ids and the end mark; a null or empty text has only the
    mark.  In a document longer than ``size`` every piece but the first is
    full.  ``copy`` tells rows with the same id apart.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("copy"), "text")
    return rows.mapInPandas(
        _pieces(vocabulary, size), "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"
    )


def pack_lengths(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Patterns ``(repeats, lengths)`` that use each length exactly as often as
    ``counts`` says, by best-two-fit: fill a sequence greedily, largest first,
    then replace its smallest piece by two unused ones if they fit the gap this
    opens more tightly."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = []
    while left.any():
        room, lengths, free = size, [], left.copy()
        while room and len(fitting := np.flatnonzero(free[: room + 1])):
            best = int(fitting[-1])
            lengths.append(best)
            free[best] -= 1
            room -= best
        while room and len(lengths) > 1:
            smallest = lengths[-1]
            pair = _tightest_pair(free, smallest, room + smallest)
            if pair is None:
                break
            lengths[-1:] = pair
            free[smallest] += 1
            free[pair[0]] -= 1
            free[pair[1]] -= 1
            room += smallest - sum(pair)
        used, times = np.unique(lengths, return_counts=True)
        repeats = int((left[used] // times).min())
        left[used] -= repeats * times
        patterns.append((repeats, sorted(lengths, reverse=True)))
    return patterns


def _tightest_pair(free: np.ndarray, least: int, gap: int) -> list[int] | None:
    """Two unused lengths whose sum is over ``least`` and as near to ``gap`` as
    possible without passing it."""
    there = np.flatnonzero(free[:gap])
    partners = np.searchsorted(there, np.minimum(gap - there, there), side="right") - 1
    there, other = there[partners >= 0], there[partners[partners >= 0]]
    alone = (there == other) & (free[there] < 2)
    total = np.where(alone, 0, there + other)
    if not len(total) or total.max() <= least:
        return None
    best = int(total.argmax())
    return [int(there[best]), int(other[best])]


def _places(patterns: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, runs of places in order: the number of the run's first
    piece, its first sequence and the offset inside each sequence."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for repeats, lengths in patterns:
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + repeats
            offset += length
        sequence += repeats
    return {length: tuple(np.array(found, np.int64).T) for length, found in runs.items()}


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places of all pieces of ``docs(doc_id, text)``: the columns of
    :func:`token_pieces` without ``copy``, then ``sequence_id`` and ``offset``.
    Rows that repeat an id or a text are packed like any other; no rows give an
    empty table."""
    pieces = stored(token_pieces(docs, vocabulary, size), "pieces")
    by_length = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(pack_lengths(by_length, size)))
    parts = 1 + sum(by_length.values()) // _NUMBERED_TOGETHER
    part = F.pmod(F.xxhash64("copy", "piece"), F.lit(parts))
    pieces = pieces.withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("length", "part").orderBy("copy", "piece")
    numbered = pieces.withColumn("number", F.row_number().over(within) - 1).join(firsts, ["length", "part"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(lengths), 2), np.int64)
        for length, rows in lengths.groupby(lengths).indices.items():
            first, sequence, offset = places.value[length]
            number = numbers.to_numpy()[rows]
            run = np.searchsorted(first, number, side="right") - 1
            found[rows, 0], found[rows, 1] = sequence[run] + number - first[run], offset[run]
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    return numbered.withColumn("place", place("length", F.col("first") + F.col("number"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
