"""Phrases whose words keep company more often than chance allows, per language.

Every word starts one window of the longest phrase length, padded where its piece
of text ends.  Only those windows are counted: a ROLLUP over their columns sums
the counts of ever shorter prefixes, which are the counts of all shorter phrases
and, at the top, of all words.  Most windows are too rare to matter as a whole, so
they are first cut off after their longest frequent prefix and summed up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .labels import sample_about
from .stored import stored
from .words import Words, mix, split_words, text_slices

#: Longest phrase in words, and how often a phrase has to occur.
MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase goes if this share of it lies inside one longer phrase.
INSIDE_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

#: Windows that a task sums up before it sends them on.
_SUMMED_TOGETHER = 1_000_000
#: A pair of words that starts one in so many windows is dealt out by its third
#: word too.  Documents that such pairs are looked for in, about.
_HOT_SHARE, _HOT_SAMPLE, _SPREAD = 200, 2_000, 64

_PIECE_BREAK = np.zeros(256, bool)
_PIECE_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_BREAK = _PIECE_BREAK.copy()
_BREAK[list(b" \t")] = True


def _summed(langs: np.ndarray, words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal windows (columns of ``words``) of one language as one."""
    key = langs.astype(np.uint64)
    for column in words:
        key = mix(key + column)
    order = np.argsort(key)
    langs, words = langs[order], words[:, order]
    new = np.ones(len(n), bool)
    new[1:] = (langs[1:] != langs[:-1]) | (words[:, 1:] != words[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return langs[first], words[:, first], np.add.reduceat(n[order], first) if len(n) else n


def _batch(names: list[str], langs: np.ndarray, words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(names, pa.string()).take(pa.array(langs)), *(pa.array(w.view(np.int64)) for w in words), pa.array(n)]
    return pa.RecordBatch.from_arrays(columns, ["lang", *(f"w{k}" for k in range(len(words))), "n"])


def _schema(max_words: int) -> str:
    return ", ".join(["lang string", *(f"w{k} long" for k in range(max_words)), "n long"])


def _pair(words: np.ndarray) -> np.ndarray:
    """One number for the first two words of each window."""
    return mix(words[0]) + words[1]


def _lower_words(part: pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(part.column("text")), _BREAK)


def windows(docs: DataFrame, max_words: int, hot: np.ndarray) -> DataFrame:
    """``lang, w0, w1, ..., n, spread``: the window that each word starts, as 64-bit
    hashes of its words, with zeros where the piece of text has ended, and how
    often it occurs in a part of the table.  ``spread`` divides the pairs in
    ``hot`` by their last word and is 0 for others."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> pa.RecordBatch:
            langs, found = (np.concatenate(x, axis=-1) for x in zip(*held))
            held.clear()
            langs, found, n = _summed(langs, found, np.ones(len(langs), np.int64))
            spread = np.where(np.isin(_pair(found), hot), found[-1] % _SPREAD, 0).astype(np.int32)
            return _batch(list(names), langs, found, n).append_column("spread", pa.array(spread))

        for batch in batches:
            for part in text_slices(batch):
                words = _lower_words(part)
                codes = np.array([names.setdefault(lang or UNKNOWN_LANGUAGE, len(names)) for lang in part.column("lang").to_pylist()], np.int32)
                piece = np.cumsum(_PIECE_BREAK[words.data])[words.start] + words.text
                window = np.zeros((max_words, len(piece)), np.uint64)
                window[0] = np.maximum(words.hash, np.uint64(1))
                for k in range(1, max_words):
                    window[k, :-k] = np.where(piece[k:] == piece[:-k], window[0, k:], 0)
                held.append((codes[words.text], window))
                if sum(len(langs) for langs, _ in held) >= _SUMMED_TOGETHER:
                    yield summed()
        if held:
            yield summed()

    rows = docs.select("text", F.col("lang").cast("string").alias("lang"))
    return rows.mapInArrow(counted, f"{_schema(max_words)}, spread int")


def _without_rare_ends(found: DataFrame, min_count: int, max_words: int, hot: np.ndarray) -> DataFrame:
    """Windows cut off after their longest prefix that occurs ``min_count`` times.

    Rows come sorted, all of one pair of first words together; only of the pairs
    in ``hot`` a part may be elsewhere, so those are never cut off.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            rest = table.to_batches()[0] if table.num_rows else None
            if rest is None:
                continue
            first = [rest.column(k) for k in range(3)]
            same = reduce(pc.and_, (pc.equal(c, c[-1]) for c in first)).to_numpy(zero_copy_only=False)
            done = int(np.argmax(same))
            if done:
                yield without_ends(rest.slice(0, done))
                rest = rest.slice(done)
        if rest is not None:
            yield without_ends(rest)

    def without_ends(rows: pa.RecordBatch) -> pa.RecordBatch:
        names = pc.unique(rows.column("lang"))
        langs = pc.index_in(rows.column("lang"), names).to_numpy(zero_copy_only=False)
        words = np.stack([rows.column(f"w{k}").to_numpy().view(np.uint64) for k in range(max_words)])
        n = rows.column("n").to_numpy()
        kept = np.isin(_pair(words), hot)
        for size in range(max_words, 1, -1):
            new = np.ones(len(n), bool)
            new[1:] = (langs[1:] != langs[:-1]) | (words[:size, 1:] != words[:size, :-1]).any(axis=0)
            group = np.cumsum(new) - 1
            rare = np.add.reduceat(n, np.flatnonzero(new))[group] < min_count
            words[size - 1, rare & ~kept if size == 2 else rare] = 0
        return _batch(names.to_pylist(), *_summed(langs, words, n))

    return found.mapInArrow(cut, _schema(max_words))


def _hot_pairs(docs: DataFrame, max_words: int) -> np.ndarray:
    """The pairs that start a large share of a sample's windows.  They are few,
    and only the balance of the work depends on them."""
    sample = windows(sample_about(docs, "text", _HOT_SAMPLE), max_words, np.zeros(0, np.uint64))
    pairs = sample.groupBy("w0", "w1").agg(F.sum("n").alias("n"))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    rows = pairs.where(F.col("n") * _HOT_SHARE > total).collect()
    return _pair(np.array([(r["w0"], r["w1"]) for r in rows], np.int64).reshape(-1, 2).T.view(np.uint64))


def _vocabulary(docs: DataFrame) -> DataFrame:
    """``hash, word``, each word at least once."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = _lower_words(part)
                hashes, first = np.unique(np.maximum(words.hash, np.uint64(1)), return_index=True)
                text = words.data.tobytes()
                spelled = [text[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(spelled, pa.binary()).cast(pa.string())], ["hash", "word"])

    return docs.select("text").mapInArrow(found, "hash long, word string")


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, size, phrase, n`` of all phrases of up to ``max_words`` words (two
    at least) that occur ``min_count`` times, overlaps included; ``size`` 0 is the
    language's number of words, whatever it is.

    Words are told apart by 64-bit hashes; among a billion different ones, two
    that share a hash are not to be expected.
    """
    columns = [f"w{k}" for k in range(max_words)]
    hot = _hot_pairs(docs, max_words)
    dealt = windows(docs, max_words, hot).repartition("lang", "w0", "w1", "spread").drop("spread")
    short = _without_rare_ends(dealt.sortWithinPartitions("lang", *columns), min_count, max_words, hot)
    sums = short.rollup("lang", *columns).agg(F.sum("n").alias("n"))
    # Summed-up columns are null.  A prefix that ends in padding is no phrase.
    size = reduce(lambda total, c: total + F.col(c).isNotNull().cast("int"), columns, F.lit(0))
    last = F.coalesce(*[F.col(c) for c in reversed(columns)], F.lit(1))
    often = sums.where(F.col("lang").isNotNull() & (last != 0)).withColumn("size", size).where((F.col("size") == 0) | (F.col("n") >= min_count))
    often = stored(often, "phrase_hashes")

    needed = often.where("size = 1").select(F.col("w0").alias("hash")).distinct()
    spelled = stored(_vocabulary(docs).join(needed, "hash", "left_semi").groupBy("hash").agg(F.min("word").alias("word")), "words")
    for c in columns:
        often = often.join(spelled.select(F.col("hash").alias(c), F.col("word").alias(f"{c}_word")), c, "left")
    return often.select("lang", "size", F.concat_ws(" ", *[f"{c}_word" for c in columns]).alias("phrase"), "n")


def _cut_scores(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of each phrase of two words or more, by
    the cut that scores lowest."""
    phrases = counts.where(F.col("size") >= 2).withColumnRenamed("n", "a")
    words = F.split("phrase", " ")

    def joined(first: Column, length: Column) -> Column:
        return F.array_join(F.slice(words, first, length), " ")

    cuts = phrases.select("lang", "size", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    # A part occurs at least as often as the phrase, so it is in the table too.
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    share = F.expr("1000000BD") * (wide["a"] * wide["a"]).cast("decimal(31,0)")
    scored = (
        cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
        .withColumn("over", share).withColumn("under", wide["l"] * wide["r"])
        .withColumn("score", F.expr("over div under"))
    )
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(counts: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the count of the most frequent longer phrase
    around each phrase of two words or more."""
    words = F.split("phrase", " ")
    parts = F.expr(
        "flatten(transform(sequence(2, size - 1), length -> "
        "transform(sequence(1, size - length + 1), first -> array_join(slice(words, first, length), ' '))))"
    )
    longer = counts.where(F.col("size") >= 3).withColumn("words", words)
    return longer.select("lang", F.explode(parts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, most: int = PHRASES_PER_LANGUAGE
) -> DataFrame:
    """The ``most`` strongest phrases of each language in ``docs(text, lang)``:
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of the two parts of its
    weakest cut and ``score`` a million times ``a * a / (l * r)``, rounded down.
    ``n`` is the language's number of words.  Ties go to the more frequent
    phrase, then to the first in byte order.  Rows without a language form one
    of their own, repeated rows count again, null and empty texts count nothing,
    and no rows give an empty table.
    """
    counts = stored(phrase_counts(docs, max_words, min_count), "phrases")
    totals = counts.where(F.col("size") == 0).select("lang", "n")
    scored = _cut_scores(counts.where(F.col("size") > 0)).join(_inside_longer(counts), ["lang", "phrase"], "left")
    alone = F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = scored.where(alone).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language among all documents."""
    return collocations(read_table(spark, folder, "documents").select("text", "lang"))
