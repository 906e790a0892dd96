"""Removal of repeated lines, exact or with one word changed.

Lines are compared as word sequences.  Exact repeats meet by their hash.  For
lines one edit apart, every line stands for all its variants with one word
deleted: two lines are one word apart exactly if a variant of one equals the
other, or both lose the word at the same place and become equal.  Variants are
only made for lines that share half of their words, in place, with another
line, which any such pair does.  The texts of a pair are compared before a
line goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .stored import stored
from .words import mix, powers, split_words, text_slices

#: Lines of fewer words must repeat exactly to be removed; with five, one
#: changed word leaves four fifths of the line.
MIN_WORDS = 5

_LINES = "doc_id long, row long, line_no int, hash long, halves array<long>"
_VARIANTS = "doc_id long, row long, line_no int, kind string, key long"


def _line_rows(min_words: int):
    ids = [("doc_id", pa.int64()), ("row", pa.int64())]
    schema = pa.schema([*ids, ("line_no", pa.int32()), ("hash", pa.int64()), ("halves", pa.list_(pa.int64()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                breaks = np.flatnonzero(words.data == 0x0A)
                before = np.searchsorted(breaks, words.offsets)
                line = np.searchsorted(breaks, words.start) + words.text
                first = np.flatnonzero(np.diff(line, prepend=-1))
                end = np.append(first[1:], len(line)).astype(np.int64)
                text, n = words.text[first], end - first
                up, down = powers(len(line) + 1)
                sums = np.zeros(len(line) + 1, np.uint64)
                np.cumsum(words.hash * up[: len(line)], out=sums[1:])
                spans = lambda a, b, salt: mix((sums[b] - sums[a]) * down[a] + np.uint64(salt)).view(np.int64)
                halves = np.stack(
                    [f for k in (n // 2, (n - 1) // 2) for f in (spans(first, first + k, 1), spans(end - k, end, 2))], 1
                )[n >= min_words]
                offsets = np.concatenate([[0], np.cumsum(np.where(n >= min_words, 4, 0))])
                yield pa.record_batch(
                    [
                        *(part.column(name).take(pa.array(text)) for name, _ in ids),
                        pa.array((line[first] - text - before[text]).astype(np.int32)),
                        pa.array(spans(first, end, 0)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(halves.ravel())),
                    ],
                    schema=schema,
                )

    return rows


def _variant_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys of each line: itself (``f``), itself less one word (``d``), and the
    latter with the word's place (``s``)."""
    for batch in batches:
        kinds, keys, counts = [], [], []
        for line in batch["line"]:
            words = split_words(pa.array([line])).hash
            n = len(words)
            up, down = powers(n + 1)
            terms = words * up[:n]
            before = np.concatenate([[np.uint64(0)], np.cumsum(terms)])
            after = (before[n] - before[1:]) * down[1]
            without = mix(before[:-1] + after)
            place = mix(without + (np.arange(n, dtype=np.uint64) + np.uint64(1)) * up[1])
            kinds += ["f"] + ["d"] * n + ["s"] * n
            keys += [mix(before[n : n + 1]), without, place]
            counts.append(2 * n + 1)
        lines = batch[["doc_id", "row", "line_no"]].loc[batch.index.repeat(counts)]
        yield lines.assign(kind=kinds, key=np.concatenate(keys).view(np.int64)).astype({"doc_id": "Int64"})


def one_word_apart(a: str, b: str) -> bool:
    """At most one word inserted, deleted or replaced."""
    a, b = a.split(), b.split()
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


@F.pandas_udf(T.BooleanType())
def _one_word_apart(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([one_word_apart(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])))
def _pick(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    found = []
    for text, wanted in zip(texts, numbers, strict=True):
        lines = text.split("\n")
        found.append([{"line_no": int(n), "line": lines[n]} for n in wanted])
    return pd.Series(found)


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    kept = []
    for text, gone in zip(texts, numbers, strict=True):
        if text is not None and gone is not None:
            gone = set(gone.tolist())
            text = "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)
        kept.append(text)
    return pd.Series(kept, dtype=object)


def _position() -> F.Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "line_no")


def _near_repeats(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``position`` of each distinct line with an earlier one a word apart."""
    halves = distinct.select("first", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    candidates = (
        halves.join(shared, "half").select("first").distinct()
        .groupBy("first.row").agg(F.collect_list("first.line_no").alias("numbers"))
    )
    lines = (
        docs.join(candidates, "row")
        .select("doc_id", "row", F.explode(_pick("text", "numbers")).alias("found"))
        .select("doc_id", "row", "found.line_no", "found.line")
    )
    lines = stored(lines, "lines")
    variants = stored(lines.mapInPandas(_variant_rows, _VARIANTS), "variants")
    variants = variants.select(_position().alias("position"), "kind", "key", (F.col("kind") == "s").alias("by_place"))
    lines = lines.select(_position().alias("position"), "line")
    side = {kind: F.min(F.when(F.col("kind") == kind, F.col("position"))).alias(kind) for kind in "fds"}
    earliest = variants.groupBy("by_place", "key").agg(F.count("*").alias("n"), *side.values()).where("n > 1")
    partner = F.when(F.col("kind") == "f", F.col("d")).when(F.col("kind") == "d", F.col("f")).otherwise(F.col("s"))
    pairs = (
        variants.join(earliest, ["by_place", "key"])
        .select("position", partner.alias("earlier")).where("earlier < position")
        .groupBy("position").agg(F.min("earlier").alias("earlier"))
    )
    earlier = lines.select(F.col("position").alias("earlier"), F.col("line").alias("earlier_line"))
    return pairs.join(lines, "position").join(earlier, "earlier").where(_one_word_apart("line", "earlier_line")).select("position")


def _with_row(docs: DataFrame, from_files: bool) -> DataFrame:
    """``docs`` with ``__row``, a key that stays the same whenever they are read."""
    if from_files:
        # Files start at far apart numbers, half the range of a long, and count on from there.
        start = F.shiftright(F.xxhash64("_metadata.file_path"), 1)
        return docs.select("*", (start + F.col("_metadata.row_index")).alias("__row"))
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "documents")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, from_files: bool = False) -> DataFrame:
    """``docs`` with the same columns, its ``text`` without every line that
    repeats an earlier one, and with ``n_removed``.

    Earlier means a smaller ``doc_id`` (null last), then a smaller line number.
    A line of at least ``min_words`` words also goes if an earlier line, itself
    kept or not, differs by one word.  Blank lines stay; a null text stays null.
    Every row is a document of its own: of rows that share an id or have none,
    any may count as the earlier one.  ``from_files`` says that ``docs`` are rows
    of Parquet files, each once; others are stored first.
    """
    docs = _with_row(docs, from_files)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("__row").alias("row"), "text")
    # Made twice rather than stored: the hashes of all lines take much room.
    lines = texts.mapInArrow(_line_rows(min_words), _LINES)
    distinct = stored(
        lines.groupBy("hash").agg(F.min(_position()).alias("first"), F.min("halves").alias("halves"), F.count("*").alias("n")),
        "lines",
    )
    near = _near_repeats(texts, distinct.where("size(halves) > 0")).withColumn("near", F.lit(True))
    repeated = distinct.join(near.withColumnRenamed("position", "first"), "first", "left").where("n > 1 or near")
    gone = (
        lines.join(repeated.select("hash", "first", "near"), "hash")
        .where(F.col("near").isNotNull() | (F.col("first") != _position()))
        .groupBy(F.col("row").alias("__row")).agg(F.collect_set("line_no").alias("__gone"))
    )
    joined = docs.join(gone, "__row", "left")
    kept = [c for c in docs.columns if c not in ("__row", "n_removed")]
    return joined.select(
        *[_without(docs["text"], "__gone").alias("text") if c == "text" else docs[c] for c in kept],
        F.coalesce(F.size("__gone"), F.lit(0)).alias("n_removed"),
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines: doc_id, text and n_removed."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"), from_files=True)
