"""Removal of long passages that occur more than once in the corpus.

A window of ``WINDOW`` words goes if its word sequence starts anywhere else.
Windows are dealt to shards by an anchor, the smallest hash among the short
runs of words inside, so equal windows meet.  Neighbouring windows with the same
anchor travel as one stretch, and equal stretches as one with a count: the
windows of a stretch that occurs twice are all repeated.  Different stretches
with the same anchor are matched by an FM-index of their shard.  Where one
anchor has very many different stretches, as around a common phrase, their
windows are dealt out one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .fm_index import repeated_windows
from .stored import stored
from .words import mix, powers, run_hashes, split_words, text_slices

WINDOW, ANCHOR_WORDS = 35, 8
#: Words that a shard's index is meant to hold, and stretches of one anchor
#: beyond which their windows are dealt out singly.
SHARD_WORDS, MAX_STRETCHES = 400_000, 1_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each text: anchor, hash of the words, first window, number
    of windows, and whether a window repeats within the stretch."""
    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            if len(words.hash) < WINDOW:
                continue
            whole = np.flatnonzero(words.text[WINDOW - 1 :] == words.text[: len(words.text) - WINDOW + 1])
            if not len(whole):
                continue
            anchor = sliding_minimum(run_hashes(words.hash, ANCHOR_WORDS), WINDOW - ANCHOR_WORDS + 1)[whole]
            new = np.ones(len(whole), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(whole) != 1)
            first = np.flatnonzero(new)
            windows = np.diff(np.append(first, len(whole)))
            start = whole[first]
            window = run_hashes(words.hash, WINDOW)[whole]
            stretch = np.cumsum(new) - 1
            order = np.argsort(window, kind="stable")
            twice = (window[order][1:] == window[order][:-1]) & (stretch[order][1:] == stretch[order][:-1])
            again = np.zeros(len(first), bool)
            again[stretch[order][1:][twice]] = True
            up, down = powers(len(words.hash) + 1)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hash * up[: len(words.hash)])])
            content = mix((sums[start + windows + WINDOW - 1] - sums[start]) * down[start] + windows.astype(np.uint64))
            text = words.text[start]
            yield pa.record_batch(
                {
                    "key": part.column("key").take(pa.array(text)),
                    "anchor": anchor[first].view(np.int64),
                    "content": content.view(np.int64),
                    "start": (start - words.bounds()[text]).astype(np.int32),
                    "windows": windows.astype(np.int32),
                    "again": pa.array(again),
                }
            )


def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word hashes of the wanted stretches of each text, or the hashes of their
    windows where the anchor is too common."""
    for batch in batches:
        whole, single = [], []
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            words = split_words(pa.array([text])).hash
            for item in wanted:
                part = words[item["start"] : item["start"] + item["windows"] + WINDOW - 1]
                if item["common"]:
                    hashes = run_hashes(part, WINDOW).view(np.int64)
                    single += [(item["content"], None, i, h, None) for i, h in enumerate(hashes.tolist())]
                else:
                    whole.append((item["content"], item["anchor"], 0, None, part.tobytes()))
        found = pd.DataFrame(whole + single, columns=["content", "anchor", "first", "window", "words"])
        yield found.astype({"anchor": "Int64", "window": "Int64"}) if len(found) else found


def _match(shard: pd.DataFrame) -> pd.DataFrame:
    """Windows of the shard's stretches that another window equals."""
    parts = [np.frombuffer(words, np.uint64) for words in shard["words"]]
    lengths = np.array([len(p) + 1 for p in parts])
    begin = np.cumsum(lengths) - lengths
    text = np.zeros(lengths.sum(), np.int64)
    inside = np.ones(len(text), bool)
    inside[begin + lengths - 1] = False
    text[inside] = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    windows = lengths - WINDOW
    owner = np.repeat(np.arange(len(parts)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    hit = np.flatnonzero(repeated_windows(text, begin[owner] + offset, WINDOW))
    # Neighbouring windows are reported as one interval.
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)
    first = np.flatnonzero(new)
    return pd.DataFrame(
        {
            "content": shard["content"].to_numpy()[owner[hit[first]]],
            "first": offset[hit[first]],
            "windows": np.diff(np.append(first, len(hit))),
        }
    )


def _strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
            words = (text or "").encode().split()
            if ranges is None or not len(ranges):
                kept = words
            else:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [r["first"] for r in ranges], 1)
                np.add.at(edges, [r["first"] + r["windows"] + WINDOW - 1 for r in ranges], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            joined = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode()))
        stripped = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"], index=batch.index)
        yield pd.concat([batch[["doc_id"]].astype("Int64"), stripped], axis=1)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept`` for each row of
    ``docs(doc_id, text)``; ``kept`` holds the words left, one space apart.

    Words are what ASCII white space separates, unchanged.  Every copy of a
    repeated passage goes, the first included, and rows that repeat a text are
    copies.  Null and empty texts have no words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("key"))
    stretches = texts.where("text is not null").select("key", "text").mapInArrow(
        _stretches, "key long, anchor long, content long, start int, windows int, again boolean"
    )
    contents = stored(
        stretches.groupBy("content").agg(
            F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("at"),
            F.min("anchor").alias("anchor"), F.min("windows").alias("windows"), F.max("again").alias("again"),
        ),
        "stretches",
    )
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("again").alias("any_again")).where("kinds > 1 or any_again")
    open_ones = contents.join(kinds, "anchor").select(
        "at.key", F.struct("at.start", "windows", "content", "anchor", (F.col("kinds") > MAX_STRETCHES).alias("common")).alias("item")
    )
    wanted = stored(open_ones.groupBy("key").agg(F.collect_list("item").alias("wanted")), "stretches")
    n_words = wanted.select(F.sum(F.expr(f"aggregate(wanted, 0L, (s, w) -> s + w.windows + {WINDOW})"))).first()[0] or 0
    fetched = stored(
        texts.select("key", "text").join(wanted, "key").dropDuplicates(["key"]).select("text", "wanted")
        .mapInPandas(_fetch, "content long, anchor long, first int, window long, words binary"),
        "stretches",
    )
    shard = F.pmod(F.xxhash64("anchor"), F.lit(1 + n_words // SHARD_WORDS))
    matched = (
        fetched.where("words is not null").select("content", "words", shard.alias("shard"))
        .groupBy("shard").applyInPandas(_match, "content long, first int, windows int")
    )
    single = fetched.where("window is not null").select("content", "first", "window")
    common = single.join(single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1"), "window")
    repeated = (
        contents.where("n > 1").select("content", F.lit(0).alias("first"), "windows")
        .union(matched).union(common.select("content", "first", F.lit(1)))
    )
    ranges = (
        stretches.select("key", "content", "start").join(repeated, "content")
        .groupBy("key").agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), "windows")).alias("ranges"))
    )
    return texts.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInPandas(
        _strip, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    )


def strip_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents less every passage of 35 words or more found elsewhere:
    doc_id, n_words, n_removed and the hash of the words kept."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept")
