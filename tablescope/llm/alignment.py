"""Which tokens of two vocabularies cover the same text.

Both tokenizers encode a text; wherever a token of each ends at the same byte,
the text is cut, so every group holds the fewest tokens of both that spell the
same bytes.  Counted over a corpus, the tokens that end together show which
token of one vocabulary stands for which of the other.

A single space or line end between two visible characters always starts a token
in both vocabularies, so texts are cut there first and each distinct stretch is
encoded and aligned once per task.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import packing
from .stored import stored
from .words import text_slices

BYTE_VOCABULARY = packing.VOCABULARY
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: Ids of both vocabularies stay below this, so a pair is one number.
ID_RANGE = 1 << 20
_STRETCH = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Stretches whose alignment a task remembers.
_REMEMBERED = 400_000
#: Pairs with at least one in so many of all links are sent to every task: there
#: can't be more of them than this number.
_FREQUENT_PAIRS = 100_000

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_FOUND = pa.schema([
    ("doc_id", pa.int64()), ("row", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("groups_sha256", pa.string()),
    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])


#: Of a stretch: its tokens in both vocabularies, its number of groups, the groups
#: written as ``a1,a2|b1;a3|b2,b3`` and its links as 64-bit numbers in memory order.
Aligned = tuple[int, int, int, str, bytes]


def align(a_ids: list[int], a_sizes: Iterable[int], b_ids: list[int], b_sizes: Iterable[int]) -> Iterator[tuple[list[int], list[int]]]:
    """Groups of tokens that cover the same bytes, as few as possible in each;
    ``a_sizes`` and ``b_sizes`` are the tokens' lengths in bytes."""
    a_ends = dict(zip(accumulate(a_sizes), count(1)))
    b_ends = dict(zip(accumulate(b_sizes), count(1)))
    a_from = b_from = 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        yield a_ids[a_from : a_ends[end]], b_ids[b_from : b_ends[end]]
        a_from, b_from = a_ends[end], b_ends[end]


class Aligner(dict):
    """Alignments by stretch of text, the space or line end before it included;
    ``None`` for a stretch that the pieces don't spell byte for byte."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        super().__init__()
        self.encoder = packing.encoder(byte_vocabulary)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        self.spelled = [self._bytes(n) for n in range(self.pieces.get_piece_size())]

    def _bytes(self, n: int) -> bytes:
        piece = self.pieces.id_to_piece(n)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(n) else piece.replace("\u2581", " ").encode()

    def learn(self, stretches: set[str]) -> None:
        """Aligns the stretches that aren't known yet."""
        if len(self) > _REMEMBERED:
            self.clear()
        new = [s for s in stretches if s not in self]
        # The encoder of pieces puts a space before every text.
        found = self.pieces.encode([s.removeprefix(" ") for s in new], num_threads=1)
        for stretch, b_ids in zip(new, found, strict=True):
            self[stretch] = self._aligned(stretch, b_ids if stretch.startswith(" ") else b_ids[1:])

    def _aligned(self, text: str, b_ids: list[int]) -> Aligned | None:
        spelled = [self.spelled[b] for b in b_ids]
        if b"".join(spelled) != text.encode():
            return None
        a_ids = self.encoder.ids(text)
        groups, links = [], array("q")
        for a, b in align(a_ids, map(self.encoder.sizes.__getitem__, a_ids), b_ids, map(len, spelled)):
            groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
            # Within a group only the last two tokens end together.
            links.append(a[-1] * ID_RANGE + b[-1])
        return len(a_ids), len(b_ids), len(groups), ";".join(groups), links.tobytes()

    def document(self, stretches: list[str]) -> tuple | None:
        """Counts, groups' hash, distinct links and how often each occurs."""
        found = [self[s] for s in stretches]
        if not found or None in found:
            return None
        n_a, n_b, n_groups, groups, links = zip(*found)
        pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        return sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), digest, pairs, times


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    made = Aligner(byte_vocabulary, piece_vocabulary)
    # The garbage collector would walk through all known stretches again and again.
    gc.freeze()
    return made


def aligned_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, row, n_a, n_b, n_groups,
    n_links, groups_sha256``, then its distinct linked ``pairs`` of tokens,
    written ``a * ID_RANGE + b``, and the ``times`` each occurs.

    Null and empty texts, and those that the pieces don't spell byte for byte,
    have no tokens.  ``row`` tells rows with the same id apart.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_vocabulary, piece_vocabulary)
        nothing = (0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            for part in text_slices(batch):
                texts = [_STRETCH.split(" " + text) if text else [] for text in part.column("text").to_pylist()]
                known.learn({stretch for text in texts for stretch in text})
                *numbers, digests, pairs, times = zip(*[known.document(text) or nothing for text in texts])
                offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int64())) for x in (pairs, times)]
                columns = [part.column("doc_id"), part.column("row"), *(pa.array(n, pa.int64()) for n in numbers), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, *lists], schema=_FOUND)

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return rows.mapInArrow(aligned, f"doc_id long, row long, {counts}, groups_sha256 string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best`` over all documents: how many links hold the pair,
    and whether no pair with the same second token has more."""
    counts = _links(aligned).groupBy("pair").agg(F.sum("times").alias("count"))
    b = (F.col("pair") % ID_RANGE).alias("b")
    counts = stored(counts.select("pair", "count", b), "pairs")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _links(aligned: DataFrame) -> DataFrame:
    return aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id``, its token counts ``n_a``
    and ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, its links to the
    token that a piece is linked with most often in all documents; ``count_sum``,
    the sum of its links' counts; ``groups_sha256``, the hash of its groups.

    Ties for most often all count.  Repeated rows count again in the sums and
    get equal results; rows without tokens have zeros and an empty hash, and an
    empty table gives no rows.
    """
    aligned = stored(aligned_documents(docs, byte_vocabulary, piece_vocabulary), "aligned")
    counts = stored(pair_counts(aligned), "pair_counts")
    total = aligned.agg(F.sum("n_links")).first()[0] or 0
    frequent = F.col("count") * _FREQUENT_PAIRS >= total
    links, common, rare = _links(aligned), F.broadcast(counts.where(frequent)), counts.where(~frequent)
    sums = [
        links.join(common, "pair"),
        links.join(common, "pair", "left_anti").join(rare, "pair"),
    ]
    per_row = [
        part.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
        )
        for part in sums
    ]
    both = per_row[0].union(per_row[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    filled = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    return aligned.drop("pairs", "times").join(both, "row", "left").select("doc_id", *_COUNTS, *filled, "groups_sha256")


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both vocabularies aligned over all documents."""
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    return align_tokenizers(read_table(spark, folder, "documents").select("doc_id", "text"), *vocabularies)
