"""Labelled documents: which may be learned from, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id, is kept for testing; a document
    without an id is not part of it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learnable(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 != 0, F.lit(False))


def sample_about(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """All rows if there are at most ``bound``, else about ``bound`` of them,
    chosen by a hash of their key and so alike under any partitioning."""
    share = bound / max(1, rows.count())
    if share >= 1:
        return rows
    steps = 1 << 50
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < int(share * steps))
