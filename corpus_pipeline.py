"""The corpus pipeline: from raw documents to packed training sequences.

Documents in no known language go, then lines that repeat, near copies of
other documents and documents that hold benchmark passages.  What is left is
tokenised and packed.  Every stage's result is written as Parquet under the
shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import decontamination, language, lines, packing, simhash
from tablescope.llm.stored import stored
from tablescope.sources.tables import read_table

#: A text whose words say nothing for any one language scores below this.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter, null ones included, and texts in which no
    language of the labelled documents stands out."""
    found = language.predict(spark, language.train(docs), F.col("text"))
    # Within one expression, or the optimiser would predict once per condition.
    known = F.exists(F.array(found), lambda x: (x["lang_pred"] != language.UNDETERMINED) & (x["score"] > MIN_LANGUAGE_SCORE))
    return docs.where(known)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes every line that repeats an earlier one; a document may end up
    empty.  ``n_chars`` follows the text.  ``docs`` are read from files."""
    cleaned = lines.remove_repeated_lines(docs, from_files=True).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: the one with the smallest
    id, and any of them where ids repeat or are missing.  ``docs`` are read from
    files, whose places tell rows apart."""
    place = F.shiftright(F.xxhash64("_metadata.file_path"), 1) + F.col("_metadata.row_index")
    placed = docs.select("*", place.alias("__row"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    groups = simhash.near_duplicates(placed.select(order.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id.__row")
    return placed.join(first, "__row", "left_semi").drop("__row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the ``benchmark`` table."""
    passages = decontamination.overlaps(read_table(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.where(F.size(passages) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
