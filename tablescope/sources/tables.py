"""Reading named Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; columns are pruned and
    filters pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def table_version(table: DataFrame) -> str:
    """A name for what the files behind ``table`` hold now, from their names,
    sizes and times; it changes when the table is replaced.  Reads no column."""
    described = [f"_metadata.file_{what}" for what in ("name", "size", "modification_time")]
    files = table.select(*described).distinct()
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{found[0]}-{found[1]}"
