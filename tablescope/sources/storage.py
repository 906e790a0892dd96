"""Where jobs write their tables, checkpoints and reports.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session.  Only a local session
without that setting gets a private temporary folder, as in tests; a cluster
session without it is refused rather than writing to one machine's disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tablescope-")
            sc.setCheckpointDir(_LOCAL_ROOTS[app])
        return _LOCAL_ROOTS[app]
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; never reused."""
    return os.path.join(shared_root(spark), "tablescope", job, uuid.uuid4().hex)


def stable_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for ``job`` that is the same on every run over the same inputs,
    so a restarted job finds the progress of the one before."""
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:16]
    return os.path.join(shared_root(spark), "tablescope", job, digest)


def stored(table: DataFrame, job: str) -> DataFrame:
    """``table`` written to a new shared folder and read back, so that later
    steps neither compute it again nor depend on the executors that made it."""
    path = run_folder(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
