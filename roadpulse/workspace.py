"""Shared working folders for written intermediate tables, models and
streaming checkpoints.

Everything lives under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
and a restarted driver can reach. Only when the setting is absent (a local
session) is a private temporary folder taken and recorded in the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one if none is named."""
    base = spark.conf.get(CHECKPOINT_SETTING, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="roadpulse-")
        spark.conf.set(CHECKPOINT_SETTING, base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def input_tag(path: str) -> str:
    """A short, stable name for an input location."""
    return hashlib.sha1((path if ":" in path else os.path.abspath(path)).encode("utf-8")).hexdigest()[:16]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, e.g. work_dir(spark, "models", tag)."""
    return os.path.join(shared_root(spark), "roadpulse", *parts)


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of the files under `path`: their paths, sizes and
    modification times, listed through Spark's binary-file source without
    reading their content. Any new, removed or rewritten file changes it. Only
    sums over the files reach the driver, whatever their number."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet").load(path)
               .agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
               .first())
    return hashlib.sha1(repr(tuple(listing)).encode("utf-8")).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds anything to read at `path`; other faults are raised."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _pointer(spark: SparkSession, path: str) -> str | None:
    row = spark.read.text(path).first() if path_exists(spark, path) else None
    return row["value"].strip() if row is not None and row["value"] else None


def materialized(spark: SparkSession, name: str, tag: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table `build()` written once under the shared folder for this
    input version and read back from then on. A written table also cuts the
    lineage: later jobs and retried tasks start from Parquet, not from the
    cleaning shuffle.

    Each writer fills a version folder of its own and then points a small
    `_current` marker at it, so two jobs filling the same table at once never
    write into each other's files; readers follow the marker to a complete
    version."""
    root = work_dir(spark, "tables", name, tag)
    current = _pointer(spark, os.path.join(root, "_current"))
    if current and path_exists(spark, os.path.join(root, current, "_SUCCESS")):
        return spark.read.parquet(os.path.join(root, current))
    version = uuid.uuid4().hex
    build().write.mode("errorifexists").parquet(os.path.join(root, version))
    (spark.createDataFrame([(version,)], "value string").coalesce(1)
     .write.mode("overwrite").text(os.path.join(root, "_current")))
    return spark.read.parquet(os.path.join(root, version))
