"""Session settings and shared output locations."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar months and runtime re-planning of joins,
# partition counts and skewed partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A join keyed by (cell, pixel) may reuse a partitioning by cell alone (the tile warp).
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Raster blocks are read row by row. A batch of thousands of them can exceed a task's memory.
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
}


def build_session(master: str = "local[*]", app: str = "verdant", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(REQUIRED_CONF)
    settings.update({"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                     "spark.sql.shuffle.partitions": "8"})
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on (UTC months above all)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``). Only a local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="verdant-ckpt-"))
    return sc.getCheckpointDir()


def _base(spark: SparkSession, tables_dir: str) -> str:
    # The configured folder itself: Spark's checkpoint folder within it is new for each application.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    base = spark.conf.get("verdant.output.dir", None) or f"{shared.rstrip('/')}/outputs"
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{digest}"


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for what jobs over ``tables_dir`` write in this run.

    ``verdant.output.dir`` wins when set; otherwise a folder under the checkpoint folder.
    The folder is named from the input location and the Spark application, so a job that
    replaces its output only ever replaces what this same run wrote.
    """
    return f"{_base(spark, tables_dir)}/runs/{spark.sparkContext.applicationId}"


def state_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for state kept across runs (stored composites, index, ledger, features).

    Jobs only add to it: appends, new versions, write-once targets and fresh attempt
    folders. Nothing in it is deleted or overwritten.
    """
    return f"{_base(spark, tables_dir)}/state"
