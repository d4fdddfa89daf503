"""Streaming count of eligible scene arrivals per MGRS square and acquisition month.

The catalogue is read as a stream of files, which may arrive in any order. Repeated
deliveries of a scene are dropped by its id, however late they come. The ids seen are kept
in the state store on disk, so that state grows with the catalogue but not in memory. The
counts per (square, month) are kept in streaming state and every micro-batch writes the
complete table as a new numbered snapshot; the checkpoint makes a restart resume without
counting any file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.timeutil import next_month_start, year_month
from verdant.operators.selection import eligible

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEYS = ["mgrs_tile", "year_month"]


def arrival_counts(entries: DataFrame) -> DataFrame:
    """Per (mgrs_tile, year_month): eligible scenes, those published after the month
    closed, and the latest publication time. Works on a batch or a streaming frame."""
    e = eligible(entries)
    after = F.col("published_at") >= next_month_start(year_month("acquired_at"))
    return e.groupBy(*KEYS).agg(F.count("*").alias("n_scenes"), F.count_if(after).alias("n_after_close"),
                                F.max("published_at").alias("last_published"))


def run_monitor(spark: SparkSession, stream: DataFrame, checkpoint: str, snapshots: str) -> DataFrame:
    """Process every file available now and return the latest complete snapshot.

    Each micro-batch writes the whole count table under ``snapshots/batch=<id>/run=<app>``
    (a batch replayed after a stop writes beside, never over, the earlier attempt); the
    newest complete snapshot is the result. A rerun with the same checkpoint finds no new
    files and leaves the counts as they were.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    counts = arrival_counts(stream.dropDuplicates(["scene_id"]))
    run = spark.sparkContext.applicationId

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{snapshots}/batch={batch_id}/run={run}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_snapshot(spark, snapshots)


def latest_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """The complete snapshot of the highest batch id."""
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(snapshots)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for b in fs.listStatus(root):
        if not b.getPath().getName().startswith("batch="):
            continue
        for r in fs.listStatus(b.getPath()):
            if fs.exists(Path(r.getPath(), "_SUCCESS")):
                done.append((int(b.getPath().getName().split("=", 1)[1]), r.getPath().toString()))
    if not done:
        raise RuntimeError(f"no complete snapshot under {snapshots}")
    return spark.read.parquet(max(done)[1]).select(*KEYS, "n_scenes", "n_after_close", "last_published")
