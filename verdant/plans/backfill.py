"""Incremental backfill: compute, store and register every task that is not registered.

State lives under one folder and is only ever added to:

- ``composites/attempt=<run>``: composite blocks written by one run, partitioned by
  month and tile. A run that stops leaves its attempt folder unregistered and unread.
- ``registrations``: the journal. Each batch adds one file when its composites are complete. A task
  counts as registered if the given dataset index or this table holds a live row for it.
- ``ledger``: finished task paths. They follow from the journal: whatever it has and the ledger
  lacks is appended, after each batch and before the first, so a stop between the two loses no line.

Tasks are processed in batches of months, so a stop loses at most one batch, and a
rerun recomputes exactly the tasks without a registration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import datasets as ds
from verdant.plans import store
from verdant.schemas import DATASET_INDEX

TASK = ["tile_id", "year_month"]


def registrations(spark: SparkSession, state: str) -> DataFrame:
    """Registrations made by earlier runs (empty if none)."""
    path = f"{state}/registrations"
    if store._hadoop_exists(spark, path):
        return spark.read.schema(DATASET_INDEX).parquet(path)
    return spark.createDataFrame([], DATASET_INDEX)


def task_status(tasks: DataFrame, registered: DataFrame, pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    """'skipped' if registered, else 'no_scenes' without any scene, else 'to_write';
    n_scenes counts the chosen scenes whatever the status."""
    reg = registered.select(*TASK).distinct().withColumn("_reg", F.lit(True))
    found = pairs.select(*TASK).distinct().withColumn("_found", F.lit(True))
    kept = chosen.groupBy(*TASK).agg(F.count("*").alias("n_scenes"))
    s = (tasks.select(*TASK).join(reg, TASK, "left").join(found, TASK, "left").join(kept, TASK, "left"))
    status = (F.when(F.col("_reg"), F.lit("skipped")).when(F.col("_found").isNull(), F.lit("no_scenes"))
              .otherwise(F.lit("to_write")))
    return s.select(*TASK, status.alias("status"), F.coalesce("n_scenes", F.lit(0)).cast("long").alias("n_scenes"))


def register_rows(written: DataFrame, lineage: DataFrame, time_range: DataFrame, uri_root: str,
                  indexed_at: Column) -> DataFrame:
    """Index rows of written tasks: deterministic id, derived region code, dates, inputs
    and the location of the attempt's files."""
    uri = F.concat(F.lit(uri_root), F.lit("/year_month="), F.col("year_month"), F.lit("/tile_id="), F.col("tile_id"))
    return (written.select(*TASK).join(lineage.select(*TASK, "input_scenes"), TASK)
            .join(time_range.select(*TASK, "start_date", "end_date"), TASK)
            .select(ds.dataset_id(F.lit(ds.PRODUCT)).alias("dataset_id"), F.lit(ds.PRODUCT).alias("product"),
                    "tile_id", "year_month", ds.region_code().alias("region_code"), "start_date", "end_date",
                    "input_scenes", uri.alias("uri"), indexed_at.alias("indexed_at"),
                    F.lit(None).cast("timestamp").alias("archived_at")))


def register(rows: DataFrame, state: str) -> None:
    """Add a finished batch to the journal, as one file, so that it appears whole or not at all."""
    rows.coalesce(1).write.mode("append").parquet(f"{state}/registrations")


def ledger_lines(written: DataFrame, tasks_folder: str) -> DataFrame:
    """Task file paths of finished tasks, one line each."""
    fname = F.concat(F.lit("compgen_"), F.replace("year_month", F.lit("-"), F.lit("")), F.lit("_"),
                     F.col("tile_id"), F.lit(".geojson"))
    return written.select(F.concat(F.lit(tasks_folder.rstrip("/") + "/"), fname).alias("value"))


def append_ledger(spark: SparkSession, state: str) -> None:
    """Append the lines of all tasks that the backfill has registered and the ledger lacks."""
    # Composites that were recomputed for late scenes have ids of their own, and their tasks were finished before.
    done = registrations(spark, state).where(F.col("dataset_id") == ds.dataset_id(F.col("product"))).select(*TASK).distinct()
    lines = ledger_lines(done, f"{state}/tasks")
    if store._hadoop_exists(spark, f"{state}/ledger"):
        lines = lines.join(spark.read.text(f"{state}/ledger"), "value", "left_anti")
    lines.write.mode("append").text(f"{state}/ledger")
