"""Bring composites up to date whose chosen scenes changed after they were registered.

New composites are written to a folder of their own, registered once their files are complete,
and only then are the registrations they replace archived. So a task has a live registration
with complete files at any moment. Each step is derived from what is stored, not from what this
run did before it, so a run after a stop finishes whatever is missing and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import datasets as ds
from verdant.plans import store

TASK = ["tile_id", "year_month"]
ARCHIVED = "dataset_id string, archived_at timestamp"


def changed_inputs(late: DataFrame, index: DataFrame, lineage: DataFrame) -> DataFrame:
    """Each registration with late scenes: how its inputs differ from the scenes chosen now.

    Order and repeats in the registered list do not matter.
    """
    old = F.coalesce("input_scenes", F.array().cast("array<string>"))
    both = (late.select(*TASK, "dataset_id").join(index.select("dataset_id", old.alias("_old")), "dataset_id")
            .join(lineage.select(*TASK, F.col("input_scenes").alias("new_inputs")), TASK))
    counted = both.withColumns({"n_added": F.size(F.array_except("new_inputs", "_old")).cast("long"),
                                "n_dropped": F.size(F.array_except("_old", "new_inputs")).cast("long")})
    status = F.when((F.col("n_added") == 0) & (F.col("n_dropped") == 0), "unchanged").otherwise("recomputed")
    return counted.select(*TASK, "dataset_id", status.alias("status"), "n_added", "n_dropped", "new_inputs")


def replacement_id() -> Column:
    """Id of a recomputed dataset: it depends on the task and on the scenes it was made from."""
    return ds.dataset_id(F.concat_ws("|", F.lit(ds.PRODUCT), F.array_join("new_inputs", ",")))


def with_archived(index: DataFrame, spark: SparkSession, state: str) -> DataFrame:
    """Registrations with the archive times stored beside them."""
    path = f"{state}/archived"
    if not store._hadoop_exists(spark, path):
        return index
    times = spark.read.schema(ARCHIVED).parquet(path).groupBy("dataset_id").agg(F.min("archived_at").alias("_at"))
    return (index.join(times, "dataset_id", "left").withColumn("archived_at", F.coalesce("archived_at", "_at"))
            .select(*index.columns))


def superseded(index: DataFrame, replaced: DataFrame) -> DataFrame:
    """Live registrations of tasks that also have a newer one by the id in ``replaced``."""
    live = ds.live(index).where(F.col("product") == ds.PRODUCT).select(*TASK, "dataset_id")
    current = live.join(replaced.select("dataset_id"), "dataset_id", "left_semi").select(*TASK, F.col("dataset_id").alias("_new"))
    return (live.join(current, TASK).where(F.col("dataset_id") != F.col("_new"))
            .select("dataset_id", F.current_timestamp().alias("archived_at")))
