"""Text files that list the scenes each composite was made from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.datasets import dataset_folder, lineage_file

TASK = ["tile_id", "year_month"]


def platforms(lineage: DataFrame, entries: DataFrame) -> DataFrame:
    """``tile_id, year_month, platforms``: the satellites of each composite's scenes, ascending."""
    scenes = lineage.select(*TASK, F.explode("input_scenes").alias("scene_id"))
    return scenes.join(entries.select("scene_id", "platform"), "scene_id").groupBy(*TASK).agg(
        F.array_sort(F.collect_set("platform")).alias("platforms"))


def scene_lists(lineage: DataFrame) -> DataFrame:
    """``tile_id, year_month, path, content`` of each composite's file: one scene id a line."""
    lines = F.array_join(F.transform("input_scenes", lambda s: F.concat(s, F.lit("\n"))), "")
    return lineage.select(*TASK, F.concat(dataset_folder(), F.lit("/"), lineage_file()).alias("path"), lines.alias("content"))


def write_text_files(files: DataFrame, root: str) -> int:
    """Write each ``content`` to its ``path`` under ``root`` and return the number of files.

    Each file is written whole, so a task that runs again, or a later run, replaces it.
    """
    uri = root.replace("file:///", "/", 1).replace("file:/", "/", 1).rstrip("/")

    def write(batches):
        from pyarrow.fs import FileSystem

        target, base = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                full = f"{base}/{path}"
                target.create_dir(full.rsplit("/", 1)[0], recursive=True)
                with target.open_output_stream(full) as out:
                    out.write(content.encode())
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["n"])

    return files.select("path", "content").mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, content`` of the files under ``root``."""
    files = spark.read.option("recursiveFileLookup", "true").text(f"{root}/composites", wholetext=True)
    return files.select(F.regexp_extract("_metadata.file_path", r"/(composites/[^/]+/[^/]+/\d+/\d+/\d+/[^/]+)$", 1).alias("path"),
                        F.col("value").alias("content"))
