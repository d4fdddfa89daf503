"""Work on single pixels stays small in every task, however many scenes lie over one place."""

import pytest
from pyspark.sql import functions as F

from verdant import jobs
from verdant.sources import blocks


@pytest.fixture(scope="module")
def one_cell(spark, tables, tmp_path_factory):
    """Tables in which all blocks lie in the same 320 m cell."""
    root = tmp_path_factory.mktemp("one-cell")
    spark.read.parquet(tables("sf0.1") + "/scene_items.parquet").write.parquet(str(root / "scene_items.parquet"))
    place = F.struct("epsg", F.expr("row0 * res div 320"), F.expr("col0 * res div 320"))
    stored = spark.read.parquet(tables("sf0.1") + "/band_blocks.parquet").withColumn("place", place)
    stored.join(stored.agg(F.min("place").alias("place")), "place").drop("place").write.parquet(str(root / "band_blocks.parquet"))
    return str(root)


@pytest.mark.parametrize("job", ["fuse_same_time", "mosaic", "resample_average", "extent_clip", "band_merge", "scl_mask"])
def test_pixels_of_one_cell_are_shared_among_tasks(spark, one_cell, monkeypatch, job):
    monkeypatch.setattr(blocks, "PIXELS_PER_TASK", 1_000, raising=False)
    found = getattr(jobs, job)(spark, one_cell).select(F.spark_partition_id().alias("task")).groupBy("task").count()
    rows = [r["count"] for r in found.collect()]
    assert 0 < max(rows) <= sum(rows) / 4


def test_tasks_are_counted_without_pixel_values(spark, monkeypatch):
    monkeypatch.setattr(blocks, "PIXELS_PER_TASK", 10)
    sizes = spark.createDataFrame([(20, 30), (10, 40), (None, 5)], "height int, width int")
    assert blocks.pixel_tasks(sizes) == 100
    assert blocks.pixel_tasks(sizes.limit(0)) == spark.sparkContext.defaultParallelism
