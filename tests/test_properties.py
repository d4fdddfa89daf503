"""Properties: results do not depend on partitioning, and storage round-trips."""

from pyspark.sql import functions as F

from verdant import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_composite_ignores_partitioning(spark, tables):
    d = tables("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(jobs.monthly_composite(spark, d))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(jobs.monthly_composite(spark, d))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and len(one) > 0


def test_stored_blocks_read_back_as_the_composite(spark, tables):
    d = tables("odd")
    comp = jobs.zone_monthly_composite(spark, d)
    variables = ["b02", "b03", "b04", "b05", "b07", "b8a", "ndvi", "evi", "psri2"]
    nodata = {v: (-32768 if v in ("ndvi", "evi", "psri2") else 0) for v in variables}
    long = comp.select("epsg", "year_month", "row", "col", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.when(F.col(v) != nodata[v], F.col(v).cast("int")).alias("value"))
        for v in variables])))
    loaded = jobs.composite_load(spark, d)
    present = loaded.join(comp.select("epsg", "year_month", "row", "col"), ["epsg", "year_month", "row", "col"], "left_semi")
    assert _rows(present.select("epsg", "year_month", "variable", "row", "col", "value")) == \
        _rows(long.select("epsg", "year_month", "variable", "row", "col", "value"))
    # Pixels of a stored block without a composite row read as missing.
    absent = loaded.join(comp.select("epsg", "year_month", "row", "col"), ["epsg", "year_month", "row", "col"], "left_anti")
    assert absent.where(F.col("value").isNotNull()).count() == 0


def test_raster_scan_counts_malformed_blocks(spark, tables):
    from verdant.session import output_root
    d = tables("odd")
    scanned = jobs.raster_scan(spark, d)
    assert scanned.count() > 0
    bad = spark.read.parquet(f"{output_root(spark, d)}/raster_scan_malformed")
    expected = (spark.read.parquet(d + "/band_blocks.parquet")
                .where(F.size("pixels") != F.col("height") * F.col("width"))
                .join(spark.read.parquet(d + "/scene_items.parquet").select("scene_id").distinct(), "scene_id")
                .select("scene_id", "band", "row0", "col0").distinct().groupBy("scene_id").count())
    assert _rows(bad) == _rows(expected)


def test_cell_cube_equals_pixel_cube_on_unaligned_blocks(spark, tables, tmp_path):
    from verdant.plans.zone import cube_from_pixels, cube_from_selection
    d = tables("sf0.1")
    blocks = spark.read.parquet(d + "/band_blocks.parquet")
    # Shift every other scene's blocks off the cell grid (by a different amount per
    # resolution), so cells hold partial, straddling and overlapping pieces.
    odd = F.abs(F.hash("scene_id")) % 2 == 1
    shifted = (blocks.withColumn("row0", F.when(odd, F.col("row0") + F.when(F.col("res") == 10, 5).otherwise(3))
                                 .otherwise(F.col("row0")))
               .withColumn("col0", F.when(odd, F.col("col0") + F.when(F.col("res") == 10, 11).otherwise(2))
                           .otherwise(F.col("col0"))))
    path = str(tmp_path / "shifted_blocks")
    shifted.write.parquet(path)
    blocks2 = spark.read.parquet(path)
    # Every catalogued scene, so that reprocessed copies share an acquisition time and fuse.
    selected = spark.read.parquet(d + "/scene_items.parquet").select("scene_id", "acquired_at").distinct()
    n = selected.count()
    a = cube_from_selection(blocks2, selected, n_selected=n)
    b = cube_from_pixels(blocks2, selected, n_selected=n)
    cols = ["epsg", "acquired_at", "row", "col", "b02", "b03", "b04", "b05", "b07", "b8a"]
    ra, rb = _rows(a.select(*cols)), _rows(b.select(*cols))
    assert len(ra) > 0 and ra == rb
