"""Raster blocks in spatial order: whole results for a box, from a fraction of the files."""

import glob

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from verdant import jobs
from verdant.plans import block_store
from verdant.plans.block_store import Box
from verdant.session import prepare
from verdant.sources import blocks


def test_curve_interleaves_the_bits_of_both_indices(spark):
    pairs = [(0, 0), (0, 1), (1, 0), (1, 1), (5, 3), (31250, 2600), (65535, 65535)]
    got = spark.createDataFrame(pairs, "r int, c int").select("r", "c", block_store.curve_position(F.col("r"), F.col("c")).alias("z")).collect()
    for r in got:
        assert r.z == int("".join(a + b for a, b in zip(f"{r.r:016b}", f"{r.c:016b}")), 2)


def test_box_scan_equals_the_filtered_scan(spark, tables):
    for d in (tables("sf0.001"), tables("odd")):
        whole = jobs.raster_scan(spark, d).withColumns({"r20": F.expr("row * res div 20"), "c20": F.expr("col * res div 20")})
        first = whole.orderBy("epsg", "r20", "c20").first()
        # The box ends inside blocks on every side.
        box = Box(first.epsg, (first.r20 + 3, first.r20 + 21), (first.c20 - 5, first.c20 + 18))
        want = whole.where((F.col("epsg") == box.epsg) & F.col("r20").between(*box.rows) & F.col("c20").between(*box.cols)).drop("r20", "c20")
        got = jobs.raster_scan(spark, d, box)
        assert want.count() > 0 and not want.exceptAll(got).count() and not got.exceptAll(want).count()


def test_file_statistics_exclude_far_blocks(spark, tables, tmp_path):
    path = str(tmp_path / "blocks")
    # Sixteen copies of the stored blocks, each 40 km from the next, stand for a whole zone.
    blocks = spark.read.parquet(f"{tables('sf0.001')}/band_blocks.parquet")
    copies = blocks.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(15)))).withColumns({
        "row0": (F.col("row0") + F.expr("_i div 4") * 40000 / F.col("res")).cast("int"),
        "col0": (F.col("col0") + F.expr("_i % 4") * 40000 / F.col("res")).cast("int")}).drop("_i")
    block_store.store_blocks(copies, path, files=16)
    one = blocks.where("res = 20").orderBy("epsg", "row0", "col0").first()
    box = Box(one.epsg, (one.row0, one.row0 + 15), (one.col0, one.col0 + 15))
    limits = {"epsg": (box.epsg, box.epsg), "r_lo": (None, box.rows[1]), "r_hi": (box.rows[0], None),
              "c_lo": (None, box.cols[1]), "c_hi": (box.cols[0], None)}

    def may_match(group):
        stats = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
        return all((hi is None or stats[c].min <= hi) and (lo is None or stats[c].max >= lo) for c, (lo, hi) in limits.items())

    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{path}/*.parquet")]
    read = sum(any(may_match(m.row_group(i)) for i in range(m.num_row_groups)) for m in files)
    assert len(files) >= 12 and 1 <= read <= len(files) / 4
    found = block_store.read_box(spark, path, box)
    assert found.count() and set(found.columns) == set(blocks.columns)
    assert sum(r.n_blocks for r in block_store.block_layout(spark, path).collect()) == copies.count()


def test_large_blocks_are_cut_before_they_become_rows(spark):
    """A piece's row never carries its whole block, nor does a read hold thousands of blocks at once."""
    pixels = np.arange(1, 70 * 50 + 1).reshape(70, 50)
    block = spark.createDataFrame([("s", 10, 30, 33, 70, 50, pixels.ravel().tolist())],
                                  "scene_id string, res int, row0 int, col0 int, height int, width int, pixels array<int>")
    cut = blocks.cell_pieces(block)
    seen = np.zeros_like(pixels)
    for p in cut.collect():
        assert (p.row0 // 32, p.col0 // 32) == (p.cell_r, p.cell_c) == ((p.row0 + p.height - 1) // 32, (p.col0 + p.width - 1) // 32)
        seen[p.row0 - 30:p.row0 - 30 + p.height, p.col0 - 33:p.col0 - 33 + p.width] += np.reshape(p.pixels, (p.height, p.width))
    assert (seen == pixels).all()
    generators = [line for line in cut._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate" in line]
    assert len(generators) == 1 and "inline" in generators[0]
    assert prepare(spark).conf.get("spark.sql.parquet.enableNestedColumnVectorizedReader") == "false"
