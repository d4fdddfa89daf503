"""Raster blocks: load plan, well-formedness and decoding into pixel rows.

Blocks are rectangles of one band of one scene on the (epsg, res) lattice whose pixel
(row, col) has its upper-left corner at x = col * res, y = 10,000,000 - row * res.

Partitioning: every block is assigned to a 320 m *cell* (16 x 16 pixels at 20 m,
32 x 32 at 10 m) of its zone. Block rows are shuffled once, while still compact arrays,
by (keys, epsg, cell) - all months of a cell together; every later per-pixel
aggregation groups by keys that include those columns, so Spark plans no further
exchange for fusing, resampling, merging bands or the monthly median. A block that straddles
cells is cut into single-pixel blocks first, so every pixel is keyed by its cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Native resolution (m) of each band the compositing reads; SCL is the scene classification.
BAND_RES = {"B02": 10, "B03": 10, "B04": 10, "B05": 20, "B07": 20, "B8A": 20, "SCL": 20}
TEN_M = ("B02", "B03", "B04")
TWENTY_M = ("B05", "B07", "B8A", "SCL")

CELL_M = 320
CELL_KEYS = ["year_month", "cell_r", "cell_c"]
# 20 m pixels per side of a cell.
CELL20 = CELL_M // 20
# Pixels that a task gets on average where every pixel becomes a row.
PIXELS_PER_TASK = 1_000_000


def band_load_plan(entries: DataFrame) -> DataFrame:
    """One row per (scene, band) the scene offers: band code, native res, zone and href.

    The first asset in list order wins when a key repeats; other assets give no row.
    """
    def hits(code: str) -> Column:
        return F.filter("assets", lambda a: a["key"] == F.lit(code))

    offers = F.array(*[
        F.struct(F.lit(code).alias("band"), F.lit(res).alias("res"), hits(code).alias("hits"))
        for code, res in BAND_RES.items()
    ])
    return (entries.select("scene_id", "epsg", F.explode(offers).alias("o"))
            .where(F.size("o.hits") > 0)
            .select("scene_id", "o.band", F.col("o.res").cast("int").alias("res"), "epsg",
                    F.get("o.hits", 0)["href"].alias("href")))


def well_formed() -> Column:
    """A block is well-formed when it holds exactly height * width values."""
    return F.size("pixels") == F.col("height") * F.col("width")


def extent20() -> dict[str, Column]:
    """Inclusive extent of a block on the 20 m lattice of its zone."""
    def lo(o: str) -> Column:
        return F.floor(F.col(o) * F.col("res") / 20).cast("int")

    def hi(o: str, n: str) -> Column:
        return F.floor(((F.col(o) + F.col(n)) * F.col("res") - 1) / 20).cast("int")
    return {"r_lo": lo("row0"), "r_hi": hi("row0", "height"), "c_lo": lo("col0"), "c_hi": hi("col0", "width")}


def in_window(windows: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """Join partner and condition keeping blocks that overlap their (keys, epsg) window.

    ``windows`` holds w_r_lo, w_r_hi, w_c_lo, w_c_hi on the 20 m lattice.
    """
    e = extent20()
    cond = ((e["r_lo"] <= F.col("w_r_hi")) & (e["r_hi"] >= F.col("w_r_lo"))
            & (e["c_lo"] <= F.col("w_c_hi")) & (e["c_hi"] >= F.col("w_c_lo")))
    return windows, cond


def well_formed_blocks(blocks: DataFrame, scenes: DataFrame, bands: tuple[str, ...] | None = None,
                       keys: list[str] | None = None, windows: DataFrame | None = None) -> DataFrame:
    """Well-formed blocks of ``scenes`` (joined to them and to their windows), unshuffled."""
    keys = keys or []
    b = blocks.where(well_formed())
    if bands is not None:
        b = b.where(F.col("band").isin(list(bands)))
    b = b.join(scenes, "scene_id")
    if windows is not None:
        w, cond = in_window(windows, keys)
        b = b.join(w, [*keys, "epsg"]).where(cond).drop("w_r_lo", "w_r_hi", "w_c_lo", "w_c_hi")
    return b


def scene_blocks(blocks: DataFrame, scenes: DataFrame, bands: tuple[str, ...] | None = None,
                 keys: list[str] | None = None, windows: DataFrame | None = None,
                 dedupe: bool = True, pixels_by: list[str] | None = None) -> DataFrame:
    """Well-formed blocks of ``scenes``, shuffled once by (keys, epsg, cell).

    ``scenes`` carries scene_id, acquired_at and year_month plus any ``keys`` (for
    instance tile_id); mark it for broadcast when its size is checked. Blocks of other
    scenes are dropped by the inner join; ``bands`` prunes the read to those bands.
    ``windows`` (per keys and epsg, on the 20 m lattice) drops blocks outside them.
    With ``dedupe`` repeated deliveries (identical rows) are kept once; steps that fuse
    scenes per pixel give the same values either way and may skip it.

    Steps that turn every pixel into a row give ``pixels_by``, which they group by besides the
    cell. The blocks are then shuffled by these and the cell, to as many tasks as their pixels
    need: a task's memory grows neither with the table nor with the scenes over one cell.
    """
    keys = keys or []
    out = cell_pieces(well_formed_blocks(blocks, scenes, bands, keys, windows))
    if pixels_by is None:
        out = out.repartition(*keys, "epsg", "cell_r", "cell_c")
    else:
        out = out.repartition(pixel_tasks(blocks), *pixels_by, "cell_r", "cell_c")
    # The distinct runs inside the partitions made by the single shuffle of block rows.
    return out.distinct() if dedupe else out


def pixel_tasks(blocks: DataFrame) -> int:
    """Number of tasks for work on one row per pixel of ``blocks``.

    Pixels are counted by the blocks' height and width, so their values are not read.
    """
    n = blocks.agg(F.sum(F.col("height") * F.col("width"))).first()[0] or 0
    return max(blocks.sparkSession.sparkContext.defaultParallelism, -(-n // PIXELS_PER_TASK))


def cell_pieces(b: DataFrame) -> DataFrame:
    """Blocks cut at cell edges, each piece with its ``cell_r`` and ``cell_c``.

    A block is cut into one sub-rectangle per cell it overlaps (a block inside one cell stays
    whole), so every piece is keyed by the cell that holds it. The pieces of a block are made
    together and become rows afterwards: no row carries more pixels than its own.
    """
    side = (F.lit(CELL_M) / F.col("res")).cast("int")
    bottom, right = F.col("row0") + F.col("height"), F.col("col0") + F.col("width")
    rows = F.sequence(F.floor(F.col("row0") / side).cast("int"), F.floor((bottom - 1) / side).cast("int"))
    cols = F.sequence(F.floor(F.col("col0") / side).cast("int"), F.floor((right - 1) / side).cast("int"))

    def box(r: Column, c: Column) -> Column:
        top, left = F.greatest(F.col("row0"), r * side), F.greatest(F.col("col0"), c * side)
        return F.struct(r.alias("cell_r"), c.alias("cell_c"), top.alias("row0"), left.alias("col0"),
                        (F.least(bottom, (r + 1) * side) - top).alias("height"), (F.least(right, (c + 1) * side) - left).alias("width"))

    def cut(p: Column) -> Column:
        first = (p["row0"] - F.col("row0")) * F.col("width") + p["col0"] - F.col("col0")
        pixels = F.transform(F.sequence(F.lit(0), p["height"] * p["width"] - 1), lambda j: F.get(
            "pixels", first + (j / p["width"]).cast("int") * F.col("width") + j % p["width"]))
        inside = (p["height"] == F.col("height")) & (p["width"] == F.col("width"))
        return F.struct(*[p[k].alias(k) for k in ("cell_r", "cell_c", "row0", "col0", "height", "width")],
                        F.when(inside, F.col("pixels")).otherwise(pixels).alias("pixels"))

    boxes = F.flatten(F.transform(rows, lambda r: F.transform(cols, lambda c: box(r, c))))
    pieces = F.transform(boxes, cut)
    kept = [c for c in b.columns if c not in ("row0", "col0", "height", "width", "pixels")]
    return b.select(*kept, F.inline(pieces)).select(*b.columns, "cell_r", "cell_c")


def decode(block_rows: DataFrame) -> DataFrame:
    """One row per pixel: value index i lies at (row0 + i div width, col0 + i mod width);
    a stored 0 becomes NULL."""
    return (block_rows.select("*", F.posexplode("pixels").alias("_i", "_v"))
            .withColumn("row", (F.col("row0") + F.expr("_i div width")).cast("int"))
            .withColumn("col", (F.col("col0") + F.expr("_i % width")).cast("int"))
            .withColumn("value", F.nullif(F.col("_v"), F.lit(0)))
            .drop("_i", "_v", "pixels"))


def malformed_counts(blocks: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per catalogued scene, how many distinct blocks hold a wrong number of values."""
    bad = (blocks.where(~well_formed()).join(scenes.select("scene_id"), "scene_id", "left_semi")
           .select("scene_id", "band", "row0", "col0").distinct())
    return bad.groupBy("scene_id").agg(F.count("*").alias("n_malformed"))
