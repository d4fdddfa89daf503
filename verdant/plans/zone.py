"""The cloud-masked observation cube and the monthly composite of each UTM zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.joins import small_side
from verdant.operators import raster
from verdant.plans import stack
from verdant.sources.blocks import BAND_RES, decode, scene_blocks


def with_fuse_rank(scenes: DataFrame, keys: list[str]) -> DataFrame:
    """Integer order of scene ids among scenes with the same acquisition time."""
    order = Window.partitionBy(*keys, "acquired_at").orderBy("scene_id")
    return scenes.withColumn("fuse_rank", F.dense_rank().over(order))


def scene_selection(selected: DataFrame, keys: list[str], n_selected: int | None) -> DataFrame:
    """The scenes with their month and fusing order, marked for broadcast if they are few."""
    sel = with_fuse_rank(selected.select(*keys, "scene_id", "acquired_at"), keys)
    sel = sel.withColumn("year_month", F.date_format("acquired_at", "yyyy-MM"))
    return small_side(sel, n_selected)


def cube_from_selection(blocks: DataFrame, selected: DataFrame, keys: list[str] | None = None,
                        n_selected: int | None = None, windows: DataFrame | None = None) -> DataFrame:
    """Masked six-band 20 m cube of the selected scenes, one row per (keys, epsg, time, pixel).

    Steps: fuse same-time scenes per band at native resolution, average 10 m bands to
    20 m, merge the band groups where both have the pixel, apply the SCL mask.
    ``selected`` holds scene_id, acquired_at and ``keys``; ``n_selected`` bounds its size.
    ``windows`` limits each (keys, epsg) to a window of the 20 m lattice.

    The steps run on 320 m cell rasters (arrays) inside the partitions of the one block
    shuffle, and pixels are exploded once, seven bands per row. A pixel of both band groups
    lies within both extents, so no clipping is needed and the blocks are read once. Output
    keeps the cell columns so later per-pixel work needs no new shuffle.
    """
    keys = keys or []
    layer = [*keys, "epsg", "acquired_at"]
    sel = scene_selection(selected, keys, n_selected)
    win = None if windows is None else small_side(windows, n_selected)
    blk = scene_blocks(blocks, sel, tuple(BAND_RES), keys, win, dedupe=False)
    cells = raster.cell_rasters(blk, layer)
    return raster.scl_mask(raster.explode_cells(cells, layer))


def medians_from_selection(blocks: DataFrame, selected: DataFrame, n_selected: int | None = None) -> DataFrame:
    """Monthly medians of all variables over the cube of the selected scenes, without forming its rows."""
    return stack.monthly_medians(scene_blocks(blocks, scene_selection(selected, [], n_selected), tuple(BAND_RES), dedupe=False))


def cube_from_pixels(blocks: DataFrame, selected: DataFrame, keys: list[str] | None = None,
                     n_selected: int | None = None, windows: DataFrame | None = None) -> DataFrame:
    """The same cube computed on one row per native pixel and band (the per-scene raster
    operators in sequence); it states the steps plainly and checks the cell version."""
    keys = keys or []
    layer = [*keys, "epsg", "acquired_at"]
    sel = scene_selection(selected, keys, n_selected)
    win = None if windows is None else small_side(windows, n_selected)
    blk = scene_blocks(blocks, sel, tuple(BAND_RES), keys, win)
    extents = small_side(raster.block_extents(blk, layer), n_selected)
    fused = raster.fuse_same_time(decode(blk), layer)
    rows20 = raster.twenty_m_rows(fused, raster.resample_average(fused, layer), layer)
    return raster.scl_mask(raster.band_merge(raster.extent_clip(rows20, extents, layer), layer))


CUBE_COLUMNS = ["epsg", "acquired_at", "year_month", "row", "col", *raster.BANDS]
COMPOSITE_COLUMNS = ["epsg", "year_month", "row", "col", *raster.BANDS, "ndvi", "evi", "psri2"]
