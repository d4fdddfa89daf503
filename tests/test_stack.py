"""Medians of cell stacks against the per-pixel operators."""

import datetime as dt

import numpy as np

from verdant import jobs
from verdant.operators import composite as comp
from verdant.plans import zone
from verdant.sources.blocks import BAND_RES, CELL_KEYS

KEYS = ["epsg", *CELL_KEYS, "row", "col"]


def _differences(spark, blocks, scenes):
    new = zone.medians_from_selection(blocks, scenes)
    cube = zone.cube_from_pixels(blocks, scenes)
    old = comp.temporal_median(comp.with_indices(comp.reflectance_range(comp.baseline_offset(cube))), KEYS).select(*new.columns)
    assert new.count() == old.count() > 0
    return new.exceptAll(old).count()


def test_stored_blocks(spark, tables):
    d = tables("odd")
    selected, _ = jobs._selected(spark, d)
    assert _differences(spark, jobs._t(spark, d, "band_blocks"), selected) == 0


def test_overlapping_blocks_off_the_cell_grid(spark, tables):
    """Scenes of equal time, blocks across cell edges, missing bands, zeros, high values and all scene classes."""
    rng, rows = np.random.default_rng(4), []
    start = dt.datetime(2022, 1, 24, 10)
    scenes = [(f"s{k}", start + dt.timedelta(days=k // 2)) for k in range(8)]
    for scene, _ in scenes:
        for band, res in BAND_RES.items():
            if rng.random() < 0.1:
                continue
            # One corner for all bands of a scene, so that their extents agree as those of real scenes do.
            step = 20 // res
            pixels = rng.choice([0, 900, 5000, 12500, 14000], 900 * step * step) + rng.integers(0, 200, 900 * step * step)
            pixels = rng.integers(0, 12, 900) if band == "SCL" else np.where(rng.random(len(pixels)) < 0.2, 0, pixels)
            rows.append((scene, "34TDL", band, 32634, res, 8 * step, 24 * step, 30 * step, 30 * step, pixels.tolist()))
    schema = jobs._t(spark, tables("odd"), "band_blocks").schema
    names = ["scene_id", "mgrs_tile", "band", "epsg", "res", "row0", "col0", "height", "width", "pixels"]
    blocks = spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in schema) for r in rows], schema)
    assert _differences(spark, blocks, spark.createDataFrame(scenes, "scene_id string, acquired_at timestamp")) == 0
