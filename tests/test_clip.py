"""Clipping, merging and masking on a few made-up blocks, some of them repeated, incomplete or without a key."""

import datetime as dt

import pytest

from verdant import jobs
from verdant.schemas import TABLES

ZONE = 32634


def _block(scene, band, res, row0, col0, height, width, pixels, epsg=ZONE):
    return {"scene_id": scene, "band": band, "epsg": epsg, "res": res, "row0": row0, "col0": col0,
            "height": height, "width": width, "pixels": pixels}


BLOCKS = [
    # 10 m rows 0 to 3 and columns 2 to 5: rows 0 and 1 and columns 1 and 2 at 20 m.
    _block("both", "B02", 10, 0, 2, 4, 4, [0, 10, 20, 20, 10, 11, 20, 21, 0, 0, 40, 40, 0, 0, 40, 0]),
    # 20 m rows 1 and 2 and columns 0 to 2, delivered twice.
    *[_block("both", "B05", 20, 1, 0, 2, 3, [1, 2, 3, 4, 5, 6])] * 2,
    _block("both", "SCL", 20, 1, 0, 2, 3, [4, 4, 8, 4, 4, 4]),
    # Too few values, no values and no zone.
    _block("both", "B03", 10, 0, 2, 4, 4, [7] * 15),
    _block("both", "B04", 10, 0, 2, 4, 4, None),
    _block("both", "B07", 20, 1, 0, 2, 3, [9] * 6, epsg=None),
    # Scenes with one band group only, and one that the catalogue lacks.
    _block("ten", "B02", 10, 0, 0, 2, 2, [5] * 4),
    _block("twenty", "B05", 20, 0, 0, 1, 1, [5]),
    _block("unknown", "B02", 10, 0, 0, 2, 2, [5] * 4),
    _block("unknown", "B05", 20, 0, 0, 1, 1, [5]),
    _block(None, "B05", 20, 0, 0, 1, 1, [5]),
]


def _stored(spark, root, blocks):
    scenes = [{"scene_id": s, "acquired_at": dt.datetime(2021, 5, 1)} for s in ("both", "both", "ten", "twenty", None)]
    for name, rows in (("scene_items", scenes), ("band_blocks", blocks)):
        full = [tuple(r.get(c) for c in TABLES[name].names) for r in rows]
        spark.createDataFrame(full, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return _stored(spark, tmp_path_factory.mktemp("clip"), BLOCKS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_clip_keeps_the_rows_of_both_extents(spark, small):
    assert _rows(jobs.extent_clip(spark, small)) == [
        ("both", "B02", 1, 1, None), ("both", "B02", 1, 2, 40), ("both", "B05", 1, 1, 2), ("both", "B05", 1, 2, 3),
        ("both", "SCL", 1, 1, 4), ("both", "SCL", 1, 2, 8)]


def test_merge_and_mask_keep_one_row_for_each_pixel(spark, small):
    assert _rows(jobs.band_merge(spark, small)) == [
        ("both", 1, 1, None, None, None, 2, None, None, 4), ("both", 1, 2, 40, None, None, 3, None, None, 8)]
    assert _rows(jobs.scl_mask(spark, small)) == [
        ("both", 1, 1, None, None, None, 2, None, None), ("both", 1, 2, None, None, None, None, None, None)]


@pytest.mark.parametrize("job", ["extent_clip", "band_merge", "scl_mask"])
def test_no_blocks_give_no_rows(spark, tmp_path, job):
    assert getattr(jobs, job)(spark, _stored(spark, tmp_path, [])).collect() == []
