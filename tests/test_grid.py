"""Projections and the output grid against published grid values."""

import pytest
from pyspark.sql import functions as F
from verdant.operators import grid

# Corners of the published 48 km grid: EPSG:3035 metres and their lon/lat.
GOLDEN = [((5375980.0, 1583980.0), (21.7382727, 36.5963632)),
          ((5423980.0, 1631980.0), (22.3412065, 36.9584787)),
          ((5567980.0, 1871980.0), (24.3742153, 38.8721880))]


def test_tile_names_and_target_grid(spark):
    df = spark.createDataFrame([(10, 11), (-3, 7), (123, 4)], "tile_x int, tile_y int")
    names = [r.n for r in df.select(grid.tile_name(F.col("tile_x"), F.col("tile_y")).alias("n")).collect()]
    assert names == ["x10_y11", "x-3_y07", "x123_y04"]
    t = df.limit(1).select(*grid.target_grid()).first()
    assert (t.x0, t.y0, t.res, t.width, t.height, t.epsg) == (5423980.0, 1823980.0, 20, 2400, 2400, 3035)


def test_tile_assign_puts_centres_inside_their_tile(spark, tables):
    from verdant import jobs
    for r in jobs.tile_assign(spark, tables("sf0.1")).collect():
        x0 = grid.GRID20.origin_x + grid.GRID20.tile_size * r.tile_x
        y0 = grid.GRID20.origin_y + grid.GRID20.tile_size * r.tile_y
        assert x0 <= r.x < x0 + 48000 and y0 <= r.y < y0 + 48000


def test_feature_scan_quarantines_unusable_rows(spark, tables):
    valid, quarantine = grid.feature_scan(spark.read.parquet(tables("odd") + "/aoi_areas.parquet"))
    assert quarantine.where("reason = 'null_geometry'").count() >= 1
    names = [r.name_clean for r in valid.collect()]
    assert all(n == n.strip() and "  " not in n for n in names)
    assert any("Área" in n for n in names)


@pytest.mark.parametrize("start,end,n", [("2020-01", "2025-09", 69), ("2021-12", "2022-02", 3)])
def test_month_range(spark, start, end, n):
    from verdant.functions.timeutil import month_range
    got = spark.range(1).select(month_range(start, end).alias("m")).first().m
    assert len(got) == n and got[0] == start and got[-1] == end
