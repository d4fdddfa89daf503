"""Thresholds, roundings and combination rules, checked on hand-computed inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from verdant.functions import indices, radiometry
from verdant.operators import composite as comp
from verdant.operators import raster, render, selection
from verdant.operators.datasets import rewrite_location


def test_scene_filter_bounds(spark):
    rows = [("a", "sentinel-2-l2a", 69.99, 0.0), ("b", "sentinel-2-l2a", 70.0, 0.0),
            ("c", "sentinel-2-l2a", 10.0, 33.0), ("d", "sentinel-2-l2a", None, 0.0),
            ("e", "sentinel-2-l1c", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "scene_id string, collection string, cloud_cover double, nodata_pct double")
    df = df.withColumn("acquired_at", F.lit(dt.datetime(2021, 5, 1, 10)))
    assert [r.scene_id for r in selection.scene_filter(df, "2021-05").collect()] == ["a"]
    assert selection.scene_filter(df, "2021-06").count() == 0


def test_scl_mask_classes(spark):
    rows = [(i, c) for i, c in enumerate([*range(12), None])]
    df = spark.createDataFrame(rows, "k int, scl int")
    for b in raster.BANDS:
        df = df.withColumn(b, F.lit(100))
    out = {r.k: r.b02 for r in raster.scl_mask(df).collect()}
    kept = {k for k, v in out.items() if v is not None}
    assert kept == {0, 1, 2, 4, 5, 6, 12}


def test_baseline_offset(spark):
    cut = dt.datetime(2022, 1, 25)
    rows = [(cut, 1500), (cut + dt.timedelta(hours=9, minutes=20), 1500),
            (cut + dt.timedelta(hours=9, minutes=20), 1000), (cut, None)]
    df = spark.createDataFrame(rows, "t timestamp, v int")
    got = [r.o for r in df.select(radiometry.remove_offset(F.col("v"), F.col("t")).alias("o")).collect()]
    assert got == [1500, 500, None, None]


def test_reflectance_range(spark):
    df = spark.createDataFrame([(0,), (1,), (12000,), (12001,), (None,)], "v int")
    got = [r.o for r in df.select(radiometry.in_reflectance_range(F.col("v")).alias("o")).collect()]
    assert got == [None, 1, 12000, None, None]


def test_indices_and_quantisation(spark):
    df = spark.createDataFrame([(400, 700, 600, 1100, 2500, 3000)], "b02 int, b03 int, b04 int, b05 int, b07 int, b8a int")
    r = df.select(*[radiometry.quantize_index(fn()).alias(n) for n, fn, _ in indices.INDICES]).first()
    assert (r.ndvi, r.evi, r.psri2) == (667, 441, 160)


def test_evi_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(4000, 2500, 5000)], "b02 int, b04 int, b8a int")
    assert df.select(indices.evi().alias("e")).first().e is None


def test_median_and_band_quantisation(spark):
    rows = [(1, 100), (1, 101), (2, 100), (2, None), (2, 300), (2, 900), (3, None)]
    df = spark.createDataFrame(rows, "px int, b02 int")
    med = comp.temporal_median(df, ["px"], ("b02",))
    got = {r.px: r.b for r in med.select("px", radiometry.quantize_band(F.col("b02")).alias("b")).collect()}
    assert got == {1: 100, 2: 300, 3: 0}


def test_index_quantisation_half_to_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.1875,), (None,)], "x double")
    got = [r.q for r in df.select(radiometry.quantize_index(F.col("x")).alias("q")).collect()]
    assert got == [62, 188, -32768]


def test_resample_and_binning_differ_on_missing(spark):
    rows = [("s", 32634, "B02", 10, 0, 0, None), ("s", 32634, "B02", 10, 0, 1, 10),
            ("s", 32634, "B02", 10, 1, 0, 10), ("s", 32634, "B02", 10, 1, 1, 10)]
    px = spark.createDataFrame(rows, "scene_id string, epsg int, band string, res int, row int, col int, value int")
    px = px.withColumn("year_month", F.lit("2021-01")).withColumn("cell_r", F.lit(0)).withColumn("cell_c", F.lit(0))
    assert raster.resample_average(px, ["scene_id", "epsg"]).first().value == 10
    origins = spark.createDataFrame([("s", 32634, "B02", 0, 0)], "scene_id string, epsg int, band string, r0 int, c0 int")
    binned = raster.downsample_binning(px.withColumn("value", F.coalesce("value", F.lit(0))), origins, ["scene_id", "epsg"])
    assert binned.first().value == 8


def test_binning_trims_odd_edges(spark):
    rows = [("s", 32634, "B02", 10, r, c, 1) for r in range(5) for c in range(5)]
    px = spark.createDataFrame(rows, "scene_id string, epsg int, band string, res int, row int, col int, value int")
    origins = spark.createDataFrame([("s", 32634, "B02", 0, 0)], "scene_id string, epsg int, band string, r0 int, c0 int")
    assert raster.downsample_binning(px, origins, ["scene_id", "epsg"]).count() == 4


def test_fuse_first_valid_value_wins(spark):
    rows = [("a", 1, "B02", None), ("a", 1, "B03", 5), ("b", 2, "B02", 7), ("b", 2, "B03", 9)]
    px = spark.createDataFrame(rows, "scene_id string, fuse_rank int, band string, value int")
    px = (px.withColumn("epsg", F.lit(32634)).withColumn("t", F.lit(1)).withColumn("res", F.lit(20))
          .withColumn("row", F.lit(0)).withColumn("col", F.lit(0)).withColumn("year_month", F.lit("m"))
          .withColumn("cell_r", F.lit(0)).withColumn("cell_c", F.lit(0)))
    got = {r.band: r.value for r in raster.fuse_same_time(px, ["epsg", "t"]).collect()}
    assert got == {"B02": 7, "B03": 5}


@pytest.mark.parametrize("method,expected", [("max", 103), ("min", 100), ("mean", 101), ("median", 101)])
def test_mosaic_methods(spark, method, expected):
    rows = [("a", None), ("b", 100), ("c", 103)]
    px = spark.createDataFrame(rows, "scene_id string, value int")
    px = (px.withColumn("epsg", F.lit(32634)).withColumn("res", F.lit(20)).withColumn("band", F.lit("B02"))
          .withColumn("acquired_at", F.lit(dt.datetime(2021, 1, 1, 9))).withColumn("row", F.lit(0))
          .withColumn("col", F.lit(0)).withColumn("year_month", F.lit("2021-01"))
          .withColumn("cell_r", F.lit(0)).withColumn("cell_c", F.lit(0)))
    assert raster.mosaic(px, method).first().value == expected


def test_mosaic_rejects_unknown_method(spark):
    df = spark.createDataFrame([(1,)], "value int")
    with pytest.raises(ValueError):
        raster.mosaic(df, "mode")


def test_location_rewrite_strips_only_the_suffix(spark):
    rows = [("file:///mnt/eo/a_01:1",), ("s3://x/file:///mnt/eo/b",), ("file:///mnt/eo/c:11",), (None,)]
    df = spark.createDataFrame(rows, "uri string")
    got = [r.u for r in df.select(rewrite_location(F.col("uri")).alias("u")).collect()]
    assert got == ["file:////nas/eo/a_01", "s3://x/file:///mnt/eo/b", "file:////nas/eo/c:11", None]


def test_rgb_stretch_values(spark):
    df = spark.createDataFrame([(v,) for v in (200, 1600, 3000, 5000)], "v int")
    got = [r.c for r in df.select(render.stretch(F.col("v")).alias("c")).collect()]
    assert got == [0, 127, 255, 255]


def test_ndvi_ramp_stops(spark):
    df = spark.createDataFrame([(v,) for v in (-1, 0, 500, 1000, 1500, -32768)], "v int")
    colour, alpha = render.ndvi_colour(F.col("v"))
    got = [(r.c, r.a) for r in df.select(colour.alias("c"), alpha.alias("a")).collect()]
    assert got == [("#000000", 0), ("#8F3F20", 255), ("#FFFF0C", 255), ("#114D04", 255), ("#114D04", 255),
                   ("#000000", 0)]


def test_named_and_custom_grids():
    from verdant.operators.grid import GRIDS, custom_grid
    assert GRIDS["lambert_gr_20"].pixels == 2400 and GRIDS["lambert_gr_60"].pixels == 800
    g = custom_grid(96000, 30)
    assert (g.origin_x, g.origin_y, g.pixels) == (0.0, 0.0, 3200)


def test_dataset_naming_example(spark):
    from verdant.operators.datasets import dataset_naming
    tasks = spark.createDataFrame([("x10_y11", "2020-01")], "tile_id string, year_month string")
    r = dataset_naming(tasks).first()
    assert r.folder == "composites/x10/y11/2020/01/01" and r.name == "S2L2A_medcomp_x10y11_202001"
    assert r.region_code == "x10y11"
    assert list(r.band_files) == [f"S2L2A_medcomp_x10y11_202001_{v}.tif"
                                  for v in ("B02", "B03", "B04", "B05", "B07", "B8A", "NDVI", "EVI", "PSRI2")]


def test_evi_is_null_where_the_denominator_is_zero(spark):
    from verdant.functions.indices import evi
    df = spark.createDataFrame([(1340, 1, 44), (1000, 2000, 3000)], "b02 int, b04 int, b8a int")
    zero, other = [r[0] for r in df.select(evi()).collect()]
    assert zero is None and abs(other - 2.5 * 0.1 / (0.3 + 1.2 - 0.75 + 1)) < 1e-12


def test_broken_datastrip_documents_become_labels(spark):
    from verdant.sources.datastrips import document_flags
    good = "<a><Geometric_Info><Image_Refining flag='REFINED'/></Geometric_Info></a>"
    # Made up for the test: documents damaged in different ways.
    docs = {"plain": good, "declared": '<?xml version="1.0" encoding="UTF-8"?>\n' + good, "none": "<a/>", "text after": good + " x",
            "two roots": good + "<b/>", "cut": good[:40], "empty": "", "null": None, "closed early": good + "</outer_element><outer_element>"}
    got = {r.href: r.doc_status for r in document_flags(spark.createDataFrame(list(docs.items()), "href string, xml string")).collect()}
    assert (got.pop("plain"), got.pop("declared"), got.pop("none")) == ("REFINED", "REFINED", "Not Found")
    assert set(got.values()) == {"Fetch Failed"}


def test_refinement_of_documents_with_a_type_declaration(spark):
    from verdant.sources.datastrips import document_flags

    info = '<d><Geometric_Info><Image_Refining flag="REFINED">{}</Image_Refining></Geometric_Info></d>'
    docs = {"plain": f"<!DOCTYPE d>{info}", "after": f'<?xml version="1.0"?>\n<!-- a -->\n<!DOCTYPE d SYSTEM "d.dtd">\n{info}',
            "inner": f"<!DOCTYPE d [<!ELEMENT d ANY>]>{info}", "word": info.format("outer_element"),
            "twice": f"<!DOCTYPE d><!DOCTYPE d>{info}", "escape": f"{info}</outer_element><outer_element>"}
    got = {r.href: r.doc_status for r in document_flags(spark.createDataFrame(list(docs.items()), "href string, xml string")).collect()}
    assert got == {**dict.fromkeys(["plain", "after", "inner", "word"], "REFINED"), **dict.fromkeys(["twice", "escape"], "Fetch Failed")}
