"""Jobs over a folder of stored tables: one function per query, each ``(spark, tables_dir)``.

Every job reads the whole tables it needs from ``tables_dir`` and returns a lazy
DataFrame; sinks write under :func:`verdant.session.output_root` and return what they
read back. Selections that several stages reuse are checkpointed to the session's
shared checkpoint folder so lost executors never force the selection to be recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.joins import small_side
from verdant.operators import composite as comp
from verdant.operators import datasets, grid, ledger, pyramid, raster, render, selection, stats
from verdant.plans import backfill, block_store, catalogue, lineage, recompute, store, tile, zone
from verdant.session import checkpoint_dir, output_root, prepare, state_root
from verdant.sources import blocks as blk
from verdant.sources import catalog, datastrips
from verdant.sources.tables import read_table

SCENE_LAYER = ["scene_id", "epsg"]


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(prepare(spark), d, name)


def _entries(spark: SparkSession, d: str) -> DataFrame:
    return catalog.catalogue_entries(_t(spark, d, "scene_items"))


def _status(spark: SparkSession, d: str) -> DataFrame:
    return datastrips.refinement_status(_entries(spark, d), _t(spark, d, "datastrip_docs"))


def _checkpointed(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, int]:
    checkpoint_dir(spark)
    df = df.checkpoint(eager=True)
    return df, df.count()


# ---------------------------------------------------------------- scene catalogue

def scene_catalog_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Clean scene table (stored by month, rerun-safe); invalid entries go to a quarantine."""
    clean, quarantine = catalog.ingest(_t(spark, d, "scene_items"))
    root = output_root(spark, d)
    catalog.write_scene_table(clean, f"{root}/scenes")
    quarantine.write.mode("overwrite").parquet(f"{root}/scenes_quarantine")
    return spark.read.parquet(f"{root}/scenes").select(*catalog.SCENE_TABLE_COLUMNS)


def scene_filter(spark: SparkSession, d: str) -> DataFrame:
    """Eligible scenes of every month."""
    return selection.scene_filter(_entries(spark, d)).select(
        "scene_id", "year_month", "mgrs_tile", "acquired_at", "cloud_cover", "nodata_pct")


def refinement_status(spark: SparkSession, d: str) -> DataFrame:
    return _status(spark, d)


def square_scene_selection(spark: SparkSession, d: str) -> DataFrame:
    return selection.square_scene_selection(_entries(spark, d), _status(spark, d))


def band_load_plan(spark: SparkSession, d: str) -> DataFrame:
    return blk.band_load_plan(_entries(spark, d))


def scenes_by_id(spark: SparkSession, d: str) -> DataFrame:
    """Catalogue entries of every scene id recorded as a registered dataset's input."""
    ids = _t(spark, d, "dataset_index").select(F.explode("input_scenes").alias("scene_id")).distinct()
    return _entries(spark, d).join(ids, "scene_id", "left_semi").select(
        "scene_id", "mgrs_tile", "acquired_at", "cloud_cover", "collection")


# ---------------------------------------------------------------- raster blocks, per scene

def _scene_block_rows(spark: SparkSession, d: str, bands: tuple[str, ...] | None = None,
                      blocks: DataFrame | None = None, pixels_by: list[str] | None = None) -> DataFrame:
    entries = _entries(spark, d).select("scene_id", "acquired_at", "cloud_cover")
    scenes = entries.select("scene_id", "acquired_at", F.to_date("acquired_at").alias("day"),
                            F.date_format("acquired_at", "yyyy-MM").alias("year_month"))
    scenes = scenes.withColumn("fuse_rank", F.lit(1))
    return blk.scene_blocks(_t(spark, d, "band_blocks") if blocks is None else blocks, small_side(scenes), bands,
                            pixels_by=pixels_by or SCENE_LAYER)


def raster_scan(spark: SparkSession, d: str, box: block_store.Box | None = None) -> DataFrame:
    """One row per (scene, band, pixel) of well-formed blocks of catalogued scenes.

    Malformed blocks are skipped; their count per scene is written beside the outputs. With a
    ``box``, only its pixels are returned, from the copy of the blocks that :func:`block_layout` describes.
    """
    if box is None:
        blk.malformed_counts(_t(spark, d, "band_blocks"), _entries(spark, d)).write.mode("overwrite").parquet(
            f"{output_root(spark, d)}/raster_scan_malformed")
        px = blk.decode(_scene_block_rows(spark, d))
    else:
        px = blk.decode(_scene_block_rows(spark, d, blocks=block_store.read_box(spark, _sorted_blocks(spark, d), box)))
        px = px.where(F.expr("row * res div 20").between(*box.rows) & F.expr("col * res div 20").between(*box.cols))
    return px.select("scene_id", "band", "epsg", "res", "row", "col", "value")


def _sorted_blocks(spark: SparkSession, d: str) -> str:
    """Folder of this run's copy of the raster blocks in spatial order, made on first use."""
    path = f"{output_root(spark, d)}/sorted_blocks"
    complete, highest = store._versions(spark, path)
    if complete is None:
        complete = 0 if highest is None else highest + 1
        block_store.store_blocks(_t(spark, d, "band_blocks"), f"{path}/v={complete}")
    return f"{path}/v={complete}"


def block_layout(spark: SparkSession, d: str) -> DataFrame:
    """Store the raster blocks in spatial order; one row per file and zone with its extent."""
    return block_store.block_layout(spark, _sorted_blocks(spark, d))


def raster_scan_malformed(spark: SparkSession, d: str) -> DataFrame:
    """Side output of the scan: malformed blocks per catalogued scene."""
    return blk.malformed_counts(_t(spark, d, "band_blocks"), _entries(spark, d))


def fuse_same_time(spark: SparkSession, d: str) -> DataFrame:
    """All catalogued scenes fused per zone and acquisition time."""
    entries = _entries(spark, d).select("scene_id", "acquired_at")
    scenes = zone.with_fuse_rank(entries, []).withColumn("year_month", F.date_format("acquired_at", "yyyy-MM"))
    layer = ["epsg", "acquired_at"]
    rows = blk.scene_blocks(_t(spark, d, "band_blocks"), small_side(scenes), pixels_by=[*layer, "band"])
    fused = raster.fuse_same_time(blk.decode(rows), layer)
    return fused.select("epsg", "acquired_at", "band", "res", "row", "col", "value", "n_scenes")


def resample_average(spark: SparkSession, d: str) -> DataFrame:
    rs = raster.resample_average(blk.decode(_scene_block_rows(spark, d)), SCENE_LAYER)
    return rs.select("scene_id", "band", "epsg", F.col("row").alias("row20"), F.col("col").alias("col20"), "value")


def downsample_binning(spark: SparkSession, d: str) -> DataFrame:
    rows = _scene_block_rows(spark, d).where(F.col("res") == 10)
    origins = rows.groupBy(*SCENE_LAYER, "band").agg(F.min("row0").alias("r0"), F.min("col0").alias("c0"))
    px = blk.decode(rows).withColumn("value", F.coalesce("value", F.lit(0)))
    out = raster.downsample_binning(px, small_side(origins), SCENE_LAYER)
    return out.select("scene_id", "band", "bin_row", "bin_col", "value")


def _scene_rows20(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    rows = _scene_block_rows(spark, d)
    px = blk.decode(rows)
    rows20 = raster.twenty_m_rows(px, raster.resample_average(px, SCENE_LAYER), SCENE_LAYER)
    # Counted and joined from the stored copy: finding the extents reads every block.
    return rows20, small_side(*_checkpointed(spark, raster.block_extents(rows, SCENE_LAYER)))


def extent_clip(spark: SparkSession, d: str) -> DataFrame:
    rows20, extents = _scene_rows20(spark, d)
    return raster.extent_clip(rows20, extents, SCENE_LAYER).select("scene_id", "band", "row", "col", "value")


def _scene_merged(spark: SparkSession, d: str) -> DataFrame:
    rows20, extents = _scene_rows20(spark, d)
    return raster.band_merge(raster.extent_clip(rows20, extents, SCENE_LAYER), SCENE_LAYER)


def band_merge(spark: SparkSession, d: str) -> DataFrame:
    return _scene_merged(spark, d).select("scene_id", "row", "col", *raster.BANDS, "scl")


def scl_mask(spark: SparkSession, d: str) -> DataFrame:
    return raster.scl_mask(_scene_merged(spark, d)).select("scene_id", "row", "col", *raster.BANDS)


def mosaic(spark: SparkSession, d: str, method: str = "max") -> DataFrame:
    """Same-day overlaps of all catalogued scenes combined per pixel (default: max).

    An unknown method or an input without any block is an error.
    """
    rows = _scene_block_rows(spark, d, pixels_by=["epsg", "band", "day"])
    if rows.isEmpty():
        raise ValueError(f"no raster blocks of catalogued scenes in {d}")
    return raster.mosaic(blk.decode(rows), method).select("epsg", "res", "band", "day", "row", "col", "value")


def stack_cubes(spark: SparkSession, d: str) -> DataFrame:
    """Bands kept when stacking a zone-month's scenes, by intersection and by union."""
    entries = _entries(spark, d).select("scene_id", F.date_format("acquired_at", "yyyy-MM").alias("year_month"))
    sets = (_t(spark, d, "band_blocks").where(blk.well_formed()).join(entries, "scene_id")
            .groupBy("epsg", "year_month", "scene_id").agg(F.collect_set("band").alias("bands")))
    per = sets.groupBy("epsg", "year_month").agg(F.collect_list("bands").alias("_sets"), F.count("*").alias("n_scenes"))
    inter = F.array_sort(F.aggregate("_sets", F.get("_sets", 0), lambda acc, s: F.array_intersect(acc, s)))
    union = F.array_sort(F.array_distinct(F.flatten("_sets")))
    modes = F.array(F.struct(F.lit("intersection").alias("mode"), inter.alias("bands")),
                    F.struct(F.lit("union").alias("mode"), union.alias("bands")))
    return per.select("epsg", "year_month", F.inline(modes), "n_scenes")


def block_quality_audit(spark: SparkSession, d: str) -> DataFrame:
    return stats.block_quality_audit(_t(spark, d, "band_blocks"), _t(spark, d, "scene_items"))


def scene_cloud_check(spark: SparkSession, d: str) -> DataFrame:
    scl = blk.decode(_scene_block_rows(spark, d, ("SCL",))).where(F.col("band") == "SCL")
    return stats.scene_cloud_check(scl, _entries(spark, d))


# ---------------------------------------------------------------- zone cube and composites

def _selected(spark: SparkSession, d: str) -> tuple[DataFrame, int]:
    sel = selection.square_scene_selection(_entries(spark, d), _status(spark, d))
    return _checkpointed(spark, sel.select("scene_id", "acquired_at"))


def _zone_cube(spark: SparkSession, d: str) -> DataFrame:
    sel, n = _selected(spark, d)
    return zone.cube_from_selection(_t(spark, d, "band_blocks"), sel, n_selected=n)


def zone_cube(spark: SparkSession, d: str) -> DataFrame:
    """Cloud-masked 20 m cube of every zone from the selected scenes of each square-month."""
    return _zone_cube(spark, d).select(*zone.CUBE_COLUMNS)


def _offset(spark: SparkSession, d: str) -> DataFrame:
    return comp.baseline_offset(_zone_cube(spark, d))


def _ranged(spark: SparkSession, d: str) -> DataFrame:
    return comp.reflectance_range(_offset(spark, d))


OBS_KEY = ["epsg", "acquired_at", "row", "col"]


def baseline_offset(spark: SparkSession, d: str) -> DataFrame:
    return _offset(spark, d).select(*OBS_KEY, *raster.BANDS)


def reflectance_range(spark: SparkSession, d: str) -> DataFrame:
    return _ranged(spark, d).select(*OBS_KEY, *raster.BANDS)


def ndvi(spark: SparkSession, d: str) -> DataFrame:
    from verdant.functions.indices import ndvi as expr
    return _ranged(spark, d).select(*OBS_KEY, expr().alias("ndvi"))


def evi(spark: SparkSession, d: str) -> DataFrame:
    from verdant.functions.indices import evi as expr
    return _ranged(spark, d).select(*OBS_KEY, expr().alias("evi"))


def psri2(spark: SparkSession, d: str) -> DataFrame:
    from verdant.functions.indices import psri2 as expr
    return _ranged(spark, d).select(*OBS_KEY, expr().alias("psri2"))


def index_range(spark: SparkSession, d: str) -> DataFrame:
    return comp.with_indices(_ranged(spark, d)).select(*OBS_KEY, "ndvi", "evi", "psri2")


def _medians(spark: SparkSession, d: str) -> DataFrame:
    sel, n = _selected(spark, d)
    return zone.medians_from_selection(_t(spark, d, "band_blocks"), sel, n)


def temporal_median(spark: SparkSession, d: str) -> DataFrame:
    return _medians(spark, d).select("epsg", "year_month", "row", "col", *comp.VARIABLES)


def quantize_bands(spark: SparkSession, d: str) -> DataFrame:
    return comp.quantize(_medians(spark, d)).select("epsg", "year_month", "row", "col", *raster.BANDS)


def quantize_indices(spark: SparkSession, d: str) -> DataFrame:
    return comp.quantize(_medians(spark, d)).select("epsg", "year_month", "row", "col", *comp.INDEX_NAMES)


def _zone_composite(spark: SparkSession, d: str) -> DataFrame:
    return comp.quantize(_medians(spark, d))


def zone_monthly_composite(spark: SparkSession, d: str) -> DataFrame:
    """Monthly composite per zone pixel, stored partitioned by month and zone and read back."""
    path = f"{output_root(spark, d)}/zone_composite"
    (_zone_composite(spark, d).select(*zone.COMPOSITE_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year_month", "epsg").parquet(path))
    return spark.read.parquet(path).select(
        F.col("epsg").cast("int").alias("epsg"), F.col("year_month").cast("string").alias("year_month"),
        *zone.COMPOSITE_COLUMNS[2:])


def clear_observation_count(spark: SparkSession, d: str) -> DataFrame:
    return stats.clear_observation_count(_ranged(spark, d))


def preview_stretch(spark: SparkSession, d: str, band: str = "b04") -> DataFrame:
    return stats.preview_stretch(_offset(spark, d), band)


def preview_layers(spark: SparkSession, d: str, band: str = "b04") -> DataFrame:
    """Every observation of a band scaled to 0 to 1 between its zone and month's display bounds."""
    obs, _ = _checkpointed(spark, _offset(spark, d).select("epsg", "year_month", "acquired_at", "row", "col", band))
    return stats.apply_stretch(obs, stats.preview_stretch(obs, band), band).withColumnRenamed(band, "value")


def approx_band_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return stats.approx_band_quantiles(_ranged(spark, d))


def ndvi_monthly_anomaly(spark: SparkSession, d: str) -> DataFrame:
    return stats.ndvi_monthly_anomaly(_zone_composite(spark, d))


def gap_filled_series(spark: SparkSession, d: str) -> DataFrame:
    """Every pixel's months from its first to its last composite, missing values interpolated."""
    return stats.gap_filled_series(_zone_composite(spark, d))


def rgb_stretch(spark: SparkSession, d: str) -> DataFrame:
    return render.rgb_stretch(_zone_composite(spark, d))


def ndvi_color_ramp(spark: SparkSession, d: str) -> DataFrame:
    return render.ndvi_color_ramp(_zone_composite(spark, d))


def align_times(spark: SparkSession, d: str) -> DataFrame:
    """Each zone-month cube padded to the union of acquisition times of all zones that month.

    Pixels gather their observations into a map (no shuffle: the cube is partitioned by
    pixel cell), the month's times are joined from a small broadcast table, and each
    pixel is expanded over them.
    """
    cube = _zone_cube(spark, d)
    bands = F.struct(*raster.BANDS)
    per_px = cube.groupBy("epsg", *blk.CELL_KEYS, "row", "col").agg(
        F.map_from_entries(F.collect_list(F.struct("acquired_at", bands))).alias("_obs"))
    times = cube.groupBy("year_month").agg(F.array_sort(F.collect_set("acquired_at")).alias("_times"))
    padded = per_px.join(F.broadcast(times), "year_month").select(
        "epsg", "year_month", "row", "col", "_obs", F.explode("_times").alias("acquired_at"))
    return padded.select("epsg", "year_month", "acquired_at", "row", "col",
                         *[F.element_at("_obs", F.col("acquired_at"))[b].alias(b) for b in raster.BANDS])


def composite_write(spark: SparkSession, d: str) -> DataFrame:
    """Zone composite stored as 16 x 16 blocks per variable; returns the rows read back."""
    path = f"{output_root(spark, d)}/composite_blocks"
    store.write_version(spark, store.to_blocks(_zone_composite(spark, d)), path)
    return store.read_blocks(spark, path)


def composite_load(spark: SparkSession, d: str) -> DataFrame:
    """Stored composite values of every zone, month and variable, nodata as NULL."""
    path = f"{output_root(spark, d)}/composite_blocks"
    store.write_version(spark, store.to_blocks(_zone_composite(spark, d)), path)
    return store.load(spark, path)


# ---------------------------------------------------------------- output grid and areas

def _tiles(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "grid_tiles")


def crs_transform(spark: SparkSession, d: str) -> DataFrame:
    """EPSG:3035 coordinates of every corner point of every grid tile."""
    return grid.crs_transform(_tiles(spark, d)).select(
        "tile_id", "ring_index", "point_index", "lon", "lat", "x", "y")


def tile_assign(spark: SparkSession, d: str) -> DataFrame:
    """The grid tile holding each scene's bounding-box centre."""
    return grid.tile_assign(_entries(spark, d))


def tile_bounds(spark: SparkSession, d: str) -> DataFrame:
    return grid.tile_bounds(_tiles(spark, d))


def _feature_scan(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return grid.feature_scan(_t(spark, d, "aoi_areas"))


def feature_scan(spark: SparkSession, d: str) -> DataFrame:
    """Valid AOI rows with clean names; the quarantine is written beside the outputs."""
    valid, quarantine = _feature_scan(spark, d)
    quarantine.write.mode("overwrite").parquet(f"{output_root(spark, d)}/aoi_quarantine")
    return valid.select("aoi_id", "name_clean", "n_rings", "n_points")


def aoi_tile_cover(spark: SparkSession, d: str) -> DataFrame:
    return grid.aoi_tile_cover(_t(spark, d, "aoi_areas"), _tiles(spark, d)).select(
        "tile_id", "tile_x", "tile_y", "n_areas", "geometry")


def feature_export(spark: SparkSession, d: str) -> DataFrame:
    """Every grid tile as a GeoJSON feature, written once; a rerun returns the stored file."""
    feats = _tiles(spark, d).select("tile_id", grid.tile_feature().alias("feature"))
    return grid.export_features(feats, f"{state_root(spark, d)}/grid_features")


def _cover(spark: SparkSession, d: str) -> DataFrame:
    return grid.aoi_tile_cover(_t(spark, d, "aoi_areas"), _tiles(spark, d))


def _tasks(spark: SparkSession, d: str) -> DataFrame:
    return grid.tile_month_tasks(_cover(spark, d))


def tile_month_tasks(spark: SparkSession, d: str) -> DataFrame:
    """The task list; one GeoJSON feature per task is written by month."""
    tasks = _tasks(spark, d)
    (tasks.select("year_month", grid.task_feature().alias("value"))
     .write.mode("overwrite").partitionBy("year_month").text(f"{output_root(spark, d)}/tasks"))
    return tasks.select("tile_id", "year_month", "geometry")


def tile_grid_build(spark: SparkSession, d: str) -> DataFrame:
    """Validate areas, find the covering tiles and write them once as lon/lat features."""
    valid, quarantine = _feature_scan(spark, d)
    root = output_root(spark, d)
    quarantine.write.mode("overwrite").parquet(f"{root}/aoi_quarantine")
    cover = grid.aoi_tile_cover(valid, _tiles(spark, d))
    feats = cover.select("tile_id", grid.tile_feature().alias("feature"))
    stored = grid.export_features(feats, f"{state_root(spark, d)}/covering_tiles")
    return stored.join(_tiles(spark, d).select("tile_id", "tile_x", "tile_y"), "tile_id").select(
        "tile_id", "tile_x", "tile_y", "feature")


# ---------------------------------------------------------------- selection per output tile

def _pairs(spark: SparkSession, d: str) -> DataFrame:
    return selection.scene_tile_join(_entries(spark, d), _tiles(spark, d))


def scene_tile_join(spark: SparkSession, d: str) -> DataFrame:
    return _pairs(spark, d)


def _kept(spark: SparkSession, d: str) -> DataFrame:
    return selection.tile_refined_or_all(_pairs(spark, d), _status(spark, d))


def refined_or_all(spark: SparkSession, d: str) -> DataFrame:
    return _kept(spark, d).select("tile_id", "year_month", "scene_id", "refinement")


def _chosen(spark: SparkSession, d: str) -> DataFrame:
    return selection.cleanest_scenes(_kept(spark, d))


def cleanest_scenes(spark: SparkSession, d: str) -> DataFrame:
    return _chosen(spark, d).select("tile_id", "year_month", "mgrs_tile", "scene_id", "rank",
                                    "cloud_cover", "refinement")


def scene_lineage(spark: SparkSession, d: str) -> DataFrame:
    return selection.scene_lineage(_pairs(spark, d), _status(spark, d), _chosen(spark, d))


def composite_time_range(spark: SparkSession, d: str) -> DataFrame:
    return selection.composite_time_range(_chosen(spark, d))


def footprint_summary(spark: SparkSession, d: str) -> DataFrame:
    return selection.footprint_summary(_chosen(spark, d), _entries(spark, d), _tiles(spark, d)).select(
        "tile_id", "year_month", "mgrs_tile", "n_scenes", "lon_min", "lat_min", "lon_max", "lat_max",
        "search_lon_min", "search_lat_min", "search_lon_max", "search_lat_max")


# ---------------------------------------------------------------- datasets and index

def _index(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "dataset_index")


def dataset_naming(spark: SparkSession, d: str) -> DataFrame:
    return datasets.dataset_naming(_tasks(spark, d))


def location_rewrite(spark: SparkSession, d: str, old_prefix: str = datasets.OLD_PREFIX,
                     new_prefix: str = datasets.NEW_PREFIX) -> DataFrame:
    return datasets.location_rewrite(_index(spark, d), old_prefix, new_prefix)


def dataset_search(spark: SparkSession, d: str, year_month: str | None = None, region: str | None = None,
                   product: str | None = None) -> DataFrame:
    """Live datasets; product, month and region narrow the search when given."""
    return datasets.dataset_search(_index(spark, d), year_month, region, product)


def product_measurements(spark: SparkSession, d: str) -> DataFrame:
    return datasets.product_measurements(_t(spark, d, "product_bands"))


def dataset_register(spark: SparkSession, d: str) -> DataFrame:
    """Check every registration; accepted rows are appended to the index once, also by runs at the same time."""
    checked = datasets.registration_status(_index(spark, d), _t(spark, d, "product_bands"))
    checked, _ = _checkpointed(spark, checked)
    store.append_new(spark, checked.where(F.col("status") == "accepted").drop("status"),
                     f"{state_root(spark, d)}/registered", "dataset_id")
    return checked.select("dataset_id", "status")


def dataset_index_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Merge the registrations into the stored index: one current dataset per task."""
    incoming = _index(spark, d).where(F.col("archived_at").isNull())
    return store.upsert_index(spark, incoming, f"{state_root(spark, d)}/current_index").select(
        "product", "tile_id", "year_month", "dataset_id", "uri", "indexed_at")


def layer_extents(spark: SparkSession, d: str) -> DataFrame:
    return datasets.layer_extents(_index(spark, d), _tiles(spark, d))


def late_scene_detection(spark: SparkSession, d: str) -> DataFrame:
    return datasets.late_scene_detection(_index(spark, d), _pairs(spark, d), _entries(spark, d))


# ---------------------------------------------------------------- ledger

def _parsed(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return ledger.ledger_parse(_t(spark, d, "task_ledger"))


def ledger_parse(spark: SparkSession, d: str) -> DataFrame:
    parsed, quarantine = _parsed(spark, d)
    quarantine.write.mode("overwrite").parquet(f"{output_root(spark, d)}/ledger_quarantine")
    return parsed


def pending_tasks(spark: SparkSession, d: str) -> DataFrame:
    parsed, _ = _parsed(spark, d)
    return ledger.pending_tasks(_tasks(spark, d), datasets.registered_tasks(_index(spark, d)), parsed)


def ledger_reconcile(spark: SparkSession, d: str) -> DataFrame:
    """Done-but-unregistered tasks; the ledger without them is written beside the outputs."""
    lines = _t(spark, d, "task_ledger")
    parsed, _ = _parsed(spark, d)
    removed = ledger.ledger_reconcile(parsed, datasets.registered_tasks(_index(spark, d)))
    removed, _ = _checkpointed(spark, removed)
    (ledger.cleaned_ledger(lines, parsed, removed).orderBy("line_no").select("line")
     .write.mode("overwrite").text(f"{output_root(spark, d)}/ledger_cleaned"))
    return removed.select("tile_id", "year_month", "first_line_no", "reason")


# ---------------------------------------------------------------- composites on the output grid

def _tile_pieces(spark: SparkSession, d: str) -> DataFrame:
    chosen, n = _checkpointed(spark, _chosen(spark, d).select("tile_id", "year_month", "scene_id", "epsg",
                                                              "acquired_at"))
    return tile.target_block_pieces(_t(spark, d, "band_blocks"), chosen, _tiles(spark, d), n)


def reproject_bilinear(spark: SparkSession, d: str) -> DataFrame:
    """Each task's zone cubes warped onto its tile grid: one row per zone, time and pixel."""
    return tile.warp(_tile_pieces(spark, d))


def monthly_composite(spark: SparkSession, d: str) -> DataFrame:
    """Quantised monthly median composite of every task on its tile's 20 m grid."""
    return tile.tile_composite(_tile_pieces(spark, d))


def _lineage(spark: SparkSession, d: str) -> DataFrame:
    return selection.scene_lineage(_pairs(spark, d), _status(spark, d), _chosen(spark, d))


def _documents(spark: SparkSession, d: str) -> DataFrame:
    chosen = _chosen(spark, d)
    refinement = chosen.select("tile_id", "year_month", "refinement").distinct()
    lineage_ = _lineage(spark, d)
    return datasets.dataset_documents(lineage_, selection.composite_time_range(chosen), refinement,
                                      lineage.platforms(lineage_, _entries(spark, d)), _tiles(spark, d), _t(spark, d, "product_bands"))


def dataset_documents(spark: SparkSession, d: str) -> DataFrame:
    """One metadata record per composite task, with the record as a JSON document."""
    return _documents(spark, d)


def lineage_files(spark: SparkSession, d: str) -> DataFrame:
    """Write one text file per composite that lists its scenes; return the files as read back."""
    scenes = _lineage(spark, d)
    files, _ = _checkpointed(spark, lineage.scene_lists(scenes).join(
        lineage.platforms(scenes, _entries(spark, d)), ["tile_id", "year_month"], "left"))
    root = f"{output_root(spark, d)}/lineage"
    lineage.write_text_files(files, root)
    return files.drop("content").join(lineage.read_text_files(spark, root), "path").select(
        "tile_id", "year_month", "path", "content", F.coalesce("platforms", F.array().cast("array<string>")).alias("platforms"))


def stac_export(spark: SparkSession, d: str, public_root: str | None = None) -> DataFrame:
    """Write the composites' records as a linked STAC catalogue; return the items as read back.

    Links start with ``public_root``, the address the folder is published at, or else with
    the folder itself.
    """
    folder = f"{output_root(spark, d)}/catalogue"
    root = f"{(public_root or folder).rstrip('/')}/"
    items, _ = _checkpointed(spark, datasets.stac_items(_documents(spark, d), _tiles(spark, d), root))
    catalogue.write_catalogue(items, folder, root)
    return catalogue.read_items(spark, folder).select(
        F.get_json_object("item", "$.id").alias("dataset_id"), F.get_json_object("item", "$.collection").alias("collection"), "item")


def map_tile_pyramid(spark: SparkSession, d: str) -> DataFrame:
    """Map tiles of the composites at all thirteen scales; the composites are computed once."""
    comp_ = monthly_composite(spark, d).join(
        small_side(_tiles(spark, d).select("tile_id", "tile_x", "tile_y")), "tile_id")
    return pyramid.all_levels(_checkpointed(spark, comp_)[0])


def scene_arrival_monitor(spark: SparkSession, d: str, batch_bytes: int = 2**30) -> DataFrame:
    """Arrival counts per square and month, kept by a stream over the catalogue file(s).

    A micro-batch takes files up to ``batch_bytes`` together, as each one costs a round of all
    state tasks, however small its files are.
    """
    from verdant.schemas import SCENE_ITEMS
    from verdant.streaming import arrivals

    path = f"{d.rstrip('/')}/scene_items.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    reader = spark.readStream.schema(SCENE_ITEMS).option("maxBytesPerTrigger", batch_bytes)
    # A catalogue folder streams its files as they arrive; a single file is read from its folder.
    stream = reader.parquet(path) if is_dir else reader.option("pathGlobFilter", "scene_items.parquet").parquet(d)
    state = state_root(spark, d)
    return arrivals.run_monitor(spark, stream, f"{state}/arrivals/checkpoint", f"{state}/arrivals/snapshots")


def _registrations(spark: SparkSession, d: str) -> DataFrame:
    """The given index and what earlier runs registered and archived."""
    state = state_root(spark, d)
    return recompute.with_archived(_index(spark, d).unionByName(backfill.registrations(spark, state)), spark, state)


def _write_composites(spark: SparkSession, d: str, tasks: DataFrame, chosen: DataFrame, n_chosen: int) -> str:
    """Compute and store the composites of ``tasks`` in a new folder, and return its path."""
    path = f"{state_root(spark, d)}/composites/attempt={spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    used = chosen.join(tasks, ["tile_id", "year_month"], "left_semi")
    pieces = tile.target_block_pieces(_t(spark, d, "band_blocks"), used, _tiles(spark, d), n_chosen)
    store.write_tile_composites(tile.tile_composite(pieces), tasks, path)
    return path


def late_scene_recompute(spark: SparkSession, d: str) -> DataFrame:
    """Recompute and register anew every composite whose chosen scenes have changed.

    One row per registration with late scenes. What an earlier run has recomputed from the
    same scenes is not computed again, but its row still says 'recomputed'.
    """
    state = state_root(spark, d)
    chosen, n = _checkpointed(spark, _chosen(spark, d).select(
        "tile_id", "year_month", "mgrs_tile", "scene_id", "epsg", "acquired_at", "cloud_cover", "refinement"))
    scenes = selection.scene_lineage(_pairs(spark, d), _status(spark, d), chosen)
    changes, _ = _checkpointed(spark, recompute.changed_inputs(late_scene_detection(spark, d), _index(spark, d), scenes))
    wanted = changes.where(F.col("status") == "recomputed").select(
        "tile_id", "year_month", "new_inputs", recompute.replacement_id().alias("dataset_id"))
    todo, n_todo = _checkpointed(spark, wanted.join(backfill.registrations(spark, state), "dataset_id", "left_anti"))
    if n_todo:
        path = _write_composites(spark, d, todo.select("tile_id", "year_month"), chosen, n)
        rows = backfill.register_rows(todo, scenes, selection.composite_time_range(chosen), path, F.current_timestamp())
        (rows.drop("dataset_id").join(todo.select("tile_id", "year_month", "dataset_id"), ["tile_id", "year_month"])
         .select(*rows.columns).write.mode("append").parquet(f"{state}/registrations"))
    replaced, n_replaced = _checkpointed(spark, recompute.superseded(_registrations(spark, d), wanted))
    if n_replaced:
        replaced.write.mode("append").parquet(f"{state}/archived")
    return changes


def incremental_backfill(spark: SparkSession, d: str, months_per_batch: int = 12,
                         tasks: DataFrame | None = None) -> DataFrame:
    """Compute, store and register every task without a registration; report a status per task.

    Tasks default to the tile-months of the areas of interest (``tile_month_tasks``);
    ``tasks`` (tile_id, year_month) replaces them. Batches of months are written to this
    run's attempt folder and registered once their files are complete. The ledger follows from the
    registrations, whenever a run stops; layer extents are refreshed last.
    """
    state = state_root(spark, d)
    registered = datasets.registered_tasks(_registrations(spark, d))
    chosen, n = _checkpointed(spark, _chosen(spark, d).select(
        "tile_id", "year_month", "mgrs_tile", "scene_id", "epsg", "acquired_at", "cloud_cover", "refinement"))
    tasks = _tasks(spark, d) if tasks is None else tasks
    status, _ = _checkpointed(spark, backfill.task_status(tasks, registered, _pairs(spark, d), chosen))
    todo = status.where(F.col("status") == "to_write").select("tile_id", "year_month")
    # Batches are planned on the driver from the distinct pending months (one row per month).
    months = sorted(r.year_month for r in todo.select("year_month").distinct().collect())
    scenes = selection.scene_lineage(_pairs(spark, d), _status(spark, d), chosen)
    time_range = selection.composite_time_range(chosen)
    backfill.append_ledger(spark, state)  # what a stopped run has registered and not yet listed
    for i in range(0, len(months), months_per_batch):
        batch = todo.where(F.col("year_month").isin(months[i:i + months_per_batch]))
        attempt = _write_composites(spark, d, batch, chosen, n)
        rows = backfill.register_rows(batch, scenes, time_range, attempt, F.current_timestamp())
        backfill.register(rows, state)
        backfill.append_ledger(spark, state)
    datasets.layer_extents(_registrations(spark, d), _tiles(spark, d)).write.mode("overwrite").parquet(
        f"{output_root(spark, d)}/layer_extents")
    return status.select("tile_id", "year_month",
                         F.when(F.col("status") == "to_write", F.lit("written")).otherwise(F.col("status")).alias("status"),
                         "n_scenes")
