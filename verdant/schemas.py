"""Explicit schemas of the stored tables and of the engine's own outputs."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DateType,
)

LONLAT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])
POLYGON = ArrayType(ArrayType(LONLAT))
BOX = StructType([StructField(n, DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])
ASSET = StructType([StructField("key", StringType()), StructField("href", StringType())])

SCENE_ITEMS = StructType([
    StructField("scene_id", StringType()),
    StructField("collection", StringType()),
    StructField("acquired_at", TimestampType()),
    StructField("published_at", TimestampType()),
    StructField("mgrs_tile", StringType()),
    StructField("epsg", IntegerType()),
    StructField("cloud_cover", DoubleType()),
    StructField("nodata_pct", DoubleType()),
    StructField("platform", StringType()),
    StructField("processing_baseline", StringType()),
    StructField("relative_orbit", IntegerType()),
    StructField("bbox", BOX),
    StructField("footprint", POLYGON),
    StructField("assets", ArrayType(ASSET)),
])

DATASTRIP_DOCS = StructType([StructField("href", StringType()), StructField("xml", StringType())])

BAND_BLOCKS = StructType([
    StructField("scene_id", StringType()),
    StructField("mgrs_tile", StringType()),
    StructField("band", StringType()),
    StructField("epsg", IntegerType()),
    StructField("res", IntegerType()),
    StructField("row0", IntegerType()),
    StructField("col0", IntegerType()),
    StructField("height", IntegerType()),
    StructField("width", IntegerType()),
    StructField("pixels", ArrayType(IntegerType())),
])

GRID_TILES = StructType([
    StructField("tile_id", StringType()),
    StructField("tile_x", IntegerType()),
    StructField("tile_y", IntegerType()),
    StructField("geometry", POLYGON),
])

AOI_AREAS = StructType([
    StructField("aoi_id", LongType()),
    StructField("name", StringType()),
    StructField("epsg", IntegerType()),
    StructField("geometry", POLYGON),
])

PRODUCT_BANDS = StructType([
    StructField("product", StringType()),
    StructField("name", StringType()),
    StructField("aliases", ArrayType(StringType())),
    StructField("units", StringType()),
    StructField("dtype", StringType()),
    StructField("nodata", IntegerType()),
    StructField("scale_factor", DoubleType()),
])

DATASET_INDEX = StructType([
    StructField("dataset_id", StringType()),
    StructField("product", StringType()),
    StructField("tile_id", StringType()),
    StructField("year_month", StringType()),
    StructField("region_code", StringType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("input_scenes", ArrayType(StringType())),
    StructField("uri", StringType()),
    StructField("indexed_at", TimestampType()),
    StructField("archived_at", TimestampType()),
])

TASK_LEDGER = StructType([StructField("line_no", LongType()), StructField("line", StringType())])

XY = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])

SITE_AREAS = StructType([
    StructField("site_id", LongType()),
    StructField("name", StringType()),
    StructField("epsg", IntegerType()),
    StructField("geometry", ArrayType(ArrayType(XY))),
])

TABLES = {
    "scene_items": SCENE_ITEMS,
    "datastrip_docs": DATASTRIP_DOCS,
    "band_blocks": BAND_BLOCKS,
    "grid_tiles": GRID_TILES,
    "aoi_areas": AOI_AREAS,
    "product_bands": PRODUCT_BANDS,
    "dataset_index": DATASET_INDEX,
    "task_ledger": TASK_LEDGER,
    "border_scenes": SCENE_ITEMS,
    "border_docs": DATASTRIP_DOCS,
    "border_blocks": BAND_BLOCKS,
    "border_tiles": GRID_TILES,
    "site_areas": SITE_AREAS,
}
