"""STAC item files: read catalogue items into the scene table, and write scenes as items.

Items are read with an explicit schema from JSON Lines files (one item per line) or from
FeatureCollection documents (``collections=True``). Properties follow the Sentinel-2
conventions of public STAC catalogues: ``eo:cloud_cover``, ``s2:nodata_pixel_percentage``,
``s2:mgrs_tile``, ``proj:epsg``, ``s2:processing_baseline``, ``sat:relative_orbit``,
``platform`` and ``published``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from verdant.schemas import SCENE_ITEMS

PROPERTIES = StructType([
    StructField("datetime", StringType()),
    StructField("published", StringType()),
    StructField("platform", StringType()),
    StructField("eo:cloud_cover", DoubleType()),
    StructField("s2:nodata_pixel_percentage", DoubleType()),
    StructField("s2:mgrs_tile", StringType()),
    StructField("s2:processing_baseline", StringType()),
    StructField("sat:relative_orbit", IntegerType()),
    StructField("proj:epsg", IntegerType()),
])

# Polygon coordinates are rings of [lon, lat]; MultiPolygon coordinates are polygons of them.
GEOMETRY = StructType([StructField("type", StringType()), StructField("coordinates", StringType())])

ITEM = StructType([
    StructField("type", StringType()),
    StructField("id", StringType()),
    StructField("collection", StringType()),
    StructField("bbox", ArrayType(DoubleType())),
    StructField("geometry", GEOMETRY),
    StructField("properties", PROPERTIES),
    StructField("assets", MapType(StringType(), StructType([StructField("href", StringType())]))),
])

COLLECTION = StructType([StructField("type", StringType()), StructField("features", ArrayType(ITEM))])

_RINGS = ArrayType(ArrayType(ArrayType(DoubleType())))
_POLYS = ArrayType(_RINGS)


def _footprint(geometry: Column) -> Column:
    """Rings of a Polygon, or all rings of every part of a MultiPolygon, as lon/lat structs."""
    poly = F.from_json(geometry["coordinates"], _RINGS)
    multi = F.flatten(F.from_json(geometry["coordinates"], _POLYS))
    rings = F.when(geometry["type"] == "MultiPolygon", multi).otherwise(poly)
    return F.transform(rings, lambda r: F.transform(r, lambda p: F.struct(F.get(p, 0).alias("lon"),
                                                                           F.get(p, 1).alias("lat"))))


def items_to_scenes(items: DataFrame) -> DataFrame:
    """STAC items (schema ``ITEM``) as rows of the scene catalogue table."""
    p = F.col("properties")
    return items.select(
        F.col("id").alias("scene_id"), "collection",
        p["datetime"].cast("timestamp").alias("acquired_at"),
        p["published"].cast("timestamp").alias("published_at"),
        p["s2:mgrs_tile"].alias("mgrs_tile"), p["proj:epsg"].alias("epsg"),
        p["eo:cloud_cover"].alias("cloud_cover"), p["s2:nodata_pixel_percentage"].alias("nodata_pct"),
        p["platform"].alias("platform"), p["s2:processing_baseline"].alias("processing_baseline"),
        p["sat:relative_orbit"].alias("relative_orbit"),
        F.struct(*[F.get("bbox", i).alias(k) for i, k in enumerate(("xmin", "ymin", "xmax", "ymax"))]).alias("bbox"),
        _footprint(F.col("geometry")).alias("footprint"),
        F.transform(F.map_entries("assets"), lambda e: F.struct(e["key"].alias("key"), e["value"]["href"].alias("href")))
        .alias("assets"),
    ).select(*[f.name for f in SCENE_ITEMS.fields])


def read_items(spark: SparkSession, path: str, collections: bool = False) -> DataFrame:
    """Scene rows from STAC item files: JSON Lines of items, or FeatureCollection documents."""
    if collections:
        docs = spark.read.schema(COLLECTION).option("multiLine", True).json(path)
        items = docs.select(F.explode("features").alias("f")).select("f.*")
    else:
        items = spark.read.schema(ITEM).json(path)
    return items_to_scenes(items)


def scenes_to_items(scenes: DataFrame) -> DataFrame:
    """Each scene row as a STAC item JSON string (column ``item``), keyed by scene_id."""
    ts = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    coords = F.transform("footprint", lambda r: F.transform(r, lambda p: F.array(p["lon"], p["lat"])))
    props = F.struct(
        F.date_format("acquired_at", ts).alias("datetime"), F.date_format("published_at", ts).alias("published"),
        F.col("platform"), F.col("cloud_cover").alias("eo:cloud_cover"),
        F.col("nodata_pct").alias("s2:nodata_pixel_percentage"), F.col("mgrs_tile").alias("s2:mgrs_tile"),
        F.col("processing_baseline").alias("s2:processing_baseline"),
        F.col("relative_orbit").alias("sat:relative_orbit"), F.col("epsg").alias("proj:epsg"))
    item = F.struct(
        F.lit("Feature").alias("type"), F.col("scene_id").alias("id"), "collection",
        F.array("bbox.xmin", "bbox.ymin", "bbox.xmax", "bbox.ymax").alias("bbox"),
        F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
        props.alias("properties"),
        F.map_from_entries(F.transform("assets", lambda a: F.struct(a["key"], F.struct(a["href"].alias("href")))))
        .alias("assets"))
    return scenes.select("scene_id", F.to_json(item).alias("item"))
