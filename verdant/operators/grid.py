"""The 48 km equal-area output grid: naming, bounds, projection, AOI cover and tasks.

Tiles are cells of a regular grid in EPSG:3035 with origin (4943980, 1247980) and
48,000 m cells; tile x grows eastwards, tile y northwards, and each tile holds
2400 x 2400 pixels of 20 m. Tiles are stored as lon/lat polygons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions import geometry as geo
from verdant.functions.joins import envelope_pairs, small_side
from verdant.functions.projection import laea_forward
from verdant.functions.timeutil import month_range


@dataclass(frozen=True)
class Grid:
    """A regular tiling of EPSG:3035: origin and tile size in metres, pixel size in metres."""
    origin_x: float = 4943980.0
    origin_y: float = 1247980.0
    tile_size: float = 48000.0
    res: int = 20
    epsg: int = 3035

    @property
    def pixels(self) -> int:
        return int(round(self.tile_size / self.res))


GRID20 = Grid()
# Named grids: the same 48 km EPSG:3035 tiling at each pixel size.
GRIDS = {f"lambert_gr_{res}": Grid(res=res) for res in (10, 20, 25, 30, 60)}


def custom_grid(tile_size: float, res: int, epsg: int = 3035) -> Grid:
    """A tiling with its origin at (0, 0); tile size and pixel size are both in metres."""
    return Grid(origin_x=0.0, origin_y=0.0, tile_size=tile_size, res=res, epsg=epsg)
# Search boxes grow each tile's lon/lat envelope by this many degrees on every side.
SEARCH_BUFFER_DEG = 0.025


def tile_name(tx: Column, ty: Column) -> Column:
    """'x' + tile_x + '_y' + tile_y, each at least two digits (a sign counts as a digit)."""
    return F.format_string("x%02d_y%02d", tx, ty)


def tile_assign(entries: DataFrame, grid: Grid = GRID20) -> DataFrame:
    """The tile holding each scene's bounding-box centre, with the centre in EPSG:3035."""
    centres = entries.select("scene_id", ((F.col("bbox.xmin") + F.col("bbox.xmax")) / 2).alias("_lon"),
                             ((F.col("bbox.ymin") + F.col("bbox.ymax")) / 2).alias("_lat"))
    xy = laea_forward(centres, "_lon", "_lat")
    tx = F.floor((F.col("x") - grid.origin_x) / grid.tile_size).cast("int")
    ty = F.floor((F.col("y") - grid.origin_y) / grid.tile_size).cast("int")
    return (xy.select("scene_id", "x", "y", tx.alias("tile_x"), ty.alias("tile_y"))
            .withColumn("tile_id", tile_name(F.col("tile_x"), F.col("tile_y"))))


def search_box(geometry: str | Column = "geometry", buffer: float = SEARCH_BUFFER_DEG,
               prefix: str = "") -> list[Column]:
    """lon_min, lat_min, lon_max, lat_max of a polygon's envelope grown by ``buffer`` degrees."""
    env = geo.envelope(geometry)
    return [(env["xmin"] - buffer).alias(f"{prefix}lon_min"), (env["ymin"] - buffer).alias(f"{prefix}lat_min"),
            (env["xmax"] + buffer).alias(f"{prefix}lon_max"), (env["ymax"] + buffer).alias(f"{prefix}lat_max")]


def target_grid(grid: Grid = GRID20) -> list[Column]:
    """The tile's pixel grid from its index: north-west corner, pixel size and shape."""
    return [F.lit(grid.epsg).alias("epsg"),
            (F.lit(grid.origin_x) + grid.tile_size * F.col("tile_x")).alias("x0"),
            (F.lit(grid.origin_y) + grid.tile_size * (F.col("tile_y") + 1)).alias("y0"),
            F.lit(grid.res).alias("res"), F.lit(grid.pixels).alias("width"), F.lit(grid.pixels).alias("height")]


def tile_bounds(tiles: DataFrame, grid: Grid = GRID20, buffer: float = SEARCH_BUFFER_DEG) -> DataFrame:
    """Per tile: the buffered lon/lat search box and the 2400 x 2400 target grid."""
    return tiles.select("tile_id", *search_box("geometry", buffer), *target_grid(grid))


def crs_transform(tiles: DataFrame) -> DataFrame:
    """Every ring point of every tile with its EPSG:3035 coordinates."""
    rings = tiles.select("tile_id", F.posexplode("geometry").alias("ring_index", "_ring"))
    pts = rings.select("tile_id", "ring_index", F.posexplode("_ring").alias("point_index", "_p"))
    pts = pts.select("tile_id", F.col("ring_index").cast("int"), F.col("point_index").cast("int"),
                     F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))
    return laea_forward(pts, "lon", "lat")


# ---------------------------------------------------------------- areas of interest

def _ring_problem(ring: Column) -> Column:
    n = F.size(ring)
    bad_coord = F.exists(ring, lambda p: ~(F.coalesce(p["lon"].between(-180.0, 180.0), F.lit(False))
                                           & F.coalesce(p["lat"].between(-90.0, 90.0), F.lit(False))))
    return (n < 4) | ~F.coalesce(F.get(ring, 0) == F.get(ring, n - 1), F.lit(False)) | bad_coord


def geometry_problem(geometry: str | Column = "geometry") -> Column:
    """The reason a polygon is unusable, or NULL: missing, empty, or a ring that has fewer
    than four points, is not closed, or leaves the lon/lat range."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    return (F.when(g.isNull(), F.lit("null_geometry"))
            .when(F.size(g) == 0, F.lit("empty_geometry"))
            .when(F.exists(g, lambda r: r.isNull()), F.lit("null_ring"))
            .when(F.exists(g, _ring_problem), F.lit("invalid_ring")))


def clean_name(name: str | Column = "name") -> Column:
    """Surrounding white space removed and inner runs collapsed to one space."""
    n = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.regexp_replace(n, r"^\s+|\s+$", ""), r"\s+", " ")


def feature_scan(aoi: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated AOI parts (with name_clean, n_rings, n_points) and a quarantine with reasons."""
    checked = aoi.withColumn("reason", geometry_problem("geometry"))
    valid = (checked.where(F.col("reason").isNull())
             .select("aoi_id", clean_name("name").alias("name_clean"),
                     F.size("geometry").cast("int").alias("n_rings"),
                     F.size(geo.polygon_points("geometry")).cast("int").alias("n_points"), "geometry"))
    quarantine = checked.where(F.col("reason").isNotNull()).select("aoi_id", "name", "epsg", "reason")
    return valid, quarantine


def aoi_tile_cover(areas: DataFrame, tiles: DataFrame, cell: float = 1.0) -> DataFrame:
    """Tiles meeting any area, once each, with the number of distinct areas they meet.

    Candidate (part, tile) pairs come from an envelope join on lon/lat cells; the exact
    polygon test then runs on those pairs only. The small tile table is broadcast after
    its size is checked.
    """
    parts = areas.where(F.col("geometry").isNotNull()).select(
        "aoi_id", F.col("geometry").alias("a_geom"),
        *[v.alias(f"a_{k}") for k, v in geo.envelope("geometry").items()])
    cand = tiles.select("tile_id", "tile_x", "tile_y", "geometry",
                        *[v.alias(f"t_{k}") for k, v in geo.envelope("geometry").items()])
    pairs = envelope_pairs(parts, small_side(cand), "a_", "t_", cell)
    met = pairs.where(geo.polygons_meet("a_geom", "geometry"))
    return (met.groupBy("tile_id", "tile_x", "tile_y")
            .agg(F.count_distinct("aoi_id").alias("n_areas"), F.first("geometry").alias("geometry")))


# ---------------------------------------------------------------- features and tasks

def tile_feature(tile_id: str | Column = "tile_id", geometry: str | Column = "geometry") -> Column:
    """A GeoJSON Feature of a tile: property ``tile_ids`` and its lon/lat polygon."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    t = F.col(tile_id) if isinstance(tile_id, str) else tile_id
    coords = F.transform(g, lambda r: F.transform(r, lambda p: F.array(p["lon"], p["lat"])))
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(t.alias("tile_ids")).alias("properties"),
        F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates")).alias("geometry")))


def export_features(features: DataFrame, path: str) -> DataFrame:
    """Write one GeoJSON feature per line unless ``path`` already exists; return what is stored.

    Save mode ``ignore`` leaves an existing target untouched, so a rerun writes nothing.
    """
    features.select("feature").write.mode("ignore").text(path)
    stored = features.sparkSession.read.text(path)
    return stored.select(F.get_json_object("value", "$.properties.tile_ids").alias("tile_id"),
                         F.col("value").alias("feature"))


def tile_month_tasks(cover: DataFrame, start: str = "2020-01", end: str = "2025-09") -> DataFrame:
    """Every (tile, month) from ``start`` to ``end`` inclusive, with the tile's polygon."""
    return cover.select("tile_id", F.explode(month_range(start, end)).alias("year_month"), "geometry")


def task_feature() -> Column:
    """A GeoJSON Feature of a task: year_month and tile_id properties and the tile polygon."""
    coords = F.transform("geometry", lambda r: F.transform(r, lambda p: F.array(p["lon"], p["lat"])))
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.col("year_month"), F.col("tile_id")).alias("properties"),
        F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates")).alias("geometry")))
