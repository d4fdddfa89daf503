"""Composite datasets: names and paths, metadata records, the dataset index and map layers.

The dataset index is a table of registrations (one row per registered composite). A
registration is *live* when it is not archived and has a location. Writers append to
or replace stored tables under a caller-given folder; nothing here deletes a path it
did not create in the same run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.timeutil import month_first_day

PRODUCT = "s2_l2a_median_composite"
PRODUCT_FAMILY = "ard"
PRODUCT_MATURITY = "stable"
DATASET_VERSION = 1
# Stored variables in file order, with their nodata value (bands uint16, indices int16).
VARIABLE_FILES = ("B02", "B03", "B04", "B05", "B07", "B8A", "NDVI", "EVI", "PSRI2")
NAME_PREFIX = "S2L2A_medcomp_"
GSD = 20


def live(index: DataFrame) -> DataFrame:
    """Registrations that are not archived and still have a location."""
    return index.where(F.col("archived_at").isNull() & F.col("uri").isNotNull())


def registered_tasks(index: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Distinct (tile_id, year_month) with a live registration of ``product``."""
    return live(index).where(F.col("product") == product).select("tile_id", "year_month").distinct()


# ---------------------------------------------------------------- naming

def region_code(tile_id: str | Column = "tile_id") -> Column:
    t = F.col(tile_id) if isinstance(tile_id, str) else tile_id
    return F.replace(t, F.lit("_"), F.lit(""))


def dataset_name(tile_id: str | Column = "tile_id", ym: str | Column = "year_month") -> Column:
    """``S2L2A_medcomp_<region>_<yyyymm>``."""
    y = F.col(ym) if isinstance(ym, str) else ym
    return F.concat(F.lit(NAME_PREFIX), region_code(tile_id), F.lit("_"), F.replace(y, F.lit("-"), F.lit("")))


def dataset_folder(tile_id: str | Column = "tile_id", ym: str | Column = "year_month") -> Column:
    """``composites/xNN/yNN/yyyy/mm/01``."""
    t = F.col(tile_id) if isinstance(tile_id, str) else tile_id
    y = F.col(ym) if isinstance(ym, str) else ym
    return F.concat_ws("/", F.lit("composites"), F.split_part(t, F.lit("_"), F.lit(1)),
                       F.split_part(t, F.lit("_"), F.lit(2)), F.substring(y, 1, 4), F.substring(y, 6, 2), F.lit("01"))


def lineage_file(tile_id: str | Column = "tile_id", ym: str | Column = "year_month") -> Column:
    """Name of the text file that lists a composite's input scenes."""
    return F.concat(dataset_name(tile_id, ym), F.lit("_IncludedScenes.txt"))


def dataset_naming(tasks: DataFrame) -> DataFrame:
    """Folder, dataset name, region code and per-variable file names of each task."""
    name = dataset_name()
    files = F.transform(F.array(*[F.lit(v) for v in VARIABLE_FILES]),
                        lambda v: F.concat(F.col("name"), F.lit("_"), v, F.lit(".tif")))
    return (tasks.select("tile_id", "year_month", dataset_folder().alias("folder"), name.alias("name"),
                         region_code().alias("region_code"))
            .withColumn("band_files", files))


# ---------------------------------------------------------------- locations and search

OLD_PREFIX = "file:///mnt/eo/"
NEW_PREFIX = "file:////nas/eo/"


def rewrite_location(uri: Column, old_prefix: str = OLD_PREFIX, new_prefix: str = NEW_PREFIX) -> Column:
    """Swap a leading ``old_prefix`` for ``new_prefix`` and drop one trailing ':1'.

    Only that exact suffix goes: 'a_01:1' becomes 'a_01'.
    """
    moved = F.when(uri.startswith(old_prefix),
                   F.concat(F.lit(new_prefix), F.substring(uri, len(old_prefix) + 1, 1 << 30))).otherwise(uri)
    return F.when(moved.endswith(":1"), F.left(moved, F.length(moved) - 2)).otherwise(moved)


def location_rewrite(index: DataFrame, old_prefix: str = OLD_PREFIX, new_prefix: str = NEW_PREFIX) -> DataFrame:
    return index.select("dataset_id", "uri", rewrite_location(F.col("uri"), old_prefix, new_prefix).alias("new_uri"))


def dataset_search(index: DataFrame, year_month: str | None = None, region: str | None = None,
                   product: str | None = PRODUCT) -> DataFrame:
    """Live datasets of a product, month and region code (exact, case-sensitive).

    A condition given as None is dropped, which gives the union of the searches over every
    value present.
    """
    cond = F.lit(True) if product is None else F.col("product") == product
    if year_month is not None:
        cond = cond & (F.col("year_month") == year_month)
    if region is not None:
        cond = cond & (F.col("region_code") == region)
    return live(index).where(cond).select("dataset_id", "product", "year_month", "region_code", "uri")


# ---------------------------------------------------------------- products

def measurements(product_bands: DataFrame) -> DataFrame:
    """One row per measurement of each product (repeated definitions taken once)."""
    return product_bands.dropDuplicates(["product", "name"])


def product_measurements(product_bands: DataFrame) -> DataFrame:
    """Rows per (product, alias) where alias is the measurement's name or any of its aliases."""
    m = measurements(product_bands)
    names = F.array_distinct(F.concat(F.array("name"), F.coalesce("aliases", F.array().cast("array<string>"))))
    return m.select("product", F.explode(names).alias("alias"), "name", "dtype", "nodata", "units", "scale_factor")


def resolve_band(product_bands: DataFrame, product: str) -> DataFrame:
    """alias -> name lookup of one product, for joining onto band columns."""
    return product_measurements(product_bands).where(F.col("product") == product).select("alias", "name")


# ---------------------------------------------------------------- registration

def registration_status(index: DataFrame, product_bands: DataFrame) -> DataFrame:
    """Each registration with the first rule it breaks, or 'accepted'.

    Rules in order: unknown product, no location, archived, region code not equal to the
    tile id without '_', and duplicate (another row that passed the earlier rules has the
    same product, tile and month and was indexed earlier, or at the same time with a
    smaller dataset_id).
    """
    products = measurements(product_bands).select("product").distinct().withColumn("_known", F.lit(True))
    from verdant.functions.joins import small_side
    checked = index.join(small_side(products), "product", "left")
    early = (F.when(F.col("_known").isNull(), F.lit("unknown_product"))
             .when(F.col("uri").isNull(), F.lit("no_location"))
             .when(F.col("archived_at").isNotNull(), F.lit("archived"))
             .when(F.col("region_code") != region_code(), F.lit("bad_region")))
    checked = checked.withColumn("_early", early)
    w = Window.partitionBy("product", "tile_id", "year_month", F.col("_early").isNull()) \
        .orderBy(F.col("indexed_at").asc(), F.col("dataset_id").asc())
    status = F.coalesce(F.col("_early"), F.when(F.row_number().over(w) > 1, F.lit("duplicate")),
                        F.lit("accepted"))
    return checked.withColumn("status", status).drop("_known", "_early")


def upsert_winners(rows: DataFrame) -> DataFrame:
    """One row per (product, tile_id, year_month): latest indexed_at, ties to larger dataset_id.

    The choice is a maximum over a total order, so merging is idempotent, commutative
    and associative: any order or split of the input gives the same table.
    """
    key = F.struct("indexed_at", "dataset_id")
    best = rows.groupBy("product", "tile_id", "year_month").agg(F.max_by(F.struct(*rows.columns), key).alias("_r"))
    return best.select("_r.*")


# ---------------------------------------------------------------- map layers

def layer_extents(index: DataFrame, tiles: DataFrame) -> DataFrame:
    """Per product with live datasets: sorted distinct dates, count and lon/lat bounds."""
    from verdant.functions import geometry as geo
    from verdant.functions.joins import small_side

    env = tiles.select("tile_id", *[v.alias(k) for k, v in geo.envelope("geometry").items()])
    ds = live(index).select("product", "tile_id", month_first_day("year_month").alias("date"))
    # The tile table is small and fixed; broadcast it after checking its size.
    joined = ds.join(small_side(env), "tile_id", "left")
    return joined.groupBy("product").agg(
        F.array_sort(F.collect_set("date")).alias("dates"), F.count("*").alias("n_datasets"),
        F.min("xmin").alias("lon_min"), F.min("ymin").alias("lat_min"),
        F.max("xmax").alias("lon_max"), F.max("ymax").alias("lat_max"))


# ---------------------------------------------------------------- late scenes

def current_registrations(index: DataFrame, product: str = PRODUCT) -> DataFrame:
    """The live registration of ``product`` per task: latest indexed_at, ties to larger id."""
    return upsert_winners(live(index).where(F.col("product") == product))


def late_scene_detection(index: DataFrame, pairs: DataFrame, entries: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Tasks whose current registration missed eligible scenes published after it was indexed."""
    reg = current_registrations(index, product).select("tile_id", "year_month", "dataset_id", "indexed_at",
                                                        "input_scenes")
    published = entries.select("scene_id", "published_at")
    cand = (pairs.select("tile_id", "year_month", "scene_id").join(published, "scene_id")
            .join(reg, ["tile_id", "year_month"])
            .where((F.col("published_at") > F.col("indexed_at"))
                   & ~F.coalesce(F.array_contains("input_scenes", F.col("scene_id")), F.lit(False))))
    return cand.groupBy("tile_id", "year_month", "dataset_id").agg(
        F.count("*").alias("n_late"), F.array_sort(F.collect_list("scene_id")).alias("late_scenes"))


# ---------------------------------------------------------------- metadata documents

def dataset_id(product: str | Column, tile_id: str | Column = "tile_id", ym: str | Column = "year_month",
               version: int = DATASET_VERSION) -> Column:
    """Deterministic UUID-shaped id hashed from (product name, tile, month, version)."""
    p = F.lit(product) if isinstance(product, str) else product
    h = F.sha2(F.concat_ws("|", p, F.col(tile_id) if isinstance(tile_id, str) else tile_id,
                           F.col(ym) if isinstance(ym, str) else ym, F.lit(str(version))), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def dataset_documents(lineage: DataFrame, time_range: DataFrame, refinement: DataFrame, platforms: DataFrame,
                      tiles: DataFrame, product_bands: DataFrame, product: str = PRODUCT, set_range: bool = True) -> DataFrame:
    """One metadata record per composite task, as columns and as a JSON document.

    The record carries product, family, maturity and version; the first of the month as
    its time and, with ``set_range``, the acquisition range from 00:00:00 on the first
    day to 23:59:59 on the last; region code, refinement flag, satellites and input scene ids; the
    20 m pixel size, the tile's EPSG:3035 footprint and grid; and each measurement's
    file path relative to the dataset folder, bound by measurement name.
    """
    from verdant.operators.grid import GRID20, target_grid

    g = GRID20
    # One row per product: its measurement names, joined on the product name.
    bands = (measurements(product_bands).where(F.col("product") == product)
             .groupBy("product").agg(F.array_sort(F.collect_list(F.upper("name"))).alias("_names")))
    base = (lineage.select("tile_id", "year_month", "input_scenes", "mgrs_tiles", "epsgs")
            .join(time_range, ["tile_id", "year_month"])
            .join(refinement, ["tile_id", "year_month"])
            .join(platforms, ["tile_id", "year_month"], "left")
            .join(tiles.select("tile_id", "tile_x", "tile_y"), "tile_id")
            .withColumn("product", F.lit(product))
            .join(F.broadcast(bands), "product"))
    name = dataset_name()
    grid_cols = base.select("*", *target_grid(g), name.alias("name"), dataset_folder().alias("folder"))
    x0, y0 = F.col("x0"), F.col("y0")
    x1, y1 = x0 + g.tile_size, y0 - g.tile_size
    ring = F.array(*[F.array(a, b) for a, b in ((x0, y1), (x1, y1), (x1, y0), (x0, y0), (x0, y1))])
    meas = F.map_from_arrays("_names", F.transform("_names", lambda n: F.struct(
        F.concat(F.col("name"), F.lit("_"), n, F.lit(".tif")).alias("path"))))
    start = F.concat(F.date_format("start_date", "yyyy-MM-dd"), F.lit("T00:00:00Z"))
    end = F.concat(F.date_format("end_date", "yyyy-MM-dd"), F.lit("T23:59:59Z"))
    props = F.struct(
        F.concat(F.date_format("nominal_date", "yyyy-MM-dd"), F.lit("T00:00:00Z")).alias("datetime"),
        (start if set_range else F.lit(None).cast("string")).alias("dtr:start_datetime"),
        (end if set_range else F.lit(None).cast("string")).alias("dtr:end_datetime"),
        region_code().alias("odc:region_code"),
        F.lit("GeoTIFF").alias("odc:file_format"),
        F.lit(PRODUCT_FAMILY).alias("odc:product_family"),
        F.lit(str(DATASET_VERSION)).alias("odc:dataset_version"),
        F.lit(PRODUCT_MATURITY).alias("dea:dataset_maturity"),
        F.col("refinement").alias("gri:refinement"),
        # One satellite as its name, several joined by commas, none when the catalogue names none.
        F.when(F.size("platforms") > 0, F.array_join("platforms", ",")).alias("eo:platform"),
        F.col("input_scenes").alias("composite:input"),
        F.lit(GSD).alias("eo:gsd"))
    doc = F.struct(
        dataset_id(F.lit(product)).alias("id"),
        F.col("name").alias("label"),
        F.struct(F.lit(product).alias("name")).alias("product"),
        F.lit(f"epsg:{g.epsg}").alias("crs"),
        F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")).alias("geometry"),
        F.struct(F.struct(F.array(F.col("height"), F.col("width")).alias("shape"),
                          F.array(F.col("res").cast("double"), F.lit(0.0), x0, F.lit(0.0),
                                  -F.col("res").cast("double"), y0, F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("transform"))
                 .alias("default")).alias("grids"),
        props.alias("properties"),
        meas.alias("measurements"),
        F.struct(F.struct(lineage_file().alias("path")).alias("lineage"))
        .alias("accessories"))
    return grid_cols.select(
        dataset_id(F.lit(product)).alias("dataset_id"), F.lit(product).alias("product"), "tile_id", "year_month",
        region_code().alias("region_code"), "start_date", "end_date", "refinement", "input_scenes",
        F.col("epsgs"), F.lit(GSD).alias("gsd"), "folder", "name", "tile_x", "tile_y",
        F.to_json(doc).alias("document"))


def stac_items(documents: DataFrame, tiles: DataFrame, collection_root: str = "") -> DataFrame:
    """Each record as a STAC item: lon/lat geometry and bbox, projection and time properties,
    satellites, one asset per measurement and links to itself, its month and its collection.

    ``path`` and ``month_path`` are where the item and its month's catalogue belong;
    ``collection_root`` is put before them, and before every other address.
    """
    from verdant.functions import geometry as geo

    props = ("struct<datetime:string, `dtr:start_datetime`:string, `dtr:end_datetime`:string, `odc:region_code`:string, "
             "`odc:file_format`:string, `odc:product_family`:string, `odc:dataset_version`:string, "
             "`dea:dataset_maturity`:string, `gri:refinement`:string, `composite:input`:array<string>, `eo:gsd`:double, "
             "`eo:platform`:string>")
    d = F.from_json("document", f"struct<id:string, properties:{props}, "
                                "measurements:map<string,struct<path:string>>, "
                                "grids:struct<default:struct<shape:array<int>, transform:array<double>>>>")
    env = geo.envelope("geometry")
    t = tiles.select("tile_id", "geometry", *[v.alias(f"_{k}") for k, v in env.items()])
    base = documents.select("dataset_id", "product", "tile_id", "year_month", "folder", "name", d.alias("_d")) \
        .join(t, "tile_id", "left").withColumns({
            "path": F.concat("folder", F.lit("/"), "name", F.lit(".stac-item.json")),
            "month_path": F.concat(F.lit("months/"), "year_month", F.lit(".json"))})

    def link(rel: str, path: Column) -> Column:
        return F.struct(F.lit(rel).alias("rel"), F.concat(F.lit(collection_root), path).alias("href"))

    assets = F.transform_values("_d.measurements", lambda k, m: F.struct(
        F.concat(F.lit(collection_root), F.col("folder"), F.lit("/"), m["path"]).alias("href"),
        F.lit("image/tiff; application=geotiff").alias("type"), F.array(F.lit("data")).alias("roles")))
    coords = F.transform("geometry", lambda r: F.transform(r, lambda p: F.array(p["lon"], p["lat"])))
    item = F.struct(
        F.lit("Feature").alias("type"), F.lit("1.0.0").alias("stac_version"),
        F.array(F.lit("https://stac-extensions.github.io/projection/v1.1.0/schema.json")).alias("stac_extensions"),
        F.col("dataset_id").alias("id"), F.col("product").alias("collection"),
        F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
        F.array("_xmin", "_ymin", "_xmax", "_ymax").alias("bbox"),
        F.struct("_d.properties.datetime", F.col("_d.properties.`dtr:start_datetime`").alias("start_datetime"),
                 F.col("_d.properties.`dtr:end_datetime`").alias("end_datetime"),
                 *[F.col(f"_d.properties.`{k}`").alias(k) for k in (
                     "odc:region_code", "odc:file_format", "odc:product_family", "odc:dataset_version",
                     "dea:dataset_maturity", "gri:refinement", "composite:input", "eo:gsd")],
                 F.col("_d.properties.`eo:platform`").alias("platform"), F.lit(3035).alias("proj:epsg"), F.col("_d.grids.default.shape").alias("proj:shape"),
                 F.col("_d.grids.default.transform").alias("proj:transform")).alias("properties"),
        assets.alias("assets"),
        F.array(link("self", F.col("path")), link("parent", F.col("month_path")),
                *[link(rel, F.lit("collection.json")) for rel in ("collection", "root")]).alias("links"))
    return base.select("dataset_id", "product", "tile_id", "year_month", "path", "month_path", "_xmin", "_ymin", "_xmax", "_ymax",
                       F.col("_d.properties.`dtr:start_datetime`").alias("start_datetime"),
                       F.col("_d.properties.`dtr:end_datetime`").alias("end_datetime"),
                       F.col("_d.properties.`eo:platform`").alias("platform"), F.to_json(item).alias("item"))
