"""Scene selection: eligibility, monthly search, refined-or-all and the cleanest scenes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.timeutil import month_start, next_month_start, year_month

# Search constants of the monthly composite: collection, strict upper bounds of the
# scene-wide cloud and nodata percentages, and scenes kept per group.
COLLECTION = "sentinel-2-l2a"
MAX_CLOUD = 70.0
MAX_NODATA = 33.0
SCENES_PER_GROUP = 10


def eligible(entries: DataFrame, collection: str = COLLECTION, max_cloud: float = MAX_CLOUD,
             max_nodata: float = MAX_NODATA) -> DataFrame:
    """Entries of the collection with cloud and nodata strictly below the bounds.

    A NULL cloud cover fails the comparison and is dropped. Adds ``year_month``.
    """
    return (entries.where((F.col("collection") == collection) & (F.col("cloud_cover") < max_cloud)
                          & (F.col("nodata_pct") < max_nodata))
            .withColumn("year_month", year_month("acquired_at")))


def scene_filter(entries: DataFrame, month: str | None = None, **bounds) -> DataFrame:
    """Scenes a monthly search returns; every month when ``month`` is None.

    The month is the half-open UTC range [first instant, first instant of next month),
    which pushes down to the Parquet scan as a timestamp range.
    """
    if month is not None:
        entries = entries.where((F.col("acquired_at") >= month_start(F.lit(month)))
                                & (F.col("acquired_at") < next_month_start(F.lit(month))))
    return eligible(entries, **bounds)


def refined_or_all(df: DataFrame, group: list[str], refined: str = "refined") -> DataFrame:
    """Per group keep only refined scenes if any exists, else all; adds ``refinement``."""
    any_refined = F.max(F.col(refined).cast("int")).over(Window.partitionBy(*group)) == 1
    return (df.withColumn("_any", any_refined)
            .where(~F.col("_any") | F.col(refined))
            .withColumn("refinement", F.when(F.col("_any"), F.lit("REFINED")).otherwise(F.lit("NOTREFINED")))
            .drop("_any"))


def cleanest(df: DataFrame, group: list[str], n: int = SCENES_PER_GROUP) -> DataFrame:
    """The ``n`` least cloudy scenes per group, newest first then by id on ties; adds ``rank``.

    When ``group`` extends the partitioning of an earlier window (as after
    :func:`refined_or_all`), Spark reuses it and no new shuffle is planned.
    """
    order = Window.partitionBy(*group).orderBy(F.col("cloud_cover").asc(), F.col("acquired_at").desc(),
                                               F.col("scene_id").asc())
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def square_scene_selection(entries: DataFrame, status: DataFrame) -> DataFrame:
    """Selection on the native grid: per MGRS square and month, refined-or-all then top 10."""
    scenes = eligible(entries).join(status.select("scene_id", "refined"), "scene_id", "left")
    scenes = scenes.withColumn("refined", F.coalesce("refined", F.lit(False)))
    kept = refined_or_all(scenes, ["mgrs_tile", "year_month"])
    ranked = cleanest(kept, ["mgrs_tile", "year_month"])
    return ranked.select("mgrs_tile", "year_month", "scene_id", "epsg", "acquired_at",
                         F.col("rank").cast("int").alias("rank"), "refinement")


# ---------------------------------------------------------------- selection per output tile

def scene_tile_join(entries: DataFrame, tiles: DataFrame, cell: float = 1.0) -> DataFrame:
    """Eligible scenes paired with every tile whose buffered search box their footprint meets.

    Footprint envelopes and search boxes are matched by an envelope join on lon/lat cells
    (tiles broadcast after a size check); the exact polygon/box test runs on candidates.
    Columns: tile_id, year_month, scene_id, mgrs_tile, epsg, acquired_at, cloud_cover.
    """
    from verdant.functions import geometry as geo
    from verdant.functions.joins import envelope_pairs, small_side
    from verdant.operators.grid import search_box

    scenes = eligible(entries).select(
        "scene_id", "year_month", "mgrs_tile", "epsg", "acquired_at", "cloud_cover", "footprint",
        *[v.alias(f"s_{k}") for k, v in geo.envelope("footprint").items()])
    boxes = tiles.select("tile_id", *search_box("geometry")).select(
        "tile_id", F.col("lon_min").alias("t_xmin"), F.col("lat_min").alias("t_ymin"),
        F.col("lon_max").alias("t_xmax"), F.col("lat_max").alias("t_ymax"))
    pairs = envelope_pairs(scenes, small_side(boxes), "s_", "t_", cell)
    box = F.array(geo.box_ring(F.col("t_xmin"), F.col("t_ymin"), F.col("t_xmax"), F.col("t_ymax")))
    return pairs.where(geo.polygons_meet("footprint", box)).select(
        "tile_id", "year_month", "scene_id", "mgrs_tile", "epsg", "acquired_at", "cloud_cover")


TASK = ["tile_id", "year_month"]


def with_status(pairs: DataFrame, status: DataFrame) -> DataFrame:
    """Attach each scene's refinement status and ``refined`` flag (unknown scenes: not refined)."""
    joined = pairs.join(status.select("scene_id", "status", "refined"), "scene_id", "left")
    return joined.withColumn("refined", F.coalesce("refined", F.lit(False)))


def tile_refined_or_all(pairs: DataFrame, status: DataFrame) -> DataFrame:
    """Per (tile, month): refined scenes only when any exists, else all; adds ``refinement``."""
    return refined_or_all(with_status(pairs, status), TASK)


def cleanest_scenes(kept: DataFrame, n: int = SCENES_PER_GROUP) -> DataFrame:
    """The ``n`` least cloudy kept scenes per (tile, month, MGRS square), with 1-based rank."""
    return cleanest(kept, [*TASK, "mgrs_tile"], n).withColumn("rank", F.col("rank").cast("int"))


def tile_selection(entries: DataFrame, tiles: DataFrame, status: DataFrame) -> DataFrame:
    """Scene selection of every task: join, refined-or-all, then the cleanest per square."""
    return cleanest_scenes(tile_refined_or_all(scene_tile_join(entries, tiles), status))


def scene_lineage(pairs: DataFrame, status: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per task: chosen ids in fixed order, distinct squares and zones, and scene counts."""
    found = with_status(pairs, status).groupBy(*TASK).agg(
        F.count("*").alias("n_found"), F.count_if(F.col("status") == "REFINED").alias("n_refined"))
    order = F.struct("mgrs_tile", "cloud_cover", F.negative(F.unix_micros("acquired_at")).alias("t"), "scene_id")
    kept = chosen.groupBy(*TASK).agg(
        F.transform(F.array_sort(F.collect_list(order)), lambda s: s["scene_id"]).alias("input_scenes"),
        F.array_sort(F.collect_set("mgrs_tile")).alias("mgrs_tiles"),
        F.array_sort(F.collect_set("epsg")).alias("epsgs"),
        F.count("*").alias("n_kept"))
    out = found.join(kept, TASK, "left")
    return out.select(*TASK, F.coalesce("input_scenes", F.array().cast("array<string>")).alias("input_scenes"),
                      F.coalesce("mgrs_tiles", F.array().cast("array<string>")).alias("mgrs_tiles"),
                      F.coalesce("epsgs", F.array().cast("array<int>")).alias("epsgs"),
                      "n_found", "n_refined", F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"))


def composite_time_range(chosen: DataFrame) -> DataFrame:
    """First and last UTC acquisition date of the chosen scenes and the month's first day."""
    from verdant.functions.timeutil import month_first_day
    return chosen.groupBy(*TASK).agg(
        F.to_date(F.min("acquired_at")).alias("start_date"),
        F.to_date(F.max("acquired_at")).alias("end_date"),
    ).withColumn("nominal_date", month_first_day("year_month"))


def footprint_summary(chosen: DataFrame, entries: DataFrame, tiles: DataFrame) -> DataFrame:
    """Per (tile, month, square): chosen scene count, their footprints' envelope and the search box."""
    from verdant.functions import geometry as geo
    from verdant.functions.joins import small_side
    from verdant.operators.grid import search_box

    env = entries.select("scene_id", *[v.alias(k) for k, v in geo.envelope("footprint").items()])
    per = (chosen.select(*TASK, "mgrs_tile", "scene_id").join(env, "scene_id")
           .groupBy(*TASK, "mgrs_tile").agg(
               F.count("*").alias("n_scenes"), F.min("xmin").alias("lon_min"), F.min("ymin").alias("lat_min"),
               F.max("xmax").alias("lon_max"), F.max("ymax").alias("lat_max")))
    boxes = tiles.select("tile_id", *search_box("geometry", prefix="search_"))
    return per.join(small_side(boxes), "tile_id")
