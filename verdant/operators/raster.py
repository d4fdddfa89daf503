"""Raster alignment on pixel rows: fusing, resampling, clipping, band merge, masking, mosaics.

Pixel frames carry ``layer`` columns (the scene, or a fused layer such as
(epsg, acquired_at)) and the cell columns of :mod:`verdant.sources.blocks`. Every grouping
below includes both, so the work stays inside the partitions of the one block shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.sources.blocks import CELL20, CELL_KEYS, CELL_M, TEN_M, TWENTY_M

BANDS = ("b02", "b03", "b04", "b05", "b07", "b8a")
# Scene classes blanked by the cloud mask: shadow, unclassified, cloud (medium, high),
# thin cirrus, snow.
MASKED_CLASSES = (3, 7, 8, 9, 10, 11)
MOSAIC_METHODS = ("max", "min", "mean", "median")


def fuse_same_time(pixels: DataFrame, layer: list[str]) -> DataFrame:
    """Fuse scenes with the same layer key: per band and pixel the value of the smallest
    scene (by ``fuse_rank``, the scene_id order) whose value is not NULL.

    Adds ``n_scenes``, the number of scenes with a row there. The rank is an integer so
    that the aggregation keeps a fixed-width hash buffer.
    """
    first_valid = F.min_by("value", F.when(F.col("value").isNotNull(), F.col("fuse_rank")))
    return (pixels.groupBy(*layer, *CELL_KEYS, "band", "res", "row", "col")
            .agg(first_valid.alias("value"), F.count("*").alias("n_scenes")))


def resample_average(pixels: DataFrame, layer: list[str]) -> DataFrame:
    """10 m pixels averaged onto the 20 m lattice: floor of the mean of non-NULL values.

    Output rows are keyed (layer, band, row, col) in 20 m units; NULL if all are NULL.
    """
    ten = pixels.where(F.col("res") == 10)
    return (ten.groupBy(*layer, *CELL_KEYS, "band", F.expr("row div 2").cast("int").alias("row"),
                        F.expr("col div 2").cast("int").alias("col"))
            .agg(F.floor(F.avg("value")).cast("int").alias("value")))


def downsample_binning(pixels: DataFrame, origins: DataFrame, layer: list[str]) -> DataFrame:
    """2 x 2 binning from each raster's first pixel in which stored zeros count.

    ``origins`` gives r0, c0 per (layer, band). Only complete bins give a row; the value
    rounds half up. Odd trailing rows and columns fall out as incomplete bins.
    """
    ten = pixels.where(F.col("res") == 10).join(origins, [*layer, "band"])
    return (ten.groupBy(*layer, "band", F.floor((F.col("row") - F.col("r0")) / 2).cast("int").alias("bin_row"),
                        F.floor((F.col("col") - F.col("c0")) / 2).cast("int").alias("bin_col"))
            .agg(F.count("*").alias("_n"), F.avg(F.coalesce("value", F.lit(0))).alias("_m"))
            .where(F.col("_n") == 4)
            .select(*layer, "band", "bin_row", "bin_col",
                    F.floor(F.col("_m") + 0.5).cast("int").alias("value")))


def block_extents(block_rows: DataFrame, layer: list[str]) -> DataFrame:
    """Inclusive clip window per layer on the 20 m lattice.

    The 10 m group (B02, B03, B04 at res 10, halved) and the 20 m group (B05, B07, B8A,
    SCL) each span the min and max pixel of their blocks; the clip is the intersection.
    Every well-formed block decodes to a full rectangle, so block bounds equal pixel bounds.
    """
    g10 = F.col("band").isin(*TEN_M) & (F.col("res") == 10)
    g20 = F.col("band").isin(*TWENTY_M)
    last_r, last_c = F.col("row0") + F.col("height") - 1, F.col("col0") + F.col("width") - 1
    agg = block_rows.groupBy(*layer).agg(
        F.min(F.when(g10, F.expr("row0 div 2"))).alias("r10_lo"), F.max(F.when(g10, F.floor(last_r / 2))).alias("r10_hi"),
        F.min(F.when(g10, F.expr("col0 div 2"))).alias("c10_lo"), F.max(F.when(g10, F.floor(last_c / 2))).alias("c10_hi"),
        F.min(F.when(g20, F.col("row0"))).alias("r20_lo"), F.max(F.when(g20, last_r)).alias("r20_hi"),
        F.min(F.when(g20, F.col("col0"))).alias("c20_lo"), F.max(F.when(g20, last_c)).alias("c20_hi"),
    )
    # greatest/least skip NULLs, so a layer must have both groups before the window exists.
    agg = agg.withColumn("_both", F.col("r10_lo").isNotNull() & F.col("r20_lo").isNotNull())
    return agg.select(
        *layer, "_both",
        F.greatest("r10_lo", "r20_lo").cast("int").alias("clip_r_lo"), F.least("r10_hi", "r20_hi").cast("int").alias("clip_r_hi"),
        F.greatest("c10_lo", "c20_lo").cast("int").alias("clip_c_lo"), F.least("c10_hi", "c20_hi").cast("int").alias("clip_c_hi"),
    ).where(F.col("_both")).drop("_both")


def cell_aligned() -> Column:
    """A block fills exactly one 320 m cell: 32 x 32 at 10 m or 16 x 16 at 20 m, with its
    origin on the cell grid."""
    size = F.lit(CELL_M) / F.col("res")
    return ((F.col("height") == size) & (F.col("width") == size)
            & ((F.col("row0") * F.col("res")) % CELL_M == 0) & ((F.col("col0") * F.col("res")) % CELL_M == 0))


# In cell rasters: ABSENT where no block covers a pixel, NULL where a block covers it but
# holds no value (stored 0), otherwise the value.
ABSENT = -1


def _present(x: Column) -> Column:
    return F.coalesce(x != ABSENT, F.lit(True))


def _fused_raster(pieces: Column, side: Column) -> Column:
    """Raster of a cell from its pieces (sorted by ``fuse_rank``): per pixel the first
    non-missing value among the pieces covering it, NULL if they hold none, ABSENT if no
    piece covers it. One piece filling the whole cell is taken as it is."""
    first = F.get(pieces, 0)
    whole = ((F.size(pieces) == 1) & (first["height"] == side) & (first["width"] == side)
             & (first["row0"] == F.col("cell_r") * side) & (first["col0"] == F.col("cell_c") * side))

    def pixel(k: Column) -> Column:
        r = F.col("cell_r") * side + (k / side).cast("int")
        c = F.col("cell_c") * side + k % side
        covering = F.filter(pieces, lambda p: (r >= p["row0"]) & (r < p["row0"] + p["height"])
                            & (c >= p["col0"]) & (c < p["col0"] + p["width"]))
        vals = F.transform(covering, lambda p: F.get(p["pixels"], (r - p["row0"]) * p["width"] + (c - p["col0"])))
        valid = F.filter(vals, lambda v: v != 0)
        return F.when(F.size(covering) == 0, F.lit(ABSENT)).when(F.size(valid) > 0, F.get(valid, 0))

    general = F.transform(F.sequence(F.lit(0), side * side - 1), pixel)
    fast = F.transform(first["pixels"], lambda v: F.nullif(v, F.lit(0)))
    return (F.when(F.size(pieces) == 0, F.array_repeat(F.lit(ABSENT), side * side))
            .when(whole, fast).otherwise(general))


def _average_to_20m(vals: Column) -> Column:
    """A 32 x 32 raster averaged to 16 x 16: per 2 x 2 group the floor of the mean of its
    values, NULL if it has none, ABSENT if none of its pixels is covered."""
    side10 = 2 * CELL20
    ks = F.sequence(F.lit(0), F.lit(CELL20 * CELL20 - 1))

    def gather(dr: int, dc: int) -> Column:
        return F.transform(ks, lambda k: F.get(vals, (k / CELL20).cast("int") * 2 * side10 + (k % CELL20) * 2
                                               + dr * side10 + dc))

    quads = F.arrays_zip(gather(0, 0).alias("a"), gather(0, 1).alias("b"), gather(1, 0).alias("c"),
                         gather(1, 1).alias("d"))

    def combine(q: Column) -> Column:
        xs = [q["a"], q["b"], q["c"], q["d"]]
        valid = [F.when(x != ABSENT, x) for x in xs]
        n = sum(F.when(v.isNotNull(), 1).otherwise(0) for v in valid)
        total = sum(F.coalesce(v, F.lit(0)).cast("long") for v in valid)
        present = sum(F.when(_present(x), 1).otherwise(0) for x in xs)
        return F.when(present == 0, F.lit(ABSENT)).when(n > 0, F.floor(total / n).cast("int"))

    return F.transform(quads, combine)


def cell_rasters(blocks: DataFrame, layer: list[str]) -> DataFrame:
    """One row per (layer, cell) with a fused 20 m raster per band, built from the cell's
    pieces in one aggregation: per band, the pieces are fused per pixel in ``fuse_rank``
    order, and 10 m rasters are averaged to 20 m. A band without pieces is all ABSENT.

    Each step is a separate projection so that later steps read the arrays built by the
    earlier ones instead of rebuilding them for every element.
    """
    piece = F.struct("fuse_rank", "band", "res", "row0", "col0", "height", "width", "pixels")
    g = blocks.groupBy(*layer, *CELL_KEYS).agg(F.array_sort(F.collect_list(piece)).alias("_p"))
    keys = [*layer, *CELL_KEYS]
    bands = [(c, 10) for c in TEN_M] + [(c, 20) for c in TWENTY_M]
    def of_band(code: str, res: int) -> Column:
        return F.filter("_p", lambda p: (p["band"] == code) & (p["res"] == res)).alias(f"_{code.lower()}")

    per_band = g.select(*keys, *[of_band(c, r) for c, r in bands])
    fused = per_band.select(*keys, *[_fused_raster(F.col(f"_{c.lower()}"), F.lit(CELL_M // r)).alias(c.lower())
                                     for c, r in bands])
    return fused.select(*keys, *[(_average_to_20m(F.col(c.lower())) if r == 10 else F.col(c.lower())).alias(c.lower())
                                 for c, r in bands])


def explode_cells(merged: DataFrame, layer: list[str]) -> DataFrame:
    """Merged cells to one row per 20 m pixel covered by both band groups, a column per
    band and ``scl`` (NULL where missing)."""
    names = [c.lower() for c in (*TEN_M, *TWENTY_M)]
    out = merged.select(*layer, *CELL_KEYS, F.posexplode(F.arrays_zip(*names)).alias("_i", "_p"))
    g10 = F.greatest(*[_present(F.col("_p")[c.lower()]) for c in TEN_M])
    g20 = F.greatest(*[_present(F.col("_p")[c.lower()]) for c in TWENTY_M])
    return out.where(g10 & g20).select(
        *layer, *CELL_KEYS,
        (F.col("cell_r") * CELL20 + (F.col("_i") / CELL20).cast("int")).alias("row"),
        (F.col("cell_c") * CELL20 + F.col("_i") % CELL20).alias("col"),
        *[F.nullif(F.col("_p")[n], F.lit(ABSENT)).alias(n) for n in names])


def twenty_m_rows(pixels: DataFrame, resampled: DataFrame, layer: list[str]) -> DataFrame:
    """Both band groups on the 20 m lattice: resampled 10 m bands and native 20 m bands."""
    g10 = resampled.where(F.col("band").isin(*TEN_M))
    g20 = pixels.where(F.col("band").isin(*TWENTY_M)).select(*layer, *CELL_KEYS, "band", "row", "col", "value")
    return g10.unionByName(g20)


def extent_clip(rows20: DataFrame, extents: DataFrame, layer: list[str]) -> DataFrame:
    """Rows inside their layer's clip window; layers lacking a group give no rows."""
    return (rows20.join(extents, layer)
            .where(F.col("row").between(F.col("clip_r_lo"), F.col("clip_r_hi"))
                   & F.col("col").between(F.col("clip_c_lo"), F.col("clip_c_hi")))
            .drop("clip_r_lo", "clip_r_hi", "clip_c_lo", "clip_c_hi"))


def band_merge(clipped: DataFrame, layer: list[str]) -> DataFrame:
    """One row per pixel present in both band groups, a column per band plus ``scl``."""
    def band(code: str) -> Column:
        return F.max(F.when(F.col("band") == code, F.col("value")))

    return (clipped.groupBy(*layer, *CELL_KEYS, "row", "col")
            .agg(*[band(code).alias(code.lower()) for code in (*TEN_M, *TWENTY_M[:3])],
                 band("SCL").alias("scl"),
                 F.max(F.col("band").isin(*TEN_M)).alias("_g10"),
                 F.max(F.col("band").isin(*TWENTY_M)).alias("_g20"))
            .where(F.col("_g10") & F.col("_g20")).drop("_g10", "_g20"))


def scl_mask(merged: DataFrame) -> DataFrame:
    """Blank all six bands where the scene class is masked, then drop ``scl``.

    Classes 0, 1, 2, 4, 5, 6 and a NULL class keep the bands; no row is dropped.
    """
    masked = F.col("scl").isin(*MASKED_CLASSES)
    return merged.select(*[c for c in merged.columns if c not in BANDS and c != "scl"],
                         *[F.when(masked, F.lit(None)).otherwise(F.col(b)).alias(b) for b in BANDS])


def mosaic(pixels: DataFrame, method: str = "max") -> DataFrame:
    """Combine overlapping scenes per (epsg, res, band, UTC day, row, col), ignoring zeros.

    max, min, mean or median of the non-NULL values; mean and median are floored and an
    even count takes the mean of the two middle values. No valid value gives 0. Pixels that
    were dealt to tasks by their ``day`` bring it along.
    """
    if method not in MOSAIC_METHODS:
        raise ValueError(f"unknown mosaic method {method!r}; expected one of {MOSAIC_METHODS}")
    v = F.col("value")
    if method == "max":
        combined = F.max(v)
    elif method == "min":
        combined = F.min(v)
    elif method == "mean":
        combined = F.floor(F.avg(v))
    else:
        combined = F.floor(F.median(v))
    if "day" not in pixels.columns:
        pixels = pixels.withColumn("day", F.to_date("acquired_at"))
    return (pixels.groupBy("epsg", "res", "band", "day", *CELL_KEYS, "row", "col")
            .agg(F.coalesce(combined.cast("int"), F.lit(0)).alias("value"))
            .drop(*CELL_KEYS))
