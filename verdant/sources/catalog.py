"""Scene catalogue: deduplicated entries, validation and the stored scene table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.timeutil import year_month


def catalogue_entries(scene_items: DataFrame) -> DataFrame:
    """One entry per scene_id; repeated deliveries of an item are byte-identical copies."""
    return scene_items.dropDuplicates(["scene_id"])


def datastrip_href(assets: str | Column = "assets") -> Column:
    """Href of the first asset, in list order, whose lower-cased key names the datastrip document."""
    assets = F.col(assets) if isinstance(assets, str) else assets
    matching = F.filter(assets, lambda a: F.lower(a["key"]).contains("datastrip-metadata"))
    return F.get(matching, 0)["href"]


def _closed_ring(ring: Column) -> Column:
    return (F.size(ring) >= 4) & (F.get(ring, 0) == F.get(ring, F.size(ring) - 1))


def invalid_reason(entries: DataFrame) -> Column:
    """The first validation rule an entry breaks, or NULL for a valid entry."""
    return (
        F.when(F.col("acquired_at").isNull(), F.lit("missing_acquired_at"))
        .when(~F.coalesce(F.col("epsg").between(32601, 32660), F.lit(False)), F.lit("bad_epsg"))
        .when(~F.coalesce(F.col("nodata_pct").between(0.0, 100.0), F.lit(False)), F.lit("bad_nodata_pct"))
        .when(F.col("cloud_cover").isNotNull() & ~F.col("cloud_cover").between(0.0, 100.0),
              F.lit("bad_cloud_cover"))
        .when(~F.coalesce(F.exists(F.col("footprint"), _closed_ring), F.lit(False)), F.lit("bad_footprint"))
    )


SCENE_TABLE_COLUMNS = [
    "scene_id", "collection", "acquired_at", "published_at", "year_month", "mgrs_tile", "epsg",
    "cloud_cover", "nodata_pct", "relative_orbit", "processing_baseline", "datastrip_href",
]


def ingest(scene_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split catalogue entries into a clean scene table and a quarantine with reasons."""
    checked = catalogue_entries(scene_items).withColumn("reason", invalid_reason(scene_items))
    clean = (checked.where(F.col("reason").isNull())
             .withColumn("year_month", year_month("acquired_at"))
             .withColumn("datastrip_href", datastrip_href("assets"))
             .select(*SCENE_TABLE_COLUMNS))
    quarantine = checked.where(F.col("reason").isNotNull())
    return clean, quarantine


def write_scene_table(clean: DataFrame, path: str) -> None:
    """Store scenes partitioned by month. Dynamic overwrite replaces exactly the months
    present in ``clean``, so a rerun on the same input gives the same table."""
    (clean.repartition("year_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(path))
