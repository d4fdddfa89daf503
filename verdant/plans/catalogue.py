"""A static STAC catalogue of the composites, as files that link to each other.

The collection links to one catalogue per month, and that to its items, so no file lists more
than the months or the tiles of the grid. Every file lies at the address its own link states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.plans.lineage import write_text_files

STAC_VERSION = "1.0.0"
LICENSE = "CC-BY-4.0"


def _link(rel: str, href: Column) -> Column:
    return F.struct(F.lit(rel).alias("rel"), href.alias("href"), F.lit("application/json").alias("type"))


def month_files(items: DataFrame, root: str) -> DataFrame:
    """``path, content`` of one catalogue per month with links to its items.

    ``items`` is the output of :func:`verdant.operators.datasets.stac_items` for the same root.
    A month has at most one item per tile of the fixed grid.
    """
    collection, href = F.lit(f"{root}collection.json"), F.concat(F.lit(root), F.col("month_path"))
    months = items.groupBy("product", "year_month", "month_path").agg(
        F.array_sort(F.collect_list(_link("item", F.concat(F.lit(root), F.col("path"))))).alias("_items"))
    links = F.concat(F.array(_link("self", href), _link("root", collection), _link("parent", collection)), F.col("_items"))
    return months.select(F.col("month_path").alias("path"), F.to_json(F.struct(
        F.lit("Catalog").alias("type"), F.lit(STAC_VERSION).alias("stac_version"),
        F.concat_ws("-", "product", "year_month").alias("id"),
        F.concat(F.lit("Composites of "), F.col("year_month")).alias("description"), links.alias("links"))).alias("content"))


def collection_file(items: DataFrame, root: str, license_id: str = LICENSE) -> DataFrame:
    """``path, content`` of the collection: its extent, its satellites and a link to each month.

    Satellites and months are gathered as sets, a few entries however many items there are.
    """
    start, end = F.min("start_datetime"), F.max("end_datetime")
    own = F.lit(f"{root}collection.json")
    whole = items.groupBy("product").agg(
        F.array(*[f(c) for f, c in ((F.min, "_xmin"), (F.min, "_ymin"), (F.max, "_xmax"), (F.max, "_ymax"))]).alias("_box"),
        F.array(start, end).alias("_time"), F.array_sort(F.collect_set("month_path")).alias("_months"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.split("platform", ","))))).alias("_platforms"))
    links = F.concat(F.array(_link("self", own), _link("root", own)),
                     F.transform("_months", lambda m: _link("child", F.concat(F.lit(root), m))))
    return whole.select(F.lit("collection.json").alias("path"), F.to_json(F.struct(
        F.lit("Collection").alias("type"), F.lit(STAC_VERSION).alias("stac_version"), F.col("product").alias("id"),
        F.lit("Monthly median composites").alias("description"), F.lit(license_id).alias("license"),
        F.struct(F.struct(F.array("_box").alias("bbox")).alias("spatial"),
                 F.struct(F.array("_time").alias("interval")).alias("temporal")).alias("extent"),
        F.struct(F.col("_platforms").alias("platform")).alias("summaries"), links.alias("links"))).alias("content"))


def write_catalogue(items: DataFrame, folder: str, root: str) -> int:
    """Write items, months and collection under ``folder``; return the number of files.

    ``root`` is the address at which readers find ``folder``, as the items were built with. The
    collection comes last, so it never links to files that are yet to be written.
    """
    written = write_text_files(items.select("path", F.col("item").alias("content")), folder)
    written += write_text_files(month_files(items, root), folder)
    return written + write_text_files(collection_file(items, root), folder)


def read_items(spark: SparkSession, folder: str) -> DataFrame:
    """``item`` of every item file under ``folder``."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.stac-item.json")
            .text(f"{folder}/composites", wholetext=True).select(F.col("value").alias("item")))
