"""Raster blocks stored so that a box is read from few files.

Blocks are sorted along a Z-order curve over each zone's 320 m cells, so neighbours share files
and the minimum and maximum kept for each part of a file exclude whatever lies far from a box.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.sources.blocks import CELL20, extent20

CURVE_BITS = 16  # of each cell index; a zone has fewer than 2 ** 16 cells in either direction
SORTED = ["epsg", "curve"]


class Box(NamedTuple):
    """Pixels of a zone's 20 m lattice, first and last included."""

    epsg: int
    rows: tuple[int, int]
    cols: tuple[int, int]


def curve_position(row: Column, col: Column) -> Column:
    """Place of a cell on the Z-order curve: the bits of both indices in turn."""
    def bit(index: Column, i: int) -> Column:
        return F.shiftright(index.cast("long"), i).bitwiseAND(F.lit(1))

    terms = [F.shiftleft(bit(index, i), 2 * i + odd) for i in range(CURVE_BITS) for odd, index in enumerate((col, row))]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def store_blocks(blocks: DataFrame, path: str, files: int | None = None) -> None:
    """Store all ``blocks`` in a new folder along the curve, in ``files`` files or as many as Spark chooses.

    Equal places on the curve stay in one file, as many as there are dates and bands of one cell.
    """
    e = extent20()
    placed = blocks.select("*", *[c.alias(n) for n, c in e.items()],
                           curve_position(F.floor(e["r_lo"] / CELL20), F.floor(e["c_lo"] / CELL20)).alias("curve"))
    ranges = placed.repartitionByRange(*SORTED) if files is None else placed.repartitionByRange(files, *SORTED)
    ranges.sortWithinPartitions(*SORTED).write.mode("errorifexists").parquet(path)


def read_box(spark: SparkSession, path: str, box: Box) -> DataFrame:
    """The stored blocks that overlap ``box``, as they were given."""
    inside = ((F.col("epsg") == box.epsg) & (F.col("r_lo") <= box.rows[1]) & (F.col("r_hi") >= box.rows[0])
              & (F.col("c_lo") <= box.cols[1]) & (F.col("c_hi") >= box.cols[0]))
    return spark.read.parquet(path).where(inside).drop(*extent20(), "curve")


def block_layout(spark: SparkSession, path: str) -> DataFrame:
    """Per stored file and zone: its blocks and their extent on the 20 m lattice."""
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    return spark.read.parquet(path).groupBy(name.alias("file"), "epsg").agg(
        F.count("*").alias("n_blocks"), F.min("r_lo").alias("row_min"), F.max("r_hi").alias("row_max"),
        F.min("c_lo").alias("col_min"), F.max("c_hi").alias("col_max"))
