"""Join helpers: size-checked broadcasts and an envelope join on lon/lat cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a narrow metadata side (scene lists, tile tables, layer extents)
# that is shipped to every executor instead of shuffling the large side.
MAX_BROADCAST_ROWS = 500_000


def small_side(df: DataFrame, rows: int | None = None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows, else unchanged.

    ``rows`` is a known upper bound of ``df``'s size (for instance the size of a
    checkpointed selection it derives from); without it the rows are counted. Beyond the
    limit the join falls back to a shuffle join and adaptive execution.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df


ENV = ("xmin", "ymin", "xmax", "ymax")


def _cells(df: DataFrame, p: str, cell: float) -> DataFrame:
    def idx(c: str):
        return F.floor(F.col(f"{p}{c}") / cell).cast("int")
    return (df.withColumn("_cx", F.explode(F.sequence(idx("xmin"), idx("xmax"))))
              .withColumn("_cy", F.explode(F.sequence(idx("ymin"), idx("ymax")))))


def envelope_pairs(left: DataFrame, right: DataFrame, lp: str, rp: str, cell: float = 1.0) -> DataFrame:
    """Pairs of rows whose lon/lat envelopes overlap (edges inclusive), each pair once.

    Envelopes are columns ``{lp}xmin .. {lp}ymax`` and ``{rp}xmin .. {rp}ymax``. Both
    sides are cut into ``cell``-degree cells and equi-joined on the cell, so no pair of
    distant rows is ever formed. A pair meeting in several cells is kept only in the cell
    holding the lower-left corner of the envelopes' intersection, which needs no distinct.
    ``right`` should be the smaller side; mark it with :func:`small_side` to broadcast it.
    """
    joined = _cells(left, lp, cell).join(_cells(right, rp, cell), ["_cx", "_cy"])
    overlap = ((F.col(f"{lp}xmin") <= F.col(f"{rp}xmax")) & (F.col(f"{rp}xmin") <= F.col(f"{lp}xmax"))
               & (F.col(f"{lp}ymin") <= F.col(f"{rp}ymax")) & (F.col(f"{rp}ymin") <= F.col(f"{lp}ymax")))
    ref_x = F.floor(F.greatest(F.col(f"{lp}xmin"), F.col(f"{rp}xmin")) / cell)
    ref_y = F.floor(F.greatest(F.col(f"{lp}ymin"), F.col(f"{rp}ymin")) / cell)
    return joined.where(overlap & (ref_x == F.col("_cx")) & (ref_y == F.col("_cy"))).drop("_cx", "_cy")
