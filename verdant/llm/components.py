"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from verdant.llm.common import stored


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest one near it.

    With ``keep_larger`` only larger neighbours move, from links in both directions; else the
    smaller ones and the node itself, from links that lead from the larger to the smaller node.
    """
    near = W.partitionBy("a")
    if keep_larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.withColumn("m", F.least("a", F.min("b").over(near)))
    if keep_larger:
        moved = least.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = least.select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m")).select(
            F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Alternates two steps that hang each node's neighbours on the smallest of them until nothing
    changes: about the logarithm of the longest chain of links. Links never grow in number.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
