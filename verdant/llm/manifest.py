"""Manifest of a dataset: a hash tree that proves single documents against one root digest.

Each tree (for instance, a language) has its documents as leaves, in order. Every 8 consecutive
nodes get a parent, named by the digest of their digests, until one is left; the roots of the trees
are the leaves of a last tree. The store maps the digest of each parent to those of its children, so
equal parts are held once. To prove a leaf, a request goes down from the root: the digits of its rank
say which child comes next, and the other children are collected. Read from the leaf up, they lead
back to the root. Requests that share their first digits go down together as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

from verdant.functions.joins import small_side
from verdant.llm.common import stored

FAN = 8
PART_BITS = 33  # monotonically_increasing_id holds the partition above the row number


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Store ``rows`` with ``place``, their rank from 0 within each ``tree``, and ``n``, the size of the tree.

    Rows are dealt by ranges of tree and order, so a large tree spreads over many tasks; ranks follow
    from the number of rows in the ranges before.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    lines = stored(dealt.withColumn("line", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("line", PART_BITS)
    ranges = lines.groupBy("tree", part.alias("part")).agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("rows"))
    # One row for each range and tree: few, however many rows there are.
    earlier = W.partitionBy("tree").orderBy("part")
    before = ranges.select("tree", "part", "first", (F.sum("rows").over(earlier) - F.col("rows")).alias("before"),
                           F.sum("rows").over(W.partitionBy("tree")).alias("n"))
    places = small_side(stored(before, "ranges"))
    return lines.withColumn("part", part).join(places, ["tree", "part"]).withColumn(
        "place", F.col("line") - F.col("first") + F.col("before")).drop("line", "part", "first", "before")


def build_tree(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents of every level, as ``digest, children``, and the root of every tree.

    ``leaves`` are ranked and have a ``digest``. A tree of one leaf has that leaf as its root.
    """
    most = leaves.agg(F.max("n")).first()[0] or 0
    nodes, levels, roots = leaves, [], leaves.where("n = 1").select("tree", "n", "digest")
    while FAN ** len(levels) < most:
        below = FAN ** len(levels)
        parents = nodes.where(F.col("n") > below).groupBy("tree", "n", F.expr(f"place div {FAN}").alias("parent")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"))
        nodes = stored(parents.select("tree", "n", F.col("parent").alias("place"), "children",
                                      digest(F.array_join("children", "")).alias("digest")), "tree-level")
        levels.append(nodes)
        roots = roots.unionByName(nodes.where(F.col("n") <= below * FAN).select("tree", "n", "digest"))
    return levels, roots


def prove(requests: DataFrame, roots: DataFrame, levels: list[DataFrame], few: bool = False) -> DataFrame:
    """Add ``path`` to every requested leaf: what surrounds its branch on each level, from the root down.

    ``requests`` have ``tree, n, place``; ``roots`` have ``tree, n, digest`` and the ``path`` that leads
    to them. With ``few`` requests, only the branches that they need are followed.
    """
    open_rows, top = None, roots.withColumn("place", F.lit(0).cast("long"))
    for k in range(len(levels), 0, -1):
        new = top.where((F.col("n") > FAN ** (k - 1)) & (F.col("n") <= FAN ** k))
        open_rows = new if open_rows is None else open_rows.unionByName(new)
        records = levels[k - 1].select("digest", "children").dropDuplicates(["digest"])
        if few:
            wanted = requests.select("tree", F.expr(f"place div {FAN ** k}").alias("place")).distinct()
            open_rows = open_rows.join(wanted, ["tree", "place"], "left_semi")
        open_rows = open_rows.join(records, "digest")
        if k > 1:
            open_rows = open_rows.select("tree", "n", "place", "path", "children", F.posexplode("children").alias("digit", "digest")).select(
                "tree", "n", "digest", (F.col("place") * FAN + F.col("digit")).alias("place"), _longer_path().alias("path"))
    # The requests of a run of leaves share its path up to the last step, so paths are shuffled once for all of them.
    held = [c for c in requests.columns if c != "tree"]
    alone = requests.where("n = 1").join(top.where("n = 1").select("tree", "path"), "tree").select("tree", *held, "path")
    if open_rows is None:
        return alone
    runs = requests.where("n > 1").groupBy("tree", F.expr(f"place div {FAN}").alias("run")).agg(F.collect_list(F.struct(*held)).alias("leaves"))
    reached = open_rows.select("tree", F.col("place").alias("run"), "path", "children").join(runs, ["tree", "run"]).select(
        "tree", "path", "children", F.explode("leaves").alias("leaf"))
    return reached.withColumn("digit", (F.col("leaf.place") % FAN).cast("int")).select(
        "tree", *[F.col("leaf")[c].alias(c) for c in held], _longer_path().alias("path")).unionByName(alone)


def _longer_path() -> Column:
    """``path`` and the children on both sides of the chosen ``digit``, as text."""
    before = F.array_join(F.slice("children", 1, F.col("digit")), "")
    after = F.array_join(F.slice("children", F.col("digit") + 2, FAN), "")
    return F.concat("path", F.array(F.struct(before.alias("before"), after.alias("after"))))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(F.reverse(path), leaf, lambda node, s: digest(F.concat(s["before"], node, s["after"])))


def check_documents(docs: DataFrame, fields: list[str], *, tree_col: str, id_col: str, received: dict[str, str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check every document against its root.

    ``received`` names columns that hold what has arrived in place of a field; without any, the fields
    check themselves. Returns one row per input row: ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified``. ``proof_sha256`` is the digest of all digests that prove the leaf, from the
    leaf's run up. Rows are ordered by id within a tree, null ids first, and rows of equal id by digest.
    A null tree is a tree of its own, before the others. Without rows there is no root, and no result.
    """
    seen = [F.col((received or {}).get(f, f)) for f in fields]
    # A prefix tells a null tree from an empty name and sorts it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col(id_col).alias("doc_id"), leaf_digest(*map(F.col, fields)).alias("digest"),
                                leaf_digest(*seen).alias("seen")), "leaves")
    leaves = stored(ranked(leaves, "doc_id", "digest"), "ranked-leaves")
    levels, subroots = build_tree(leaves)
    tops = stored(ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("n").alias("leaves"), "digest"), "name"), "subroots")
    top_levels, root = build_tree(tops)
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    found = stored(prove(tops, root.withColumn("path", no_path), top_levels).select(
        F.col("name").alias("tree"), F.col("leaves").alias("n"), "digest", "path"), "subroot-paths")
    proven = prove(leaves, found, levels).join(small_side(found.select("tree", F.col("digest").alias("subroot"))), "tree").join(
        F.broadcast(root.select(F.col("digest").alias("root"))))  # one row
    siblings = F.array_join(F.transform(F.reverse("path"), lambda s: F.concat(s["before"], s["after"])), "")
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"),
                         folded(F.col("seen"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
