"""Exact Jaccard join of documents on runs of words, reported as groups of linked documents.

1. Documents of equal run sets form one class; only its smallest id goes on.
2. Sizes are cut into bands so that two linked documents lie in one band or in neighbours. For
   each band the runs are dealt by hash into more parts than linked documents can have
   differences, so linked documents have at least one part in common. Spare parts make up for
   empty ones, which any documents may share; a document with more empty parts than that is dealt
   again by another hash. Runs that a sample shows to be common are left out at first, as they
   would tie unrelated documents together. Documents that share a part, directly or through
   others, form a tile, and every link lies within a tile.
3. Each tile's documents are compared with its pivot. Links between those that match it add
   nothing; the rest is compared with the whole tile, in blocks.
4. A comparison first counts the bits in which two bitmaps of hashed runs differ. That bounds
   the overlap from above; only if the bound allows a link are the sorted runs intersected.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from verdant.llm.common import passing_tables, stored
from verdant.llm.components import connected_components
from verdant.llm.wordhash import SPACED, mixed, word_chunks

BITMAP_WORDS = 16  # of 64 bits
BLOCK = 1024       # documents compared with as many others at once
DEALS = 8          # times that runs are dealt before empty parts count as shared
SAMPLE = 20_000    # documents in which common runs are counted
COMMON = 5         # documents of the sample that have a common run
MOST_COMMON = 200_000
PASSES = 8         # shares of the keys that are shuffled one after the other
SETS = "n long, set_a long, set_b long"


def _bands(similarity: Fraction) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size of each band, and the numbers of parts and of spare ones for pairs whose larger set lies in it."""
    edges = [1]
    while edges[-1] < 2**40:
        edges.append(-(-edges[-1] * similarity.denominator // similarity.numerator) if edges[-1] > 1 else 2)
        if edges[-1] == edges[-2]:
            edges[-1] += 1
    # Sets of at most m runs with a similarity s differ in at most 2m(1 - s) / (1 + s) runs.
    parts = np.array([int(2 * (b - 1) * (1 - similarity) / (1 + similarity)) + 1 for b in edges[1:]], np.int64)
    # About as many as the smallest sets of such pairs leave empty.
    empty = parts * np.exp(-float(similarity) ** 2 * np.array(edges[1:]) / parts)
    spare = np.where(parts > 1, 1.3 * empty + np.sqrt(empty), 0).astype(np.int64)
    return np.array(edges, np.int64), parts + spare, spare


def _run_sets(batch: pa.RecordBatch, size: int):
    """For each row of ``id, text, ...``: the sorted distinct hashes of its runs of words."""
    for _, words in word_chunks(batch.column(1), SPACED):
        full, shorter = words.runs(size), {}
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            n = last - first
            if n >= size:
                yield np.unique(full[first:last - size + 1])
            elif n:
                if n not in shorter:
                    shorter[n] = words.runs(n)
                yield shorter[n][first:first + 1]
            else:
                yield full[:0]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _shares(keys: list[np.ndarray]) -> list[pa.Array]:
    """The keys of each row as ``PASSES`` columns of lists; equal keys lie in the same column."""
    flat = np.concatenate([np.zeros(0, np.uint64), *keys])
    row, share = np.repeat(np.arange(len(keys)), [len(k) for k in keys]), flat % np.uint64(PASSES)
    columns = []
    for i in range(PASSES):
        own = share == i
        ends = np.cumsum([0, *np.bincount(row[own], minlength=len(keys))])
        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[own].view(np.int64))))
    return columns


def _keys(runs: np.ndarray, common: np.ndarray, edges: np.ndarray, parts: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Keys for the parts of the set, in its own band and as the smaller partner in the next.

    Linked sets have more parts in common than there are spare ones. So if either has no more
    empty parts than that, they share a filled one; else both are dealt again. This holds without
    the ``common`` runs (sorted) too, which would tie unrelated sets together, so they only take
    part in the later deals, for sets that have little else.
    """
    if not len(runs):
        return runs
    own = int(np.searchsorted(edges, len(runs), "right")) - 1
    rare = runs[np.searchsorted(common, runs, "left") == np.searchsorted(common, runs, "right")]
    out = []
    for band in (own, own + 1):
        m = int(parts[band])
        for deal in range(DEALS):
            dealt = rare if deal < DEALS // 2 else runs
            if deal:
                dealt = np.sort(mixed(dealt + np.uint64(deal)))
            part = ((dealt >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
            at = np.flatnonzero(np.diff(part, prepend=np.uint64(m + 1)))  # runs are sorted, so parts are too
            place = np.uint64((band * DEALS + deal) << 40)
            if len(at):
                out.append(mixed(np.add.reduceat(mixed(dealt), at) + mixed(part[at] + place)))
            if m - len(at) <= spare[band]:
                break
        else:
            # Of the empty parts that two sets share, the first has all spare ones after it.
            empty = np.setdiff1d(np.arange(m, dtype=np.uint64), part[at])
            out.append(mixed(mixed(empty[:len(empty) - int(spare[band])] + place)))
    return np.concatenate(out)


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set; a bit is the parity of the runs that fall on it.

    Two bitmaps then differ in no more bits than the sets have differences.
    """
    bits = np.zeros((len(sets), BITMAP_WORDS * 64), np.uint8)
    for row, runs in zip(bits, sets):
        row += (np.bincount((runs % np.uint64(BITMAP_WORDS * 64)).astype(np.int64), minlength=len(row)) & 1).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.uint64)


def _linked(a: np.ndarray, b: np.ndarray, similarity: Fraction) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return similarity.denominator * both >= similarity.numerator * (len(a) + len(b) - both)


def _possible(bits: np.ndarray, sizes: np.ndarray, other_bits: np.ndarray, other_size: int, similarity: Fraction) -> np.ndarray:
    """Which sets the bound on the overlap allows to be linked with the other."""
    differ = np.bitwise_count(bits ^ other_bits).sum(axis=1, dtype=np.int64)
    total = sizes + other_size
    most = (total - differ) // 2
    return similarity.denominator * most >= similarity.numerator * (total - most)


def _tile_links(rest: list, all_rows: list, similarity: Fraction):
    """Links between ``rest`` and ``all_rows`` (each ``id, runs``), without those that close a circle."""
    leader: dict[int, int] = {}

    def find(x: int) -> int:
        while leader.setdefault(x, x) != x:
            leader[x] = x = leader[leader[x]]
        return x

    bits, sizes = _bitmaps([r for _, r in all_rows]), np.array([len(r) for _, r in all_rows], np.int64)
    for (a, runs), own in zip(rest, _bitmaps([r for _, r in rest])):
        for i in np.flatnonzero(_possible(bits, sizes, own, len(runs), similarity)).tolist():
            b = all_rows[i][0]
            if a != b and find(a) != find(b) and _linked(runs, all_rows[i][1], similarity):
                leader[find(a)] = find(b)
                yield a, b


def _common_runs(rows: DataFrame, run_words: int) -> np.ndarray:
    """Runs that several documents of a sample have, sorted. Which they are changes no result, only the work."""
    def flat(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_lists(list(_run_sets(batch, run_words))).flatten()], ["run"])

    sample = rows.sample(min(1.0, SAMPLE / max(rows.count(), 1)), seed=1)
    found = sample.mapInArrow(flat, "run long").groupBy("run").count().where(F.col("count") >= COMMON)
    runs = found.orderBy(F.desc("count"), "run").limit(MOST_COMMON).select("run").toArrow()["run"]
    return np.sort(runs.to_numpy().astype(np.int64).view(np.uint64))


def similar_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", run_words: int = 3,
                   similarity: Fraction = Fraction(9, 10)) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similarity``.

    Returns ``doc_id, n_shingles, component_id`` for every input row: the number of distinct runs
    of ``run_words`` words, and the smallest id that links lead to. A shorter text is one run. Null
    and empty texts have no runs and stay alone. Ids are whole numbers; rows of equal id are one
    document, linked by any of its texts, and a null id is linked with nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    dealing = _common_runs(rows, run_words), *_bands(similarity)

    def describe(batches):
        for batch in batches:
            sets = list(_run_sets(batch, run_words))
            n = np.array([len(s) for s in sets], np.int64)
            a = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            b = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n, a, b)), *_shares([_keys(s, *dealing) for s in sets])],
                                             ["id", "n", "set_a", "set_b", *shares])

    shares, same = [f"keys_{i}" for i in range(PASSES)], ["n", "set_a", "set_b"]
    # Keys take more room than the texts, so they are shuffled share by share and go before texts are compared.
    with passing_tables(docs.sparkSession):
        described = stored(rows.mapInArrow(describe, f"id long, {SETS}, " + ", ".join(f"{c} array<long>" for c in shares)), "set-keys")
        sets = stored(described.select("id", *same), "run-sets", lasting=True)
        classes = stored(sets.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first")), "set-classes", lasting=True)
        firsts = classes.select(*same, F.col("first").alias("id"))
        shared = [stored(_same_key(described.select("id", *same, F.col(c).alias("keys")).join(firsts, [*same, "id"], "left_semi")), "shared-keys")
                  for c in shares]
        tiles = stored(connected_components(reduce(DataFrame.unionByName, shared)), "tiles", lasting=True)
    copies = sets.join(classes, same).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = _links_in_tiles(rows, tiles, run_words, similarity)
    groups = connected_components(links.unionByName(copies))
    return sets.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles")).join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _same_key(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` from each document to the smallest one that has one of its keys."""
    keys = sets.select("id", F.explode("keys").alias("key"))
    pivots = keys.withColumn("pivot", F.min("id").over(W.partitionBy("key"))).where("id != pivot")
    return pivots.select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()


def _links_in_tiles(rows: DataFrame, tiles: DataFrame, run_words: int, similarity: Fraction) -> DataFrame:
    """Links ``a, b`` that connect the documents of each tile just as all links do."""
    def load(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), _lists(list(_run_sets(batch, run_words)))], ["id", "tile", "runs"])

    members = stored(rows.join(tiles.select(F.col("node").alias("id"), F.col("component").alias("tile")), "id")
                     .select("id", "text", "tile").mapInArrow(load, "id long, tile long, runs array<long>"), "tile-runs")

    def to_pivot(batches):
        for batch in batches:
            own, pivot = ([np.asarray(x, np.int64).view(np.uint64) for x in batch.column(c).to_numpy(zero_copy_only=False)] for c in (2, 3))
            bits, others = _bitmaps(own), _bitmaps(pivot)
            hit = [bool(_possible(bits[i:i + 1], np.array([len(a)]), others[i], len(b), similarity)[0]) and _linked(a, b, similarity)
                   for i, (a, b) in enumerate(zip(own, pivot))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(hit, pa.bool_())], ["id", "tile", "hit"])

    pivots = members.where("id = tile").select("tile", F.col("runs").alias("pivot")).dropDuplicates(["tile"])
    checked = stored(members.where("id != tile").join(pivots, "tile").select("id", "tile", "runs", "pivot")
                     .mapInArrow(to_pivot, "id long, tile long, hit boolean"), "pivot-links")
    direct = checked.where("hit").select(F.col("id").alias("a"), F.col("tile").alias("b"))

    # What does not match the pivot meets every document of its tile: block by block of both.
    rest = checked.where("not hit").select("id", "tile").distinct()
    sizes = members.groupBy("tile").count().join(rest.groupBy("tile").agg(F.count(F.lit(1)).alias("left")), "tile").where("count > 2").select(
        "tile", F.ceil(F.col("count") / BLOCK).alias("columns"), F.ceil(F.col("left") / BLOCK).alias("lines"))
    placed = members.join(sizes, "tile").withColumn("h", F.xxhash64("id"))
    across = placed.select("tile", "id", "runs", F.lit(False).alias("query"), F.pmod("h", "columns").alias("column"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("lines") - 1)).alias("line"))
    down = placed.join(rest, ["tile", "id"], "left_semi").select(
        "tile", "id", "runs", F.lit(True).alias("query"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column"),
        F.pmod("h", "lines").alias("line"))

    def compare(table: pa.Table) -> pa.Table:
        items = list(zip(table["id"].to_pylist(), (np.asarray(x, np.int64).view(np.uint64) for x in table["runs"].to_numpy())))
        query = table["query"].to_pylist()
        found = list(_tile_links([x for x, q in zip(items, query) if q], [x for x, q in zip(items, query) if not q], similarity))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return direct.unionByName(across.unionByName(down).groupBy("tile", "column", "line").applyInArrow(compare, "a long, b long"))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` (with unique ``doc_id``) without those documents that a group already has by a smaller id."""
    kept = similar_groups(docs, **options).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
