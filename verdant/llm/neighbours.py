"""Nearest neighbours by hashing on random lines: near vectors fall into the same or into near buckets.

1. Equal vectors are one, with their smallest ids. A bounded sample of queries, compared with all
   vectors, tells how far the wanted neighbours lie. Bucket width and number of lines follow from that.
2. Each table hashes every vector on its own random lines (Gaussian, so projected distances are
   normally distributed) into buckets of equal width.
3. A neighbour's projections differ from the query's by known odds. So a query visits its own bucket and
   perturbed ones in the order of their odds of holding a neighbour, until these add up to what the
   table has to contribute. A query that would have to visit too many is compared with all vectors.
4. Queries and vectors meet in regions of several buckets, where a query sees those that it visits. The
   candidates of all regions and tables are merged by exact distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

from verdant.llm.common import stored

TABLES = 2
RECALL = 0.97          # odds of a neighbour to lie in one of the visited buckets
SAMPLE = 64            # queries that tell how far neighbours lie
BUCKET_ROWS = 256      # vectors in a bucket, on average
BLOCK_ROWS = 4096      # of a bucket, and queries that see it at once
QUERIES = 64           # whose distances are computed together
REGION_ROWS = 65_536   # vectors of several buckets that one task holds
MAX_PROBES = 4096      # buckets that a query visits in one table
REACH = 2              # buckets to either side of the query's own, on each line
SHARES = 64            # parts of a group of equal vectors when its smallest ids are found
WIDTH = 2.0            # of a bucket, in distances to a wanted neighbour
_phi = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))), otypes=[float])


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distinct(rows: DataFrame, k: int) -> DataFrame:
    """``vec, first, ids``: each different vector with its ``k + 1`` smallest ids.

    Only ids and hashes are compared. A large group of equal vectors is split until few ids are left.
    """
    same = ["h1", "h2"]
    hashes = [F.xxhash64("vec").alias("h1"), F.xxhash64(F.lit(1), "vec").alias("h2")]
    place = F.dense_rank().over(W.partitionBy(*same, "share").orderBy("id"))
    few = rows.select("id", *hashes, F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("share")).withColumn("r", place).where(F.col("r") <= k + 1)
    groups = few.groupBy(*same).agg(F.slice(F.array_sort(F.collect_set("id")), 1, k + 1).alias("ids")).withColumn("id", F.get("ids", 0))
    return rows.select("id", "vec", *hashes).join(groups, [*same, "id"]).dropDuplicates(["id", *same]).select("vec", F.col("id").alias("first"), "ids")


def _matrix(column) -> np.ndarray:
    """Vectors of an Arrow column as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


class _Hashing:
    """Random lines and bucket widths of all tables, the same for equal seeds."""

    def __init__(self, dims: int, lines: int, width: float, distance: float, seed: int, max_probes: int):
        rng = np.random.default_rng(seed)
        self.lines = rng.normal(size=(TABLES, dims, lines))
        self.shift = rng.uniform(0, width, (TABLES, lines))
        self.odd = rng.integers(1, 2**63, lines, np.int64) | 1
        self.width, self.distance, self.max_probes = width, distance, max_probes

    def places(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return (vectors @ self.lines[table] + self.shift[table]) / self.width

    def buckets(self, places: np.ndarray) -> np.ndarray:
        """One number for the bucket of each row of places."""
        return (np.floor(places).astype(np.int64) * self.odd).sum(axis=-1)

    def probes(self, vector: np.ndarray, table: int, wanted: float) -> np.ndarray | None:
        """Buckets to visit, best first, until their odds add up to ``wanted``; None if that takes too many."""
        place = self.places(vector, table)
        own = np.floor(place)
        steps = np.arange(-REACH, REACH + 1)
        edges = (own[:, None] + np.append(steps, REACH + 1) - place[:, None]) * self.width / self.distance
        odds = np.diff(_phi(edges), axis=1)
        best, bucket = np.ones(1), np.zeros(1, np.int64)
        for line, chance in enumerate(odds):
            # The best ways over all lines begin with the best ways over the first ones.
            both = (best[:, None] * chance).ravel()
            ways = (bucket[:, None] + (own[line].astype(np.int64) + steps) * self.odd[line]).ravel()
            if len(both) > self.max_probes:
                top = np.argpartition(-both, self.max_probes)[:self.max_probes]
                both, ways = both[top], ways[top]
            best, bucket = both, ways
        order = np.argsort(-best, kind="stable")
        best, bucket = best[order], bucket[order]
        enough = int(np.searchsorted(np.cumsum(best), wanted)) + 1
        return bucket[:enough] if enough <= len(best) else None


def _spread(queries: DataFrame, vectors: DataFrame, k: int) -> tuple[float, float]:
    """How far the ``k``-th neighbour of most queries lies, and how far any two vectors do; from a sample of queries."""
    sample = _matrix(queries.select("vec").orderBy(F.xxhash64("vec"), "vec").limit(SAMPLE).toArrow()["vec"])

    def near(batches):
        least, total, n = np.empty((len(sample), 0)), 0.0, 0
        for batch in batches:
            found = np.stack([_distances(_matrix(batch.column(0)), q) for q in sample])
            total, n = total + float(found.sum()), n + found.size
            least = np.sort(np.concatenate([least, found], axis=1), axis=1)[:, :k + 1]
        yield pa.RecordBatch.from_pydict({"query": np.arange(len(sample)), "least": list(least), "total": [total / len(sample)] * len(sample), "n": [n // len(sample)] * len(sample)})

    found = vectors.select("vec").mapInArrow(near, "query long, least array<double>, total double, n long")
    each = found.groupBy("query").agg(F.array_sort(F.flatten(F.collect_list("least"))).alias("least"), F.sum("total").alias("total"), F.sum("n").alias("n"))
    # The query itself is among the vectors.
    far = F.get("least", F.least(F.lit(k), F.size("least") - 1))
    r = each.agg(F.percentile(far, F.lit(0.9)), F.sum("total") / F.sum("n")).first()
    return r[0], r[1]


def nearest(rows: DataFrame, queries: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, seed: int = 7) -> DataFrame:
    """The ``k`` nearest found rows of each query: ``query_id, rank, vec_id, score``, from rank 1.

    ``queries`` are rows of the same columns. The score is the Euclidean distance in double precision, and
    ties go to the smaller id. A query's own id is no candidate. Vectors that are null, zero, or hold null
    or non-finite numbers take no part, nor do null ids, nor vectors of another length than most have.
    Repeated rows count once. A query with fewer candidates gets all of them.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vec")).where(usable(F.col("vec")) & F.col("id").isNotNull())

    spark = rows.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    lengths = clean(rows).groupBy(F.size("vec").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    dims = lengths["dims"]
    vectors = stored(_distinct(clean(rows).where(F.size("vec") == dims), k).withColumn("v", F.monotonically_increasing_id()), "vectors")
    asked = clean(queries).where(F.size("vec") == dims).distinct()
    # Equal queries are asked once.
    ask = stored(asked.groupBy("vec").agg(F.count(F.lit(1)).alias("n")).withColumn("q", F.monotonically_increasing_id()), "queries")
    total = vectors.count()
    if ask.isEmpty():
        return spark.createDataFrame([], result)
    distance, usual = _spread(ask, vectors, k)
    distance = max(distance, usual * 1e-6) or 1.0
    width = WIDTH * distance
    # Projections of vectors that far apart fill about so many buckets of a line.
    filled = max(usual / math.sqrt(2) * math.sqrt(2 * math.pi * math.e) / width, 1.5)
    lines = max(0, round(math.log(max(total / BUCKET_ROWS, 1)) / math.log(filled)))
    hashing = _Hashing(dims, lines, width, distance, seed, MAX_PROBES)
    wanted = 1 - (1 - RECALL) ** (1 / TABLES)

    def place(batches):
        for batch in batches:
            vecs = _matrix(batch.column(2))
            for table in range(TABLES):
                keys = hashing.buckets(hashing.places(vecs, table))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), table)), pa.array(keys), *batch.columns], ["table", "bucket", "v", "first", "vec"])

    def probe(batches):
        for batch in batches:
            for q, vec in zip(batch.column(0).to_pylist(), _matrix(batch.column(1))):
                found = [hashing.probes(vec, table, wanted) for table in range(TABLES)]
                if any(f is None for f in found):
                    yield pa.RecordBatch.from_pydict({"q": [q], "table": pa.array([None], pa.int64()), "bucket": pa.array([None], pa.int64())})
                else:
                    yield pa.RecordBatch.from_pydict({"q": np.full(sum(map(len, found)), q), "table": np.repeat(np.arange(TABLES), [len(f) for f in found]),
                                                      "bucket": np.concatenate(found)})

    bucket = ["table", "bucket"]
    placed = vectors.select("v", "first", "vec").mapInArrow(place, f"table long, bucket long, v long, first long, vec {vectors.schema['vec'].dataType.simpleString()}")
    sizes = stored(placed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")), "buckets")
    probes = stored(ask.select("q", "vec").mapInArrow(probe, "q long, table long, bucket long"), "probes")
    # A query that would visit too many buckets gets all of the first table, dealt over many tasks.
    share = F.pmod(F.xxhash64("bucket"), F.lit(SHARES))
    every = probes.where("table is null").select("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("share")).join(
        sizes.where("table = 0").withColumn("share", share), "share").select("q", *bucket)
    visits = probes.where("table is not null").unionByName(every)

    # Regions hold many buckets, so a query gets one list of candidates from each; a large bucket is
    # cut into blocks that lie in several regions. Many queries of one region are cut into rounds.
    regions = max(spark.sparkContext.defaultParallelism, -(-total // REGION_ROWS))
    region = F.pmod(F.xxhash64("bucket", "block"), F.lit(regions)).alias("region")
    code = F.xxhash64(F.lit(2), "bucket", "block").alias("code")

    def all_of(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    calls = stored(visits.join(sizes, bucket).select("q", *bucket, all_of("blocks").alias("block")).select("q", "table", region, code)
                   .groupBy("q", "table", "region").agg(F.collect_list("code").alias("codes")), "visits")
    rounds = calls.groupBy("table", "region").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("rounds"))
    here = placed.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("v"), "blocks")).select("table", region, code, "v", "first", "vec").join(
        rounds, ["table", "region"]).select("table", "region", all_of("rounds").alias("round"), "code", "v", "first", "vec")
    there = calls.join(rounds, ["table", "region"]).select("table", "region", F.pmod(F.xxhash64("q"), "rounds").alias("round"), "q", "codes").join(
        ask.select("q", "vec"), "q")

    def compare(rows: pa.Table, visitors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(visitors):
            rows = rows.sort_by("code")
            codes, ids, firsts, vecs = rows["code"].to_numpy(), rows["v"].to_numpy(), rows["first"].to_numpy(), _matrix(rows["vec"])
            asked, squares = _matrix(visitors["vec"]), np.square(vecs).sum(axis=1)
            for i, (q, wanted) in enumerate(zip(visitors["q"].to_pylist(), visitors["codes"])):
                if i % QUERIES == 0:
                    # Distances by a matrix product are fast but rounded, so they only choose what is measured.
                    rough = squares - 2 * asked[i:i + QUERIES] @ vecs.T
                wanted = wanted.values.to_numpy()
                begin, end = np.searchsorted(codes, wanted, "left"), np.searchsorted(codes, wanted, "right")
                seen = np.concatenate([np.arange(a, b) for a, b in zip(begin.tolist(), end.tolist())])
                if len(seen) > k + 1:
                    near = rough[i % QUERIES][seen]
                    seen = seen[near <= np.partition(near, k)[k] + 1e-9 * (squares.max() + np.square(asked[i]).sum())]
                found = _distances(vecs[seen], asked[i])
                out.append((np.full(len(seen), q), ids[seen], firsts[seen], found))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [*np.zeros((3, 0), np.int64), np.zeros(0)]
        return pa.table(dict(zip(("q", "v", "first", "score"), columns)))

    keys = ["table", "region", "round"]
    met = here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(compare, "q long, v long, first long, score double")
    best = F.row_number().over(W.partitionBy("q").orderBy("score", "first", "v"))
    near = met.dropDuplicates(["q", "v"]).withColumn("r", best).where(F.col("r") <= k + 1).join(vectors.select("v", "ids"), "v")
    lists = near.select("q", "score", F.explode("ids").alias("id")).groupBy("q").agg(F.array_sort(F.collect_list(F.struct("score", "id"))).alias("near"))
    answers = asked.withColumnRenamed("id", "query_id").join(lists.join(ask.select("q", "vec"), "q").drop("q"), "vec")
    others = F.slice(F.array_distinct(F.filter("near", lambda x: x["id"] != F.col("query_id"))), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("x.id").alias("vec_id"), F.col("x.score").alias("score"))
