"""Nearest neighbours against all distances."""

import numpy as np
import pytest

from verdant.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, bucket string, q int, first string"


def _rows(vectors, start=0):
    return [(start + i, None if v is None else [None if x is None else float(x) for x in v], "b", 1, "f") for i, v in enumerate(vectors)]


def _exact(rows, query, k):
    used = {(r[0], tuple(np.float32(r[1]).tolist())) for r in rows if r[0] is not None and r[1] and len(r[1]) == len(query[1])
            and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])}
    q = np.float32(query[1]).astype(float)
    return sorted((float(np.sqrt(np.square(np.array(v) - q).sum())), i) for i, v in used if i != query[0])[:k]


@pytest.mark.parametrize("few", [neighbours.MAX_PROBES, 0])
def test_neighbours_are_found(spark, monkeypatch, few):
    """Clustered vectors and a large group of equal ones; without buckets to visit, queries see all vectors."""
    monkeypatch.setattr(neighbours, "MAX_PROBES", few)
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 20)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = [*(centres[rng.integers(0, 30, 1200)] + 0.1 * rng.normal(size=(1200, 16))), *[centres[0]] * 600]
    rows = _rows(vectors)
    df = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = {r[0]: _exact(rows, r, 10) for r in rows if r[0] % 50 == 0}
    assert set(found) == set(want) and all(len(x) == 10 for x in found.values())
    hits = sum(len({i for _, i in want[q]} & {i for _, i in found[q]}) for q in want)
    assert hits >= (0.9 if few else 1) * 10 * len(want)
    assert found[1500] == [(0.0, i) for i in range(1200, 1210)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0, 0], [nan, 1], [inf, 1], [None, 1], [1, 2, 3], [1, 0], [1, 0], [0, 1], [0.5, 0]]
    rows = [*_rows(odd), (7, [1.0, 0.0], "b", 1, "f"), (None, [1.0, 0.0], "b", 1, "f")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in neighbours.nearest(df, df).collect())
    want = [(q[0], place + 1, i, score) for q in rows[7:11] for place, (score, i) in enumerate(_exact(rows, q, 10))]
    assert got == sorted(want)
    assert neighbours.nearest(df.limit(0), df).count() == 0 and neighbours.nearest(df, df.limit(0)).count() == 0
    assert neighbours.nearest(df.where("vec_id = 7"), df.where("vec_id = 7")).count() == 0
