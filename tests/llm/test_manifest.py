"""The dataset manifest against a hash tree in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from verdant.llm import manifest

SCHEMA = "doc_id long, text string, lang string, tree string, received string, path string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)])


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("n_langs", [1, 11])
def test_every_document_is_proven(spark, n_langs):
    langs = [None, "", "de", *(f"l{k}" for k in range(8))][:n_langs]
    rows = [(k, None if k == 3 else "é" * (k % 5), langs[(k * k) % len(langs)]) for k in range(150)]
    rows += [(None, "x", langs[0])] * 2 + [(7, "again", langs[0])] * 10 + [(10**6, "long " * 50_000, langs[-1])]
    # Made up for the test: documents whose text arrives changed.
    full = [(i, t, lang, "t", t if i is None or i % 4 else "changed", "p") for i, t, lang in rows]
    trees = defaultdict(list)
    for i, _, lang, _, _, _ in full:
        trees[lang].append(i)
    by_lang = {lang: sorted((r for r in full if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[0], r[1]))) for lang in trees}
    order = sorted(by_lang, key=lambda x: (x is not None, x or ""))
    levels = {lang: _levels([_leaf(r[0], r[1]) for r in by_lang[lang]]) for lang in order}
    top = _levels([levels[lang][-1][0] for lang in order])
    want = []
    for at, lang in enumerate(order):
        for place, r in enumerate(by_lang[lang]):
            node, siblings = _leaf(r[0], r[4]), []
            for tree, k in ((levels[lang], place), (top, at)):
                for level in tree[:-1]:
                    run, own = level[k // 8 * 8:k // 8 * 8 + 8], k % 8
                    siblings += run[:own] + run[own + 1:]
                    node, k = _digest(*run[:own], node, *run[own + 1:]), k // 8
            want.append((r[0], _leaf(r[0], r[1]), levels[lang][-1][0], top[-1][0], _digest(*siblings), node, node == top[-1][0]))
    df = spark.createDataFrame(full, SCHEMA).repartition(5)
    got = manifest.check_documents(df, ["doc_id", "text"], tree_col="lang", id_col="doc_id", received={"text": "received"})
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_few_requests_and_no_rows(spark):
    leaves = spark.range(700).select(F.lit("a").alias("tree"), "id", F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    ranked = manifest.ranked(leaves, "id")
    levels, roots = manifest.build_tree(ranked)
    start = roots.withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    asked = manifest.prove(ranked.where("id in (0, 63, 699)"), start, levels, few=True)
    got = asked.select("id", manifest.folded(F.col("digest"), F.col("path")).alias("root")).collect()
    assert {r.id for r in got} == {0, 63, 699} and {r.root for r in got} == {roots.first().digest}
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.check_documents(empty, ["doc_id", "text"], tree_col="lang", id_col="doc_id").count() == 0
