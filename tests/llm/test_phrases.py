"""Phrases against plain counts of all runs of words."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from verdant.llm import phrases
from verdant.llm.wordhash import SPACED, word_chunks

SCHEMA = "lang string, text string, n string, score string, size string, phrase string"


def _expected(rows, min_count, top, absorbed):
    counts, n = Counter(), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    counts = {k: f for k, f in counts.items() if f >= min_count}
    longer = Counter()
    for (lang, words), f in counts.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = lang, words[i:i + size]
                longer[part] = max(longer[part], f)
    best = defaultdict(list)
    for (lang, w), a in counts.items():
        if len(w) > 1 and not (longer[lang, w] and 100 * longer[lang, w] >= absorbed * a):
            score, k = min((1000 * a * n[lang] // (counts[lang, w[:k]] * counts[lang, w[k:]]), k) for k in range(1, len(w)))
            best[lang].append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
    return sorted((lang, rank + 1, p.decode(), -a, left, right, n[lang], -score)
                  for lang, found in best.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("held", [phrases.HELD_RUNS, 500])
def test_phrases(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD_RUNS", held)
    rng = np.random.default_rng(3)
    words = ["New", "york", "é😀", "a\x00b", "a\x01b", "the", "of", "x", " "]
    ends = [" ", "  ", "\t", ". ", "\n", ",", " \r\n"]

    def text(size):
        return "".join(w + e for w, e in zip(rng.choice(words, size), rng.choice(ends, size, p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.05, 0.05])))

    rows = [(lang, t, "n", "s", "z", "p") for lang in (None, "und", "en", "") for t in (None, "", " \t.", "new york", text(300), text(300))]
    rows += [("en", text(30_000), "n", "s", "z", "p"), ("en", "once upon a time there " * 40, "n", "s", "z", "p")] + [rows[-1]] * 3
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for top, absorbed in ((2000, 100), (5, 60)):
        got = phrases.find_phrases(df, min_count=20, top=top, absorbed=absorbed)
        want = _expected(rows, 20, top, absorbed)
        assert want and sorted(map(tuple, got.collect())) == want
    assert phrases.find_phrases(df.limit(0)).count() == 0


def test_runs_of_equal_fingerprint_stay_apart():
    runs = np.array([5, 5, 5, 9, 5], np.uint64)
    merged = phrases._merged(runs, np.array([2, 1, 2, 1, 1], np.uint32), None, np.arange(5, dtype=np.uint64)[::-1])
    assert [x.tolist() for x in merged] == [[5, 5, 9], [1, 2, 1], [2, 2, 1], [0, 2, 1]]


def test_words_have_two_fingerprints():
    """Both tell words apart, wherever these stand."""
    (_, words), = word_chunks(pa.array(["b a b ccc", "ccc b cc"]), SPACED)
    for hashes in (words.hashes, phrases._second(words)):
        assert np.unique(hashes, return_inverse=True)[1].tolist() in [list(map(dict(zip("bacd", p)).get, "babccbd")) for p in permutations(range(4))]
