"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import gzip
import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from verdant.llm import decontaminate, jobs, licenses, mixing, pii, quality, similarity, tokens, urls, warc
from verdant.session import checkpoint_dir

# Extra columns with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, row long, words string, size string"
WORDS = ["ab", "Cd", "ef", "é", "gh", "cc", "by", "x1", "the", "and"]


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _edited(text: str, at: int) -> str:
    w = text.split(" ")
    return " ".join([*w[:at], "edited", *w[at + 1:]])


@pytest.fixture(scope="module")
def texts():
    long = _text(1, 400)
    return [None, "", " \n\t ", "one", "one", "ONE", "two words", long, long, long.upper(), _edited(long, 50), _edited(_edited(long, 50), 200),
            _text(2, 90) + "\n\n" + _text(2, 90), "é😀 " * 60, "a\x00b c", _text(3, 5000), "All rights  reserved. CC-BY cc by",
            "x" * 3000 + " 4111 1111 1111 1111 mail a@b.c_d@e.f 1.2.3.4.5.6.7.8 +1 (555) 123-4567"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "ü"][i % 4], 0, "w", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _spaced(t):
    return re.findall(r"[^\x20\x09-\x0D]+", t or "")


def _plain(t):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))


def test_quality_measures(docs, texts, empty):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for i, t in enumerate(texts):
        w, covered = _spaced(t), set()
        runs = Counter(zip(w, w[1:], w[2:]))
        for k in range(len(w) - 2):
            if runs[tuple(w[k:k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [x for x in (t or "").split("\n") if _spaced(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)), i
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and not (r.base_failed and r.kept)
    assert quality.judge_quality(empty).count() == 0


def test_quality_on_labelled_texts(spark, tables):
    """The model never sees a label, so all of them are held out."""
    d = tables("sf0.1")
    judged = jobs.quality_rules(spark, d).where("not base_failed").select("doc_id", "kept")
    labels = spark.read.parquet(f"{d}/labels.parquet")
    right = judged.join(labels, "doc_id").selectExpr("avg(int(kept = (quality = 1))) a").first().a
    assert right > 0.97


def test_similarity_groups(docs, texts, empty):
    sets = []
    for t in texts:
        w = _spaced((t or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and sets[b] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similarity.similar_groups(empty).count() == 0


def test_similarity_compares_what_misses_the_pivot(spark, monkeypatch):
    """A chain of edits: neighbours are linked, the ends are not, and tiles take several blocks."""
    monkeypatch.setattr(similarity, "BLOCK", 3)
    chain = [" ".join(f"w{k}" for k in range(300))]
    for k in range(14):
        chain.append(_edited(chain[-1], 20 * k + 3))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(chain)], "doc_id long, text string")
    assert {r.component_id for r in similarity.similar_groups(df).collect()} == {0}


def test_keys_are_gone_when_texts_are_compared(spark, docs, monkeypatch):
    """Keys take more room than the texts. They lie in shares of about equal size, shuffled one by one."""
    folder, compare, left = Path(checkpoint_dir(spark).removeprefix("file:")) / "corpus", similarity._links_in_tiles, []

    def with_keys():
        return {p.name for p in folder.glob("*") if any("keys" in c for c in spark.read.parquet(str(p)).columns)}

    before = with_keys()
    monkeypatch.setattr(similarity, "_links_in_tiles", lambda *args: left.append(with_keys() - before) or compare(*args))
    assert similarity.similar_groups(docs).count() == docs.count()
    assert left == [set()]
    sizes = [len(c.flatten()) for c in similarity._shares([np.random.default_rng(7).integers(0, 2**64, 50_000, np.uint64)])]
    assert sum(sizes) == 50_000 and max(sizes) < 0.15 * sum(sizes)


def test_unrelated_texts_share_no_parts():
    """Neither empty parts nor a common line bring texts together that have nothing else in common."""
    rng, line = np.random.default_rng(5), np.arange(1, 30, dtype=np.uint64) * np.uint64(2**58 + 12345)
    sets = [np.unique(np.concatenate([line, rng.integers(0, 2**64, n, np.uint64)])) for n in rng.integers(100, 400, 500)]
    dealing = np.sort(line), *similarity._bands(Fraction(4, 5))
    shared = Counter(k for s in sets for k in set(similarity._keys(s, *dealing).tolist()))
    assert sum(n > 1 for n in shared.values()) < 5


def test_similar_texts_share_a_part():
    """Sets at the limit of similarity, with and without common runs, small ones included."""
    rng = np.random.default_rng(6)
    for s in (Fraction(4, 5), Fraction(9, 10), Fraction(1, 2)):
        bands = similarity._bands(s)
        for n in [*range(1, 60), *rng.integers(60, 1500, 100).tolist()]:
            runs = rng.integers(0, 2**64, 2 * n, np.uint64)
            gone = int(n * (1 - s) / (1 + s))  # as many from each side
            a, b = np.unique(runs[:n]), np.unique(runs[gone:n + gone])
            assert similarity._linked(a, b, s)
            for common in (runs[:0], np.sort(runs[::3]), np.sort(runs)):
                assert np.intersect1d(similarity._keys(a, common, *bands), similarity._keys(b, common, *bands)).size, (s, n)


def test_benchmark_passages(spark, docs, texts, empty):
    items = [(1, " ".join(texts[7].split()[100:130])), (2, "one"), (3, ""), (4, None), (None, "two words"), (2, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for i, t in items:
        w = _plain(t)
        for k in range(len(w) - min(13, len(w)) + 1 if w and i else 0):
            windows[tuple(w[k:k + 13])].add(str(i))
    for limit in (decontaminate.BROADCAST_BYTES, 100):
        for r in decontaminate.find_passages(docs, bench, broadcast_bytes=limit).collect():
            w, hit, ids = _plain(texts[r.doc_id]), set(), set()
            for run, items_ in windows.items():
                for k in range(len(w) - len(run) + 1):
                    if tuple(w[k:k + len(run)]) == run:
                        hit |= set(range(k, k + len(run)))
                        ids |= items_
            assert {x for a in r.ranges for x in range(a.start, a.end)} == hit and r.items == sorted(ids) and r.n_words == len(w)
    assert decontaminate.find_passages(empty, bench).count() == 0
    assert decontaminate.find_passages(docs, bench.limit(0)).where("size(ranges) > 0").count() == 0
    cleaned = decontaminate.clean_documents(docs, bench)
    assert decontaminate.find_passages(cleaned, bench).where("size(ranges) > 0").count() == 0
    assert {r.doc_id for r in cleaned.collect()} == {i for i in range(len(texts)) if i not in (3, 4, 5, 7, 8, 10, 11)}  # 9 has É for é


def test_license_scan(docs, empty, spark):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[16].labels, got[16].places, got[16].score) == (["cc-by", "reserved"], [0, 3, 5], 1.0)
    assert got[0].labels == [] and got[0].n_words == 0
    # A notice in another word order, in the middle of a long text and across block edges.
    notice = "permission granted hereby is free of charge to any person obtaining a copy of this software and associated documentation" \
             " files to deal in the software without restriction the"
    rows = [(k, f"{_text(k, k)} {notice} {_text(k, 300)}") for k in range(30, 200, 17)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.labels[-1:] == ["mit"] and r.score >= 0.9 for r in found)
    assert licenses.scan_licenses(empty).count() == 0
    # A template of 150 words is found wherever it begins.
    notice = " ".join(f"term{i}" for i in range(150))
    long_texts = spark.createDataFrame([(i, "other " * i + notice + " other" * 40) for i in range(0, 400, 37)] + [(999, notice[:600])], "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in licenses.scan_licenses(long_texts, templates=(("own", notice), ("mit", "released under the mit license"))).collect()}
    assert labels == {**{i: ["own"] for i in range(0, 400, 37)}, 999: []}


def test_personal_data(docs, texts, spark, empty):
    model = pii.fit_span_model(pii.example_spans(spark))
    got = {r.doc_id: r for r in pii.find_personal_data(docs, model).collect()}
    t = texts[17]
    assert [(pii.KINDS[s.kind], t[s.start:s.end]) for s in got[17].formats] == [
        ("card", "4111 1111 1111 1111"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+1 (555) 123-4567")]
    assert all(s in got[17].spans for s in got[17].formats) and got[0].spans == []
    # Made-up numbers next to well-formed data, and next to each other.
    lines = ["call +1 (826) 555-4081 190.137.223.204", "10.0.0.12 (555) 123-4567", "phone: (555) 123-4567 (555) 987-6543"]
    near = {r.doc_id: [lines[r.doc_id][s.start:s.end] for s in r.spans] for r in pii.find_personal_data(
        spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), model).collect()}
    assert near[0] == ["+1 (826) 555-4081", "190.137.223.204"] and near[1] == ["10.0.0.12", "(555) 123-4567"]
    assert "".join(near[2]).replace(" ", "") == "(555)123-4567(555)987-6543"
    # Made-up examples that the model did not see.
    fresh = model.score(pii.example_spans(spark, 9000).where("id >= 6000"))
    right = fresh.selectExpr(f"avg(int((probability >= {model.threshold}) = (label = 1))) a").first().a
    assert right > 0.95
    assert pii.find_personal_data(empty, model).count() == 0


def test_source_mix(docs, empty):
    rows = mixing.mix_sources(docs, block_tokens=4, shard_tokens=2000).collect()
    total = sum(r["size"] for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * total) < 1e-6
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows) and abs(sum(r.taken for r in rows) - 1.5 * total) <= 40
    mixed = mixing.mixed_documents(docs, block_tokens=4, shard_tokens=2000)
    used = Counter()
    for r in mixed.collect():
        used[r.doc_id] += len(_spaced(r.text))
    assert used == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixing.mix_sources(empty).count() == 0


def test_archives_share_payloads(spark, tmp_path):
    big = "é</html>\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(1, "http://a/", None), (2, "http://b/\r\nX: y", big), (3, None, big), (4, "http://c", "small"), (5, "http://d", "small"), (9, "u", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "a"), id_col="page_id", url_col="url", payload_col="html")
    got = {r.id: r for r in warc.payload_facts(warc.read_archives(spark, str(tmp_path / "a"))).collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 2) if i in (3, 9) else ("response", None))
    warc.write_archives(df.limit(0), str(tmp_path / "b"), id_col="page_id", url_col="url", payload_col="html")
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    """Records made up for the test, each compressed on its own, as most archives have them."""
    def record(kind, fields, block):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0>", *fields, f"content-length: {len(block)}"]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = ["Content-Type: application/http; msgtype=response", "WARC-Target-URI: http://a/", "WARC-Payload-Digest: sha1:ABC"]
    bodies = [b"x" * n for n in (0, 5, 200_000)] + [b"a\r\n\r\nb"] * 500
    parts = [record("warcinfo", [], b"software: x")] + [record("response", http, b"HTTP/1.1 200 OK\r\n\r\n" + b) for b in bodies]
    (tmp_path / "whole").mkdir()
    (tmp_path / "whole" / "a.warc.gz").write_bytes(b"".join(parts) + record("revisit", http, b"HTTP/1.1 200 OK\r\n\r\n"))
    (tmp_path / "whole" / "none.warc.gz").write_bytes(b"")
    rows = warc.read_archives(spark, str(tmp_path / "whole")).collect()
    assert [bytes(r.payload) for r in rows if r.record_type == "response"] == bodies
    assert [(r.id, r.url, r.digest, r.payload) for r in rows if r.record_type == "revisit"] == [(None, "http://a/", "sha1:ABC", None)]
    whole = b"".join(parts)
    short = gzip.compress(gzip.decompress(parts[2])[:-6])
    for i, content in enumerate((whole[:len(whole) - 20], parts[1] + short, gzip.compress(b"WARC/1.0\r\nWARC-Type: response"))):
        (tmp_path / f"cut{i}").mkdir()
        (tmp_path / f"cut{i}" / "a.warc.gz").write_bytes(content)
        with pytest.raises(Exception, match="the archive ends within"):
            warc.read_archives(spark, str(tmp_path / f"cut{i}")).collect()


def test_training_order_round_trip(spark, docs, texts, empty, tmp_path):
    for total in (1, 2, 3, 17, 1000, 4097):
        slots = tokens.training_slots(np.arange(total), total, 5)
        assert sorted(slots.tolist()) == list(range(total)) and (total < 17 or slots.tolist() != sorted(slots.tolist()))
    docs.coalesce(1).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    index = tokens.write_training_order(stored, str(tmp_path / "s"), jobs.vocabulary(), length=32, shard_sequences=10).collect()
    ids = {r.slot: np.frombuffer(r.ids, "<u2") for r in tokens.read_shards(spark, str(tmp_path / "s"), 32, 10).collect()}
    assert sorted(ids) == list(range(len(index)))
    tokenizer = tokens.Tokenizer(jobs.vocabulary())
    original = [x for r in stored.collect() if r.text for x in [*tokenizer.encoding.encode_ordinary(r.text), tokenizer.end]]
    order = tokens.training_slots(np.arange(len(index)), len(index), 2024)
    assert np.concatenate([ids[s] for s in order.tolist()])[:len(original)].tolist() == original
    empty.write.parquet(str(tmp_path / "none"))
    assert jobs.written_sequences(spark.read.parquet(str(tmp_path / "none"))).count() == 0


def test_lists_apply_at_fetch_time(spark):
    entries = spark.sql("""SELECT * FROM VALUES ('ads', 'Bad.example', true, timestamp'2024-01-10'), ('ads', 'bad.example', true, timestamp'2024-01-12'),
        ('ads', 'bad.example', false, timestamp'2024-02-01'), ('ads', 'bad.example', true, timestamp'2024-03-01'), ('x', 'ok.example/forum', true, timestamp'2024-01-01'),
        (null, null, true, null) AS t(list, pattern, active, changed_at)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://www.bad.example:80/a', timestamp'2024-01-10'), (2, 'http://bad.example', timestamp'2024-01-09'),
        (3, 'http://bad.example', timestamp'2024-02-01'), (4, 'https://u@BAD.example/?q', timestamp'2024-05-01'), (5, 'http://notbad.example', timestamp'2024-05-01'),
        (6, 'http://ok.example/forum/1', timestamp'2024-05-01'), (7, 'http://ok.example/', timestamp'2024-05-01'), (8, null, null), (8, 'nonsense', null) AS t(id, url, at)""")
    rows = urls.match_lists(captures, entries, id_col="id", url_col="url", time_col="at").collect()
    assert len(rows) == 9 and {r.id: r.lists for r in rows if r.lists} == {1: ["ads"], 4: ["ads"], 6: ["x"]}
    deep = spark.sql("SELECT 'ads' list, 'h.example/a/b/c/d/e' pattern, true active, timestamp'2024-01-01' changed_at")
    pages = spark.sql("""SELECT * FROM VALUES (1, 'http://h.example/a/b/c/d/e/f.html', timestamp'2024-05-01'),
        (2, 'http://h.example/a/b/c/d', timestamp'2024-05-01') AS t(id, url, at)""")
    assert {r.id: r.lists for r in urls.match_lists(pages, deep, id_col="id", url_col="url", time_col="at").collect()} == {1: ["ads"], 2: []}
    assert urls.match_lists(captures.limit(0), entries, id_col="id", url_col="url", time_col="at").count() == 0


def test_list_entries_against_plain_python(spark):
    """Hosts, parent domains and folders in many spellings; a capture matches if an entry's host and folders begin its own."""
    hosts = ["com", "a.com", "www.a.com", "x.www.a.com", "ba.com", "1.2.3.4"]
    paths = ["", "/", "/p", "/p/", "/p/q", "/P/q/r.html", "/pq"]
    written = ["{}{}", "http://{}{}", "HTTPS://u:p@{}:8080{}", "*.{}{}", "//{}.{}", " {}{} "]
    entries = [(f"l{i}", form.format(h, p), True) for i, (h, p, form) in enumerate(product(hosts[1:4] + hosts[5:], paths, written))]
    unusable = [("bad", e, True) for e in ("", "/p", "a.com/p?x=1", "a.com#top", "a b.com", "http://", None)]
    changed = F.lit("2024-01-01").cast("timestamp").alias("changed_at")
    lists = spark.createDataFrame(entries + unusable, "list string, pattern string, active boolean").select("*", changed)
    urls_in = [f"http://{h}{p}{q}" for h in hosts for p in paths for q in ("", "?z=/p")]
    captures = spark.createDataFrame(list(enumerate(urls_in)), "id long, url string").withColumn("at", F.lit("2024-02-01").cast("timestamp"))

    def parts(host, path):
        return host.split("."), [p for p in path.lower().split("/") if p]

    expected = {}
    for i, (host, path, _) in enumerate(product(hosts, paths, (0, 1))):
        own, folders = parts(host, path)
        covers = set()
        for n, (h, p, _) in enumerate(product(hosts[1:4] + hosts[5:], paths, written)):
            labels, first = parts(h, p)
            if own[-len(labels):] == labels and folders[:len(first)] == first:
                covers.add(f"l{n}")
        expected[i] = sorted(covers)
    got = {r.id: r.lists for r in urls.match_lists(captures, lists, id_col="id", url_col="url", time_col="at").collect()}
    assert got == expected
    assert sorted(str(r.pattern) for r in urls.unusable_entries(lists).collect()) == sorted(str(e) for _, e, _ in unusable)
