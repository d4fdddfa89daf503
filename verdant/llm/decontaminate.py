"""Find and remove benchmark passages in training documents.

The runs of words of all benchmark items are hashed into a set that every task gets. Tasks
scan the runs of their documents against it, compare hits word by word, and mark the words
that hits cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.common import stored, with_value
from verdant.llm.wordhash import ALNUM, word_chunks

WINDOW = 13                      # words; a shorter item is one run of its own length
BROADCAST_BYTES = 64 * 1024**2   # benchmark text in one broadcast set; a larger benchmark takes several
HITS = "n_words long, ranges array<struct<start: long, end: long>>, items array<string>"


def _run_set(items: list[tuple[str, str]], window: int) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """By length and hash of a run: its words, and the items that hold it."""
    runs: dict[int, dict[int, dict[bytes, set[str]]]] = {}
    if items:
        for row, words in word_chunks(pa.array([t for _, t in items], pa.string()), ALNUM):
            for i in range(len(words.first) - 1):
                first, last = int(words.first[i]), int(words.first[i + 1])
                size = min(window, last - first)
                hashes = words.runs(size) if size else []
                for start in range(first, last - size + 1 if size else first):
                    by_text = runs.setdefault(size, {}).setdefault(int(hashes[start]), {})
                    by_text.setdefault(words.text(start, size), set()).add(items[row + i][0])
    return runs


def _scan(runs, text_at: int):
    """A function for mapInArrow that adds the columns of HITS to each row in place of its text."""
    filters = {}
    for size, by_hash in runs.value.items():
        mask = np.uint64((1 << max(16, (32 * len(by_hash)).bit_length())) - 1)
        seen = np.zeros(int(mask) + 1, bool)
        seen[np.fromiter(by_hash, np.uint64) & mask] = True
        filters[size] = (mask, seen)

    def of(words) -> list[tuple[int, list, list]]:
        hits: dict[int, tuple[list, set]] = {}
        for size, (mask, seen) in filters.items():
            hashes = words.runs(size)
            for at in np.flatnonzero(seen[hashes & mask]).tolist():
                found = runs.value[size].get(int(hashes[at]))
                if not found:
                    continue
                doc = int(np.searchsorted(words.first, at, "right")) - 1
                items = found.get(words.text(at, size)) if at + size <= words.first[doc + 1] else None
                if items:
                    ranges, ids = hits.setdefault(doc, ([], set()))
                    start = at - int(words.first[doc])
                    ranges.append((start, start + size))
                    ids |= items
        return [(n, *(lambda h: (_merged(h[0]), sorted(h[1])))(hits.get(i, ((), ())))) for i, n in enumerate(np.diff(words.first).tolist())]

    def scan(batches):
        kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
        for batch in batches:
            rows = [r for _, words in word_chunks(batch.column(text_at), ALNUM) for r in of(words)]
            n, ranges, items = zip(*rows) if rows else ((), (), ())
            columns = [c for i, c in enumerate(batch.columns) if i != text_at]
            names = [c for i, c in enumerate(batch.schema.names) if i != text_at]
            ranges = [[{"start": a, "end": b} for a, b in r] for r in ranges]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(v, k) for v, k in zip((n, ranges, items), kinds)]],
                                             [*names, "n_words", "ranges", "items"])
    return scan


def _merged(ranges) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Benchmark passages in every document: ``doc_id, n_words, ranges, items``, one row per input row.

    ``ranges`` are the covered words, from 0, ends excluded; ``items`` the sorted ids, as strings,
    of the items with runs there. Null and empty texts have no words, and null ids name no item.
    The benchmark (``item_id, text``) is read in parts of at most ``broadcast_bytes`` of text,
    each of which costs one scan of the documents.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // (broadcast_bytes // 2)) or 1 if size > broadcast_bytes else 1
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        runs = spark.sparkContext.broadcast(_run_set([tuple(r) for r in rows], window))

        def scan(batches, runs=runs):
            yield from _scan(runs, 2)(batches)

        hits = texts.mapInArrow(scan, f"row long, doc_id {id_type}, {HITS}")
        found = hits if found is None else found.unionByName(hits)
    if parts > 1:
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("ranges")).alias("ranges"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.drop("row")


def hit_words(ranges: Column) -> Column:
    """Number of different words in the ranges, which may overlap."""
    return F.size(F.array_distinct(F.flatten(F.transform(ranges, lambda r: F.sequence(r["start"], r["end"] - 1))))).cast("bigint")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Benchmark passages make up a twentieth of the document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without contaminated ones, and without the benchmark passages of the others.

    ``docs`` has a ``doc_id`` and a ``text``; all columns are returned. A removed passage goes with
    the separators after each of its words.
    """
    # Few documents hold any passage. Stored, their number is known, and the others need no shuffle to learn of them.
    found = stored(find_passages(docs, benchmark).where(F.size("ranges") > 0).select(
        "doc_id", "ranges", is_contaminated(hit_words(F.col("ranges")), F.col("n_words")).alias("out")), "passages")
    # Pieces start where a word does; a piece before the first word belongs to none.
    pieces = F.split("doc.text", r"(?<=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])")

    def without_passages(pieces: Column) -> Column:
        lead = F.when(F.get(pieces, 0).rlike(r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), 1).otherwise(0)
        return with_value(lead, lambda skip: F.filter(
            pieces, lambda _, i: ~F.exists("ranges", lambda r: (i - skip >= r["start"]) & (i - skip < r["end"]))))

    rows = docs.select(F.struct("*").alias("doc")).join(found, F.col("doc.doc_id") == F.col("doc_id"), "left").where(~F.coalesce("out", F.lit(False)))
    text = F.when(F.col("ranges").isNull(), F.col("doc.text")).otherwise(F.array_join(with_value(pieces, without_passages), ""))
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
