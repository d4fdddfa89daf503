"""Find phrases: runs of words that occur together far more often than their parts suggest.

1. Texts are read once for each length of phrase, up to the last two. Prefix polynomials give every run of
   words a 64-bit fingerprint. A task counts its fingerprints before it passes them on, as sorted
   arrays that are dealt by range, each with a pointer to one occurrence. The frequent ones are kept.
2. A phrase is only as frequent as its parts. So a run is counted only if both runs one word shorter
   passed the round before. They are looked up in a bitmap of bounded size; where it errs, a run is
   counted in vain, and none is lost.
3. Runs of equal fingerprint are told apart by a second one, made from the bytes of their words in another
   way. Pointers prefer the same texts, so the phrases are cut out of a small part of the corpus. What
   is cut must have both fingerprints again.
4. What is left, frequent phrases only, is scored and ranked with joins.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from verdant.functions.joins import small_side
from verdant.llm.common import stored
from verdant.llm.wordhash import Words, mixed, separator_table, word_chunks

BREAKS = [ord(c) for c in ".,;:!?\n\v\f\r"]     # phrases end here
PHRASE_WORDS = separator_table([0x20, 0x09, *BREAKS], zero=255)
_IS_BREAK = np.isin(np.arange(256), BREAKS)

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
ABSORBED = 100                 # percent of a phrase's places that a longer one must cover to replace it
HELD_RUNS = 2_000_000          # fingerprints that a task counts at once
PART_BYTES = 16 * 1024**2      # text whose fingerprints form one part of the count
FILTER_BITS = 2**29            # of the bitmap, at most
SLICE_BITS = 2**20
NO_LANG = "und"
PLACE_BITS = 30                # of a pointer: which word of the text; the others are the first bits of the text's hash
_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def _piece(words: Words) -> np.ndarray:
    """A number for each word that rises at every text and every break; phrases lie within one number."""
    breaks = np.cumsum(_IS_BREAK[words.raw], dtype=np.int64)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return (breaks[words.starts] if len(words.starts) else words.starts) + text


def _within(piece: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` words from each word on lie in one piece."""
    n = max(len(piece) - size + 1, 0)
    return piece[:n] == piece[size - 1:size - 1 + n]


def _lang_seeds(langs: list[str]) -> np.ndarray:
    known = {lang: int.from_bytes((lang.encode() + bytes(8))[:8], "little") ^ sum(b * 257 ** i for i, b in enumerate(lang.encode())) % 2**64 for lang in set(langs)}
    return mixed(np.array([known[lang] for lang in langs], np.uint64))


class _Filter:
    """A bitmap that holds the fingerprints of frequent runs, and perhaps a few others."""

    def __init__(self, bitmap: np.ndarray):
        self.bitmap, self.mask = bitmap, np.uint64(len(bitmap) * 8 - 1)

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        at = runs & self.mask
        return (self.bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """Bits at the fingerprints ``run``, built in slices by the tasks that hold them."""
    count = frequent.count()
    bits = min(FILTER_BITS, max(SLICE_BITS, 1 << (32 * count).bit_length()))
    mask = bits - 1

    def fill(table: pa.Table) -> pa.Table:
        flags = np.zeros(SLICE_BITS, bool)
        at = table["run"].to_numpy() & mask
        flags[at % SLICE_BITS] = True
        return pa.table({"slice": pa.array([int(at[0]) // SLICE_BITS], pa.int64()), "bits": [np.packbits(flags, bitorder="little").tobytes()]})

    slices = frequent.select("run", F.floor(F.col("run").bitwiseAND(F.lit(mask)) / SLICE_BITS).alias("slice"))
    out = np.zeros(bits // 8, np.uint8)
    for r in slices.groupBy("slice").applyInArrow(fill, "slice long, bits binary").collect():
        start = r["slice"] * SLICE_BITS // 8
        out[start:start + SLICE_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def _seeded(words: Words, seed: np.ndarray, size: int) -> np.ndarray:
    runs = words.runs(size)
    return mixed(runs ^ seed[:len(runs)])


def _second(words: Words) -> np.ndarray:
    """Another hash of each word, from sums instead of polynomials of its bytes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[words.data], dtype=np.uint64)])
    return mixed(sums[words.ends] - sums[words.starts])


def _second_of_runs(second: np.ndarray, size: int) -> np.ndarray:
    n = max(len(second) - size + 1, 0)
    return (mixed(sum(second[k:k + n] * np.uint64(2 * k + 1) for k in range(size))) >> np.uint64(32)).astype(np.uint32)


def _merged(runs: np.ndarray, second: np.ndarray, counts: np.ndarray | None, pointers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each different run once: with its second fingerprint, how often it occurs, and its smallest pointer."""
    order = np.argsort(runs)
    new = np.diff(runs[order], prepend=~runs[order[:1]]) != 0
    if ((np.diff(second[order], prepend=np.uint32(0)) != 0) & ~new).any():
        order = np.lexsort((second, runs))  # different runs share a fingerprint
        new |= np.diff(second[order], prepend=np.uint32(0)) != 0
    first = np.flatnonzero(new)
    total = np.diff(first, append=len(runs)) if counts is None else np.add.reduceat(counts[order].astype(np.int64), first)
    return runs[order][first], second[order][first], total, np.minimum.reduceat(pointers[order], first)


def _frequent_runs(docs: DataFrame, sizes: tuple[int, ...], known, parts: int, min_count: int) -> DataFrame:
    """``size, run, second, f, pointer`` of all runs of these sizes that occur often enough.

    ``known`` is the broadcast filter of the runs one word shorter than the smallest size. Without it,
    there is also a row of size 0 for each ``lang``, with its number of words.
    """
    width = max(parts.bit_length() - 1, 1)
    kinds = {"size": pa.int64(), "part": pa.int64(), "runs": pa.binary(), "second": pa.binary(), "counts": pa.binary(), "pointers": pa.binary()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))

    def packed(held: dict[int, list]):
        for size, found in held.items():
            if found:
                runs, second, counts, pointers = _merged(*(np.concatenate(x) if i != 2 else None for i, x in enumerate(zip(*found))))
                edges = np.searchsorted(runs, np.arange(1 << width, dtype=np.uint64) << np.uint64(64 - width)).tolist() + [len(runs)]
                yield batch_of([(size, p, runs[a:b].tobytes(), second[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes(), pointers[a:b].tobytes())
                                for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b])

    def count(batches):
        passes = known and _Filter(known.value)
        held, n, of_lang = {size: [] for size in sizes}, 0, {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            seeds, keys = _lang_seeds(langs), batch.column(2).to_numpy().view(np.uint64) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
            for row, words in word_chunks(batch.column(1), PHRASE_WORDS):
                piece, second, lengths = _piece(words), _second(words), np.diff(words.first)
                seed, pointer = (np.repeat(x[row:row + len(lengths)], lengths) for x in (seeds, keys))
                pointer += (np.arange(len(pointer)) - np.repeat(words.first[:-1], lengths)).astype(np.uint64)
                if not passes:
                    for lang, length in zip(langs[row:], lengths.tolist()):
                        of_lang[lang] = of_lang.get(lang, 0) + length
                shorter = passes and passes(_seeded(words, seed, sizes[0] - 1))
                for size in sizes:
                    keep = _within(piece, size)
                    for k in range(size - sizes[0] + 2 if passes else 0):
                        keep &= shorter[k:k + len(keep)]
                    if keep.any():
                        held[size].append((_seeded(words, seed, size)[keep], _second_of_runs(second, size)[keep], None, pointer[:len(keep)][keep]))
                        n += int(keep.sum())
                if n > HELD_RUNS:
                    yield from packed(held)
                    held, n = {size: [] for size in sizes}, 0
        yield from packed(held)
        if of_lang:
            yield batch_of([(0, zlib.crc32(lang.encode()), lang.encode(), b"", np.int64(length).tobytes(), b"") for lang, length in of_lang.items()])

    def add(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        if size == 0:
            totals: dict[str, int] = {}
            for lang, n in zip(table["runs"].to_pylist(), table["counts"].to_pylist()):
                totals[lang.decode()] = totals.get(lang.decode(), 0) + int(np.frombuffer(n, np.int64)[0])
            zeros = np.zeros(len(totals), np.int64)
            return pa.table({"size": zeros, "run": zeros, "second": zeros, "f": np.array(list(totals.values()), np.int64), "pointer": zeros, "lang": list(totals)})
        runs, second, counts, pointers = _merged(*(np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in (
            ("runs", np.uint64), ("second", np.uint32), ("counts", np.uint32), ("pointers", np.uint64))))
        often = counts >= min_count
        return pa.table({"size": np.full(often.sum(), size), "run": runs[often].view(np.int64), "second": second[often].astype(np.int64), "f": counts[often],
                         "pointer": pointers[often].view(np.int64), "lang": pa.nulls(int(often.sum()), pa.string())})

    counted = docs.select("lang", "text", "key").mapInArrow(count, "size long, part long, runs binary, second binary, counts binary, pointers binary")
    return stored(counted.groupBy("size", "part").applyInArrow(add, "size long, run long, second long, f long, pointer long, lang string"), "frequent-runs")


def _cut(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``lang, size, phrase, f`` of the frequent runs, with the words that their pointers lead to."""
    of_text = F.shiftrightunsigned("pointer", PLACE_BITS).alias("prefix")
    places = stored(frequent.select(of_text, F.struct("size", "run", "second", "f", F.col("pointer").bitwiseAND(F.lit(2**PLACE_BITS - 1)).alias("at")).alias("run"))
                    .groupBy("prefix").agg(F.collect_list("run").alias("runs")), "phrase-places")
    texts = docs.withColumn("prefix", F.shiftrightunsigned("key", PLACE_BITS)).join(small_side(places.select("prefix")), "prefix", "left_semi")

    def cut(batches):
        for batch in batches:
            langs, found = batch.column(0).to_pylist(), []
            seeds, runs = _lang_seeds(langs), batch.column(2)
            for row, words in word_chunks(batch.column(1), PHRASE_WORDS):
                second = _second(words)
                for i, (first, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    wanted = runs[row + i].values.flatten()
                    size, run, check, f, at = (x.to_numpy() for x in wanted)
                    for s in np.unique(size).tolist():
                        # Another text may have a hash that begins alike, but not these words.
                        here = np.flatnonzero((size == s) & (at + s <= end - first))
                        places = at[here] + first
                        same = mixed(words.runs(s)[places] ^ seeds[row + i]).view(np.int64) == run[here]
                        same &= _second_of_runs(second, s)[places] == check[here]
                        found += [(langs[row + i], s, words.text(p, s).replace(b"\xff", b"\0").decode(), n) for p, n in zip(places[same].tolist(), f[here][same].tolist())]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["lang", "size", "phrase", "f"])

    # Copies of a text give the same phrases.
    return texts.join(places, "prefix").select("lang", "text", "runs").mapInArrow(cut, "lang string, size long, phrase string, f long").distinct()


def find_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP,
                 absorbed: int = ABSORBED) -> DataFrame:
    """The best phrases of two to five words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times, at least ``min_count``, and its language has ``n`` words. Of all cuts in
    two parts, which occur ``l`` and ``r`` times, the one counts that explains the phrase best: its
    score, ``1000 * a * n / (l * r)`` rounded down, is lowest. A phrase is left out if a longer one covers
    ``absorbed`` percent of its places. The ``top`` ones are ranked by score, frequency and text.

    Words stand between spaces and tabs, phrases within punctuation and lines; A to Z count as lower
    case. Null and empty texts have no words; a null language counts as ``und``. Equal rows count each.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANG))
    texts = docs.select(lang.alias("lang"), F.col(text_col).cast("string").alias("text")).where("text is not null").withColumn("key", F.xxhash64("lang", "text"))
    spark = docs.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, known, found = -(-size // PART_BYTES) * 2, None, []
    for sizes in ((1,), (2,), (3,), (LONGEST - 1, LONGEST)):
        found.append(_frequent_runs(texts, sizes, known, parts, min_count))
        if sizes[-1] < LONGEST:
            known = spark.sparkContext.broadcast(_bitmap(found[-1].where("size > 0")))
    totals = small_side(found[0].where("size = 0").select("lang", F.col("f").alias("n")))
    counts = stored(_cut(texts, reduce(DataFrame.unionByName, found).where("size > 0").drop("lang")), "phrases")

    known = counts.select("lang", "phrase", "f")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1))).withColumn(
        "head", F.expr("substring_index(phrase, ' ', cast(k as int))")).withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
              .join(known.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"]).join(totals, "lang")
              .withColumn("score", F.expr("cast(1000 as decimal(4, 0)) * a * n div (cast(l as decimal(19, 0)) * r)")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 2)
    words = phrases.where("size > 2").withColumn("words", F.split("phrase", " ")).withColumn("start", F.explode(starts)).withColumn(
        "length", F.explode(F.sequence(F.lit(2).cast("long"), F.least(F.col("size") - F.col("start"), F.col("size") - 1))))
    within = words.select("lang", F.array_join(F.slice("words", (F.col("start") + 1).cast("int"), F.col("length").cast("int")), " ").alias("phrase"), F.col("a").alias("longer"))
    covered = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = best.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    place = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return own.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(place).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
