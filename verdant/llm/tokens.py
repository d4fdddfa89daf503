"""Write a corpus as token ids, already in the random order in which training reads it.

Texts are tokenised and packed into sequences of equal length. A keyed permutation gives every
sequence its slot in the training order. Shards hold consecutive slots at a fixed stride, so a
reader finds any slot by arithmetic, reads on from there in sequence, and can resume anywhere.

A shard is a raw file of little-endian ids of two bytes (four for vocabularies over 65,536).
Each record is a sequence followed by one more id-sized mark. Read one with
``numpy.memmap(path, "<u2").reshape(-1, length + 1)[:, :length]``.
"""

from __future__ import annotations

import base64
import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.common import freed_shuffles, stored, with_value
from verdant.llm.wordhash import mixed

# Split pattern of the byte-level vocabularies. Only white space looks ahead; the other pieces are
# grouped, as the matcher is faster on a group without look-ahead.
PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
MARKS = {2: "\r\n", 4: "\r\n\r\n"}
ROUNDS = 2  # in which shards are written


class Tokenizer:
    """Byte-level BPE from the contents of a rank file (lines of base64 piece and rank).

    The id after the last rank ends a document and fills the last sequence.
    """

    def __init__(self, ranks: str):
        import tiktoken

        pieces = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=pieces, special_tokens={})
        self.end = max(pieces.values()) + 1
        self.kind = np.dtype("<u2" if self.end < 2**16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), self.kind)


_tokenizers: dict[int, Tokenizer] = {}


def _sequences(batches, ranks, length: int):
    """``ids, n_tokens, doc_ids`` of each sequence of one task, in order; batches have ``id, text``."""
    key = zlib.crc32(ranks.value.encode())
    tokenizer = _tokenizers.get(key) or _tokenizers.setdefault(key, Tokenizer(ranks.value))
    held, count, docs = [], 0, []
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if not text.is_valid or not len(text.as_buffer()):
                continue
            ids = np.append(tokenizer.encode(text.as_py()), tokenizer.kind.type(tokenizer.end))
            while len(ids):
                part, ids = ids[:length - count], ids[length - count:]
                held.append(part)
                docs.append(doc)
                count += len(part)
                if count == length:
                    yield np.concatenate(held), count, docs
                    held, count, docs = [], 0, []
    if count:
        yield np.concatenate([*held, np.full(length - count, tokenizer.end, tokenizer.kind)]), count, docs


def training_slots(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of ``0 .. total - 1`` that depends on ``key``, at the given places.

    A Feistel network permutes the next larger power of four; results beyond the range are
    permuted again until they fall into it.
    """
    half = np.uint64(max(1, ((max(total, 2) - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = np.array(index, np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for step in range(4):
            seed = mixed(np.array([key * 4 + step + 1], np.uint64))
            left, right = right, left ^ (mixed(right + seed) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def write_training_order(docs: DataFrame, folder: str, ranks: str, *, id_col: str = "doc_id", text_col: str = "text",
                         length: int = 1024, shard_sequences: int = 4096, key: int = 2024) -> DataFrame:
    """Write the shards to the new ``folder`` and return their index, one row per sequence.

    The index has ``slot, shard, n_tokens, doc_ids``: the place in the training order, the folder
    ``shard=<n>`` whose one file holds it, how many ids are not filling, and the documents it was
    packed from. Null and empty texts have no tokens; without any text no shard is written.
    Sequences are stored once, as each task packed them, so a task that runs again cannot change
    their number. ``ranks`` is the content of the vocabulary file.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = spark.sparkContext.broadcast(ranks)
    kinds = {"part": pa.int64(), "place": pa.int64(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64()), "ids": pa.binary()}

    def pack(batches):
        part, found = TaskContext.get().partitionId(), enumerate(_sequences(batches, shared, length))
        while rows := [(part, i, n, doc_ids, ids.tobytes()) for i, (ids, n, doc_ids) in islice(found, 1000)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))

    packed = stored(texts.mapInArrow(pack, "part long, place long, n_tokens long, doc_ids array<long>, ids binary"), "sequences", "zstd")
    # One number for each task that read the documents.
    starts, total = {}, 0
    for r in packed.groupBy("part").count().orderBy("part").collect():
        starts[r["part"]] = total
        total += r["count"]

    def place(batches, first: int = 0, end: int = total):
        for batch in batches:
            parts, places = (batch.column(i).to_numpy() for i in (0, 1))
            begin = np.array([starts[p] for p in parts.tolist()], np.int64)
            slots = training_slots(begin + places, total, key)
            here = pa.array((slots >= first) & (slots < end))
            yield pa.RecordBatch.from_arrays([pa.array(slots), *batch.columns[2:]], ["slot", *batch.schema.names[2:]]).filter(here)

    shard = F.floor(F.col("slot") / shard_sequences).alias("shard")
    width = 2 if len(ranks.splitlines()) < 2**16 else 4
    # Shards are written in a few rounds, so that only a part of the sequences is in the shuffle at once.
    per_round = max(1, -(-total // (shard_sequences * ROUNDS)))
    for first in range(0, max(total, 1), per_round * shard_sequences):
        def place_some(batches, first=first):
            yield from place(batches, first, first + per_round * shard_sequences)

        # Shard n goes to one task: slots are dealt by range, and no task gets two shards.
        with freed_shuffles(spark):
            (packed.select("part", "place", "ids").mapInArrow(place_some, "slot long, ids binary")
             .select("slot", F.col("ids").cast("string").alias("value"), shard)
             .repartitionById(per_round, F.col("shard").cast("int") % per_round).sortWithinPartitions("shard", "slot").drop("slot")
             .write.mode("append").partitionBy("shard").option("lineSep", MARKS[width]).text(folder))
    return packed.select("part", "place", "n_tokens", "doc_ids").mapInArrow(place, "slot long, n_tokens long, doc_ids array<long>").select(
        "slot", shard, "n_tokens", "doc_ids")


def read_shards(spark, folder: str, length: int = 1024, shard_sequences: int = 4096, width: int = 2) -> DataFrame:
    """``slot, ids`` of every sequence in the shards; ``ids`` are the raw little-endian bytes."""
    stride = (length + 1) * width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    starts = F.sequence(F.lit(0), (F.length("content") / stride).cast("int") - 1)
    # As a lambda's value the content is fetched once, not copied for each record.
    records = with_value(F.col("content"), lambda data: F.transform(starts, lambda i: F.substring(data, i * stride + 1, F.lit(length * width))))
    shard = F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("long").alias("shard")
    return files.select(shard, F.posexplode(records).alias("place", "ids")).select(
        (F.col("shard") * shard_sequences + F.col("place")).alias("slot"), "ids")
