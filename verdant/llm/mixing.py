"""Mix sources to target weights by Sainte-Lague apportionment of equal-token blocks.

Each source's documents form streams in a seeded random order, cut into equal blocks of
tokens. A source of many tokens has many streams, one per shard, so no task ever holds a
large source whole. Within a shard, the sources compete for the shard's blocks: the next
block always goes to the highest quotient ``target / (2 * blocks so far + 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from verdant.functions.joins import small_side
from verdant.llm.common import SPACED_WORD, stored

WEIGHTS = (5, 2, 1)          # by source name in code point order, repeating
TOTAL_SHARE = 1.5            # tokens of the mix, relative to all tokens
MAX_REPEATS = 2              # no document is used more often than this


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, max_repeats=MAX_REPEATS) -> DataFrame:
    """One row per source: ``source, source_size, target`` from rows of ``source, size``.

    Sources share the mix by weight. None gets more than ``max_repeats`` times its size; what
    it cannot take goes to the others by weight. Sorted by the level at which each source is
    full, the common level follows from running sums, without iteration. A null source is a
    source of its own, the last in order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(max_repeats)
    by_level = W.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_level.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * total_share
    filled = F.coalesce(F.sum(full).over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))
    levels = totals.withColumn("weight", weight).withColumn("level", (budget - filled) / open_weight)
    reached = F.when(full / F.col("weight") >= F.col("level"), F.col("level"))
    level = F.first(reached, ignorenulls=True).over(everything)
    return levels.withColumn("common", level).select(
        "source", "source_size",
        F.when(F.col("common").isNull(), full).otherwise(F.least(full, F.col("common") * F.col("weight"))).alias("target"))


def block_quotas(streams: DataFrame, block_tokens: int) -> DataFrame:
    """Add ``blocks``, each stream's whole number of blocks, to rows of ``shard, source, wanted``.

    A shard of n sources has N blocks to give. The seats that a source wins even if N were n
    smaller are certain, and it wins none beyond those it would win if N were n larger, so
    only about 3n quotients a shard are ranked, however many blocks it has.
    """
    shard = W.partitionBy("shard")
    share = F.col("wanted") / F.col("all_wanted")
    bounds = (streams.withColumn("all_wanted", F.sum("wanted").over(shard)).withColumn("n", F.count(F.lit(1)).over(shard))
              .withColumn("seats", F.round(F.col("all_wanted") / block_tokens).cast("bigint"))
              .withColumn("sure", F.when((F.col("all_wanted") > 0) & (F.col("seats") > F.col("n")),
                                         F.floor(share * (F.col("seats") - F.col("n")) + 0.5)).otherwise(0).cast("bigint"))
              .withColumn("most", F.when(F.col("all_wanted") > 0, F.floor(share * (F.col("seats") + F.col("n")) + 0.5))
                          .otherwise(0).cast("bigint") + 1))
    contested = (bounds.withColumn("left", F.col("seats") - F.sum("sure").over(shard))
                 .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.greatest("most", F.col("sure") + 1)))))
    quotient = F.col("wanted") / (2 * F.col("seat") - 1)
    ranked = contested.withColumn("rank", F.row_number().over(
        shard.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "seat")))
    return ranked.groupBy("shard", "source").agg(
        (F.first("sure") + F.count_if((F.col("rank") <= F.col("left")) & (F.col("wanted") > 0))).alias("blocks"))


def mix_sources(docs: DataFrame, *, id_col="doc_id", text_col="text", source_col="source", seed=17, block_tokens=64,
                shard_tokens=250_000, weights=WEIGHTS, total_share=TOTAL_SHARE, max_repeats=MAX_REPEATS) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per input row: ``doc_id, size, source, source_size, target, taken``. A
    document's size is its number of words; null and empty texts have none and are never
    taken. A document at the edge of the chosen blocks is taken in part, from its start.
    Repeated ids are separate documents. Equal inputs, seeds and parameters give equal results.
    """
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(SPACED_WORD)), F.lit(0)).cast("bigint").alias("size")),
                   "mix-sizes")
    targets = stored(source_targets(sizes, weights, total_share, max_repeats), "mix-targets").withColumnRenamed("source", "s")
    shards = F.greatest(F.ceil(F.col("source_size") / shard_tokens), F.lit(1))
    placed = (sizes.join(small_side(targets), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
              .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
              .withColumn("shard", F.pmod(F.xxhash64("order", F.lit("shard")), shards)))
    stream = W.partitionBy("source", "shard").orderBy("order", "doc_id", "size")
    before = F.sum("size").over(stream.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("size")
    streams = placed.groupBy("shard", "source").agg(
        F.sum("size").alias("length"),
        F.coalesce(F.first("target") * F.sum("size") / F.first("source_size"), F.lit(0.0)).alias("wanted"))
    quotas = block_quotas(streams, block_tokens).join(
        streams.select("shard", F.col("source").alias("s"), "length"), "shard").where(F.col("source").eqNullSafe(F.col("s"))).drop("s")
    quota = quotas.select(F.col("shard").alias("k"), F.col("source").alias("s"), "length",
                          F.least(F.col("blocks") * block_tokens, F.col("length") * max_repeats).alias("take"))
    whole = F.when(F.col("length") > 0, F.floor(F.col("take") / F.col("length"))).otherwise(0)
    rest = F.col("take") - F.col("whole") * F.col("length")
    return (placed.withColumn("start", before)
            .join(quota, (F.col("shard") == F.col("k")) & F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("whole", whole)
            .withColumn("taken", (F.col("whole") * F.col("size")
                                  + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))).cast("bigint"))
            .select("doc_id", "size", "source", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time perhaps in part.

    ``docs`` has unique ``doc_id`` values and a ``text``; its columns are returned unchanged, but
    for the text of a part, which ends after the last word taken.
    """
    taken = stored(mix_sources(docs, **options).where("taken > 0").select("doc_id", "size", "taken"), "taken")
    rows = docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id") == F.col("doc_id")).withColumn(
        "time", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = (F.col("taken") - (F.col("time") - 1) * F.col("size")).cast("int")
    # Splitting before white space keeps every character, so a part is an exact prefix.
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(left >= F.col("size"), F.col("doc.text")).otherwise(F.array_join(F.slice(pieces, 1, left), ""))
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
