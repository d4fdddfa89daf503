"""Filter captures by dated address lists: each against the entries active when it was fetched.

A list changes over time. Its dated entries become intervals of validity, and a capture is
matched by all entries for its host, a parent domain or a folder that were active then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

from verdant.functions.joins import small_side
from verdant.llm.common import stored


def entry_pattern(entry: Column) -> Column:
    """``host`` or ``host/folder/...`` of a list entry as people write them; null if it can't be used.

    Case, scheme, user, port, a leading ``*.`` and slashes at the end make no difference. Entries without
    a host and those with a query or fragment, which no folder can express, are unusable.
    """
    text = F.regexp_replace(F.lower(F.trim(entry)), r"^([a-z][a-z0-9+.-]*:)?//", "")
    host = F.regexp_extract(text, r"^(?:[^/?#@]*@)?(?:\*?\.)?([^/?#:@*\s]+?)\.?(?::[0-9]*)?(?:/[^?#]*)?$", 1)
    folders = F.array_remove(F.split(F.regexp_extract(text, r"^[^/]*(.*)$", 1), "/"), "")
    return F.when(host != "", F.concat_ws("/", host, folders))


def unusable_entries(entries: DataFrame) -> DataFrame:
    """The list entries that match no address whatever, as they came."""
    return entries.where(entry_pattern(F.col("pattern")).isNull() | F.col("changed_at").isNull() | F.col("active").isNull())


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list, pattern, since, until`` from dated changes ``list, pattern, active, changed_at``.

    ``until`` is excluded, and null while the entry stays active. Of changes at one time the
    removal counts. Repeated changes alter nothing; :func:`unusable_entries` lists those that are ignored.
    Patterns are hosts, domains or host and folder (:func:`entry_pattern`).
    """
    same = W.partitionBy("list", "pattern").orderBy("changed_at")
    changes = (entries.select("list", entry_pattern(F.col("pattern")).alias("pattern"), "active", "changed_at")
               .where("pattern is not null and changed_at is not null and active is not null")
               .groupBy("list", "pattern", "changed_at").agg(F.min("active").alias("active")))
    turns = changes.withColumn("was", F.lag("active", 1, False).over(same)).where("active != was")
    return (turns.withColumn("until", F.lead("changed_at").over(same)).where("active")
            .select("list", "pattern", F.col("changed_at").alias("since"), "until"))


def address_patterns(url: Column, shapes: list[tuple[int, int]]) -> Column:
    """All patterns that cover an address: its host or a parent domain, alone or with its first folders.

    ``shapes`` says how many labels and folders patterns have; others are left out, so that a key
    such as ``com``, which nearly all addresses share, appears only if a list has an entry of one label.
    """
    address = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)", 1)
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    labels = F.split(F.regexp_replace(address, r"\.$", ""), r"\.")
    folders = F.array_remove(F.split(F.lower(path), "/"), "")
    kinds = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(depth).alias("folders")) for n, depth in shapes]) if shapes else (
        F.array().cast("array<struct<labels:int,folders:int>>"))
    fitting = F.filter(kinds, lambda k: (k["labels"] <= F.size(labels)) & (k["folders"] <= F.size(folders)))
    patterns = F.transform(fitting, lambda k: F.concat_ws(
        "/", F.array_join(F.slice(labels, F.size(labels) - k["labels"] + 1, k["labels"]), "."), F.slice(folders, F.lit(1), k["folders"])))
    return F.when(address == "", F.array().cast("array<string>")).otherwise(patterns)


def match_lists(captures: DataFrame, entries: DataFrame, *, id_col: str, url_col: str, time_col: str) -> DataFrame:
    """``id, url, fetched_at, lists, patterns`` of every capture: what was active for it at its time.

    One row per input row; both arrays are sorted, and empty where nothing matches or the
    address or time is null. All intervals of a pattern travel as one row, so a busy host joins
    each capture with one row, however often its entry changed.
    """
    intervals = stored(validity_intervals(entries).groupBy("pattern").agg(
        F.collect_list(F.struct("list", "since", "until")).alias("periods")), "list-intervals")
    rows = stored(captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                                  F.col(time_col).alias("fetched_at")), "captures")
    # A few numbers, however many entries there are: a host has at most 127 labels, and most paths few folders.
    counts = intervals.select(F.size(F.split(F.substring_index("pattern", "/", 1), r"\.")).alias("labels"),
                              F.regexp_count("pattern", F.lit("/")).alias("folders"))
    shapes = sorted(tuple(r) for r in counts.distinct().collect())
    keys = rows.select("row", "fetched_at", F.explode(address_patterns(F.col("url"), shapes)).alias("pattern"))
    active = F.filter("periods", lambda p: (p["since"] <= F.col("fetched_at")) & (p["until"].isNull() | (F.col("fetched_at") < p["until"])))
    found = (keys.join(small_side(intervals), "pattern").withColumn("periods", active).where(F.size("periods") > 0)
             .groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("periods.list")))).alias("lists"),
                                 F.array_sort(F.collect_set("pattern")).alias("patterns")))
    none = F.array().cast("array<string>")
    return rows.join(found, "row", "left").select("id", "url", "fetched_at", F.coalesce("lists", none).alias("lists"),
                                                  F.coalesce("patterns", none).alias("patterns"))
