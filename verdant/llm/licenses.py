"""Find licence notices: an exact containment join of text blocks with licence templates.

Fixed phrases give certain labels. Notices that are reworded, cut or reordered are found by
their words: a block of text matches a template when it contains at least a given share of the
template's distinct words. Words are ordered by their frequency in the corpus, the rarest
first. A block that matches must then share one of the first few words of the template, so
the join looks at those alone and loses no match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.common import NON_ALNUM, ascii_lower, split_words, stored

# Phrases that give a label wherever their words stand together.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Usual licence notices, by the label they give.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
            " public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files the software to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
)

HALF_BLOCK = 64  # words, or those of the longest template; a text of up to so many lies within one block of twice the length


def _phrase_at(words: Column, word: Column, i: Column, phrase: str) -> Column:
    first, *more = phrase.split()
    found = word == first
    for k, w in enumerate(more, 1):
        found = found & (F.get(words, i + k) == w)
    return found


def _template_rows(spark: SparkSession, templates, order: list[str], containment: float) -> DataFrame:
    """One row per template and prefix word: ``word`` (its rank), ``place``, ``ranks``, ``need``, ``label``."""
    rows = []
    for label, text in templates:
        ranks = sorted(order.index(w) for w in set(text.split()))
        need = math.ceil(containment * len(ranks) - 1e-9)
        rows += [F.struct(F.lit(r).alias("word"), F.lit(i).alias("place"), F.array(*map(F.lit, ranks)).alias("ranks"),
                          F.lit(need).alias("need"), F.lit(label).alias("label"))
                 for i, r in enumerate(ranks[:len(ranks) - need + 1])]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES, templates=TEMPLATES,
                  containment: float = 0.9) -> DataFrame:
    """Licence labels of every document, one row per input row.

    Returns ``doc_id, n_words, places`` (word positions of the phrases, from 0), ``phrase_labels``,
    ``labels`` (those and the templates', sorted) and ``score``, the largest share of a template's
    words found in one block, 1 for a phrase. Null text counts as empty. Templates are parameters, whose
    words bound the table that the join broadcasts.
    """
    half = max(HALF_BLOCK, *(len(text.split()) for _, text in templates))
    vocabulary = sorted({w for _, text in templates for w in text.split()})
    words = F.col("words")
    halves = F.transform(F.sequence(F.lit(0), F.size(words), F.lit(half)),
                         lambda s: F.array_distinct(F.filter(F.slice(words, s + 1, half), lambda w: w.isin(*vocabulary))))
    found = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*[p.split()[0] for p, _ in phrases]), F.coalesce(*[
        F.when(_phrase_at(words, w, i, p), F.struct(i.cast("bigint").alias("start"), F.lit(label).alias("label")))
        for p, label in phrases]))), lambda x: x.isNotNull())
    texts = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                    split_words(ascii_lower(F.col(text_col)), NON_ALNUM).alias("words"))
        .select("row", "doc_id", F.size(words).cast("bigint").alias("n_words"), found.alias("found"), halves.alias("halves")),
        "licence-words")
    blocks = texts.select("row", F.explode(F.transform(
        "halves", lambda h, i: F.array_union(h, F.coalesce(F.get("halves", i + 1), F.array().cast("array<string>"))))).alias("block")
    ).where(F.size("block") > 0)

    # One count for each word of the templates, whatever the size of the corpus.
    counts = {r["word"]: r["count"] for r in blocks.select(F.explode("block").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    wanted = F.broadcast(_template_rows(docs.sparkSession, templates, order, containment))
    ranks = F.sort_array(F.transform("block", lambda w: F.array_position(F.array(*map(F.lit, order)), w).cast("int") - 1))
    shared = F.size(F.array_intersect("block", "ranks"))
    left_of = F.least("at", "place")
    right_of = F.least(F.size("block") - 1 - F.col("at"), F.size("ranks") - 1 - F.col("place"))
    matches = (blocks.select("row", ranks.alias("block")).select("row", "block", F.posexplode("block").alias("at", "word"))
               .join(wanted, "word")
               .where((F.size("block") >= F.col("need")) & (left_of + right_of + 1 >= F.col("need")) & (shared >= F.col("need")))
               .groupBy("row").agg(F.collect_set("label").alias("template_labels"), F.max(shared / F.size("ranks")).alias("part")))
    none = F.array().cast("array<string>")
    phrase_labels = F.array_sort(F.array_distinct("found.label"))
    return texts.drop("halves").join(matches, "row", "left").select(
        "doc_id", "n_words", F.col("found.start").alias("places"), phrase_labels.alias("phrase_labels"),
        F.array_sort(F.array_union(phrase_labels, F.coalesce("template_labels", none))).alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("part", F.lit(0.0))).alias("score"))
