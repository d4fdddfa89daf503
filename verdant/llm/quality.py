"""Text quality by weak supervision.

Simple rules vote for good or bad text, or abstain. No rule decides alone: expectation
maximisation estimates from the agreement of the votes how accurate each rule is, and a
document is kept when its posterior probability of being good is high enough.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.common import SPACED_WORD, WHITE_SPACE, split_words, stored, with_value

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains (SQL conditions)."""

    name: str
    bad: str
    good: str


# Conditions over the columns of text_measures. Between the two conditions a rule abstains.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("repeated_words", "n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.15 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.1 * n_lines"),
    Rule("line_length", "n_words < 3 * n_lines", "n_words >= 5 * n_lines"),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals <= 0.1 * word_chars"),
    Rule("letters", "n_letters < 0.9 * word_chars", "n_letters >= 0.93 * word_chars"),
    Rule("symbol_spread", "n_symbols > 0.02 * word_chars", "n_symbols <= 0.005 * word_chars"),
)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in runs of three words that occur at least twice in the array.

    Each run becomes one number, a hash whose low bits hold the run's position. Sorting brings
    equal runs together, so the work grows little faster than the text.
    """
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    high_bits = -F.pow(2, F.ceil(F.log2(F.size(words) + 1))).cast("bigint")

    def repeated(found: Column, high: Column) -> Column:
        return F.filter(found, lambda x, j: (x.bitwiseXOR(F.get(found, j + 1)).bitwiseAND(high) == 0)
                        | (x.bitwiseXOR(F.get(found, j - 1)).bitwiseAND(high) == 0))

    def covered(hashes: Column, high: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda x, i: x.bitwiseAND(high).bitwiseOR(i.cast("bigint"))))
        starts = F.transform(with_value(packed, lambda found: repeated(found, high)), lambda x: x.bitwiseAND(F.bitwise_not(high)))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    return F.when(F.size(words) <= 3, 0).otherwise(with_value(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(with_value(high_bits, lambda high: covered(h, high)))))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules judge, one row per input row. Null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(SPACED_WORD))
    return (docs.select(F.col(id_col).alias("doc_id"), text.alias("t"))
            .select("doc_id", "t", split_words(F.col("t"), WHITE_SPACE).alias("words"), lines.alias("lines"))
            .select("doc_id", *[c.cast("bigint").alias(name) for name, c in {
                "n_words": F.size("words"),
                "word_chars": F.length(F.array_join("words", "")),
                "n_symbols": F.regexp_count("t", F.lit(SYMBOLS)),
                "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
                "n_repeat_words": repeated_window_words(F.col("words")),
                "n_lines": F.size("lines"),
                "n_letters": F.length(F.regexp_replace("t", r"\P{L}+", "")),
                "n_capitals": F.regexp_count("t", F.lit(r"\p{Lu}")),
            }.items()]))


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and each rule's accuracy on good and on bad ones where it votes."""

    prior: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def posterior(self) -> Column:
        """Probability that a document is good, from its ``vote_<rule>`` columns."""
        log_odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, good in self.on_good.items():
            bad = self.on_bad[name]
            log_odds = log_odds + (F.when(F.col(f"vote_{name}") == 1, math.log(good / (1 - bad)))
                                   .when(F.col(f"vote_{name}") == -1, math.log((1 - good) / bad)).otherwise(0.0))
        return 1 / (1 + F.exp(-log_odds))


def add_votes(measures: DataFrame, rules=RULES) -> DataFrame:
    """Add one column per rule: 1 for good, -1 for bad, 0 where it abstains."""
    return measures.select("*", *[F.when(F.expr(r.bad), -1).when(F.expr(r.good), 1).otherwise(0).alias(f"vote_{r.name}")
                                  for r in rules])


def fit_label_model(voted: DataFrame, rules=RULES, max_rounds: int = 20, tolerance: float = 2e-3) -> LabelModel:
    """Estimate the prior and the accuracies from all votes, without labels.

    The rows are first counted by pattern of votes. There are at most 3 ** len(rules) patterns,
    so each round of estimation reads a table of fixed size. A rule is held to be right on most
    good documents, and a bad document to draw some bad votes, which tells the two classes
    apart. Without any vote the model keeps its first guess.
    """
    names = [r.name for r in rules]
    patterns = stored(voted.groupBy(*[f"vote_{n}" for n in names]).count().repartition(1), "vote-patterns")
    model = LabelModel(0.8, dict.fromkeys(names, 0.97), dict.fromkeys(names, 0.35))
    good, bad = F.col("count") * F.col("p"), F.col("count") * (1 - F.col("p"))
    for _ in range(max_rounds):
        sums = patterns.withColumn("p", model.posterior()).agg(
            F.sum("count").alias("n"), F.sum(good).alias("good"),
            *[F.sum(F.when(F.col(f"vote_{n}") == v, w)).alias(f"{k}_{n}") for n in names
              for k, v, w in (("good_up", 1, good), ("good_down", -1, good), ("bad_up", 1, bad), ("bad_down", -1, bad))]).first()
        if not sums["n"]:
            break

        def rate(right: str, wrong: str, least: float, guess: float) -> float:
            r, w = sums[right] or 0.0, sums[wrong] or 0.0
            return min(max((r + 10 * guess) / (r + w + 10), least), 0.998)

        new = LabelModel(min(max(sums["good"] / sums["n"], 0.05), 0.95),
                         {n: rate(f"good_up_{n}", f"good_down_{n}", 0.6, 0.97) for n in names},
                         {n: rate(f"bad_down_{n}", f"bad_up_{n}", 0.05, 0.35) for n in names})
        moved = max(abs(new.prior - model.prior), *[abs(a[n] - b[n]) for a, b in (
            (new.on_good, model.on_good), (new.on_bad, model.on_bad)) for n in names])
        model = new
        if moved < tolerance:
            break
    return model


def judge_quality(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rules=RULES,
                  threshold: float = 0.5) -> DataFrame:
    """Measures, votes, posterior and verdict of every document, one row per input row.

    ``base_failed`` marks texts under 50 words, null and empty ones included, and texts of
    which more than half the words lie in repeated runs of three. The rest is ``kept`` when
    the posterior reaches ``threshold``. An empty table gives an empty result.
    """
    voted = stored(add_votes(text_measures(docs, id_col, text_col), rules), "votes", "zstd")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    model = fit_label_model(voted.where(~failed), rules)
    return (voted.withColumn("quality", model.posterior()).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= threshold)))
