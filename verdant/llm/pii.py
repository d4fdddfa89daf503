"""Find personal data and secrets in texts.

Well-formed addresses, card and phone numbers are found by their format. For everything less
regular, generous patterns propose spans, and gradient-boosted trees judge each from its format
and the words before it. A threshold calibrated on held-out examples selects what to redact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from verdant.llm.common import running_total, stored, with_value

# Formats that always count, in the order in which spans of equal start are listed. Repeats are
# possessive and a match starts only where a run starts (or the last match ended): the same
# matches as without, in time proportional to the text.
_LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Kinds that the trees decide on, with the patterns that propose them.
CANDIDATES = {
    "number": r"(?<![0-9])[+(]?[0-9][0-9()./\x20-]{5,}[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+",
}
# A stretch of digits may hold several numbers, so what looks like one telephone number is proposed too.
SHORTER = {"number": r"(?<![0-9+(])(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"}
KINDS = [*FORMATS, *CANDIDATES]
CONTEXT = 24  # characters before a span

CONTEXT_WORDS = {
    "says_phone": r"phone|tel|call|fax|mobile|cell",
    "says_card": r"card|visa|iban|account|payment",
    "says_id": r"ssn|social|passport|licen[cs]e no|tax id|born",
    "says_secret": r"token|secret|passw|api.?key|bearer|credential",
    "says_other": r"version|order|page|isbn|doi|price|total|since|until|commit|http|/$|item|year",
}
FEATURES = ["length", "digits", "letters", "capitals", "separators", "groups", "dots", "opens", "longest", "luhn", *CONTEXT_WORDS]


def find_spans(text: Column, pattern: str) -> Column:
    """All matches from left to right: array of ``start, end, match, before``, in code points.

    The pieces between the matches give the positions, so the text is read only twice.
    """
    gaps, hits = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = with_value(gaps, lambda g: F.transform(hits, lambda h, i: F.struct(h.alias("match"), F.get(g, i).alias("gap"))))

    def place(parts: Column) -> Column:
        starts = running_total(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["match"])))
        return F.zip_with(parts, starts, lambda p, s: F.struct(
            (s + F.length(p["gap"])).alias("start"), (s + F.length(p["gap"]) + F.length(p["match"])).alias("end"),
            p["match"].alias("match"), F.right(p["gap"], F.lit(CONTEXT)).alias("before")))

    found = F.when(F.size(hits) > 0, with_value(parts, place))
    return F.coalesce(found, F.array().cast("array<struct<start: bigint, end: bigint, match: string, before: string>>"))


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": ~F.exists(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", "").try_cast("bigint").isNull()
                        & (F.regexp_replace(p, "^0+", "") != "") | (F.coalesce(F.regexp_replace(p, "^0+", "").try_cast("bigint"), F.lit(0)) > 255)),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _without_formats(text: Column) -> Column:
    """The text with line ends in place of all well-formed data, so that every other character keeps its place."""
    def blanked(kind: str, text: Column) -> Column:
        return with_value(text, lambda t: F.when(t.rlike(FORMATS[kind]), blanks(kind, t)).otherwise(t))

    def blanks(kind: str, text: Column) -> Column:
        gaps, hits = F.split(text, FORMATS[kind]), F.regexp_extract_all(text, F.lit(FORMATS[kind]), F.lit(0))
        blank = F.transform(hits, lambda h: F.when(_valid(kind, h), F.repeat(F.lit("\n"), F.length(h))).otherwise(h))
        return F.array_join(F.flatten(F.zip_with(gaps, blank, lambda g, b: F.array(g, F.coalesce(b, F.lit(""))))), "")

    for kind in ("phone", "card", "ip", "email"):  # the widest first
        text = blanked(kind, text)
    return text


def _features(spans: DataFrame) -> DataFrame:
    """Format and context of each ``match, before`` as numbers."""
    m, before = F.col("match"), F.lower("before")
    digits = F.regexp_replace(m, "[^0-9]", "")
    groups = F.array_remove(F.split(m, "[^0-9A-Za-z]+"), "")
    values = {
        "length": F.length(m), "digits": F.length(digits), "letters": F.regexp_count(m, F.lit("[A-Za-z]")),
        "capitals": F.regexp_count(m, F.lit("[A-Z]")), "separators": F.regexp_count(m, F.lit("[ ()./-]")), "groups": F.size(groups),
        "dots": F.regexp_count(m, F.lit("[./]")), "opens": m.rlike(r"^[+(]"),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "luhn": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        **{name: before.rlike(words) for name, words in CONTEXT_WORDS.items()},
    }
    return spans.select("*", *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in values.items()])


def example_spans(spark: SparkSession, n: int = 6000) -> DataFrame:
    """Made-up labelled spans: ``match, before, label``, as many for each pattern below.

    In a pattern, ``9`` stands for any digit, ``x`` for a hexadecimal one and ``a`` for a letter.
    """
    private = [("call me at ", "(999) 999-9999"), ("phone: ", "999-999-9999"), ("tel ", "0099 99 9999999"), (" ", "(999) 999-9999"),
               ("my ssn is ", "999-99-9999"), ("card number ", "9999 9999 9999 9999"), ("visa ", "9999999999999999"),
               (" in the ", "9999999999999999"), ("account ", "99999999999"), ('token = "', "x" * 40), ("api_key: ", "x" * 32),
               ("password=", "aa99aa9aaa99aa9a9a"), ("secret ", "aaa9" * 6), ("bearer ", "a9xa" * 10), (' = "', "x" * 40)]
    public = [("since ", "1999-09-09"), ("version ", "99.9.99.9999"), ("order ", "99999999"), ("pages ", "1999-1999"), ("isbn ", "999-9-99-999999-9"),
              (" on ", "99/99/1999"), ("price ", "9 999 999"), ("in the years ", "1999 1999"), ("doi ", "99.9999/999999"), ("commit ", "x" * 40),
              ("http://a.example/", "aaaaaaaa-aaaaaaaa-999"), (" the ", "aaaaaaaaaaaaaaaaaaaa"), (" a ", "aaaaaaa-aaaaaa-aaaaaa"),
              (" ", "=" * 24), (" ", "-" * 20), ("item ", "9999999"), ("total ", "99.999.999")]
    shapes = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(p).alias("shape"), F.lit(float(y)).alias("label"))
                       for y, group in ((1, private), (0, public)) for b, p in group])
    noise = F.sha2(F.col("id").cast("string"), 512)

    def character(c: Column, i: Column) -> Column:
        h = F.conv(F.substring(noise, i % 120 + 1, F.lit(4)), 16, 10).cast("int")
        return (F.when(c == "9", (h % 10).cast("string")).when(c == "x", F.lower(F.hex(h % 16)))
                .when(c == "a", F.char(h % 26 + 97)).otherwise(c))

    picked = spark.range(0, n, 1, 1).withColumn("s", F.get(shapes, (F.col("id") % F.size(shapes)).cast("int")))
    return picked.select("id", F.array_join(F.transform(F.split("s.shape", ""), character), "").alias("match"), "s.before", "s.label")


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the probability from which a span is redacted."""

    trees: GBTClassificationModel
    threshold: float

    def score(self, spans: DataFrame) -> DataFrame:
        """Add ``probability`` to rows of ``match, before``."""
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_features(spans))
        return self.trees.transform(rows).withColumn("probability", vector_to_array("probability")[1]).drop(
            *FEATURES, "features", "rawPrediction", "prediction")


def fit_span_model(examples: DataFrame, precision: float = 0.97) -> SpanModel:
    """Fit on three quarters of the examples; the rest sets the lowest threshold of the given precision."""
    held = F.pmod(F.xxhash64("match"), F.lit(4)) == 0
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_features(examples))
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=7, stepSize=0.3).fit(rows.where(~held).coalesce(1))
    scored = SpanModel(trees, 0.5).score(examples.where(held))
    steps = [i / 20 for i in range(6, 20)]
    hits = scored.agg(*[F.avg(F.when(F.col("probability") >= t, F.col("label"))).alias(f"t{i}") for i, t in enumerate(steps)]).first()
    return SpanModel(trees, next((t for i, t in enumerate(steps) if (hits[i] or 0) >= precision), steps[-1]))


def find_personal_data(docs: DataFrame, model: SpanModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans to redact in every document: ``doc_id, formats, spans``, one row per input row.

    Both are arrays of ``start, kind, end`` (kinds by their place in KINDS) sorted by start and kind, in code
    points, ends excluded. ``formats`` has the well-formed data, ``spans`` those and what the
    trees select elsewhere. Null text counts as empty.
    """
    text = F.col("t")
    hints = {"email": text.contains("@"), "phone": text.contains("+")}

    def matches(kind: str, pattern: str, text: Column = text) -> Column:
        empty = F.array().cast("array<struct<start: bigint, end: bigint, match: string, before: string>>")
        return F.when(hints.get(kind, text.rlike("[0-9]") if kind != "secret" else F.lit(True)), find_spans(text, pattern)).otherwise(empty)

    none = F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")

    def placed(kind: str, found: Column) -> Column:
        return F.transform(F.filter(found, lambda s: _valid(kind, s["match"])),
                           lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    texts = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
        .select("row", "doc_id", "t", F.array_sort(F.concat(*[F.coalesce(placed(k, matches(k, p)), none) for k, p in FORMATS.items()])).alias("formats"))
        .withColumn("rest", F.when(F.size("formats") > 0, _without_formats(text)).otherwise(text))
        .select("row", "doc_id", "formats", *[matches(k, p, F.col("rest")).alias(k) for k, p in CANDIDATES.items()],
                *[matches(k, p, F.col("rest")).alias(f"shorter_{k}") for k, p in SHORTER.items()]), "spans")
    proposed = None
    for name, kind in [*((k, k) for k in CANDIDATES), *((f"shorter_{k}", k) for k in SHORTER)]:
        rows = texts.where(F.size(name) > 0).select("row", F.lit(KINDS.index(kind)).alias("kind"), F.inline(name))
        proposed = rows if proposed is None else proposed.unionByName(rows)
    chosen = model.score(proposed).where(F.col("probability") >= model.threshold).select("row", "start", "kind", "end")

    # Of chosen spans that overlap, the first counts, and then the next that it leaves free. Only
    # spans that count block others, so each group of overlapping ones is gone through in order.
    before = W.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(W.unboundedPreceding, -1)
    groups = (chosen.distinct().withColumn("apart", F.coalesce(F.max("end").over(before), F.lit(0)) <= F.col("start"))
              .withColumn("group", F.sum(F.col("apart").cast("int")).over(before.rowsBetween(W.unboundedPreceding, W.currentRow)))
              .groupBy("row", "group").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("found")))
    counted = F.aggregate("found", none, lambda out, s: F.when(
        F.coalesce(F.try_element_at(out, F.lit(-1))["end"], F.lit(0)) <= s["start"],
        F.concat(out, F.array(F.struct(s["start"], s["kind"], s["end"])))).otherwise(out))
    more = groups.select("row", counted.alias("counted")).groupBy("row").agg(F.flatten(F.collect_list("counted")).alias("more"))
    return texts.join(more, "row", "left").select(
        "doc_id", "formats", F.when(F.col("more").isNull(), F.col("formats")).otherwise(F.array_sort(F.concat("formats", "more"))).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
