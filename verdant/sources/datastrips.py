"""Geolocation refinement flags read from datastrip XML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.sources.catalog import datastrip_href

# Fallback labels of the refinement check.
METADATA_NOT_FOUND = "Metadata Not Found"
FETCH_FAILED = "Fetch Failed"
NOT_FOUND = "Not Found"
REFINED = "REFINED"

_OUTER = "outer_element"
_FIRST_REFINING = "(//Geometric_Info/Image_Refining)[1]"


def document_flags(docs: DataFrame) -> DataFrame:
    """Per document href: whether it is well-formed and its first refining flag.

    Well-formedness is tested with a permissive ``from_xml`` parse so that a broken
    document becomes a value, not a failed job; XPath only runs on well-formed text. The
    parser stops after the first element, so the text is wrapped in an outer one, which must
    then hold a single element and no text of its own. A document type declaration can't stand
    inside an element, so it is taken out first.
    """
    body = F.regexp_replace(F.regexp_replace("xml", r"^\uFEFF", ""), r"^<\?xml[^>]*\?>", "")
    body = F.regexp_replace(body, r"^((?:\s|<!--(?s:.*?)-->)*)<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>", "$1")
    docs = docs.select("href", F.when(~body.rlike(f"</?{_OUTER}"), F.concat(F.lit(f"<{_OUTER}>"), body, F.lit(f"</{_OUTER}>"))).alias("xml"))
    parsed = F.from_xml("xml", "_corrupt string",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    alone = F.expr(f"xpath_boolean(xml, 'count(/{_OUTER}/*) = 1 and not(/{_OUTER}/text()[normalize-space()])')")
    well_formed = F.when(F.col("xml").isNull() | parsed["_corrupt"].isNotNull(), False).otherwise(alone)
    has_flag = F.expr(f"xpath_boolean(xml, 'boolean({_FIRST_REFINING}/@flag)')")
    flag = F.expr(f"xpath_string(xml, '{_FIRST_REFINING}/@flag')")
    return docs.select(
        "href",
        F.when(~well_formed, F.lit(FETCH_FAILED))
        .when(has_flag, flag)
        .otherwise(F.lit(NOT_FOUND)).alias("doc_status"),
    )


def refinement_status(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Each scene's refinement status from its own datastrip document.

    Columns: scene_id, status, refined. Scenes without a datastrip asset are
    'Metadata Not Found'; a missing or malformed document is 'Fetch Failed'.
    """
    scenes = entries.select("scene_id", datastrip_href("assets").alias("href"))
    flags = document_flags(docs.dropDuplicates(["href"]))
    joined = scenes.join(flags, "href", "left")
    status = (F.when(F.col("href").isNull(), F.lit(METADATA_NOT_FOUND))
              .when(F.col("doc_status").isNull(), F.lit(FETCH_FAILED))
              .otherwise(F.col("doc_status")))
    return joined.select("scene_id", status.alias("status"),
                         (status == F.lit(REFINED)).alias("refined"))
