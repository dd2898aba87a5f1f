"""Licence scans by canonical digests.

Two copies of a licence differ in case, punctuation, line breaks, holders'
names and a few spellings.  With those levelled out, equal texts have equal
digests, and a hash join against the digests of known licences finds them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.known_licenses import NOTICES
from pitwall.llm.rows import Rows

# Spellings that licences treat as the same word.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
              "favour": "favor", "honour": "honor", "merchantibility": "merchantability", "non infringement": "noninfringement",
              "copyright owner": "copyright holder", "per cent": "percent", "https": "http"}
COPYRIGHT_LINE = r"(?im)^[ \t*#/;-]*(?:copyright|\(c\)|©|all rights reserved)[^\n]*$"


def canonical(text: Column) -> Column:
    """The words of a text as licences compare: no copyright lines, case,
    punctuation or line breaks, and one spelling for each word."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    out = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(out)


def digest(text: Column) -> Column:
    """The digest of a canonical text; null for one without words."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def known_digests(spark: SparkSession, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """``license`` and ``digest`` of every known text."""
    texts = [(name, text) for name, wordings in notices.items() for text in wordings]
    return spark.createDataFrame(texts, "license string, text string").select(
        "license", digest(F.col("text")).alias("digest")).distinct()


def scanned(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``licenses`` (sorted names) and ``whole_text`` (whether a
    document as a whole is a licence), a row for each document.

    A document's units are its whole text, its paragraphs and its lines; a
    unit counts only if all of it is a known text.  Null, empty and wordless
    texts have no licence.  Documents of equal id and text share their row's
    values; every input row gives a row.  An empty table gives an empty result.
    """
    rows = Rows(docs)
    keyed = rows.df.select(rows[doc_id].alias("l_id"), rows[text].alias("l_text")).withColumn("l_key", F.md5("l_text"))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("l_text").alias("unit")))
    # Lines and paragraphs say that they are under a licence somewhere; the others need no digest.
    parts = F.array_distinct(F.concat(F.split("l_text", r"\n"), F.split("l_text", r"\n[ \t\r]*\n")))
    hints = F.filter(parts, lambda p: p.rlike("(?i)licen[cs]|permission|spdx"))
    units = keyed.select("l_key", F.explode(F.concat(
        whole, F.transform(hints, lambda p: F.struct(F.lit(False).alias("whole"), p.alias("unit"))))).alias("u"))
    digests = units.select("l_key", "u.whole", digest(F.col("u.unit")).alias("digest"))
    found = (digests.join(known, "digest").groupBy("l_key")
             .agg(F.array_sort(F.collect_set("license")).alias("licenses"), F.max("whole").alias("whole_text")))
    return keyed.select("l_id", "l_key").join(found, "l_key", "left").select(
        F.col("l_id").alias(doc_id), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"))
