"""Finds texts that are a known licence, by the digest of their canonical form.

The canonical form has no case, punctuation, copyright lines or titles of the licence's holder, and
one spelling for words that have several. Whole texts are compared, and each line of a text as a text
of its own, which finds notices such as "Released under the MIT License." in longer documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.licence_texts import EQUIVALENT_SPELLINGS, LICENCE_DIGESTS, LICENCE_TEXTS

#: every known text has one of these, so a unit without any cannot match
SIGNAL_WORDS = r"(?i)licen[cs]e|reserved|permission|permitted"
#: a line with a holder and a year, or the place for them, and the reservation that may follow it
COPYRIGHT_LINE = (
    r"(?im)^[\s#*/;-]*(copyright|\(c\)|©)[^\n]*(\b\d{4}\b|[\[{<](yyyy|year)[\]}>])[^\n]*$"
    r"(\s*^[\s#*/;-]*all rights reserved[.\s]*$)?"
)
RESERVED = "LicenseRef-all-rights-reserved"


def canonical_licence(text: Column) -> Column:
    """The text as it is compared: lower-case words with single spaces, without copyright lines."""
    text = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{spelling}\b", usual)
    return text


def known_licences(spark: SparkSession, texts: dict[str, list[str]] = LICENCE_TEXTS, digests: dict[str, list[str]] = LICENCE_DIGESTS) -> DataFrame:
    """(digest, licence) of each known text, with and without its title line, and of the long texts known by digest."""
    entries = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, versions in texts.items() for text in versions]
    rows = spark.range(1).select(F.inline(F.array(*entries)))
    untitled = rows.where("instr(text, '\n\n') > 0").select("licence", F.expr("substr(text, instr(text, '\n\n') + 2)").alias("text"))
    known = rows.unionByName(untitled).select(F.sha2(canonical_licence(F.col("text")), 256).alias("digest"), "licence")
    long = [F.struct(F.lit(digest).alias("digest"), F.lit(name).alias("licence")) for name, versions in digests.items() for digest in versions]
    return (known.unionByName(spark.range(1).select(F.inline(F.array(*long)))) if long else known).distinct()


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per doc_id: ``text_licence`` if the whole text is a known one, and ``notices``, the licences its lines name.

    ``known`` holds one small row per licence text; Spark broadcasts it as long as it is small. Texts without any match, NULL and
    empty ones have a NULL licence and no notices. Rows that share a doc_id are taken together.
    """
    signal = docs.where(F.col("text").rlike(SIGNAL_WORDS))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(SIGNAL_WORDS)), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("unit")))
    units = signal.select("doc_id", F.inline(F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("unit"))), lines)))
    matches = units.select("doc_id", "whole", F.sha2(canonical_licence(F.col("unit")), 256).alias("digest")).join(known, "digest")
    found = matches.groupBy(F.col("doc_id").alias("_id")).agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"), F.sort_array(F.collect_set("licence")).alias("notices")
    )
    # the reservation beside a copyright line does not limit the licence that follows
    licensed = F.col("text_licence").isNotNull() & (F.col("text_licence") != RESERVED)
    found = found.withColumn("notices", F.when(licensed, F.array_remove("notices", RESERVED)).otherwise(F.col("notices")))
    ids = docs.select("doc_id").distinct()
    return ids.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "text_licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def run_document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the licence that it is, if any, and those that its lines name."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return scan_licences(docs, known_licences(spark))
