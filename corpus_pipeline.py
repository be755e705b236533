"""From raw documents to packed training sequences.

The stages drop documents of low quality, keep one of each group of near-identical texts, remove
passages that earlier documents already have, repeat small sources to their target weights, and pack
what is left into sequences. Each stage reads what the one before it has written.

Every stage takes any row. NULL texts count as empty; rows with equal texts or a shared doc_id are texts of
their own; an empty table gives an empty result; further columns come through to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.line_quality import ACCEPT, fit_quality, score_documents
from velolake.llm.ngram_join import keep_one_per_group
from velolake.llm.sequence_packing import pack_documents
from velolake.llm.source_mixing import mix_sources
from velolake.llm.substring_dedup import remove_repeated_lines
from velolake.session import checkpoint_dir, run_label


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, as learned from the quality labels; all of them without labels."""
    field = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, field).where(F.col("score") >= ACCEPT).drop("score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences: the smallest doc_id.

    Texts without words, NULL ones too, have no group and all stay.
    """
    return keep_one_per_group(docs, words=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines and passages that occur earlier, by doc_id; those that have nothing else go."""
    cleaned = remove_repeated_lines(docs)
    left = cleaned.where((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.drop("removed").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of several lengths, each with the pieces of documents in it."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the packed sequences.

    Results between stages are Parquet tables in a new folder under the shared checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark)}/{run_label('corpus')}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
