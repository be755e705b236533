"""Quality of documents, from the lines they are made of.

A linear-chain conditional random field gives every line its chance of being good, looking also at
the lines around it. A document's score is the mean of those chances, weighted by line length and
calibrated on labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.line_crf import SAMPLE_DOCUMENTS, Chains, LineField, fit_on_labels, length_weighted, line_features, with_neighbours
from velolake.llm.text_arrays import TextArrays, row_chunks

ACCEPT = 0.3


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, kept out of fitting so that scores can be judged on them. A NULL id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every document; all other columns stay.

    Each whole text is scored. An empty or NULL text counts as one blank line. Without a fitted
    field every document gets 0.5. Column ``score`` of the input is replaced.
    """
    docs = docs.drop("score")
    if field is None:
        return docs.withColumn("score", F.lit(0.5))

    def scored(batches):
        for part in row_chunks(batches, "text"):
            texts = TextArrays(part.column("text"))
            own, chars, doc = line_features(texts)
            good, _ = field.marginals(with_neighbours(own, doc), Chains(doc, len(texts)))
            score = field.score(length_weighted(good, chars, doc, len(texts)))
            yield part.append_column("score", pa.array(score.astype(np.float64)))

    return docs.mapInArrow(scored, docs.select("*", F.lit(0.5).alias("score")).schema)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LineField | None:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    return fit_on_labels(docs, labels.where(~held_out(F.col("doc_id"))), sample_documents)


def run_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: whether it was held out of fitting, its score, and 1 if it is good enough to keep."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    field = fit_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = score_documents(docs, field)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= ACCEPT, 1).otherwise(0).alias("predicted"),
    )
