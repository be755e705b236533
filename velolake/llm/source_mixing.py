"""Mixes sources so that small ones are seen more often than their size alone would have it.

Each source's share of all words is raised to an exponent (a temperature) and normalised. The exponent
is found by bisection: the flattest mix that repeats no source more than allowed, or the one whose
weights reach a given entropy. Weights become budgets. A source's documents lie in blocks; it is read
in passes, each going through the blocks in a new order, until its budget is spent.

The budget is large enough that every document is read at least once.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.llm.columns import keeps_input_columns
from velolake.llm.saved import saved

MAX_PASSES = 2.0
BLOCKS = 128


def _entropy(sizes: dict[float, int], exponent: float) -> float:
    """Of the weights, from 0 (one source only) to 1 (all equal). ``sizes``: how many sources have each size."""
    high = max(sizes)
    parts = {size: exp(exponent * log(size / high)) for size in sizes}
    total = sum(parts[size] * count for size, count in sizes.items())
    return -sum(count * parts[size] / total * log(parts[size] / total) for size, count in sizes.items() if parts[size]) / log(sum(sizes.values()))


def find_exponent(sizes: dict[float, int], max_passes: float = MAX_PASSES, target_entropy: float | None = None) -> float:
    """The exponent between 0 (all sources equal) and 1 (by size) that meets the target.

    With ``target_entropy`` (share of the largest possible), the largest exponent that reaches it; else
    the smallest that repeats no source more than ``max_passes`` times.
    """
    sizes = {size: count for size, count in sizes.items() if size > 0}
    if len(sizes) < 2:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        if target_entropy is None:
            too_flat = exp((1 - middle) * log(max(sizes) / min(sizes))) > max_passes
        else:
            too_flat = _entropy(sizes, middle) >= target_entropy
        low, high = (middle, high) if too_flat else (low, middle)
    return high if target_entropy is None else low


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_schedule(blocks: DataFrame, max_passes: float = MAX_PASSES, target_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """From words per (_source, _block) to one row per reading of a block: (_source, _block, pass, place).

    Passes count from 1. ``place`` orders the blocks of a pass. A last pass that the budget does not
    cover ends with the block nearest to it.
    """
    sources = blocks.groupBy("_source").agg(F.sum("_words").alias("_total"))
    # numbers only: how many sources have each size
    sizes = {float(r._total): r["count"] for r in sources.groupBy("_total").count().collect()}
    exponent = find_exponent(sizes, max_passes, target_entropy)
    largest = max(sizes, default=0.0) or 1.0
    passes = F.when(F.col("_total") > 0, F.pow(F.col("_total") / F.lit(largest), F.lit(exponent - 1))).otherwise(1.0)
    budgets = sources.withColumn("_passes", passes)
    read = (
        blocks.join(budgets, "_source")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil(F.round("_passes", 6)).cast("int"))))
        .withColumn("_order", F.xxhash64(F.lit(seed), "pass", "_source", "_block"))
    )
    so_far = Window.partitionBy("_source", "pass").orderBy("_order", "_block")
    return (
        read.withColumn("_read", F.sum("_words").over(so_far) - F.col("_words") / 2).withColumn("place", F.row_number().over(so_far))
        .where(F.col("_read") <= (F.col("_passes") - F.col("pass") + 1) * F.col("_total") + F.lit(1e-6) * F.col("_total"))
        .select("_source", "_block", "pass", "place")
    )


@keeps_input_columns
def mix_sources(docs: DataFrame, max_passes: float = MAX_PASSES, target_entropy: float | None = None, blocks: int = BLOCKS, seed: int = 0) -> DataFrame:
    """Every reading of every document: the columns of ``docs`` with ``pass`` and ``place`` added.

    Read a pass in order of ``place`` to follow the mix. NULL sources count as one source without a
    name. Documents without words cost nothing and are read with their block. Input columns named
    ``pass`` or ``place`` are replaced.
    """
    docs = docs.drop("pass", "place").withColumns({
        "_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
        "_block": F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.col("text").cast("binary"))), F.lit(blocks)).cast("int"),
    })
    sizes = saved(docs.groupBy("_source", "_block").agg(F.sum(_words(F.col("text"))).alias("_words")))
    return docs.join(mix_schedule(sizes, max_passes, target_entropy, seed), ["_source", "_block"]).drop("_source", "_block")


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reading order of all documents when no source may be read more than twice."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
