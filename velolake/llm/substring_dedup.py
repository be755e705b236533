"""Removes passages that a corpus has seen before, in any layout.

Texts are compared as words, without case and whatever white space is between them. Two kinds of
units are looked up in the whole corpus: lines, and runs of words that start at places which the words
themselves pick, so that a copied passage has the same runs wherever it stands. Of all occurrences of a
unit, the one in the smallest doc_id, and there the first, stays; the others go. What is removed is
reported as character ranges of the original text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.llm.columns import keeps_input_columns
from velolake.llm.saved import saved
from velolake.llm.text_arrays import TextArrays, row_chunks
from velolake.operators.joins import heavy_keys, join_salted

#: shorter lines are ordinary wording ("All rights reserved."), not copied passages
MIN_WORDS = 10
#: words in a run; inside a sentence, shorter ones can be equal by chance
RUN_WORDS = 20
#: of so many neighbouring words one at least starts a run: a copy of RUN_WORDS + RUN_STEP words is always found
RUN_STEP = 16

#: of text looked at in one piece; executors run several tasks beside each other
CHUNK_BYTES = 1_000_000

_WORD = re.compile(r"[^\x20\t-\r]+")
_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


def _run_starts(texts: TextArrays) -> np.ndarray:
    """Numbers of the words that start a run: the lowest hash of each RUN_STEP neighbours, sentence starts first."""
    at = np.arange(max(0, len(texts.word_start) - RUN_WORDS + 1))
    doc = texts.word_doc
    at = at[doc[at] == doc[at + RUN_WORDS - 1]]
    if len(at) < RUN_STEP:
        return at[:0]
    inner = np.ones(len(at), dtype=np.uint64)
    inner[1:] = ~_SENTENCE_END[texts.bytes[texts.word_end[at[1:] - 1] - 1]]
    value = texts.word_span_hashes(at, at + RUN_WORDS) >> np.uint64(1) | inner << np.uint64(63)
    lowest = sliding_window_view(value, RUN_STEP).argmin(axis=1) + np.arange(len(at) - RUN_STEP + 1)
    together = doc[at[: len(lowest)]] == doc[at[RUN_STEP - 1 :]]
    return at[np.unique(lowest[together])]


def _units(docs: DataFrame, min_words: int) -> DataFrame:
    """(digest, place, words) of every line of ``min_words`` or more and every run; place orders the corpus."""
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("id"), F.lower("text").alias("text"))
    schema = texts.drop("text").selectExpr("*", "0L AS digest", "0 AS at", "0 AS words").schema

    def found(batches):
        for batch in row_chunks(batches, "text", CHUNK_BYTES):
            texts = TextArrays(batch.column("text"))
            starts, ends, _ = texts.lines()
            first, last = np.searchsorted(texts.word_start, starts), np.searchsorted(texts.word_start, ends)
            long = last - first >= min_words
            runs = _run_starts(texts)
            first, last = np.concatenate([first[long], runs]), np.concatenate([last[long], runs + RUN_WORDS])
            row = texts.word_doc[first]
            columns = [batch.column(name).take(pa.array(row)) for name in ("doc_id", "id")]
            columns += [pa.array(texts.word_span_hashes(first, last).view(np.int64))]
            columns += [pa.array(values.astype(np.int32)) for values in (first - texts.first_word[row], last - first)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    place = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "id", "at")
    return texts.mapInArrow(found, schema).select("digest", place.alias("place"), "words")


def repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per text, the ranges of words (first, number of words) that occur earlier in the corpus.

    A range that overlaps its own first occurrence stays, so one whole occurrence is always left.
    """
    units = _units(docs, min_words)
    ends = [F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("copies")]
    earliest = saved(units.groupBy("digest").agg(*ends).where("first < last").drop("last"))
    # a very common passage is compared with its first occurrence in many tasks
    common = heavy_keys(earliest, "digest", "copies")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    apart = (F.col("place.id") != F.col("first.id")) | (F.col("place.at") >= F.col("first.at") + F.col("words"))
    later = join_salted(units, earliest.drop("copies"), "digest", common, parts).where("place > first").where(apart)
    return later.groupBy(F.col("place.id").alias("_id")).agg(F.collect_list(F.struct("place.at", "words")).alias("_ranges"))


def _cut_words(text: str, ranges: list[tuple[int, int]]) -> tuple[str, list[dict[str, int]]]:
    """The text without the words in ``ranges`` (first, end), and what was cut; lines that lose all words go."""
    merged: list[list[int]] = []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([first, end])
    kept, spans, at, word, k = [], [], 0, 0, 0

    def cut(start: int, end: int) -> None:
        if spans and spans[-1]["end"] == start - 1 and text[start - 1] == "\n":
            spans[-1]["end"] = end
        else:
            spans.append({"start": start, "end": end})

    for line in text.split("\n"):
        after = word + len(line.encode().split())
        while k < len(merged) and merged[k][1] <= word:
            k += 1
        if k == len(merged) or merged[k][0] >= after:
            kept.append(line)
        elif merged[k][0] <= word and merged[k][1] >= after:
            cut(at, at + len(line))
        else:
            words, pieces, done, j = list(_WORD.finditer(line)), [], 0, k
            while j < len(merged) and merged[j][0] < after:
                first, end = max(merged[j][0], word) - word, min(merged[j][1], after) - word
                start = words[first].start() if end < len(words) else words[first - 1].end()
                stop = words[end].start() if end < len(words) else len(line)
                pieces.append(line[done:start])
                cut(at + start, at + stop)
                done, j = stop, j + 1
            kept.append("".join(pieces) + line[done:])
        at += len(line) + 1
        word = after
    return "\n".join(kept), spans


def _own_ranges(text: str, min_words: int) -> list[tuple[int, int]]:
    """All that can be a repeat in a text that is a copy as a whole."""
    counts = [len(line.encode().split()) for line in text.split("\n")]
    if sum(counts) >= RUN_WORDS + RUN_STEP:
        return [(0, sum(counts))]
    ends = np.cumsum(counts).tolist()
    return [(end - count, end) for count, end in zip(counts, ends) if count >= min_words]


@keeps_input_columns
def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with cleaned ``text`` and a new column ``removed``: ranges (start, end) of the original text.

    All rows and other columns stay; a text that only repeats others becomes empty. Rows are texts of
    their own, also those that share a doc_id or have none; the latter rank last. NULL texts stay NULL.
    A column ``removed`` of the input is replaced.
    """
    docs = docs.drop("removed")
    schema = docs.select("*", F.expr("CAST(NULL AS ARRAY<STRUCT<start: INT, end: INT>>)").alias("removed")).schema
    marked = docs.withColumn("_id", F.xxhash64("doc_id", "text")).join(repeated_words(docs, min_words), "_id", "left")
    # equal texts under one doc_id have equal ranges; only the first of them is no copy
    marked = marked.withColumn("_copy", F.row_number().over(Window.partitionBy("_id").orderBy("_id")) > 1).drop("_id")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cleaned(batches):
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), [[]] * batch.num_rows
            found, copies = batch.column("_ranges"), batch.column("_copy").to_pylist()
            for row, text in enumerate(texts):
                if text is None or not (copies[row] or found[row].is_valid):
                    continue
                if copies[row]:
                    ranges = _own_ranges(text, min_words)
                else:
                    at, words = (column.to_numpy() for column in found[row].values.flatten())
                    ranges = list(zip(at.tolist(), (at + words).tolist()))
                texts[row], removed[row] = _cut_words(text, ranges)
            columns = {name: batch.column(name) for name in schema.names[:-1]}
            columns["text"] = pa.array(texts, batch.column("text").type)
            yield pa.RecordBatch.from_pydict({**columns, "removed": pa.array(removed, spans)})

    return marked.mapInArrow(cleaned, schema)


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier part of its own, already has."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).withColumn("removed_chars", F.aggregate("removed", F.lit(0), lambda n, r: n + r["end"] - r["start"]))
