"""Rules that keep or drop whole documents: a few plain counts, then the share of content lines.

The counts (length, words inside repeated passages) settle the clear cases. For the rest, a
linear-chain conditional random field marks each line as content or boilerplate by its best path
(Viterbi), and the share of characters in content lines decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from velolake.llm.line_crf import _CONTINUATION, Chains, LineField, _bytes_in, fit_on_labels, line_features, with_neighbours
from velolake.llm.text_arrays import IS_SPACE, TextArrays, row_chunks, window_hashes

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

_SYMBOLS = _bytes_in("#*$%&|<>")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(texts: TextArrays, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, its words that lie in a window of ``width`` words found at least twice in it."""
    windows, at = window_hashes(texts.word_hashes(), texts.first_word, width)
    doc = texts.word_doc
    order = np.lexsort((windows, doc[at]))
    same = (windows[order][1:] == windows[order][:-1]) & (doc[at[order]][1:] == doc[at[order]][:-1])
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(doc) + width + 1, dtype=np.int64)
    change[at[twice]] += 1
    change[at[twice] + width] -= 1
    return np.bincount(doc[np.cumsum(change)[: len(doc)] > 0], minlength=len(texts))


def text_counts(texts: TextArrays) -> dict[str, np.ndarray]:
    """The plain counts of every text, over all of it."""
    start, end, doc = texts.lines()
    worded = np.searchsorted(texts.word_start, end) > np.searchsorted(texts.word_start, start)
    start, end, doc = start[worded], end[worded], doc[worded]
    whole = texts.span_hashes(start, end)
    order = np.lexsort((start, whole, doc))
    same = (whole[order][1:] == whole[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    solid = texts.doc_end - texts.doc_start - texts.count(_CONTINUATION | IS_SPACE, texts.doc_start, texts.doc_end)
    return {
        "n_words": texts.n_words,
        "word_chars": solid,
        "n_symbols": texts.count(_SYMBOLS, texts.doc_start, texts.doc_end),
        "n_dup_lines": np.bincount(doc[order[1:]][same], minlength=len(texts)),
        "n_repeat_words": repeated_words(texts),
    }


def judge_documents(docs: DataFrame, field: LineField | None, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``content_share`` and ``kept``.

    Takes ``doc_id`` and ``text``; other columns are left out. A NULL or empty text has zero counts
    and fails the base rules. Without a fitted field all lines count as content.
    """
    def judged(batches):
        for part in row_chunks(batches, "text"):
            texts = TextArrays(part.column("text"))
            counts = text_counts(texts)
            failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
            own, chars, doc = line_features(texts)
            state = np.ones(len(doc)) if field is None else field.best_path(with_neighbours(own, doc), Chains(doc, len(texts)))
            total = np.bincount(doc, weights=chars, minlength=len(texts))
            share = np.bincount(doc, weights=chars * state, minlength=len(texts)) / np.maximum(total, 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                **{name: pa.array(counts[name].astype(np.int64)) for name in _COUNTS},
                "base_failed": pa.array(failed),
                "content_share": pa.array(share),
                "kept": pa.array(~failed & (share >= min_content_share)),
            })

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in _COUNTS)
    return docs.select("doc_id", "text").mapInArrow(judged, f"{schema}, base_failed boolean, content_share double, kept boolean")


def run_document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document; the field learns from the quality labels which lines are content."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs, fit_on_labels(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
