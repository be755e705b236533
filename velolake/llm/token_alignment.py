"""How the tokens of two tokenizers over the same texts match.

Two tokens are linked where they end at the same byte. All texts of a batch are merged in lockstep: one
numpy vector of pointer pairs moves on in every text at once, and texts that are done leave it. The places
where both tokenizers end a token also cut a text into the smallest groups of tokens that cover the same
bytes. Links counted over a whole corpus show which tokens of the two vocabularies stand for each other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.saved import stored
from velolake.llm.text_arrays import row_chunks
from velolake.session import session_setting

CHUNK_BYTES = 500_000
BATCH_ROWS = 1000
REMEMBERED_WORDS = 150_000
SCORED_ROWS = 250
LANE_TOKENS = 1024

#: how byte-level vocabularies part a text before they merge bytes
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LINKS = "array<struct<a:int,b:int>>"


class Tokenizer(Protocol):
    """Token ids of a space and a word, or None if they don't spell exactly that; ``sizes``: bytes by id."""

    sizes: np.ndarray

    def encode(self, words: list[str]) -> list[list[int] | None]: ...


class ByteLevelPairs:
    """Byte-level BPE from a ``tokenizers`` JSON file. Special tokens in a text are ordinary text."""

    def __init__(self, content: bytes):
        vocabulary = json.loads(content)["model"]["vocab"]
        # printable bytes stand for themselves, the others for the code points from 256 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(byte): byte for byte in shown}
        byte_of |= {chr(256 + k): byte for k, byte in enumerate(sorted({*range(256)} - {*shown}))}
        ranks = {bytes(byte_of[char] for char in piece): number for piece, number in vocabulary.items()}
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(piece) for piece in ranks]
        self._coder = tiktoken.Encoding("byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int] | None]:
        return [self._coder.encode_ordinary(f" {word}") for word in words]


class SentencePieces:
    """A ``sentencepiece`` model that puts a space before every text."""

    def __init__(self, content: bytes):
        self._coder = sentencepiece.SentencePieceProcessor(model_proto=content)
        numbers = range(self._coder.vocab_size())
        self._bytes = [
            bytes([int(piece[3:5], 16)]) if self._coder.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in zip(numbers, map(self._coder.id_to_piece, numbers))
        ]
        self.sizes = np.array([len(piece) for piece in self._bytes])

    def encode(self, words: list[str]) -> list[list[int] | None]:
        spelled = lambda numbers: b"".join(map(self._bytes.__getitem__, numbers))
        found = self._coder.encode(words, num_threads=1)
        return [numbers if spelled(numbers) == f" {word}".encode() else None for word, numbers in zip(words, found)]


class WordTokens:
    """Token ids of whole texts, put together from those of their words, which are encoded once.

    A single space between other characters always begins a token, and both kinds of tokenizer put that
    space before a word by themselves. Other white space stays inside the word it touches.
    """

    def __init__(self, contents: list[bytes]):
        self.coders = [ByteLevelPairs(x) if x.lstrip().startswith(b"{") else SentencePieces(x) for x in contents]
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._whole = np.zeros(0, bool)
        self._ids = [np.zeros(0, np.int32) for _ in self.coders]
        self._until = [np.zeros(1, np.int64) for _ in self.coders]

    def _learn(self, words: list[str]) -> None:
        found = [coder.encode(words) for coder in self.coders]
        whole = [all(numbers is not None for numbers in row) for row in zip(*found)]
        self._whole = np.append(self._whole, whole)
        for k, rows in enumerate(found):
            rows = [numbers or [] for numbers in rows]
            self._until[k] = np.append(self._until[k], self._until[k][-1] + np.cumsum([len(numbers) for numbers in rows]))
            self._ids[k] = np.append(self._ids[k], np.fromiter(chain.from_iterable(rows), np.int32))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all texts, and after how many of them each text ends (from 0)."""
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        split = [_INNER_SPACE.split(text) if text else [] for text in texts]
        known, numbers = len(self._numbers), self._numbers
        at = np.fromiter((numbers.setdefault(word, len(numbers)) for words in split for word in words), np.int64)
        if len(numbers) > known:
            self._learn(list(islice(numbers, known, None)))
        ends = np.append(0, np.cumsum([len(words) for words in split]))
        altered = np.append(0, np.cumsum(~self._whole[at]))
        kept = np.repeat(np.diff(altered[ends]) == 0, np.diff(ends))  # words of texts that come through unaltered
        out = []
        for ids, until in zip(self._ids, self._until):
            sizes = np.where(kept, until[at + 1] - until[at], 0)
            total = np.append(0, np.cumsum(sizes))
            out.append((ids[np.repeat(until[at] - total[:-1], sizes) + np.arange(total[-1])], total[ends]))
        return out


@lru_cache(maxsize=2)
def load_tokenizers(*contents: bytes) -> WordTokens:
    """Tokenizers from the contents of their files: JSON of byte-level BPE, or sentencepiece models."""
    return WordTokens(list(contents))


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all equal values ends_a[i] == ends_b[j], in order.

    Lane k merges the values from ``first_a[k]`` and ``first_b[k]`` up to those of the next lane. The last
    entries are the sizes of both arrays, and every lane must end in a shared value.
    """
    at_a, at_b, stop = first_a[:-1].copy(), first_b[:-1].copy(), first_a[1:]
    links_a, links_b = [], []
    while len(at_a):
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        met = end_a == end_b
        links_a.append(at_a[met])
        links_b.append(at_b[met])
        at_a += end_a <= end_b
        at_b += end_b <= end_a
        busy = at_a < stop
        if not busy.all():
            at_a, at_b, stop = at_a[busy], at_b[busy], stop[busy]
    if not links_a:
        return first_a[:0], first_b[:0]
    # links of one lane are in order, and so are the lanes
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


def _lanes(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lanes begin: at every text, and inside long texts about every LANE_TOKENS tokens at a shared end."""
    near = np.flatnonzero(np.arange(len(ends_a)) % LANE_TOKENS < 8)
    found = np.searchsorted(ends_b, ends_a[near])
    shared = ends_b[np.minimum(found, len(ends_b) - 1)] == ends_a[near]
    near, found = near[shared], found[shared]
    _, one = np.unique(near // LANE_TOKENS, return_index=True)
    return np.unique(np.concatenate([[0], last_a + 1, near[one] + 1])), np.unique(np.concatenate([[0], last_b + 1, found[one] + 1]))


def align_batch(texts: list[str | None], tokens: WordTokens) -> dict[str, pa.Array]:
    """Columns n_a, n_b, groups and links for a list of texts; see ``align_tokens``."""
    (ids_a, until_a), (ids_b, until_b) = tokens.encode(texts)
    cut_a = cut_b = np.zeros(0, np.int64)
    if len(ids_a):
        ends_a, ends_b = (np.cumsum(coder.sizes[ids]) for coder, ids in zip(tokens.coders, (ids_a, ids_b)))
        filled = np.diff(until_a) > 0
        cut_a, cut_b = merge_in_lockstep(ends_a, ends_b, *_lanes(ends_a, ends_b, until_a[1:][filled] - 1, until_b[1:][filled] - 1))
    links = pa.StructArray.from_arrays([pa.array(ids_a[cut_a]), pa.array(ids_b[cut_b])], ["a", "b"])
    return {
        "n_a": pa.array(np.diff(until_a)), "n_b": pa.array(np.diff(until_b)),
        "groups": _written_groups(ids_a, ids_b, cut_a, cut_b, until_a + until_b),
        "links": pa.ListArray.from_arrays(pa.array(np.searchsorted(cut_a, until_a).astype(np.int32)), links),
    }


def _written_groups(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, until: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` for each text; tokens of text k are number until[k] to until[k + 1] - 1 of both kinds."""
    if not len(cut_a):
        return pa.array([""] * (len(until) - 1), pa.string())
    before_b = np.append(0, cut_b[:-1] + 1)  # tokens of the second kind in earlier groups
    place_a = np.arange(len(ids_a)) + np.repeat(before_b, np.diff(cut_a, prepend=-1))
    place_b = np.arange(len(ids_b)) + np.repeat(cut_a + 1, np.diff(cut_b, prepend=-1))
    ids = np.empty(len(ids_a) + len(ids_b), np.int32)
    ids[place_a], ids[place_b] = ids_a, ids_b
    mark = np.zeros(len(ids), np.int8)
    mark[place_a[cut_a]], mark[place_b[cut_b]] = 1, 2
    mark[until[1:][np.diff(until) > 0] - 1] = 3
    marks = pa.array([",", "|", ";", ""]).take(pa.array(mark))
    written = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), marks, "")
    _, offsets, data = written.buffers()
    ends = np.frombuffer(offsets, np.int32)[until]
    return pa.StringArray.from_buffers(len(until) - 1, pa.py_buffer(np.ascontiguousarray(ends)), data)


def align_tokens(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Encode every whole text with two tokenizers and link tokens (a, b) that end at the same byte.

    Adds n_a and n_b (numbers of tokens), groups (``a1,a2|b1;a3|b2,b3``: ids that cover the same bytes) and
    links (one for each group: its last a and its last b). A text that is NULL, empty, or altered by a
    tokenizer has no tokens, and so 0, 0, an empty string and no links. Input columns of these names are
    replaced; all others stay. The files are read once and sent to the executors.
    """
    docs = docs.drop("n_a", "n_b", "groups", "links")
    files = []
    for path in (first_file, second_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_tokenizers(*shared.value)
        for part in row_chunks(batches, "text", CHUNK_BYTES):
            for name, column in align_batch(part.column("text").to_pylist(), tokens).items():
                part = part.append_column(name, column)
            yield part

    added = {"n_a": F.lit(0), "n_b": F.lit(0), "groups": F.lit(""), "links": F.lit(None)}
    kinds = {"n_a": "long", "n_b": "long", "groups": "string", "links": _LINKS}
    return docs.mapInArrow(aligned, docs.withColumns({name: value.cast(kinds[name]) for name, value in added.items()}).schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """(a, b, count): how many links of the whole corpus hold each pair of token ids.

    One token of a linked pair ends in the other one, so there are never more rows than both
    vocabularies have bytes, whatever the size of the corpus.
    """
    return aligned.select(F.inline("links")).groupBy("a", "b").count()


def score_links(aligned: DataFrame) -> DataFrame:
    """Add n_best and count_sum: how well the links of each text agree with the whole corpus.

    count_sum adds up the corpus-wide counts of a text's links; n_best is the number of links whose
    count is the highest that their token b has. Give it stored rows, as they are read twice.
    """
    aligned = aligned.drop("n_best", "count_sum")
    counts = count_links(aligned).toArrow()  # bounded by the vocabularies
    a, b, count = (counts.column(name).to_numpy().astype(np.int64) for name in ("a", "b", "count"))
    key = a << 32 | b
    order = np.argsort(key)
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, count)
    shared = aligned.sparkSession.sparkContext.broadcast((key[order], count[order], (count == highest[b])[order]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = shared.value
        for part in (batch.slice(first, SCORED_ROWS) for batch in batches for first in range(0, batch.num_rows, SCORED_ROWS)):
            links = part.column("links")
            pairs = links.flatten()
            at = np.searchsorted(keys, pairs.field("a").to_numpy().astype(np.int64) << 32 | pairs.field("b").to_numpy())
            until = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy(zero_copy_only=False)))
            for name, values in (("n_best", best), ("count_sum", counts)):
                total = np.append(0, np.cumsum(values[at], dtype=np.int64))
                part = part.append_column(name, pa.array(np.diff(total[until])))
            yield part

    return aligned.mapInArrow(scored, aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema)


def run_token_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens, groups and links of a byte-level and a sentencepiece vocabulary.

    ``tokenizer_dir`` holds byte_bpe_50k.json and piece_bpe_32k.model; by default it is the folder that
    the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_links = F.size("links").cast("long")
    # rows with whole texts or all their links are large: fewer at once keep the workers small
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS)):
        kept = stored(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"))
        return stored(score_links(kept).select(
            F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", "groups_sha256",
        ))
