"""Packs documents into training sequences of several permitted lengths.

Documents are measured in words; longer ones than the longest sequence are cut into pieces first. Each
task packs the documents of its input split: the longest piece goes first, always into the open
sequence that it fills best. When none has room, the length that costs least for what is left to pack
opens. At the end every sequence shrinks to the shortest permitted length that holds its content.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from velolake.llm.text_arrays import TextArrays, row_chunks

LENGTHS = (512, 1024, 2048, 4096)
#: a sequence costs as much as this many words before its first word ...
SEQUENCE_COST = 64
#: ... and attention doubles the cost of a word once a sequence has this many
ATTENTION_SPAN = 16_384
#: pieces packed together; more fill sequences better, fewer take less memory
WINDOW_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Training cost of a sequence, in words of a very short one."""
    return SEQUENCE_COST + length * (1 + length / ATTENTION_SPAN)


def pack_pieces(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """Best fit, longest first: (length, numbers of the pieces) of each sequence. No size may exceed the longest length."""
    lengths = tuple(sorted(lengths))
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    left = sum(sizes)
    sequences: list[list[int]] = []
    filled: list[int] = []
    room: list[tuple[int, int]] = []  # (free words, sequence) of those open, in order
    for piece in order:
        size = sizes[piece]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            fitting = [length for length in lengths if length >= size]
            free = min(fitting, key=lambda length: (cost(length) / max(1, min(length, left)), length))
            number = len(sequences)
            sequences.append([])
            filled.append(0)
        sequences[number].append(piece)
        filled[number] += size
        left -= size
        if free > size or size == 0:
            insort(room, (free - size, number))
    return [(lengths[bisect_left(lengths, words)], pieces) for words, pieces in zip(filled, sequences)]


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, window_pieces: int = WINDOW_PIECES) -> DataFrame:
    """One row per sequence: sequence_id, its length, words used, and its pieces (doc_id, first_word, words).

    Every word of every row of ``docs`` is in exactly one piece; a document without words is one piece
    of no words. Repeated rows are packed as often as they occur. No shuffle is needed.
    """
    longest = max(lengths)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches):
        # made inside the task: the same split gives the same numbers again
        number = TaskContext.get().partitionId() << 40
        ids, starts, sizes = [], [], []

        def flush():
            nonlocal number, ids, starts, sizes
            sequences = pack_pieces(sizes, lengths)
            rows = {
                "sequence_id": range(number, number + len(sequences)),
                "length": [length for length, _ in sequences],
                "used": [sum(sizes[p] for p in pieces) for _, pieces in sequences],
                "pieces": [[{"doc_id": ids[p], "first_word": starts[p], "words": sizes[p]} for p in pieces] for _, pieces in sequences],
            }
            number += len(sequences)
            ids, starts, sizes = [], [], []
            piece = pa.struct([("doc_id", id_type), ("first_word", pa.int64()), ("words", pa.int32())])
            return pa.RecordBatch.from_pydict(rows, schema=pa.schema([("sequence_id", pa.int64()), ("length", pa.int32()), ("used", pa.int32()), ("pieces", pa.list_(piece))]))

        for part in row_chunks(batches, "text"):
            id_type = part.column("doc_id").type
            words = TextArrays(part.column("text")).n_words
            for doc_id, total in zip(part.column("doc_id").to_pylist(), words.tolist()):
                for first in range(0, max(1, total), longest):
                    ids.append(doc_id)
                    starts.append(first)
                    sizes.append(min(longest, total - first))
                    if len(ids) >= window_pieces:
                        yield flush()
        if ids:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(
        packed, f"sequence_id long, length int, used int, pieces array<struct<doc_id: {kind}, first_word: long, words: int>>"
    )


def run_packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4096 words."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
