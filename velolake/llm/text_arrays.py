"""Words, lines and their hashes for many texts at once, as numpy arrays.

Texts arrive as Arrow string columns. Their UTF-8 bytes are looked at in one piece, so the cost per
word is a few array operations instead of a Python loop. A word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4_000_000

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_AZ = np.arange(256, dtype=np.uint8)
LOWER_AZ[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def row_chunks(batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``chunk_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        filled = np.cumsum(sizes)
        first = 0
        while first < batch.num_rows:
            before = filled[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(filled, before + chunk_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


class TextArrays:
    """The bytes, words and lines of a column of texts; NULL counts as an empty text."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        raw = raw[ends[0] : ends[-1]]
        self.bytes = LOWER_AZ[raw] if lower else raw
        self.doc_start = ends[:-1] - ends[0]
        self.doc_end = ends[1:] - ends[0]
        self._codes: np.ndarray | None = None
        self._word_codes: np.ndarray | None = None
        self._find_words()

    def __len__(self) -> int:
        return len(self.doc_start)

    def _find_words(self) -> None:
        size = len(self.bytes)
        inside = ~IS_SPACE[self.bytes]
        filled = self.doc_start < self.doc_end
        opens, closes = inside.copy(), inside.copy()
        if size:
            first, last = np.zeros(size, bool), np.zeros(size, bool)
            first[self.doc_start[filled]] = True
            last[self.doc_end[filled] - 1] = True
            opens[1:] &= ~inside[:-1] | first[1:]
            closes[:-1] &= ~inside[1:] | last[:-1]
        self.word_start = np.flatnonzero(opens)
        self.word_end = np.flatnonzero(closes) + 1
        #: words of text i are those numbered first_word[i] to first_word[i + 1] - 1
        self.first_word = np.searchsorted(self.word_start, np.append(self.doc_start, size))
        self.n_words = np.diff(self.first_word)

    @property
    def word_doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    def count(self, table: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many bytes of each span the boolean table marks."""
        total = np.zeros(len(self.bytes) + 1, dtype=np.int64)
        np.cumsum(table[self.bytes], out=total[1:])
        return total[end] - total[start]

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
        size = len(self.bytes)
        power, inverse = _powers(1 << max(16, size.bit_length()))
        if self._codes is None:
            self._codes = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[self.bytes] * power[:size], out=self._codes[1:])
        return mix((self._codes[end] - self._codes[start]) * inverse[start] + (end - start).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.word_start, self.word_end)

    def word_span_hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the words ``first`` to ``end`` - 1 of each span, whatever white space is between them."""
        power, inverse = _powers(1 << max(16, len(self.bytes).bit_length()))
        if self._word_codes is None:
            hashes = self.word_hashes()
            self._word_codes = np.zeros(len(hashes) + 1, dtype=np.uint64)
            np.cumsum(hashes * power[: len(hashes)], out=self._word_codes[1:])
        return mix((self._word_codes[end] - self._word_codes[first]) * inverse[first] + (end - first).astype(np.uint64))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line; an empty text has one empty line."""
        breaks = np.flatnonzero(self.bytes == 10)
        start = np.concatenate([self.doc_start, breaks + 1])
        end = np.concatenate([self.doc_end, breaks])
        doc_of_break = np.searchsorted(self.doc_end, breaks, side="right")
        doc = np.concatenate([np.arange(len(self)), doc_of_break])
        order = np.lexsort((start, doc))
        by_end = np.lexsort((end, doc))
        return start[order], end[by_end], doc[order]


def window_hashes(hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words inside one text, and the number of its first word."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    inside = np.ones(count, dtype=bool)
    for back in range(1, width):
        cut = first_word[1:-1] - back
        inside[cut[(cut >= 0) & (cut < count)]] = False
    at = np.flatnonzero(inside)
    return mix(total[at]), at
