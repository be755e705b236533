"""A two-state linear-chain conditional random field over the lines of a text.

State 1 is prose worth keeping, state 0 is everything else. The field sees each line's own features
and those of the lines before and after it. It is fitted on a bounded sample of labelled documents
and then applied to every line of every text.

Documents carry one label, not one per line. Fitting therefore starts with the document's label on
each of its lines and then lets the field itself find the good lines inside bad documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.text_arrays import IS_SPACE, TextArrays, row_chunks

SAMPLE_DOCUMENTS = 4000


def _bytes_in(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
_MARKS = {
    "symbols": _bytes_in("#*$%&|<>{}=_~^\\"),
    "shouts": _bytes_in("!?"),
    "capitals": _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _bytes_in("0123456789"),
    "stops": _bytes_in(".,;:"),
}
FEATURES = (*_MARKS, "log_words", "word_length", "repeats", "bare_marks", "copied", "blank")


def line_features(texts: TextArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of features per line, each line's length in characters, and its text's number."""
    start, end, doc = texts.lines()
    chars = (end - start) - texts.count(_CONTINUATION, start, end)
    solid = np.maximum(1, chars - texts.count(IS_SPACE, start, end))
    columns = [texts.count(table, start, end) / solid for table in _MARKS.values()]

    first, last = np.searchsorted(texts.word_start, start), np.searchsorted(texts.word_start, end)
    words = last - first
    hashes = texts.word_hashes()
    line_of_word = np.repeat(np.arange(len(start)), words)
    order = np.lexsort((hashes, line_of_word))
    again = np.zeros(len(hashes), dtype=bool)
    if len(hashes):
        again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (line_of_word[order][1:] == line_of_word[order][:-1])
    repeats = np.bincount(line_of_word, weights=again, minlength=len(start))[: len(start)]
    short = (texts.word_end - texts.word_start) <= 1
    marks = short & (_MARKS["symbols"] | _MARKS["stops"])[texts.bytes[texts.word_start]] if len(hashes) else short
    bare = np.bincount(line_of_word, weights=marks, minlength=len(start))[: len(start)]

    whole = texts.span_hashes(start, end)
    order = np.lexsort((start, whole, doc))
    copied = np.zeros(len(start), dtype=bool)
    copied[order[1:]] = (whole[order][1:] == whole[order][:-1]) & (doc[order][1:] == doc[order][:-1])

    some = np.maximum(1, words)
    columns += [np.log1p(words), np.minimum(solid / some, 30), repeats / some, bare / some, copied & (words > 0), words == 0]
    return np.column_stack(columns).astype(np.float32), chars, doc


def with_neighbours(own: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and the line after; zeros at the ends of a text."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    if len(own) > 1:
        same = (doc[1:] == doc[:-1])[:, None]
        before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    return np.hstack([own, before, after])


class Chains:
    """The lines of many texts, walked one line per text at a time."""

    def __init__(self, doc: np.ndarray, n_docs: int):
        self.count = np.bincount(doc, minlength=n_docs)
        self.start = np.concatenate([[0], np.cumsum(self.count)[:-1]]).astype(np.int64)
        self.order = np.argsort(-self.count, kind="stable")
        sizes = self.count[self.order]
        self.active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")

    def forward(self):
        for t, k in enumerate(self.active):
            yield t, self.start[self.order[:k]] + t

    def backward(self):
        """Each step's lines, and how many of them have a following line."""
        for t in range(len(self.active) - 1, -1, -1):
            yield self.start[self.order[: self.active[t]]] + t, self.active[t + 1] if t + 1 < len(self.active) else 0


@dataclass(frozen=True)
class LineField:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # of the features, for state 1 against state 0
    bias: float
    moves: np.ndarray  # 2 x 2 log weights from a line's state to the next one's
    scale: tuple[float, float] = (1.0, 0.0)  # from a text's share of good lines to its score

    def potentials(self, features: np.ndarray) -> np.ndarray:
        lean = ((features - self.mean) / self.spread).clip(-6, 6) @ self.weights + self.bias
        return np.column_stack([np.zeros_like(lean), lean.clip(-30, 30)])

    def marginals(self, features: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Probability of state 1 for each line, and expected moves between states, by forward-backward."""
        own = np.exp(self.potentials(features) - self.potentials(features).max(axis=1, keepdims=True))
        step = np.exp(self.moves)
        ahead, behind = np.empty_like(own), np.ones_like(own)
        for t, at in chains.forward():
            seen = own[at] if t == 0 else (ahead[at - 1] @ step) * own[at]
            ahead[at] = seen / seen.sum(axis=1, keepdims=True)
        moves = np.zeros((2, 2))
        for at, followed in chains.backward():
            now = at[:followed]
            if followed:
                coming = own[now + 1] * behind[now + 1]
                back = coming @ step.T
                pair = ahead[now][:, :, None] * step[None] * coming[:, None, :]
                moves += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                behind[now] = back / back.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), moves

    def best_path(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """The likeliest state of every line, taken together along each text (Viterbi)."""
        own = self.potentials(features)
        best, source = np.empty_like(own), np.zeros(own.shape, dtype=np.int8)
        for t, at in chains.forward():
            if t == 0:
                best[at] = own[at]
                continue
            ways = best[at - 1][:, :, None] + self.moves[None]
            source[at] = ways.argmax(axis=1)
            best[at] = ways.max(axis=1) + own[at]
        state = best.argmax(axis=1).astype(np.int8)
        for at, followed in chains.backward():
            now = at[:followed]
            state[now] = source[now + 1, state[now + 1]]
        return state

    def score(self, share: np.ndarray) -> np.ndarray:
        slope, level = self.scale
        return 1 / (1 + np.exp(-(slope * _logit(share) + level).clip(-30, 30)))


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def length_weighted(values: np.ndarray, chars: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Mean of the lines' values by their length in characters; an empty text takes its empty line's value."""
    weight = chars + 1e-6
    return np.bincount(doc, weights=values * weight, minlength=n_docs) / np.bincount(doc, weights=weight, minlength=n_docs)


def fit_field(own: np.ndarray, chars: np.ndarray, doc: np.ndarray, label: np.ndarray, passes: int = 3, steps: int = 120) -> LineField:
    """Fit the field by gradient ascent on the likelihood; ``label`` has one 0 or 1 per text."""
    features, chains = with_neighbours(own, doc), Chains(doc, len(label))
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    scaled = np.hstack([((features - mean) / spread).clip(-6, 6), np.ones((len(features), 1))])
    # both labels weigh the same, however rare one of them is
    share = np.clip(np.array([1 - label.mean(), label.mean()]), 0.02, 1)
    follows = np.flatnonzero(doc[1:] == doc[:-1])
    state = label[doc].astype(np.int8)
    weights, moves = np.zeros(scaled.shape[1]), np.zeros((2, 2))
    field = LineField(mean, spread, weights[:-1], 0.0, moves)
    for _ in range(passes):
        speed, speed_moves = np.zeros_like(weights), np.zeros((2, 2))
        seen = np.zeros((2, 2))
        np.add.at(seen, (state[follows], state[follows + 1]), 1)
        for _ in range(steps):
            chance, expected = field.marginals(features, chains)
            gap = (state - chance) / (2 * share[label[doc]])
            speed = 0.9 * speed + 0.3 * (scaled.T @ gap / len(gap) - 1e-3 * weights)
            speed_moves = 0.9 * speed_moves + 0.3 * ((seen - expected) / len(gap) - 1e-3 * moves)
            weights, moves = weights + speed, moves + speed_moves
            field = LineField(mean, spread, weights[:-1], float(weights[-1]), moves)
        # lines of bad texts that look like good ones become good, but for each text's worst line
        chance, _ = field.marginals(features, chains)
        order = np.lexsort((chance, doc))
        worst = np.zeros(len(doc), dtype=bool)
        worst[order[chains.start[chains.count > 0]]] = True
        state = np.where(label[doc] == 1, 1, (chance > 0.5) & ~worst).astype(np.int8)
    return _calibrated(field, length_weighted(chance, chars, doc, len(label)), label, share)


def _calibrated(field: LineField, good: np.ndarray, label: np.ndarray, share: np.ndarray) -> LineField:
    """Map the share of good lines to the chance of label 1 by one-variable logistic regression."""
    x, slope, level = _logit(good), 1.0, 0.0
    for _ in range(500):
        gap = (label - 1 / (1 + np.exp(-(slope * x + level).clip(-30, 30)))) / (2 * share[label])
        slope, level = max(0.05, slope + 0.1 * (np.mean(gap * x) - 1e-3 * slope)), level + 0.1 * np.mean(gap)
    return LineField(field.mean, field.spread, field.weights, field.bias, field.moves, (slope, level))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LineField | None:
    """Fit the field on at most ``sample_documents`` labelled documents (doc_id, quality), chosen by a hash of the id.

    Only line features reach the driver. Without any usable label there is nothing to learn and the
    result is None.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("_label").cast("int").alias("label"))

    def measured(batches):
        for part in row_chunks(batches, "text"):
            texts = TextArrays(part.column("text"))
            own, chars, doc = line_features(texts)
            cut = np.searchsorted(doc, np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_pydict({
                "label": part.column("label"),
                "own": [own[a:b].tobytes() for a, b in zip(cut, cut[1:])],
                "chars": [chars[a:b].astype(np.int64).tobytes() for a, b in zip(cut, cut[1:])],
            })

    rows = sample.mapInArrow(measured, "label int, own binary, chars binary").limit(2 * sample_documents).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.label, bytes(r.chars), bytes(r.own)))
    chars = [np.frombuffer(r.chars, dtype=np.int64) for r in rows]
    own = np.concatenate([np.frombuffer(r.own, dtype=np.float32) for r in rows]).reshape(-1, len(FEATURES))
    doc = np.repeat(np.arange(len(rows)), [len(c) for c in chars])
    return fit_field(own, np.concatenate(chars), doc, np.array([r.label for r in rows]))
