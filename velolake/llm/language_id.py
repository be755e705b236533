"""Language of texts, from the pieces of words they are made of.

Every run of two to four characters inside a word, its borders included, is hashed to a row of an
embedding table. The mean of a text's rows goes through a linear softmax. Table and softmax are trained
by stochastic gradient descent on a bounded sample; scores are then calibrated on texts set aside from it,
and so is the limit below which a prediction is not to be relied on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.line_quality import held_out
from velolake.llm.text_arrays import row_chunks

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 600
ALLOWED_ERRORS = 0.01
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 8
BATCH = 16
WINDOW = 1 << 17
SPACE = 0x20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def subwords(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of all word pieces and the number of the text each is from, window by window.

    Case makes no difference, and everything but letters separates words. Within one yield the text
    numbers are in order. Memory beside the texts is that of a window, however long a text is.
    """
    framed = [f" {(text or '').lower()} " for text in texts]
    ends = np.cumsum([len(text) for text in framed])
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for low in range(0, len(codes), WINDOW):
        part = codes[low : low + WINDOW + 3]
        letter = _letters()[part]
        part = np.where(letter, part, SPACE).astype(np.uint64)
        rolled = part
        for size in (2, 3, 4):
            rolled = rolled[:-1] * np.uint64(0x100000001B3) + part[size - 1 :] + np.uint64(size)
            if size == 2:
                whole = letter[:-1] | letter[1:]
            elif size == 3:
                whole = letter[1:-1]
            else:
                whole = letter[1:-2] & letter[2:-1]
            at = np.flatnonzero(whole[:WINDOW])
            buckets = (rolled[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)
            yield buckets.astype(np.int64), np.searchsorted(ends, at + low, side="right")


@dataclass
class LanguageModel:
    """Embeddings (one row per bucket), the softmax over ``languages``, and what calibration found."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    limit: float = 0.0

    def logits(self, means: np.ndarray) -> np.ndarray:
        return means @ self.weights + self.bias

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language and its probability; -1 and 0 for texts without a letter."""
        total = np.zeros((len(texts), self.embeddings.shape[1]))
        count = np.zeros(len(texts))
        for buckets, doc in subwords(texts):
            if len(doc):
                first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
                total[doc[first]] += np.add.reduceat(self.embeddings[buckets], first, axis=0)
                count[doc[first]] += np.diff(np.append(first, len(doc)))
        chance = _softmax(self.sharpness * self.logits(total / np.maximum(count, 1)[:, None]))
        return np.where(count > 0, chance.argmax(axis=1), -1), np.where(count > 0, chance.max(axis=1), 0.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(samples: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 7) -> LanguageModel | None:
    """Fit on samples of (language, buckets, how often each occurs); every fifth one only calibrates.

    In each step a text stands for a random handful of its word pieces, few or many, so that short texts
    are learned and calibrated along with long ones.
    """
    samples = [sample for sample in samples if len(sample[1])]
    if not samples:
        return None
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _, _ in samples})
    target = np.array([languages.index(language) for language, _, _ in samples])
    heaps = [np.cumsum(times) for _, _, times in samples]
    model = LanguageModel(
        languages, rng.uniform(-0.5, 0.5, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS,
        np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32),
    )

    def handful(k: int) -> np.ndarray:
        most = heaps[k][-1]
        size = int(np.exp(rng.uniform(np.log(min(8, most)), np.log(min(800, most)))))
        return samples[k][1][np.searchsorted(heaps[k], rng.integers(0, most, max(1, size)), side="right")]

    def means(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        taken = [handful(k) for k in chosen]
        sizes = np.array([len(buckets) for buckets in taken])
        buckets = np.concatenate(taken)
        first = np.append(0, np.cumsum(sizes)[:-1])
        return np.add.reduceat(model.embeddings[buckets], first, axis=0) / sizes[:, None], buckets, sizes

    shuffled = rng.permutation(len(samples))
    aside, learned = shuffled[::5], np.delete(shuffled, np.s_[::5])
    if not len(learned):
        aside = learned = shuffled
    steps = EPOCHS * -(-len(learned) // BATCH)
    for step in range(steps):
        rate = 2.0 * (1 - step / steps)
        chosen = rng.choice(learned, min(BATCH, len(learned)), replace=False)
        mean, buckets, sizes = means(chosen)
        wrong = _softmax(model.logits(mean))
        wrong[np.arange(len(chosen)), target[chosen]] -= 1
        pull = wrong @ model.weights.T / sizes[:, None]
        model.weights -= (rate / len(chosen) * (mean.T @ wrong)).astype(np.float32)
        model.bias -= (0.1 * rate / len(chosen) * wrong.sum(axis=0)).astype(np.float32)
        np.subtract.at(model.embeddings, buckets, (20 * rate * np.repeat(pull, sizes, axis=0)).astype(np.float32))
    _calibrate(model, *(np.concatenate(x) for x in zip(*((model.logits(means(aside)[0]), target[aside]) for _ in range(5)))))
    return model


def _calibrate(model: LanguageModel, logits: np.ndarray, target: np.ndarray) -> None:
    """Choose the sharpness under which the true languages are likeliest, then the lowest safe limit.

    Predictions that score at least the limit are wrong in at most ALLOWED_ERRORS of the cases seen.
    """
    def loss(sharpness: float) -> float:
        chance = _softmax(sharpness * logits)[np.arange(len(target)), target]
        return -np.log(np.maximum(chance, 1e-12)).mean()

    model.sharpness = float(min(np.geomspace(0.1, 10, 41), key=loss))
    chance = _softmax(model.sharpness * logits)
    order = np.argsort(-chance.max(axis=1), kind="stable")
    errors = np.cumsum(chance.argmax(axis=1)[order] != target[order]) / np.arange(1, len(order) + 1)
    safe = np.flatnonzero(errors <= ALLOWED_ERRORS)
    model.limit = float(chance.max(axis=1)[order][safe[-1]]) if len(safe) else 1.0


def fit_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on about ``sample_per_language`` documents of each value of ``lang``; None if there are none.

    Documents are drawn by a hash of doc_id, whole texts are used, and only their counted buckets reach
    the driver (at most 2 ** BUCKET_BITS a document). NULL languages and texts are not learned from.
    """
    known = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count().collect()  # one row per language, as in the model
    if not sizes:
        return None
    size = F.element_at(F.create_map(*(F.lit(value) for row in sizes for value in row)), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * size < F.lit(sample_per_language << 30)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_chunks(batches, "text"):
            for language, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                total = np.zeros(1 << BUCKET_BITS, np.int64)
                for buckets, _ in subwords([text]):
                    total += np.bincount(buckets, minlength=len(total))
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({
                    "lang": [language], "buckets": pa.array([used.astype(np.int32)]), "times": pa.array([total[used]]),
                })

    sample = known.where(draw).select("lang", "text")
    rows = sample.mapInArrow(counted, "lang string, buckets array<int>, times array<long>").toArrow()
    columns = (rows.column(name).to_pylist() if name == "lang" else [x.values.to_numpy() for x in rows.column(name)] for name in ("lang", "buckets", "times"))
    return train(sorted(zip(*columns), key=lambda row: (row[0], row[1].tobytes(), row[2].tobytes())))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1, its calibrated probability) and ``reliable`` to every document.

    Only whole texts are looked at. A text that is NULL or has no letter gets ``und`` and 0, as does any
    text if there is no model. ``reliable`` is false where the score is below the calibrated limit.
    Columns of these names in the input are replaced; all others stay.
    """
    docs = docs.drop("lang_pred", "score", "reliable")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "reliable": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for part in row_chunks(batches, "text"):
            best, score = shared.value.predict(part.column("text").to_pylist())
            part = part.append_column("lang_pred", pa.array(names[best], pa.string()))
            part = part.append_column("score", pa.array(score, pa.float64()))
            yield part.append_column("reliable", pa.array((best >= 0) & (score >= shared.value.limit)))

    added = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "reliable": F.lit(False)}
    return docs.mapInArrow(predicted, docs.withColumns(added).schema)


def run_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: whether it was held out of training, its likeliest language and how likely that is."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "reliable")
