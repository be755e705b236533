"""SimHash fingerprints: texts that share most of their wording get nearly the same bits.

The terms of a text are its runs of two words. Each term's hash votes on every bit, with a weight that
grows with the logarithm of how often the term occurs; the sign of the sum is the bit. Two fingerprints
agree on the more bits the more their texts share.

``near_fingerprints`` finds all pairs within a Hamming radius by block tables, in which each block of the
bits in turn serves as a join key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm.saved import stored
from velolake.llm.text_arrays import TextArrays, mix, window_hashes

BITS = 128
TERM_WORDS = 2
RADIUS = 7

_SIGNS = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1).astype(np.float32)


def fingerprints(texts: list[str], term_words: int = TERM_WORDS) -> np.ndarray:
    """One row of BITS / 8 bytes per text. A text with fewer words than a term has its words as terms."""
    arrays = TextArrays(pa.array(texts, pa.large_string()), lower=True)
    words = arrays.word_hashes()
    terms, at = window_hashes(words, arrays.first_word, term_words)
    few = (arrays.n_words < term_words)[arrays.word_doc]
    terms, doc = np.concatenate([terms, words[few]]), np.concatenate([arrays.word_doc[at], arrays.word_doc[few]])
    order = np.lexsort((terms, doc))
    terms, doc = terms[order], doc[order]
    start = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1]))) if len(terms) else np.zeros(0, int)
    weight = 1 + np.log(np.diff(np.append(start, len(terms))))
    terms, doc = terms[start], doc[start]
    halves = np.column_stack([terms, mix(terms ^ np.uint64(0xA5A5A5A5A5A5A5A5))]).view(np.uint8)
    votes = np.empty((len(texts), BITS), dtype=np.float32)
    for column in range(BITS // 8):
        # votes of equal bytes are added up first
        counted = np.bincount(doc * 256 + halves[:, column], weights=weight, minlength=256 * len(texts))
        votes[:, 8 * column : 8 * column + 8] = counted.reshape(-1, 256).astype(np.float32) @ _SIGNS
    return np.packbits(votes > 0, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From the share of equal bits: the cosine of the angle that it stands for, at least 0."""
    apart = np.bitwise_count(a ^ b).sum(axis=1) / BITS
    return np.clip(np.cos(np.pi * apart), 0, 1)


def _count_below(value: Column, limits: list[int]) -> Column:
    """How many of the sorted limits lie below the value: first among every n-th, then among n."""
    if not limits:
        return F.lit(0)
    step = isqrt(len(limits)) + 1

    def below(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda n, limit: n + (limit < value).cast("int"))

    blocks = below(F.array(*map(F.lit, limits[step - 1 :: step])))
    return F.coalesce(blocks * step + below(F.slice(F.array(*map(F.lit, limits)), blocks * step + 1, F.lit(step))), F.lit(0))


def with_next_document(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows (part, doc_id, text, guest) such that, within a part, each row is followed by the next document.

    The order is by doc_id, then by a hash of the text; NULL ids come first. Each part covers a range of
    ids and ends with a guest: a copy of the next part's first document, or of the very first one. The
    number of parts follows spark.sql.shuffle.partitions.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = parts or 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(k / parts) for k in range(1, parts + 1)))
    cuts = rows.agg(F.percentile_approx("doc_id", shares, F.lit(100 * parts)).alias("cuts")).first().cuts
    rows = rows.withColumn("part", _count_below(F.col("doc_id"), sorted(set(cuts or []))))

    place = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    firsts = rows.groupBy("part").agg(F.min(place).alias("first")).orderBy("part").collect()  # one small row per part
    if not firsts:
        return rows.withColumn("guest", F.lit(False))
    hosts = F.inline(F.array(*(
        F.struct(F.lit(before.part).alias("part"), F.lit(row.first.doc_id).cast("long").alias("_id"), F.lit(row.first.hash).alias("_hash"))
        for before, row in zip([firsts[-1], *firsts], firsts)
    )))
    hosts = docs.sparkSession.range(1).select(hosts)
    guests = rows.drop("part").join(F.broadcast(hosts), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    guests = guests.select("part", "doc_id", "text", F.lit(True).alias("guest")).dropDuplicates(["part"])
    return rows.select("part", "doc_id", "text", F.lit(False).alias("guest")).unionByName(guests)


def _edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every whole text, and see how it moves when half of the text changes.

    One row per row of ``docs``: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hex),
    near_edited and near_next: likeness to the edited text and to the next document. The edited text
    ends in the beginning of the next document. NULL texts count as empty; repeated rows follow one
    another; a single document is its own next one.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("part", "doc_id", "text", "guest"))):
                held.append(row)
                size += len(row[2]) + 1000
                if size > 1_500_000:
                    yield _compared(held, id_type := batch.column("doc_id").type)
                    held, size = held[-1:], len(row[2])
            id_type = batch.column("doc_id").type
        if held:
            yield _compared(held, id_type)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = with_next_document(docs, parts).repartition("part").sortWithinPartitions("part", "guest", "doc_id", F.xxhash64("text"))
    return rows.mapInArrow(
        measured,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def _compared(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    """Results for every row but guests and the last one, whose successor is still to come."""
    texts = [row[2] for row in rows]
    own = [k for k in range(len(rows) - 1) if not rows[k][3]]
    edited = [_edited(texts[k], texts[k + 1]) for k in own]
    prints, changed = fingerprints(texts), fingerprints(edited)
    at = np.array(own, dtype=np.int64)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([rows[k][1] for k in own], id_type),
        "n_chars": pa.array([len(texts[k]) for k in own], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        "fingerprint": pa.array([prints[k].tobytes().hex() for k in own], pa.string()),
        "edited_fingerprint": pa.array([row.tobytes().hex() for row in changed], pa.string()),
        "near_edited": likeness(prints[at], changed),
        "near_next": likeness(prints[at], prints[at + 1]),
    })


def _block(fingerprint: str, k: int) -> Column:
    """Bits 32 k to 32 k + 31 of a column of hex fingerprints, as a number."""
    return F.conv(F.substring(fingerprint, 8 * k + 1, 8), 16, 10).cast("long")


def near_fingerprints(prints: DataFrame, radius: int = RADIUS, queries: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b, distance) of different fingerprints at most ``radius`` bits apart, a from ``queries``, b from ``prints``.

    Both have a column ``fingerprint``. Without ``queries``, all pairs are returned, once each with a < b. Equal
    fingerprints count once, however many texts have them, and NULLs are left out. There is a table for each block of 32 bits. Of two
    fingerprints within the radius, one block at least differs in no more than its share of the bits, so a
    query looks up its own blocks and those with so many bits flipped. The first such block gives the pair.
    """
    blocks = BITS // 32
    flips = [sum(1 << bit for bit in bits) for size in range(radius // blocks + 1) for bits in combinations(range(32), size)]
    distinct = lambda rows, name: rows.select(F.col("fingerprint").alias(name)).where(f"{name} IS NOT NULL").distinct()
    parts = lambda name: F.array(*(_block(name, k) for k in range(blocks)))
    index = distinct(prints, "b").select("b", F.posexplode(parts("b")).alias("block", "bits"))
    asked = distinct(prints if queries is None else queries, "a").select("a", F.posexplode(parts("a")).alias("block", "own"))
    asked = asked.select("a", "block", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("own").bitwiseXOR(flip))).alias("bits"))
    apart = [F.bit_count(_block("a", k).bitwiseXOR(_block("b", k))) for k in range(blocks)]
    earlier = reduce(Column.__or__, ((F.lit(k) < asked["block"]) & (apart[k] <= radius // blocks) for k in range(blocks)))
    order = F.col("a") < F.col("b") if queries is None else F.col("a") != F.col("b")
    near = (asked["block"] == index["block"]) & (asked["bits"] == index["bits"]) & order & (sum(apart[1:], apart[0]) <= radius) & ~earlier
    # look-ups are many times the queries, so their number must not be taken for a small table's
    return asked.join(index.hint("merge"), near).select("a", "b", sum(apart[1:], apart[0]).alias("distance"))


def count_near_documents(prints: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """Add ``near_documents``: how many other rows have a fingerprint within the radius; NULL where ``asked`` isn't true."""
    asked = F.coalesce(asked, F.lit(False))
    sizes = prints.groupBy("fingerprint").agg(F.count("*").alias("_n"))
    queries = prints.where(asked)
    others = near_fingerprints(sizes, radius, queries).join(sizes, F.col("b") == F.col("fingerprint")).select(F.col("a").alias("fingerprint"), "_n")
    own = sizes.join(queries.select("fingerprint").distinct(), "fingerprint", "left_semi").select("fingerprint", F.col("_n") - 1)
    near = others.unionByName(own.toDF("fingerprint", "_n")).groupBy("fingerprint").agg(F.sum("_n").alias("near_documents"))
    return queries.join(near, "fingerprint").select(*prints.columns, "near_documents").unionByName(
        prints.where(~asked).withColumn("near_documents", F.lit(None).cast("long"))
    )


def run_document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, each beside that of a half-replaced copy and of the next document.

    For every hundredth doc_id, also the number of documents with nearly the same fingerprint.
    """
    prints = stored(fingerprint_documents(spark.read.parquet(f"{source_dir}/documents.parquet")))
    return count_near_documents(prints, F.col("doc_id") % 100 == 0)
