"""Sharding, packing and mixing on small and odd inputs, and the whole pipeline."""

from __future__ import annotations

import zlib

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from velolake.llm.hilbert_shards import hilbert_index, hilbert_shards, run_shard_documents
from velolake.llm.sequence_packing import LENGTHS, pack_documents, pack_pieces
from velolake.llm.source_mixing import find_exponent, mix_sources

from .conftest import SCHEMA, prose


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbours(spark, dimensions, bits):
    side = 2**bits
    cells = spark.range(side**dimensions).select(*(F.expr(f"CAST(id DIV {side**n} % {side} AS INT)").alias(f"_x{n}") for n in range(dimensions)))
    cells = cells.withColumns({f"at{n}": F.col(f"_x{n}") for n in range(dimensions)})
    path = hilbert_index(cells, dimensions, bits).orderBy("curve").collect()
    assert [r.curve for r in path] == list(range(side**dimensions))
    points = [[r[f"at{n}"] for n in range(dimensions)] for r in path]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(points, points[1:]))


def test_shards_are_even_and_gapless(spark, small_dir):
    rows = run_shard_documents(spark, small_dir).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(16)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)


def test_sharding_odd_documents(odd_docs, odd_texts, no_docs):
    rows = hilbert_shards(odd_docs, ["lang", "source", "n_chars"], ["doc_id"], shards=4).collect()
    assert len(rows) == len(odd_texts) and {r.shard for r in rows} == {0, 1, 2, 3}
    assert hilbert_shards(no_docs, ["lang", "source"], ["doc_id"]).collect() == []


def test_sequences_hold_every_word_once(odd_docs, odd_texts, no_docs):
    rows = pack_documents(odd_docs, window_pieces=7).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length in LENGTHS and r.used == sum(p.words for p in r.pieces) <= r.length for r in rows)
    long = sorted((p.first_word, p.words) for r in rows for p in r.pieces if p.doc_id == 13)
    assert [first for first, _ in long] == list(range(0, 60_000, max(LENGTHS))) and sum(words for _, words in long) == 60_000
    others = sum(1 for r in rows for p in r.pieces if p.doc_id != 13)
    assert others == len(odd_texts) - 1
    assert pack_documents(no_docs).collect() == []


def test_pieces_fill_the_tightest_sequence():
    sequences = pack_pieces([90, 60, 40, 30, 10, 5], (50, 100), cost=lambda length: length)
    assert sorted((length, sorted(pieces)) for length, pieces in sequences) == [(50, [3, 5]), (100, [0, 4]), (100, [1, 2])]


def test_exponent_meets_its_target():
    sizes = {1000.0: 1, 100.0: 3}
    assert (1000 / 100) ** (1 - find_exponent(sizes, max_passes=2)) == pytest.approx(2)
    assert find_exponent(sizes, max_passes=100) == pytest.approx(0, abs=1e-9)
    assert 0 < find_exponent(sizes, target_entropy=0.9) < 1
    assert find_exponent({}) == find_exponent({5.0: 1}) == 1


def test_small_sources_are_read_more_often(spark):
    rows = [(i, " ".join(prose(i, 50)), None, "large" if i < 800 else "small", None) for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, max_passes=1.5).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()
    counts = {r.source: (r.n, r.ids) for r in mixed}
    assert counts["large"] == (800, 800) and counts["small"][1] == 200
    assert counts["small"][0] == pytest.approx(300, abs=4)


def test_mixing_odd_documents(odd_docs, odd_texts, no_docs):
    rows = mix_sources(odd_docs.withColumn("pass", F.lit("old"))).collect()
    assert len([r for r in rows if r["pass"] == 1]) == len(odd_texts)
    assert mix_sources(no_docs).collect() == []


def test_pipeline_packs_what_the_stages_leave(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.count() and packed.select(F.explode("pieces.doc_id")).distinct().count() > 50
