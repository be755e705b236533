"""Fingerprint bits against a plain vote count, and the search for near ones against all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from velolake.llm.simhash import BITS, count_near_documents, fingerprints, near_fingerprints

from .conftest import prose


def _apart(a: str, b: str) -> int:
    return (int(a, 16) ^ int(b, 16)).bit_count()


@pytest.fixture(scope="module")
def prints() -> list[str]:
    rng, out = random.Random(4), []
    for _ in range(12):
        base = rng.getrandbits(BITS)
        for _ in range(rng.randint(1, 12)):
            out.append(base ^ sum(1 << bit for bit in rng.sample(range(BITS), rng.randint(0, 9))))
    return [f"{value:032x}" for value in out]


@pytest.mark.parametrize("radius", [0, 3, 7, 8])
def test_every_pair_within_the_radius_is_found_once(spark, prints, radius):
    rows = spark.createDataFrame([(p,) for p in [*prints, *prints[:5], None]], "fingerprint string")
    got = [tuple(r) for r in near_fingerprints(rows, radius, rows).collect()]
    want = {(a, b, _apart(a, b)) for a in prints for b in prints if a != b and _apart(a, b) <= radius}
    assert set(got) == want and len(got) == len(want)


def test_near_documents_are_counted_for_the_rows_asked(spark, prints):
    rows = [(i, p) for i, p in enumerate([*prints, *prints[:9]])]
    counted = count_near_documents(spark.createDataFrame([*rows, (None, prints[0])], "doc_id long, fingerprint string"), F.col("doc_id") % 3 == 0)
    got = {r.doc_id: r.near_documents for r in counted.collect()}
    everyone = [p for _, p in rows] + [prints[0]]
    assert len(got) == len(rows) + 1 and got[None] is None
    assert all(got[i] == (sum(_apart(p, q) <= 7 for q in everyone) - 1 if i % 3 == 0 else None) for i, p in rows)


def test_texts_that_share_most_words_are_near():
    base = prose(1, 400)
    a, b, c = fingerprints([" ".join(base), " ".join([*base[:200], "changed", *base[201:]]), " ".join(prose(2, 400))])
    assert _apart(a.tobytes().hex(), b.tobytes().hex()) <= 12 < 40 <= _apart(a.tobytes().hex(), c.tobytes().hex())
