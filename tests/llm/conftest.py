"""Small documents with odd cases. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(words)]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """NULLs, empty texts, repeated rows and ids, equal texts, near copies, one very long text, accents."""
    base = prose(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    far = [*base[:150], *prose(2, 150)]
    return [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(far)), (4, " ".join(base)), (4, " ".join(base)),
        (5, None), (6, ""), (7, " \t\n"), (8, "one"), (9, "ONE"), (10, "two words"), (11, "two  words"),
        (None, "a text without a number"), (None, None), (12, "é ü ñ\n" * 5), (12, "another text under the same number"),
        (13, " ".join(prose(3, 60_000))), (14, " ".join(prose(4, 3))),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, text, None if i == 5 else "en", f"s{(i or 0) % 3}" if i != 6 else None, None) for i, text in odd_texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
