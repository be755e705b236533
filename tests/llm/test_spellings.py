"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from velolake.llm.spelling_variants import follow_forms, group_spellings, letter_runs


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(count: dict[str, int], min_chars: int, min_count: int, factor: int) -> set[tuple]:
    words = {w: n for w, n in count.items() if len(w) >= min_chars and n >= min_count}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= factor * words[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("seed,min_chars,factor", [(1, 1, 2), (2, 3, 3), (3, 4, 2)])
def test_forms_match_all_pairs(spark, seed, min_chars, factor):
    rng, count = random.Random(seed), {}
    for _ in range(250):  # few letters, so that many words have doubled letters and several neighbours
        count["".join(rng.choice("abñ") for _ in range(rng.randint(1, 6)))] = rng.choice([1, 2, 2, 3, 5, 8, 20, 60, 200])
    words = spark.createDataFrame([(w,) for w, n in count.items() for _ in range(n)] + [(None,)], "word string")
    got = {tuple(r) for r in group_spellings(words, min_chars, 2, factor).collect()}
    assert got == all_pairs(count, min_chars, 2, factor)
    assert any(r[1] for r in got) and any(r[2] != r[1] for r in got if r[1])


def test_long_chain_of_forms_is_followed_to_its_end(spark):
    rows = [(f"w{i:02}", f"w{i + 1:02}") for i in range(19)]
    got = follow_forms(spark.createDataFrame(rows, "word string, form string")).collect()
    assert {r.word: r.root for r in got} == {word: "w19" for word, _ in rows}


def test_runs_of_letters(spark, odd_docs, odd_texts, no_docs):
    docs = spark.createDataFrame([(1, "Abcdefg-hijKLMNO1ÄÖÜäöüß×÷x short\nÉLÈVES"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in letter_runs(docs).collect()) == ["abcdefg", "hijklmno", "ÄÖÜäöüß×÷x"]
    want = sorted(w for _, text in odd_texts for w in re.findall("[A-Za-zÀ-ÿ]{3,}", text or ""))
    assert sorted(r.word for r in letter_runs(odd_docs, 3).collect()) == sorted(w.lower() for w in want)
    assert group_spellings(letter_runs(no_docs)).collect() == []


def test_equal_counts_take_the_smallest_word(spark):
    words = ["spellimg"] * 2 + ["spelling"] * 30 + ["spellixg"] * 30 + ["unrelated"] * 2
    got = {r.word: (r.form, r.n_near) for r in group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {"spellimg": ("spelling", 2), "spelling": (None, 2), "spellixg": (None, 2), "unrelated": (None, 0)}
