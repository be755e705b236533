"""Operators beside plain versions that try every possibility. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from velolake.llm.licence_lookup import COPYRIGHT_LINE, RESERVED, known_licences, scan_licences
from velolake.llm.licence_texts import EQUIVALENT_SPELLINGS, LICENCE_TEXTS
from velolake.llm.line_crf import Chains, LineField
from velolake.llm.sequence_packing import pack_pieces, sequence_cost
from velolake.llm.simhash import BITS, fingerprints
from velolake.llm.source_mixing import find_exponent, mix_sources
from velolake.llm.substring_dedup import RUN_STEP, RUN_WORDS, remove_repeated_lines

from .conftest import SCHEMA, prose


def table(spark, texts: list[str], source=lambda i: None):
    return spark.createDataFrame([(i, t, None, source(i), None) for i, t in enumerate(texts)], SCHEMA).repartition(4)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_lines_match_a_walk_through_the_corpus(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join(prose(i, rng.choice([3, 9, 10, 11]))) for i in range(30)] + ["", "  "]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 3))) for _ in range(120)]
    seen, expected = set(), []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            words = tuple(line.lower().split())
            if len(words) < 10 or words not in seen:
                kept.append(line)
            if len(words) >= 10:
                seen.add(words)
        expected.append("\n".join(kept))
    got = {r.doc_id: r.text for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_no_long_passage_is_left_twice_and_nothing_unique_goes(spark):
    rng = random.Random(3)
    passages = [prose(i, rng.randint(36, 90)) for i in range(8)]
    parts = [[prose(1000 + 10 * i + k, rng.randint(5, 40)) if k % 2 == 0 else rng.choice(passages) for k in range(5)] for i in range(30)]
    texts = [" ".join(word for part in document for word in part) for document in parts]

    def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    rows = remove_repeated_lines(table(spark, texts)).collect()
    left = Counter(w for r in rows for w in windows(r.text.split(), RUN_WORDS + RUN_STEP))
    assert left and max(left.values()) == 1
    before = Counter(w for text in texts for w in windows(text.split(), RUN_WORDS))
    for r in rows:
        for span in r.removed:
            words = texts[r.doc_id][span.start : span.end].split()
            assert len(words) >= RUN_WORDS and all(before[w] > 1 for w in windows(words, RUN_WORDS))


def test_licences_match_a_comparison_of_canonical_texts(spark):
    def canonical(text: str) -> str:
        text = re.sub(r"[\W_]+", " ", re.sub(COPYRIGHT_LINE, " ", text).lower()).strip()
        for spelling, usual in EQUIVALENT_SPELLINGS.items():
            text = re.sub(rf"\b{spelling}\b", usual, text)
        return text

    versions = [(name, text) for name, texts in LICENCE_TEXTS.items() for text in texts]
    known = {canonical(part): name for name, text in versions for part in (text, text.split("\n\n", 1)[-1])}
    rng, texts = random.Random(4), []
    for _, text in versions * 3:
        words = re.split(r"( +)", text)
        change = rng.choice(["case", "marks", "word", "around"])
        if change == "case":
            words = [w.upper() if rng.random() < 0.3 else w for w in words]
        elif change == "marks":
            words = [w.replace(",", "").replace(".", " .") for w in words]
        elif change == "word":
            words[2 * rng.randrange(len(words) // 2 + 1)] = "otherwise"
        else:
            words = ["Our code.\n", *words, "\nMore of it."]
        texts.append("".join(words))
    expected = []
    for text in texts:
        whole = known.get(canonical(text))
        names = {whole, *(known.get(canonical(line)) for line in text.split("\n"))} - {None}
        expected.append((whole, sorted(names - {RESERVED} if whole not in (None, RESERVED) else names)))
    got = {r.doc_id: (r.text_licence, r.notices) for r in scan_licences(table(spark, texts), known_licences(spark)).collect()}
    assert [got[i] for i in range(len(texts))] == expected
    assert {whole is None for whole, _ in expected} == {True, False}


@pytest.mark.parametrize("seed", range(5))
def test_packing_matches_a_search_through_all_open_sequences(seed):
    rng = random.Random(seed)
    lengths = (64, 128, 512)
    sizes = [rng.choice([0, rng.randint(1, 40), rng.randint(1, 512)]) for _ in range(300)]
    opened: list[list] = []  # free words, pieces
    left = sum(sizes)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[piece]
        fitting = [entry for entry in opened if entry[0] >= size and entry[0] > 0]
        if fitting:
            best = min(fitting, key=lambda entry: entry[0])
        else:
            best = [min((n for n in lengths if n >= size), key=lambda n: (sequence_cost(n) / max(1, min(n, left)), n)), []]
            opened.append(best)
        best[0] -= size
        best[1].append(piece)
        left -= size
    packed = pack_pieces(sizes, lengths)
    assert sorted(p for _, pieces in packed for p in pieces) == list(range(len(sizes)))
    used = [sum(sizes[p] for p in pieces) for _, pieces in packed]
    assert sorted(used) == sorted(sum(sizes[p] for p in pieces) for _, pieces in opened)
    assert [length for length, _ in packed] == [min(n for n in lengths if n >= words) for words in used]


@pytest.fixture
def chains_of_lines():
    rng = np.random.default_rng(5)
    counts = [1, 6, 3, 1, 4]
    field = LineField(np.zeros(3), np.ones(3), rng.normal(size=3), 0.2, rng.normal(size=(2, 2)))
    return field, rng.normal(size=(sum(counts), 3)), np.repeat(np.arange(len(counts)), counts), len(counts)


def test_line_states_match_all_labellings(chains_of_lines):
    field, features, doc, n_docs = chains_of_lines
    lean = features @ field.weights + field.bias
    good, path, moves = np.zeros(len(doc)), np.zeros(len(doc), dtype=int), np.zeros((2, 2))
    for d in range(n_docs):
        at = np.flatnonzero(doc == d)
        labellings = list(product([0, 1], repeat=len(at)))
        weight = [sum(lean[at] * states) + sum(field.moves[a, b] for a, b in zip(states, states[1:])) for states in labellings]
        chance = np.exp(weight) / np.exp(weight).sum()
        good[at] = chance @ np.array(labellings)
        path[at] = labellings[int(np.argmax(weight))]
        for p, states in zip(chance, labellings):
            for a, b in zip(states, states[1:]):
                moves[a, b] += p
    chains = Chains(doc, n_docs)
    found, expected_moves = field.marginals(features, chains)
    assert np.allclose(found, good) and np.allclose(expected_moves, moves)
    assert field.best_path(features, chains).tolist() == path.tolist()


@pytest.mark.parametrize("sizes", [{1000.0: 1, 100.0: 3}, {5.0: 2, 80.0: 1, 3000.0: 1}])
def test_exponent_matches_a_search_in_small_steps(sizes):
    each = np.repeat(list(sizes), list(sizes.values()))
    steps = np.linspace(0, 1, 2001)

    def entropy(exponent: float) -> float:
        share = each**exponent / (each**exponent).sum()
        return -(share * np.log(share)).sum() / np.log(len(each))

    for target in (0.7, 0.9):
        assert find_exponent(sizes, target_entropy=target) == pytest.approx(max(e for e in steps if entropy(e) >= target), abs=1e-3)
    for passes in (1.5, 4.0):
        # the largest source is read once, a smaller one by how far its share has grown
        repeated = [max((each / each.max()) ** (e - 1)) for e in steps]
        assert find_exponent(sizes, max_passes=passes) == pytest.approx(min(e for e, r in zip(steps, repeated) if r <= passes), abs=1e-3)


def test_sources_get_their_budgets_in_permuted_blocks(spark):
    words = {"a": 600, "b": 150, "c": 40}
    texts = [(source, " ".join(prose(i, 10))) for source, n in words.items() for i in range(n)]
    docs = spark.createDataFrame([(i, t, None, s, None) for i, (s, t) in enumerate(texts)], SCHEMA)
    exponent = find_exponent({10.0 * n: 1 for n in words.values()}, max_passes=3)
    rows = mix_sources(docs, max_passes=3, blocks=50).collect()
    for source, n in words.items():
        readings = [r for r in rows if r.source == source]
        assert len(readings) == pytest.approx(n * (n / 600) ** (exponent - 1), abs=0.04 * n + 1)
        passes = {p: [r for r in readings if r["pass"] == p] for p in {r["pass"] for r in readings}}
        assert all(len({r.doc_id for r in found}) == len(found) == n for p, found in passes.items() if p < max(passes))
        orders = {tuple(r.doc_id for r in sorted(found, key=lambda r: (r.place, r.doc_id)))[:20] for found in passes.values()}
        assert len(orders) == len(passes)


def test_bits_follow_the_votes_of_all_terms():
    texts = [" ".join(prose(i, 60)) for i in range(3)]
    texts += [f"{texts[0]} {texts[0]}", "a b a b a b c", "One two"]
    terms = [Counter(zip(words, words[1:])) for words in (text.lower().split() for text in texts)]
    # a text of one term shows how that term votes
    distinct = sorted({term for counts in terms for term in counts})
    alone = dict(zip(distinct, np.unpackbits(fingerprints([" ".join(term) for term in distinct]), axis=1) * 2.0 - 1))
    found = np.unpackbits(fingerprints(texts), axis=1)
    for bits, counts in zip(found, terms):
        votes = sum(alone[term] * (1 + np.log(n)) for term, n in counts.items())
        clear = abs(votes) > 1e-3
        assert clear.sum() > BITS / 2 and (bits[clear] == (votes[clear] > 0)).all()
