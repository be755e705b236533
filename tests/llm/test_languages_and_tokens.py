"""Language identification on held-out texts; token alignment against a plain merge of spans."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velolake.llm import token_alignment
from velolake.llm.language_id import fit_languages, identify_languages, run_document_languages
from velolake.llm.token_alignment import align_batch, align_tokens, load_tokenizers, score_links

from .conftest import SCHEMA

# invented syllables that stand for three languages
SOUNDS = {"aa": ["ka", "ro", "mi", "ten"], "bb": ["schu", "ver", "ö", "lich"], "cc": ["да", "ни", "ко", "рус"]}


def made_up(language: str, seed: int, words: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[language], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [(i, made_up(language, i, 5 + i % 60), language, None, None) for language in SOUNDS for i in range(80)]
    return fit_languages(spark.createDataFrame([*rows, (900, "ka ro", None, None, None), (901, None, "aa", None, None)], SCHEMA))


def test_held_out_texts_get_their_language(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    rows = run_document_languages(spark, medium_dir).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_a_defined_language(spark, language_model):
    assert language_model.languages == ["aa", "bb", "cc"]
    texts = {1: None, 2: "", 3: "123 ?! \n", 4: made_up("cc", 500, 3).upper(), 5: made_up("bb", 501, 200_000), 6: made_up("aa", 502, 4), 7: "日本語 12"}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string").withColumn("score", F.lit("old"))
    got = {r.doc_id: r for r in identify_languages(docs, language_model).collect()}
    assert {i: got[i].lang_pred for i in range(1, 7)} == {1: "und", 2: "und", 3: "und", 4: "cc", 5: "bb", 6: "aa"}
    assert [got[i].score for i in (1, 2, 3)] == [0, 0, 0] and not got[1].reliable and got[5].reliable
    assert got[7].score < got[5].score


def test_texts_without_a_model_are_undetermined(no_docs, odd_docs):
    assert fit_languages(no_docs) is None
    assert {r.lang_pred for r in identify_languages(odd_docs, None).collect()} == {"und"}


FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TEXTS = [
    "A plain sentence, isn't it?", "", None, " two  spaces\tand\r\nlines \n", "naïve café — 日本語 🚲", "x", "a<|endoftext|>b <s> </s>", "▁altered by the model",
    "longer text with the same words, the same words again; " * 60, "no" * 4000, "x", "  ", "\n", "tail ",
]


@pytest.fixture(scope="module")
def tokenizer_files() -> list[str]:
    return [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in FILES]


def plain_alignment(text: str | None, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> tuple[int, int, str, list[tuple[int, int]]]:
    """Token ids grouped by the byte offsets at which both kinds end."""
    if not text:
        return 0, 0, "", []
    of_char = first.encode(f" {text}", add_special_tokens=False).ids
    table = {v: k for k, v in first.get_vocab().items()}
    sizes = [len(table[i]) for i in of_char]  # one character stands for one byte
    pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    spelled = b"".join(bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces)
    if spelled != f" {text}".encode():
        return 0, 0, "", []
    ends_a, ends_b, at = {}, {}, 0
    for i, size in zip(of_char, sizes):
        at += size
        ends_a[at] = i
    at = 0
    for i, piece in pieces:
        at += 1 if second.is_byte(i) else len(piece.replace("▁", " ").encode())
        ends_b[at] = i
    both, low, groups = sorted(ends_a.keys() & ends_b.keys()), 0, []
    for high in both:
        groups.append("|".join(",".join(str(i) for end, i in ends.items() if low < end <= high) for ends in (ends_a, ends_b)))
        low = high
    return len(of_char), len(pieces), ";".join(groups), [(ends_a[end], ends_b[end]) for end in both]


@pytest.mark.parametrize("remembered,lane_tokens", [(300_000, 1024), (10, 16)])
def test_alignment_matches_a_plain_merge(tokenizer_files, monkeypatch, remembered, lane_tokens):
    monkeypatch.setattr(token_alignment, "REMEMBERED_WORDS", remembered)
    monkeypatch.setattr(token_alignment, "LANE_TOKENS", lane_tokens)
    content = [open(path, "rb").read() for path in tokenizer_files]
    tokens = load_tokenizers(*content)
    align_batch(TEXTS[::2], tokens)
    got = align_batch(TEXTS, tokens)
    first, second = Tokenizer.from_file(tokenizer_files[0]), sentencepiece.SentencePieceProcessor(model_file=tokenizer_files[1])
    first.encode_special_tokens = True
    want = [plain_alignment(text, first, second) for text in TEXTS]
    links = [[(link["a"], link["b"]) for link in row] for row in got["links"].to_pylist()]
    assert list(zip(got["n_a"].to_pylist(), got["n_b"].to_pylist(), got["groups"].to_pylist(), links)) == want
    assert want[7][0] == 0 and want[0][0] > 0


def test_link_counts_span_the_corpus(spark, tokenizer_files, odd_docs, odd_texts, no_docs):
    aligned = align_tokens(odd_docs.withColumn("n_a", F.lit("old")), *tokenizer_files).checkpoint()
    rows = score_links(aligned).collect()
    assert len(rows) == len(odd_texts)
    count = Counter((link.a, link.b) for r in rows for link in r.links)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    for r in rows:
        pairs = [(link.a, link.b) for link in r.links]
        assert r.count_sum == sum(count[p] for p in pairs)
        assert r.n_best == sum(count[p] == highest[p[1]] for p in pairs)
        assert (r.n_a > 0) == bool(r.text)
    assert score_links(align_tokens(no_docs, *tokenizer_files).checkpoint()).collect() == []
