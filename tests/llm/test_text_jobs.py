"""Passages, rules, quality, fingerprints, licences and page texts on small and odd inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from velolake.llm.licence_lookup import known_licences, scan_licences
from velolake.llm.licence_texts import LICENCE_TEXTS, WARRANTY_MIT
from velolake.llm.line_quality import run_document_quality, score_documents
from velolake.llm.line_rules import judge_documents, run_document_rules
from velolake.llm.page_text import extract_main_text, main_text, train_block_tree
from velolake.llm.simhash import BITS, fingerprint_documents, near_fingerprints
from velolake.llm.substring_dedup import remove_repeated_lines

from .conftest import SCHEMA, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_only_the_earliest_line_stays(spark):
    passage, other = " ".join(prose(1, 60)), " ".join(prose(2, 20))
    texts = {1: f"start\n{passage}\nend", 2: f"{passage.upper()}  ", 3: f"x\n{other}\n{passage}\ny\n{other}", 4: "start\nend", 5: None}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA).withColumn("removed", F.lit("old"))
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert {i: r.text for i, r in got.items()} == {1: texts[1], 2: "", 3: f"x\n{other}\ny", 4: "start\nend", 5: None}
    assert [texts[3][s.start : s.end] for s in got[3].removed] == [passage, other]
    assert got[1].removed == [] and [tuple(s) for s in got[2].removed] == [(0, len(texts[2]))]


def test_passages_of_odd_documents(odd_docs, odd_texts, no_docs):
    rows = remove_repeated_lines(odd_docs).collect()
    assert len(rows) == len(odd_texts)
    assert sorted(r.text for r in rows if r.doc_id == 4) == ["", ""]
    assert remove_repeated_lines(no_docs).collect() == []


def test_copied_passages_go_in_any_layout(spark):
    passage, own = prose(1, 80), [prose(i, 30) for i in range(2, 8)]
    short_lines = "\n".join(" ".join(passage[i : i + 5]) for i in range(0, 80, 5))
    texts = {1: " ".join(own[0] + passage + own[1]), 2: " ".join(own[2] + passage + own[3]), 3: f"{' '.join(own[4])}\n{short_lines}\n{' '.join(own[5])}", 4: "again " * 100}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert got[1].text == texts[1] and 20 <= len(got[4].text.split()) <= 20 + 15
    for i, before, after in ((2, own[2], own[3]), (3, own[4], own[5])):
        left = got[i].text.split()
        assert left[:30] == before and left[-30:] == after and len(left) <= 60 + 2 * 15
        cut = " ".join(texts[i][s.start : s.end] for s in got[i].removed).split()
        assert len(cut) >= 50 and " ".join(cut) in " ".join(passage)


def test_texts_without_a_number_are_texts_of_their_own(spark):
    passage, other, third = (" ".join(prose(i, 15)) for i in (1, 2, 3))
    texts = [(1, passage), (None, f"a\n{passage}"), (None, f"b\n{other}"), (7, f"c\n{passage}"), (7, f"d\n{third}"), (None, f"e\n{third}x"), (None, f"e\n{third}x")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts], SCHEMA)
    got = sorted(r.text for r in remove_repeated_lines(docs).collect())
    assert got == sorted([passage, "a", f"b\n{other}", "c", f"d\n{third}", f"e\n{third}x", "e"])


def plain_counts(text: str | None) -> tuple[int, ...]:
    words, lines = WORD.findall(text or ""), (text or "").split("\n")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    copies = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_rule_counts_match_plain_python(spark, odd_texts, no_docs):
    noisy = "a # b\na # b\n\n\nx|y " + "one two three four five six seven eight nine " * 3
    texts = [t for _, t in odd_texts] + [noisy, "same line\nsame line", "\n\n\n", "Ä" * 30]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    for r in judge_documents(docs, None).collect():
        n_words, chars, symbols, copies, repeated = expected = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n_words < 20 or 100 * repeated > 30 * n_words) and r.kept == (not r.base_failed)
    assert judge_documents(no_docs, None).collect() == []


def test_quality_separates_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = run_document_quality(spark, medium_dir).join(labels, "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.quality for r in rows)
    assert len(rows) > 50 and right / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_rules_keep_good_and_drop_bad_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = run_document_rules(spark, medium_dir).join(labels, "doc_id").where("NOT base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) / len(rows) > 0.95


def test_scores_without_labels(odd_docs, odd_texts):
    rows = score_documents(odd_docs.withColumn("score", F.lit("old")), None).collect()
    assert len(rows) == len(odd_texts) and {r.score for r in rows} == {0.5}


@pytest.mark.parametrize("parts", [1, 4, 50])
def test_edited_text_ends_like_the_next_document(spark, parts):
    texts = [" ".join(prose(i, 5 + 7 * i)) for i in range(40)] + ["", "x", "é" * 9, None]
    docs = spark.createDataFrame([(3 * i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id // 3: r for r in fingerprint_documents(docs, parts).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        following, half = texts[(i + 1) % len(texts)] or "", len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    long = [got[i] for i in range(20, 39)]
    assert all(r.near_edited > r.near_next for r in long)


def test_fingerprints_of_odd_documents(odd_docs, odd_texts, no_docs):
    rows = fingerprint_documents(odd_docs, 3).collect()
    assert len(rows) == len(odd_texts)
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[1] == prints[4] and prints[5] == prints[6]
    assert fingerprint_documents(no_docs).collect() == []


def test_block_tables_find_every_near_fingerprint(spark):
    start = int(hashlib.md5(b"made up").hexdigest(), 16)
    values = [start] + [start ^ sum(1 << ((37 * k + j * j) % BITS) for j in range(k)) for k in range(1, 14)] + [start ^ (2**BITS - 1)]
    prints = [f"{v:032x}" for v in values]
    expected = {(min(a, b), max(a, b)) for a in prints for b in prints if a != b and (int(a, 16) ^ int(b, 16)).bit_count() <= 7}
    found = near_fingerprints(spark.createDataFrame([(p,) for p in prints * 2] + [(None,)], "fingerprint string"), 7).collect()
    assert {(r.a, r.b) for r in found} == expected and len(found) == len(expected)


def test_licences_are_found_in_any_spelling(spark, no_docs):
    mit = LICENCE_TEXTS["MIT"][0]
    texts = {
        1: mit, 2: "Copyright (c) 2020 Some Body\n\n" + mit.split("\n\n", 1)[1].lower().replace(",", ""), 3: mit.replace("License", "Licence"),
        4: "words\nReleased under the MIT licence!\nmore", 5: mit.replace("free of charge", "for a fee"), 6: WARRANTY_MIT, 7: None, 8: "",
    }
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.text_licence, r.notices) for r in scan_licences(docs, known_licences(spark)).collect()}
    assert got == {i: ("MIT", ["MIT"]) if i < 4 else (None, ["MIT"] if i == 4 else []) for i in texts}
    assert scan_licences(no_docs, known_licences(spark)).collect() == []


def test_full_licences_and_reserved_rights(spark):
    bsd = LICENCE_TEXTS["BSD-3-Clause"][0].split("\n", 2)[2]
    texts = {"BSD-3-Clause": f"Copyright (c) 2020, Some Body\nAll rights reserved.\n\n{bsd}", "LicenseRef-all-rights-reserved": "All rights reserved."}
    folder = Path("/usr/share/common-licenses")
    for name, file in (("Apache-2.0", "Apache-2.0"), ("GPL-3.0-only", "GPL-3"), ("GPL-2.0-only", "GPL-2"), ("LGPL-2.1-only", "LGPL-2.1"), ("MPL-2.0", "MPL-2.0"), ("CC0-1.0", "CC0-1.0")):
        if (folder / file).exists():
            texts[name] = (folder / file).read_text().replace("[yyyy] [name of copyright owner]", "2021 Some Body")
    names = list(texts)
    docs = spark.createDataFrame([(i, texts[name], None, None, None) for i, name in enumerate(names)], SCHEMA)
    got = {names[r.doc_id]: (r.text_licence, r.notices) for r in scan_licences(docs, known_licences(spark)).collect()}
    assert got == {name: (name, [name]) for name in names}


def test_article_without_the_page_around_it(spark):
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="has-sidebar">
    <header><div class="logo"><a href="/">Site</a></div></header><nav><ul><li><a>Home</a><li><a>News</a></ul></nav>
    <div id="cookie-banner">We use cookies to make this page work for all of you.</div>
    <main><article><header><h1>A &amp; B</h1></header><p>First   line<br>goes on.<p>Short.<div class="ad">Buy this now</div>
    <p>See <a href="x">this page</a> for more.</p></article><section class="comments"><article><p>I liked the article very much indeed.</p></article></section></main>
    <aside><p>Another story that you may want to read one day.</p></aside><form><label>Name</label></form><footer>&copy; 2024</footer></body></html>"""
    assert main_text(page, train_block_tree()) == "A & B\n\nFirst line goes on.\n\nShort.\n\nSee this page for more."
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "<p", "x")], "page_id long, url string, html string, text string")
    rows = extract_main_text(pages).orderBy("page_id").collect()
    assert [r.n_chars for r in rows][:3] == [len("A & B\n\nFirst line goes on.\n\nShort.\n\nSee this page for more."), 0, 0]


def test_sections_named_like_page_parts_stay():
    words = [" ".join(prose(i, 40)) for i in range(5)]
    page = f"""<body><article aria-hidden="false" data-title="Hidden valleys"><h1>Valleys of the north</h1><p>{words[0]}</p>
    <section id="related-work"><p>{words[1]}</p></section><h2 id="popular-culture">In popular culture</h2><p>{words[2]}</p>
    <div class="related-posts"><p>{words[3]}</p></div><div aria-hidden="true"><p>{words[4]}</p></div><div hidden><p>{words[4]}</p></div></article></body>"""
    assert main_text(page, train_block_tree()).split("\n\n") == ["Valleys of the north", words[0], words[1], "In popular culture", words[2]]


def test_pages_without_telling_names():
    body = "".join(f"<div>{' '.join(prose(i, 60))}</div>" for i in range(3))
    page = f"<div><a>Home</a></div><div><a>News</a></div>{body}<div><a>{' '.join(prose(9, 40))}</a></div>"
    assert main_text(page, train_block_tree()).count("\n\n") == 2
