"""Page texts: broken markup, pages that name none of their parts, and cost on hostile pages. All pages are made up."""

from __future__ import annotations

import re
import time

import pytest

from velolake.llm.page_text import extract_main_text, main_text, train_block_tree

from .conftest import prose


@pytest.fixture(scope="module")
def tree():
    return train_block_tree()


@pytest.mark.parametrize("page,text", [
    ("<article><h1>Head</h1><p title=it's>Some text</p><p>More 'quoted' text</p></article>", "Head\n\nSome text\n\nMore 'quoted' text"),
    ('<article><p>before <img alt="5" wide"> after</p></article>', "before after"),
    ('<article><p title="a > b">one</p><p class=\'x>two</p><p>three', "one\n\ntwo\n\nthree"),
    ("<article><p>1 < 2 and 3 > 2</p></div></nav><p>still the article</p></article><p>not any more</p>", "1 < 2 and 3 > 2\n\nstill the article"),
    ("<article><p>kept</p><script>never closed", "kept"),
])
def test_broken_markup_loses_no_text(tree, page, text):
    assert main_text(page, tree) == text


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<p a=\"", "<p a='", "<p =", "<", "<!--", "&", "<div>", "<a><b", "</p ", "<p a= "])
def test_time_is_linear_in_the_page(tree, piece):
    main_text(piece * 1000, tree)
    began = time.process_time()
    main_text(piece * 200_000 + "</p>" * 100_000, tree)
    assert time.process_time() - began < 10


def test_neighbours_decide_where_no_part_has_a_name(tree):
    short, long = "five words stand in here", [" ".join(prose(i, 60)) for i in range(3)]
    block = lambda text: f"<div>{text}</div>"
    menu = "".join(f"<div><a>{word}</a></div>" for word in prose(9, 4))
    between_texts = menu + block(long[0]) + block(short) + block(long[1]) + block(long[2]) + menu
    between_links = menu + block(short) + menu + block(long[0]) + block(long[1]) + menu
    assert main_text(between_texts, tree) == "\n\n".join([long[0], short, long[1], long[2]])
    assert main_text(between_links, tree) == "\n\n".join(long[:2])


def test_pages_stripped_of_all_names_keep_most_of_their_text(spark, medium_dir, tree):
    right = total = 0
    for row in spark.read.parquet(f"{medium_dir}/pages.parquet").select("html").collect():
        page = re.sub(r"<(script|style|title)\b.*?</\1>", "", row.html, flags=re.S)
        bare = re.sub(r"<(/?)(nav|ul|article|main|aside|header|footer|section|form|body|html|head)\b[^>]*>", r"<\1div>", re.sub(r"<(\w+) [^>]*>", r"<\1>", page))
        told, untold = (set(main_text(x, tree).split("\n\n")) for x in (page, bare))
        words = lambda blocks: sum(len(block.split()) for block in blocks)
        right, total = right + words(told & untold), total + words(told | untold)
    assert right >= 0.95 * total > 0


def test_very_long_page_and_empty_table(spark, tree):
    words = " ".join(prose(1, 50))
    pages = spark.createDataFrame([(1, "u", f"<article>{f'<p>{words}</p>' * 20_000}</article>")], "page_id long, url string, html string")
    assert extract_main_text(pages).first().n_chars == 20_000 * (len(words) + 2) - 2
    assert extract_main_text(pages.limit(0)).collect() == []
