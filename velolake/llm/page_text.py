"""The main text of web pages: flat blocks of text, kept or dropped by a decision tree.

A page is cut into blocks at tags that start a new line. Of each block the tree sees how many words it
has and how many of them are links, the same of the blocks before and after it, and the kind of page
part that it stands in. The tree is trained at the start of a job on a few labelled page outlines.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from velolake.llm.page_examples import LABELLED_PAGES

# Every piece of markup ends somewhere, at the latest with the page, and no repetition gives back what it has
# taken, so the time is linear in the size of the page. A quote counts only after an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|template)\b[^>]*+(?:>|\Z).*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())

#: tags and roles that never hold the article, whatever is inside
_OTHER_TAGS = frozenset("nav aside footer form button select textarea noscript iframe object svg dialog fieldset menu".split())
_OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: words in class names and ids of menus, adverts, notices, side columns and the like
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar "
    "footer copyright sidebar widget related recommended recommendations trending popular "
    "cookie cookies consent notice gdpr popup modal overlay newsletter subscribe signup paywall "
    "share sharing social login search".split()
)
_COMMENT_NAMES = frozenset("comment comments respond replies reply disqus discussion".split())
_HEADER_NAMES = frozenset("header masthead topbar logo".split())
#: words that say nothing of the content; inside an article, "related-posts" is a page part, "related-work" a section
_PLAIN_NAMES = frozenset(
    "area articles bar block box button buttons container content footer form group header icons inline inner items "
    "label links list media module outer panel posts row section slot stories top bottom left right unit wrap wrapper".split()
)
_KNOWN_NAMES = _OTHER_NAMES | _COMMENT_NAMES | _HEADER_NAMES | _PLAIN_NAMES
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE_TAGS = frozenset(("article", "main"))

MARKED = 8  # column of the block features
ARTICLE, OTHER, FIRM = 1, 2, 4  # inside the article; inside something else; and no article in it counts


@lru_cache(maxsize=20_000)
def _part(tag: str, attributes: str, outer: int) -> int:
    """The kind of page part inside an element, given the kind around it."""
    names, roles = set(), set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        plain = "".join(value.lower().split())
        if name == "hidden" or name == "aria-hidden" and plain == "true" or name == "style" and "display:none" in plain:
            return outer | OTHER | FIRM
        if name == "role":
            roles.update(value.lower().split())
        # inside an article, the id of a heading repeats its words
        if name == "class" or name == "id" and not (outer & ARTICLE and tag in _HEADINGS):
            for token in value.split():
                # "adBanner", "ad-banner" and "ad_banner" are the same two words
                words = set(re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", token).lower()))
                if not outer & ARTICLE or words <= _KNOWN_NAMES and words != {"discussion"}:
                    names |= words
    if tag in ("html", "body"):
        return outer
    if tag in _OTHER_TAGS or roles & _OTHER_ROLES or names & _COMMENT_NAMES:
        return outer | OTHER | FIRM
    if tag in _ARTICLE_TAGS or "main" in roles:
        return outer | ARTICLE if outer & FIRM else ARTICLE
    if names & _OTHER_NAMES or not outer & ARTICLE and (tag == "header" or names & _HEADER_NAMES):
        return outer | OTHER
    return outer


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """(text, words, words in links, page part) of every block with text, in page order."""
    blocks, pieces, linked, link_from = [], [], [], None
    open_parts: list[tuple[str, int]] = []
    open_tags: Counter[str] = Counter()
    part = at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, text.count(" ") + 1, min(text.count(" ") + 1, len(" ".join(linked).split())), part))
        pieces.clear()
        linked.clear()

    def take(text: str) -> None:
        pieces.append(text)
        if link_from is not None:
            linked.append(text)

    for found in _MARKUP.finditer(page):
        take(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link_from = None if found[2] else at
        if tag == "br":
            take(" ")
        if tag in _INLINE:
            continue
        close()
        link_from = None
        if found[2]:
            inner = "" if open_tags[tag] else tag  # an end tag without its start tag closes nothing
            while inner != tag:
                inner, part = open_parts.pop()
                open_tags[inner] -= 1
        elif tag not in _VOID:
            if open_parts and open_parts[-1][0] in _ENDS_ITSELF and (open_parts[-1][0] in ("p", tag)):
                inner, part = open_parts.pop()
                open_tags[inner] -= 1
            open_parts.append((tag, part))
            open_tags[tag] += 1
            part = _part(tag, found[4] or "", part)
    take(page[at:])
    close()
    return blocks


def block_features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Words and link density of each block and its neighbours, its page part, and whether the page marks an article."""
    own = np.array([(words, links / words) for _, words, links, _ in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    parts = np.array([part for *_, part in blocks], dtype=int)
    inside = (parts & ARTICLE) > 0
    flags = np.column_stack([(parts & OTHER) > 0, inside, np.full(len(parts), inside.any())])
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], flags])


def grow_tree(features: np.ndarray, label: np.ndarray, depth: int = 6) -> tuple | float:
    """A binary tree of (feature, limit, branch up to the limit, branch above it); leaves hold the share of label 1."""
    share = float(label.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for column in range(features.shape[1]):
        values = np.unique(features[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, column] <= limit
            impurity = sum(side.sum() * label[side].mean() * (1 - label[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, column, float(limit), low)
    if best is None:
        return share
    _, column, limit, low = best
    return column, limit, grow_tree(features[low], label[low], depth - 1), grow_tree(features[~low], label[~low], depth - 1)


def tree_accepts(tree: tuple | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(features), tree > 0.5)
    column, limit, below, above = tree
    return np.where(features[:, column] <= limit, tree_accepts(below, features), tree_accepts(above, features))


def train_block_tree(outlines: list[str] = LABELLED_PAGES) -> tuple:
    """Grow the tree from labelled outlines; its first question is whether the page marks an article at all.

    For pages that don't, every outline is learned again without its article tags, and once more as a page
    of plain ``div`` without any telling name. There, words and links of a block and its neighbours decide.
    """
    articles = [outline for outline in outlines if "+" in outline]
    untold = [re.sub(r"<(/?)(article|main)>", r"<\1div>", outline) for outline in articles]
    plain = [re.sub(r"<(/?)(?!(?:a|p|li|h\d)\b)\w+[^>]*>", r"<\1div>", outline) for outline in articles]
    branches: dict[bool, list[tuple[np.ndarray, list[bool]]]] = {False: [], True: []}
    for outline in [*outlines, *untold, *plain]:
        page = re.sub(r"\{([+-])(\d+)\}", lambda m: " ".join([m[1] + "word", *["word"] * (int(m[2]) - 1)]), outline)
        blocks = text_blocks(page)
        features = block_features(blocks)
        branches[bool(features[0, MARKED])].append((features, [text.startswith("+") for text, *_ in blocks]))
    grown = {marked: grow_tree(np.vstack([x for x, _ in rows]), np.concatenate([y for _, y in rows])) for marked, rows in branches.items()}
    return MARKED, 0.5, grown[False], grown[True]


def main_text(page: str, tree: tuple | float) -> str:
    """The accepted blocks, with an empty line between them."""
    blocks = text_blocks(page)
    accepted = tree_accepts(tree, block_features(blocks))
    return "\n\n".join(text for (text, *_), good in zip(blocks, accepted) if good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of ``html``; a page without an article has an empty text.

    All rows and other columns stay. A NULL page counts as empty. Input columns named text or n_chars
    are replaced.
    """
    tree = train_block_tree()
    kept = pages.drop("text", "n_chars")
    names = [name for name in kept.columns if name != "html"]

    def extracted(batches):
        for batch in batches:
            texts = [main_text(page or "", tree) for page in batch.column("html").to_pylist()]
            columns = {name: batch.column(name) for name in names}
            yield pa.RecordBatch.from_pydict({**columns, "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    schema = kept.drop("html").selectExpr("*", "'' AS text", "0L AS n_chars").schema
    return kept.mapInArrow(extracted, schema)


def run_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every landed web page."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html"))
