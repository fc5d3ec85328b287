"""Main text of web pages: flat text blocks classified by a decision tree.

A page is read as a flat list of text blocks. The tree looks at a block's number of words
and share of linked words, at those of the two blocks before and the two behind it, and at
the kind of container it stands in, where its tags tell. It is trained by Spark on a small
table of labelled blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.batches import small_batches
from cartlake.llm.labelled_blocks import labelled_pages

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>", re.I | re.S)
#: tags that stand within a line of text; every other tag ends the block
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SIDE_TAGS = frozenset("head title nav header footer aside form button dialog menu".split())
_MAIN_TAGS = frozenset("article main".split())
#: articles in these are teasers or comments; other side containers may wrap a whole page
_FIRM_TAGS = frozenset("nav footer aside".split())
_FIRM_NAMES = re.compile(
    r"(?<![\w-])(?:comments?|replies|related|recommended)(?:-(?:area|list|section|posts|articles|stories))?(?![\w-])", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_SIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|"
    r"modal|newsletter|subscribe|sidebar|widget|menu|nav(?:bar|igation)?|breadcrumbs?|header|footer|comments?|"
    r"replies|respond|share|sharing|social|related|recommended|login|search|pagination|contentinfo|complementary)"
    r"(?:[^a-z]|$)", re.I)
_MAIN, _SIDE, _FIRM, _ARTICLE = 1, 2, 4, 8


def _container(tag: str, rest: str, inside: int) -> int:
    """What a tag says about the text in it; a header within an article is part of it. An
    article in a form or in a container named for its sidebar is still the page's article."""
    if tag in _MAIN_TAGS:
        own = _MAIN | (_ARTICLE if tag == "article" else 0)
        return inside | own if inside & (_FIRM | _ARTICLE) else own
    if tag in _SIDE_TAGS and not (tag == "header" and inside & _MAIN):
        return inside | _SIDE | (_FIRM if tag in _FIRM_TAGS else 0)
    names = " ".join(_NAMES.findall(rest)) if "=" in rest and tag != "html" else ""
    if inside & _MAIN:
        names = names.lower().replace("header", "")
    if names and _SIDE_NAMES.search(names):
        return inside | _SIDE | (_FIRM if _FIRM_NAMES.search(names) else 0)
    return inside


def text_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """``(text, words, linked words, container)`` of every block with text, in page order."""
    blocks: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked, link_open = 0, False
    open_tags: list[tuple[str, int]] = []
    inside, at = 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((text, words, min(linked, words), inside))
        parts.clear()
        linked = 0

    for mark in _MARKUP.finditer(html):
        if mark.start() > at:
            parts.append(text := html[at:mark.start()])
            if link_open:
                linked += len(text.split())
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link_open = not mark["close"]
        if tag == "br":
            parts.append(" ")
        if tag in _INLINE:
            continue
        end_block()
        link_open = False
        if mark["close"]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    inside = open_tags[depth][1]
                    del open_tags[depth:]
                    break
        elif tag == "body":  # ends a head that was left open
            open_tags, inside = [], 0
        elif tag not in _VOID and tag not in ("p", "li"):  # these two often stay open
            open_tags.append((tag, inside))
            inside = _container(tag, mark["rest"], inside)
    parts.append(html[at:])
    end_block()
    return blocks


def block_features(blocks: list[tuple[str, int, int, int]]) -> list[list[float]]:
    """Words and link density of each block and of two neighbours on either side, and its
    containers. Beyond the ends of the page stand blocks without words."""
    own = [[float(words), linked / words] for _, words, linked, _ in blocks]
    around = [[0.0, 0.0]] * 2 + own + [[0.0, 0.0]] * 2
    return [[value for near in around[i:i + 5] for value in near]
            + [float(block[3] & _MAIN > 0), float(block[3] & _SIDE > 0)] for i, block in enumerate(blocks)]


def labelled_rows() -> list[tuple[float, list[float]]]:
    """Label and features of every block of the labelled pages."""
    rows = []
    for page in labelled_pages():
        blocks = text_blocks("".join(html for _, html in page))
        labels = [float(label) for label, html in page for _ in text_blocks(html)]
        rows += list(zip(labels, block_features(blocks), strict=True))
    return rows


def train_tree(spark: SparkSession, depth: int = 8) -> tuple:
    """The fitted tree as nested ``(feature, threshold, left, right)``, leaves as booleans."""
    table = spark.createDataFrame([(y, Vectors.dense(x)) for y, x in labelled_rows()], ["label", "features"])
    model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(table.coalesce(1))

    def plain(node):
        if not node.subtreeDepth():
            return node.prediction() > 0.5
        split = node.split()
        return split.featureIndex(), split.threshold(), plain(node.leftChild()), plain(node.rightChild())

    return plain(model._call_java("rootNode"))


def is_main(tree, features: list[float]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, left, right = tree
        tree = left if features[feature] <= threshold else right
    return tree


def main_text(html: str | None, tree) -> str:
    """The main blocks of one page, one a line."""
    blocks = text_blocks(html or "")
    return "\n".join(block[0] for block, features in zip(blocks, block_features(blocks)) if is_main(tree, features))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` per row of ``pages(page_id, url, html)``: the text of the
    article alone, character references decoded, one block a line. Pages that are null or
    have no article text get an empty text; repeated rows are returned as they occur."""
    tree = train_tree(pages.sparkSession)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [main_text(html.as_py(), tree) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return small_batches(pages).select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        batches, "page_id long, url string, text string")
