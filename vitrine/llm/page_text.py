"""The article of a web page, without what surrounds it.

Boosted trees judge every block element by its tag, its attributes' words, how
much text and how many links it holds, its depth and its siblings. They learn
to answer one question: does this element belong to the article, given that the
one around it does? So choices are made from the outside to the inside, and
nothing is kept out of a dropped box.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.functions.html_tree import Comment, Element, parse_html
from vitrine.llm.sample_pages import ANSWER, sample_page
from vitrine.llm.word_arrays import slices
from vitrine.session import ship_package, spread

# Elements that stand in a line of text; all others begin a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements whose text no reader of the page sees as text.
UNSEEN = frozenset("script style noscript template textarea select button input svg math iframe object canvas audio video title".split())

# Elements around the whole page, which are never dropped.
OUTER = frozenset("#document html head body".split())

# What tags say, by group.
TAG_GROUPS = [
    frozenset(group.split())
    for group in ("article main", "p blockquote pre figcaption dd", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt", "table tbody tr td th", "nav", "header", "footer", "aside", "form fieldset label", "section")
]
# What the words in class, id and role say, by group.
WORD_GROUPS = [
    frozenset(group.split())
    for group in (
        "article content post entry story storytext text body main prose",
        "nav navbar navigation menu topnav breadcrumb breadcrumbs pagination pager tabs header masthead topbar branding logo toolbar",
        "footer bottom copyright legal colophon sidebar side related recommended widget trending popular more complementary contentinfo",
        "ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner partner outbrain taboola",
        "cookie cookies consent gdpr notice alert newsletter subscribe subscription paywall popup modal search login signup contact",
        "comment comments commentlist responses discussion reply replies disqus feedback share social sharing follow tools",
    )
]
AROUND_TAGS = frozenset("nav header footer aside form".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageBlocks:
    """The block elements of a page in page order, the elements around them, and the lines of text in them."""

    def __init__(self, html: str | None):
        self.elements: list[Element] = []
        self.parents: list[int] = []
        self.lines: list[tuple[int, str]] = []
        self.linked: list[int] = []  # characters of links by element
        self._collect(parse_html(html))

    def _collect(self, root: Element) -> None:
        parts: list[str] = []
        self._open(root, -1)
        # Each entry: children still to come, the block they are in, and whether they are in a link.
        stack = [(iter(root.children), 0, False)]
        while stack:
            children, block, linked = stack[-1]
            for node in children:
                if isinstance(node, Element):
                    if node.tag in UNSEEN:
                        continue
                    if node.tag in INLINE:
                        parts.append(" " if node.tag == "br" else "")
                        stack.append((iter(node.children), block, linked or node.tag == "a"))
                    else:
                        self._end_line(parts, block)
                        stack.append((iter(node.children), self._open(node, block), linked))
                    break
                if not isinstance(node, Comment):
                    parts.append(node)
                    if linked:
                        self.linked[block] += len(node.strip())
            else:
                stack.pop()
                if not stack or stack[-1][1] != block:
                    self._end_line(parts, block)

    def _open(self, element: Element, parent: int) -> int:
        self.elements.append(element)
        self.parents.append(parent)
        self.linked.append(0)
        return len(self.elements) - 1

    def _end_line(self, parts: list[str], block: int) -> None:
        line = " ".join("".join(parts).split())
        parts.clear()
        if line:
            self.lines.append((block, line))

    def features(self) -> np.ndarray:
        """One row for each element."""
        elements, parents, n = self.elements, self.parents, len(self.elements)
        chars, linked, size, before = [0] * n, list(self.linked), [1] * n, [0] * n
        for block, line in self.lines:
            chars[block] += len(line)
        own, seen = list(chars), 0
        for k in range(n):
            before[k] = seen
            seen += own[k]
        for k in range(n - 1, 0, -1):
            for sums in (chars, linked, size):
                sums[parents[k]] += sums[k]
        siblings: dict[tuple[int, str], list[int]] = {}
        families: dict[int, int] = {}
        for k in range(1, n):
            alike = siblings.setdefault((parents[k], elements[k].tag), [0, 0])
            alike[0] += 1
            alike[1] += chars[k]
            families[parents[k]] = families.get(parents[k], 0) + 1
        rows, depth, places = [], [0] * n, {}
        inherited = [[0] * (len(WORD_GROUPS) + 2)] * n
        for k, element in enumerate(elements):
            parent, tag = parents[k], element.tag
            around = inherited[parent] if k else inherited[0]
            names = " ".join(filter(None, (element.attrs.get(name) for name in ("class", "id", "role")))) if element.attrs else ""
            words = {word.lower() for word in WORD.findall(names)} if names else ()
            said = [int(not group.isdisjoint(words)) for group in WORD_GROUPS]
            inside = [*said, int(tag in TAG_GROUPS[0]), int(tag in AROUND_TAGS)]
            inherited[k] = [max(pair) for pair in zip(around, inside)]
            depth[k] = depth[parent] + 1 if k else 0
            place = places[parent] = places.get(parent, -1) + 1
            alike = siblings.get((parent, tag), [1, chars[k]])
            family = families.get(parent, 1)
            rows.append([
                *[int(tag in group) for group in TAG_GROUPS], *said, *around,
                math.log1p(chars[k]), linked[k] / (chars[k] + 1), chars[k] / size[k], chars[k] / (chars[parent] + 1), chars[k] / (seen + 1),
                before[k] / (seen + 1), depth[k], place, family, alike[0] / family, math.log1p(alike[1] / alike[0]), math.log1p(own[k]),
            ])
        return np.array(rows, np.float64)

    def main_text(self, judgements: np.ndarray) -> str:
        """The lines of all elements that are judged to belong to the article, as are those around them."""
        kept: list[bool] = []
        for element, parent, judgement in zip(self.elements, self.parents, judgements.tolist()):
            kept.append(element.tag in OUTER or (judgement > 0 and kept[parent]))
        return "\n".join(line for block, line in self.lines if kept[block])


class BoostedTrees:
    """Trained trees as arrays; an inner node sends a row left if its feature is at most the threshold."""

    def __init__(self, nodes: list, weights: list[float]):
        """``nodes``: tree, number in the tree, prediction, left and right child (-1: none), feature, threshold."""
        nodes = sorted(nodes)
        at = {node[:2]: k for k, node in enumerate(nodes)}
        child = lambda side: np.array([at[node[0], node[side]] if node[side] >= 0 else k for k, node in enumerate(nodes)])
        self.roots = np.array([at[tree, 0] for tree in range(len(weights))])
        self.value = np.array([weights[node[0]] * node[2] for node in nodes])
        self.left, self.right = child(3), child(4)
        self.feature = np.array([max(node[5], 0) for node in nodes])
        self.threshold = np.array([node[6] for node in nodes])

    def judge(self, rows: np.ndarray) -> np.ndarray:
        """The logarithm of the odds that an element belongs to the article, given that the one around it does."""
        at = np.tile(self.roots, (len(rows), 1))
        while True:
            value = np.take_along_axis(rows, self.feature[at], 1)
            below = np.where(value <= self.threshold[at], self.left[at], self.right[at])
            if np.array_equal(below, at):
                return 2 * self.value[at].sum(1)
            at = below


def train_trees(spark: SparkSession, folder: str, pages: int = 1000, trees: int = 15, depth: int = 5) -> BoostedTrees:
    """Learn from the elements of ``pages`` invented pages; ``folder`` is a new folder on shared storage."""
    ship_package(spark)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                blocks = PageBlocks(sample_page(number))
                outer = np.array([element.tag in OUTER for element in blocks.elements])
                answers = outer | [ANSWER in element.attrs for element in blocks.elements]
                asked = answers[blocks.parents] & ~outer
                rows = blocks.features()[asked].tolist()
                yield pa.RecordBatch.from_arrays([pa.array(answers[asked].astype(float)), pa.array(rows, pa.list_(pa.float64()))], ["label", "row"])

    spark.range(0, pages, 1, 4).mapInArrow(learn, "label double, row array<double>").write.parquet(f"{folder}/elements")
    elements = spark.read.parquet(f"{folder}/elements").select("label", array_to_vector("row").alias("features")).coalesce(2)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(elements)
    model.save(f"{folder}/trees")
    split = "nodeData.split.featureIndex", "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D)"
    nodes = spark.read.parquet(f"{folder}/trees/data").selectExpr("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild", *split)
    # At most 2 ** (depth + 1) nodes for each tree.
    return BoostedTrees([tuple(row) for row in nodes.collect()], model.treeWeights)


def extract_main_text(pages: DataFrame, trees: BoostedTrees, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in column ``text``.

    All rows and other columns stay; a column ``text`` is replaced. Character
    references are decoded. The text of each block element is one line, with
    single spaces for white space and line breaks. A page that is null, empty or
    without an article has an empty text. A task holds a few megabytes of
    markup, or one longer page, as a tree.
    """
    ship_package(pages.sparkSession)
    sent = pages.sparkSession.sparkContext.broadcast(trees)
    others = [name for name in pages.columns if name != text]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = sent.value
        for batch in slices(batches, html):
            found = [PageBlocks(page) for page in batch.column(html).to_pylist()]
            judged = trees.judge(np.concatenate([page.features() for page in found]))
            bounds = np.cumsum([0, *(len(page.elements) for page in found)])
            texts = [page.main_text(judged[i:j]) for page, i, j in zip(found, bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), pa.array(texts, pa.string())], [*others, text])

    kept = pages.select(*others)
    return spread(kept).mapInArrow(extract, StructType([*kept.schema, StructField(text, StringType())]))
