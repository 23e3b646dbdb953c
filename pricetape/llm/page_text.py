"""Main text of web pages by wrapper induction.

Pages of one host share a template. Some of them are aligned, as trees of blocks,
by simple tree matching: the most blocks that can be paired in order, parent with
parent. A block with the same text on all of them is template; what varies is a
slot for content. The other pages are aligned with this wrapper, and keep what is
not template and does not stand in a part for menus, adverts and the like.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetape.llm.tables import table
from pricetape.session import broadcast_if_small

# Pages of a host that its wrapper is induced from, at most, and at least: fewer may agree by chance.
SAMPLE, LEAST = 6, 3
# Two pages that share so much of their text are copies, and say nothing about the template.
COPY = 0.5

# Elements that hold no text of the article.
SKIPPED = frozenset("head title script style noscript template iframe object svg canvas nav footer aside form button select textarea dialog menu".split())
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that run on within a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Elements that a new element of the same kind, or any block for p, ends.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Open elements beyond which a new one is no block of its own; its text joins the block around it.
DEEPEST = 150
# A form around the article, and not one in it or beside it.
FORM_AROUND = re.compile(r"(?is)<form\b.*?<(article|main|h1|p)\b")
# Words in a class, id or role that mark a part around the article. "has-sidebar" marks what lies beside one.
AROUND = re.compile(r"(?i)(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|"
                    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo|promotion|related|replies|respond|share|sharing|sidebar|"
                    r"social|sponsor(ed)?|subscribe|toolbar|widget|complementary|contentinfo|search)(?![a-z])")


@dataclass
class Block:
    """An element with other blocks inside, or, without a tag, a run of text."""

    tag: str
    inside: list[Block] = field(default_factory=list)
    text: str = ""
    template: bool = False


class _Tree(HTMLParser):
    """Builds the block tree of a page, without the parts around the article."""

    def __init__(self, skipped: frozenset[str] = SKIPPED) -> None:
        super().__init__(convert_charrefs=True)
        self.skipped = skipped
        self.root = Block("page")
        self.open: list[tuple[str, Block | None]] = [("page", self.root)]  # no block: inline, or left out
        self.left_out = 0
        self.run: list[str] = []

    def end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        self.run.clear()
        if text:
            next(block for _, block in reversed(self.open) if block).inside.append(Block("", text=text))

    def close(self, to: int | None = None) -> None:
        if to is None:
            super().close()
            self.end_run()
            return
        while len(self.open) > to:
            tag, block = self.open[-1]
            if block:
                self.end_run()
            elif tag not in INLINE:
                self.left_out -= 1
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if not self.left_out:
                self.end_run() if tag == "hr" else self.run.append(" ")
            return
        if tag in INLINE:
            self.open.append((tag, None))
            return
        ended = SIBLINGS.get(tag, ("p",))
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in ended:
                self.close(at)
            elif self.open[at][0] not in INLINE:
                break
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        in_article = any(name in ("article", "main") for name, _ in self.open)
        if self.left_out or tag in self.skipped or (tag == "header" and not in_article) or (tag not in ("html", "body", "article", "main") and AROUND.search(marks)):
            if not self.left_out:
                self.end_run()
            self.left_out += 1
            self.open.append((tag, None))
            return
        self.end_run()
        around = next(b for _, b in reversed(self.open) if b)
        block = Block(tag) if len(self.open) < DEEPEST else around
        if block is not around:
            around.inside.append(block)
        self.open.append((tag, block))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.close(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.run.append(data)


def block_tree(html: str) -> Block:
    """The blocks of a page's article, or of its body if no article or main element has text."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    if next(leaves(tree.root), None) is None and FORM_AROUND.search(html):
        # Some sites put the whole page in a form.
        tree = _Tree(SKIPPED - {"form"})
        tree.feed(html)
        tree.close()

    def find(block: Block) -> Iterator[Block]:
        for inner in block.inside:
            if inner.tag in ("article", "main"):
                yield inner
            else:
                yield from find(inner)

    return max(find(tree.root), key=lambda b: sum(len(t.text) for t in leaves(b)), default=tree.root) if any(
        True for b in find(tree.root) for _ in leaves(b)) else tree.root


def leaves(block: Block) -> Iterator[Block]:
    """The runs of text, in page order."""
    stack = [block]
    while stack:
        top = stack.pop()
        if top.text:
            yield top
        stack.extend(reversed(top.inside))


def match(a: Block, b: Block) -> tuple[int, list[tuple[Block, Block]]]:
    """Simple tree matching: the most blocks that pair up in order, and the pairs of runs; equal text counts double."""
    if a.tag != b.tag:
        return 0, []
    if not a.tag:
        return 1 + (a.text == b.text), [(a, b)]
    low = 0
    pairs: list[tuple[Block, Block]] = []
    total = 1
    # Equal runs at the start pair up in any best matching.
    while low < min(len(a.inside), len(b.inside)) and a.inside[low].text and a.inside[low].text == b.inside[low].text:
        pairs.append((a.inside[low], b.inside[low]))
        total += 2
        low += 1
    left, right = a.inside[low:], b.inside[low:]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    kept: dict[tuple[int, int], tuple[int, list[tuple[Block, Block]]]] = {}
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            kept[i, j] = own = match(x, y)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + own[0])
    i, j = len(left), len(right)
    found: list[tuple[Block, Block]] = []
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found = kept[i, j][1] + found
    return total + best[len(left)][len(right)], pairs + found


def induce_wrapper(pages: list[str]) -> str | None:
    """The first page's blocks, as JSON, with those marked that have the same text on all others; None if there are none.

    Copies of a page count once; fewer than ``LEAST`` different pages give no wrapper.
    """
    trees: list[Block] = []
    constant: dict[int, Block] = {}
    for tree in map(block_tree, dict.fromkeys(pages)):
        if trees:
            equal = [a for a, b in match(trees[0], tree)[1] if a.text == b.text]
            if sum(len(a.text) for a in equal) > COPY * sum(len(a.text) for a in leaves(trees[0])):
                continue
            same = {id(a) for a in equal}
            constant = {k: a for k, a in constant.items() if k in same}
        else:
            constant = {id(a): a for a in leaves(tree)}
        trees.append(tree)
    if len(trees) < LEAST or not constant:
        return None

    def plain(block: Block) -> list:
        return [block.tag, block.text if id(block) in constant else "", *map(plain, block.inside)]

    return json.dumps(plain(trees[0]))


def _wrapper(plain: list) -> Block:
    tag, text, *inside = plain
    return Block(tag, list(map(_wrapper, inside)), text, bool(text))


def main_text(html: str | None, wrapper: str | None = None) -> str:
    """The article's blocks, each with single spaces, joined by line ends; empty for a page without any."""
    tree = block_tree(html or "")
    if wrapper:
        for own, known in match(tree, _wrapper(json.loads(wrapper)))[1]:
            own.template = known.template and own.text == known.text
    return "\n".join(run.text for run in leaves(tree) if not run.template)


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page with its main ``text`` and ``n_chars``.

    A wrapper comes from at most six pages of a host, those with the smallest
    hashes; pages without a host in their url share one. A null or empty page
    has an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(host.alias("_host"), F.coalesce(F.col(html), F.lit("")).alias("_html"), *keep)
    first = Window.partitionBy("_host").orderBy(F.xxhash64("_html"), "_html")
    sample = (rows.where("_html <> ''").select("_host", "_html").withColumn("_rank", F.row_number().over(first))
              .where(F.col("_rank") <= SAMPLE))

    def induce(part: pd.DataFrame) -> pd.DataFrame:
        wrapper = induce_wrapper(part.sort_values("_rank")["_html"].tolist())
        return pd.DataFrame({"_host": part["_host"].iloc[:1], "_wrapper": [wrapper]})

    wrappers = sample.groupBy("_host").applyInPandas(induce, "_host string, _wrapper string").where("_wrapper is not null")
    rows = rows.join(broadcast_if_small(wrappers, 1_000, materialize=True), "_host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(a.as_py(), b.as_py()) for a, b in zip(batch.column(0), batch.column(1), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=[*keep, "text", "n_chars"])

    rows = rows.select("_html", "_wrapper", *keep)
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    return rows.mapInArrow(extract, f"{own}, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, tables_dir, "pages"))
