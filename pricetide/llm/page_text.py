"""Main text of web pages by a maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score one point. A tag
costs points by the odds, learned from pages that mark their main text, that it
stands outside it: a paragraph costs nothing, the items of a list of links far
more than their words bring. One linear scan finds the run with the highest
score, which is the main text, also where no name tells what an element holds.
Elements whose name or class says that they never hold it, such as forms, menus
and reader comments, bring no words and cost nothing, so that an advert does not
cut the text around it. Nor do tags inside an element that marks the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.frames import slices, texts_of

#: Points that a tag costs for each unit of its log odds of standing outside the main text.
ODDS_COST = 3.0
#: Points that the borders of an element cost that marks the main text itself; no words outside make up for them.
BORDER_COST = 1e9

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      |<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>
      |<[!?/][^>]*>""", re.S | re.X | re.I)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is never part of the main text.
OTHER_ELEMENTS = {"nav", "header", "footer", "aside", "form", "head", "menu", "button", "select", "dialog"}
# Words in an element's class, id or role that mark such content.
OTHER_LABELS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "cookie",
                "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
                "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
# Elements inside a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Tag:
    """A tag of a page, with its place; ``left_out`` if it stands for an element whose content is left out."""

    __slots__ = ("name", "closes", "other", "left_out", "start", "end")

    def __init__(self, match: re.Match):
        self.start, self.end = match.span()
        self.name = (match["name"] or "").lower()
        self.closes = bool(match["close"])
        self.other, self.left_out = self.name in OTHER_ELEMENTS, False
        if not self.closes and self.name and not self.other and match["attributes"]:
            labels = " ".join(a or b or c for a, b, c in _LABEL.findall(match["attributes"])).lower()
            self.other = bool(labels) and not OTHER_LABELS.isdisjoint(re.split(r"[^a-z]+", labels))

    @property
    def key(self) -> str:
        return "/" * self.closes + self.name


def read_page(page: str) -> Iterator[tuple[str, Tag | None]]:
    """Text stretches of a page, each with the tag after it; other content and markup are left out."""
    tags = [Tag(m) for m in _TOKEN.finditer(page)]
    ends: dict[str, list[int]] = {}
    for i, tag in enumerate(tags):
        ends.setdefault(tag.name, []).append(i)
    at = i = 0
    while i < len(tags):
        tag = tags[i]
        text, at = page[at:tag.start], tag.end
        if tag.other and not tag.closes and tag.name not in VOID:
            after = _closing(tags, ends[tag.name], i)
            if after is not None:
                i, at = after, tags[after].end
                tag.left_out = True
        yield text, tag
        i += 1
    yield page[at:], None


def _closing(tags: list[Tag], same: list[int], i: int) -> int | None:
    """Index of the tag that closes tag ``i``; ``same`` has the tags of its name. None if it is never closed."""
    while same and same[0] < i:
        same.pop(0)
    depth = 0
    for j in same:
        depth += -1 if tags[j].closes else 1
        if not depth:
            return j
    return None


def marked_tags(tags: list[Tag | None], main: str = "article") -> range:
    """Numbers of the tags inside the element ``main``; none unless the page has exactly one."""
    first = [i for i, tag in enumerate(tags) if tag and tag.name == main and not tag.left_out]
    if len(first) != 2 or tags[first[0]].closes or not tags[first[1]].closes:
        return range(0)
    return range(first[0] + 1, first[1])


def count_tags(page: str, main: str = "article") -> Counter:
    """(tag, whether inside the main element) of one page, counted; nothing if the page has no such element.

    Tags of menus, forms and the like count too: they show what stands outside the main text.
    """
    tags = [Tag(m) for m in _TOKEN.finditer(page)]
    inside = marked_tags(tags, main)
    if not inside.stop:
        return Counter()
    return Counter((tag.key, i in inside) for i, tag in enumerate(tags) if tag.name and tag.name != main)


def tag_weights(counts: Counter) -> dict[str, float]:
    """Points of each tag, zero or less, from how often it stands outside and inside the main text."""
    return {key: min(0.0, -ODDS_COST * math.log((counts[key, False] + 1) / (counts[key, True] + 1)))
            for key in {key for key, _ in counts}}


def learn_weights(pages: Iterable[str], main: str = "article") -> dict[str, float]:
    """Points of each tag from pages whose main text is marked by an element ``main``."""
    counts: Counter = Counter()
    for page in pages:
        counts.update(count_tags(page, main))
    return tag_weights(counts)


def main_text(page: str, weights: dict[str, float], main: str = "article") -> str:
    """The blocks of the best-scoring run, one to a line; empty if the page has no words."""
    blocks: list[str] = []
    score = best = 0.0
    start, best_run = 0, (0, 0)
    line: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append(text)

    parts = list(read_page(page))
    marked = marked_tags([tag for _, tag in parts], main)
    borders = (marked.start - 1, marked.stop) if marked.stop else ()
    for i, (text, tag) in enumerate(parts):
        line.append(text)
        score += len(text.split())
        if score > best:
            best, best_run = score, (start, len(blocks) + 1)
        if tag is None or not tag.name:
            continue
        if i in borders:
            cost = -BORDER_COST
        else:
            cost = 0.0 if tag.left_out or i in marked else weights.get(tag.key, 0.0)
        if tag.name == "br":
            line.append(" ")
        if tag.name not in INLINE or score + cost <= 0:
            end_block()
        score += cost
        if score <= 0:
            score, start = 0.0, len(blocks)
    end_block()
    return "\n".join(blocks[best_run[0]:best_run[1]])


def extract_main_text(df: DataFrame, html_column: str, weights: dict[str, float]) -> DataFrame:
    """``df`` with ``html_column`` replaced by ``main_text``; null and empty pages have an empty text.

    All other columns pass through, whatever their names and values.
    """
    kept = [name for name in df.columns if name not in (html_column, "main_text")]
    kinds = dict(df.dtypes)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([main_text(page, weights) for page in texts_of(batch.column(html_column))], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), texts], names=[*kept, "main_text"])

    schema = ", ".join([*(f"`{name}` {kinds[name]}" for name in kept), "main_text string"])
    return df.select(*kept, html_column).mapInArrow(extract, schema)


def weights_from(df: DataFrame, html_column: str, main: str = "article") -> dict[str, float]:
    """Weights learned on all pages that mark their main text themselves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches):
            for page in texts_of(batch.column("html")):
                counts.update(count_tags(page, main))
        rows = [{"tag": tag, "inside": inside, "n": n} for (tag, inside), n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    marked = df.select(F.col(html_column).alias("html")).filter(F.col("html").ilike(f"%<{main}%"))
    counts = marked.mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag", "inside").agg(F.sum("n").alias("n"))
    return tag_weights(Counter({(row.tag, row.inside): row.n for row in counts.collect()}))
