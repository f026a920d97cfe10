"""Main text of web pages from tag-path ratios.

Every piece of text hangs on a path of tags from the root. Article text gathers on few paths with
much text and punctuation per node; menus, notices and lists of links spread over many short ones.
Scores per path are smoothed over the paths below the same parent, so that a heading or a short
paragraph follows the article around it, and paths above a share of the best score are kept.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
#: Elements that never hold article text.
SKIPPED = set("head title script style noscript template svg math iframe object canvas nav footer aside button select textarea dialog menu".split())
#: An opening tag ends an open element of these kinds first.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: Parts of class names and ids that mark what surrounds an article.
AROUND = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus discussion footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion recommended related replies reply "
    "respond share sharing sidebar signup skip social sponsor sponsored sponsors subscribe toolbar widget widgets".split()
)
#: Of these, the ones whose text can outweigh the article.
REPLIES = set("comment comments discussion disqus replies reply respond".split())
#: Says what else a page has, not what the element itself is.
MENTIONED = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+")
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？…]")
CONTENT_SHARE = 0.1
#: Lists and tables belong to the text around them, however deeply they nest.
NO_LEVEL = set("table thead tbody tfoot tr td th ul ol li".split())
#: So do these inside an article, where they only group its parts.
PLAIN = {"div", "section"}
ARTICLE = {"article", "main"}


class TagPath(NamedTuple):
    """A path of tags from the root: its place among all paths, that of its parent, its last tag, and what it lies in."""

    place: int
    parent: int
    tag: str
    in_article: bool
    in_heading: bool


ROOT = TagPath(0, -1, "", False, False)


class TextNodes(HTMLParser):
    """Collects ``blocks``: the tag path of each block, its text, and how much of that is links.

    ``names`` has the names from ``AROUND`` on the elements around each block, "form" within forms,
    and "hidden" for hidden elements.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths = {(-1, ""): ROOT}
        self.open: list[tuple[TagPath, bool, frozenset[str]]] = [(ROOT, False, frozenset())]  # with whether text is left out, and names
        self.n_open: Counter[str] = Counter()
        self.links = 0
        self.text: list[str] = []
        self.link_chars = 0
        self.blocks: list[tuple[TagPath, str, int]] = []
        self.names: list[frozenset[str]] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            path, _, names = self.open[-1]
            self.blocks.append((path, text, self.link_chars))
            self.names.append(names)
        self.text, self.link_chars = [], 0

    def close_down_to(self, index: int) -> None:
        self.end_block()
        self.n_open.subtract(path.tag for path, _, _ in self.open[index:])
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag == "br":
            self.text.append(" ")
        around = frozenset() if tag in ("html", "body", "main", "article") else self.names_of(attrs)
        if tag in VOID or tag in INLINE and not around:
            if tag == "hr":
                self.end_block()
            return
        self.end_block()
        self.links = self.links if tag in INLINE else 0
        if tag not in INLINE and self.n_open["p"]:
            self.close_down_to(next(i for i, (path, _, _) in enumerate(self.open) if path.tag == "p"))
        elif tag in ENDS:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0].tag in ENDS[tag]:
                    self.close_down_to(i)
                elif self.open[i][0].tag in ("ul", "ol", "dl", "table", "select"):
                    break
        skipped = tag in SKIPPED or tag == "header" and not self.n_open["article"] and not self.n_open["main"]
        above, outside, names = self.open[-1]
        path = self.paths.get((above.place, tag))
        if path is None:
            path = TagPath(len(self.paths), above.place, tag, above.in_article or tag in ARTICLE, above.in_heading or tag == "h1")
            self.paths[above.place, tag] = path
        self.open.append((path, skipped or outside, names | around | ({"form"} if tag == "form" else frozenset())))
        self.n_open[tag] += 1

    def names_of(self, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        values = dict(attrs)
        if "hidden" in values or values.get("aria-hidden") == "true":
            return frozenset({"hidden"})
        names = re.sub("([a-z])([A-Z])", r"\1 \2", f"{values.get('class')} {values.get('id')} {values.get('role')}")
        return frozenset(AROUND.intersection(re.split(r"[\W_]+", MENTIONED.sub("", names.lower()))))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if self.n_open[tag]:
            self.close_down_to(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data)


def article_blocks(parser: TextNodes) -> list[tuple[TagPath, str, int]]:
    """The blocks outside elements whose names mark what surrounds an article, or all if there are no others.

    A name that holds most of the page's text marks a wrapper of the article and is ignored, as is a
    form around the whole page. A short article can have longer surroundings, though. So this holds
    only around the page's heading, or for names other than those of replies if no article element
    has text while they lie outside it.
    """
    held, headed, within, total = defaultdict(int), set(), set(), 0
    has_article = False
    for (path, text, link_chars), names in zip(parser.blocks, parser.names):
        if "hidden" not in names:
            total += len(text) - link_chars
            for name in names:
                held[name] += len(text) - link_chars
            if path.in_heading:
                headed |= names
            if path.in_article:
                within |= names
                has_article |= names <= {"form"}
    wraps = headed | {name for name in held if name not in REPLIES and (name in within or not has_article)}
    ignored = {name for name in wraps if 2 * held[name] > total}
    return [block for block, names in zip(parser.blocks, parser.names) if names <= ignored] or parser.blocks


def content_paths(paths: list[TagPath], blocks: list[tuple[TagPath, str, int]]) -> set[TagPath]:
    """The tag paths whose smoothed score reaches ``CONTENT_SHARE`` of the best one, and headings beside them.

    ``paths`` has parents first.
    """
    sums = defaultdict(lambda: [0, 0, 0])
    for path, text, link_chars in blocks:
        total = sums[path]
        total[0] += 1
        total[1] += max(0, len(text) - 2 * link_chars)
        total[2] += len(PUNCTUATION.findall(text)) * (link_chars * 2 < len(text))
    # Text per node and marks per node, fused; the total length favours the path with most of the text.
    score = {path: (chars / n) * (1 + marks / n) * chars for path, (n, chars, marks) in sums.items()}
    below = [0.0] * len(paths)  # what lies right below each path
    for path, own in score.items():
        below[path.parent] += own
    # What lies inside an article also follows it, the less the deeper it lies: half as much with every
    # level, and half in any case. ``near`` and ``far`` are the best scores of all paths above, without
    # and with a level in between.
    near, far = [0.0] * len(paths), [0.0] * len(paths)
    smooth = {}
    for path in paths[1:]:
        above, own = path.parent, below[path.place] if path.tag not in ("html", "body") else 0.0
        grouping = path.tag in NO_LEVEL or path.tag in PLAIN and paths[above].in_article
        if path in score:
            smooth[path] = max((score[path] + below[above]) / 2, near[above] / 2, far[above] / (1 if grouping else 2))
        near[path.place] = max(own, near[above]) if grouping else own
        far[path.place] = far[above] if grouping else max(near[above], far[above]) / 2
    if ROOT in score:
        smooth[ROOT] = score[ROOT]
    best = max(smooth.values(), default=0)
    kept = {path for path, value in smooth.items() if value >= CONTENT_SHARE * best}
    # The page's heading may stand beside the element that holds the article.
    around = {path.parent for path in kept}
    for path in reversed(paths):
        if path.place in around:
            around.add(path.parent)
    return kept | {path for path in smooth if path.tag == "h1" and path.parent in around}


def main_text(html: str | None) -> str:
    """The article's blocks in page order, with an empty line between them; empty when there is no text."""
    if not html:
        return ""
    parser = TextNodes()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = article_blocks(parser)
    kept = content_paths(list(parser.paths.values()), blocks)
    return "\n\n".join(text for path, text, _ in blocks if path in kept)


def article_text(html: Column) -> Column:
    """``main_text`` of a column of pages."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return extracted(html)


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars. Null pages have an empty text."""
    texts = pages.select("page_id", "url", article_text(F.coalesce("html", F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
