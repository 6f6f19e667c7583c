"""Main text of web pages, with the boilerplate of each site learnt from its pages.

All pages of a host are merged into one style tree whose nodes are element
paths. A node matters as far as its layout and its content vary from page to page, measured
by their entropy; what looks and reads the same everywhere is boilerplate. Branches that matter
little are cut from the pages on which they read as on others of the host. Those that the markup
itself names as navigation, adverts, forms and the like are cut everywhere. The rest is the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.words import decoded

#: Elements that never hold main text.
HIDDEN_TAGS = {
    "button", "canvas", "datalist", "head", "iframe", "input", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
#: Elements that stand beside the main text, unless it is in them.
ASIDE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
#: What a head may hold; anything else begins the body, whose tags and those that end the head can be left out.
HEAD_CONTENT = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Words of a class, id or role that name what is not main text.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Words that make a name tell something about the page ("no-comments") or come from a title ("search-for-life").
SENTENCE_WORDS = {"a", "and", "for", "has", "in", "no", "not", "of", "on", "the", "to", "with", "without"}
#: Elements that stand on lines of their own.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements without content, and those that a new element of the listed kinds ends.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold the page as a whole: their class says nothing about single parts.
WHOLE = {"html", "body", "main", "article"}

#: Elements that can be boilerplate as a whole. Words within a line and headings belong to the text around them.
BRANCHES = BLOCKS - {"h1", "h2", "h3", "h4", "h5", "h6"}

PRIME = (1 << 61) - 1
#: A branch is boilerplate if it matters less than this.
LEAST_IMPORTANCE = 0.2
#: An element that stands aside is read if it has so many times the text of the rest of a page without an article.
NEARLY_ALL = 20
#: Part of a node's importance that comes from its content; the rest comes from its layout.
CONTENT = 0.9


def names_aside(names: str) -> bool:
    """Whether a class, id or role names an element that stands beside the main text."""
    words = (set(re.findall("[a-z]+", name)) for name in names.lower().split())
    return any(w & ASIDE_WORDS and not w & SENTENCE_WORDS for w in words)


def _hash(*values: object) -> int:
    """A 61-bit hash that is the same in every process."""
    result = 7
    for v in values:
        result = (result * 1_000_003 + int.from_bytes(str(v).encode("utf-8", "replace"), "big")) % PRIME
    return result


class Page(HTMLParser):
    """Reads a page into text blocks and, for the style tree, into its nodes.

    ``nodes`` has for each element path the hashes of its content and of its layout. Branches are left out
    of ``blocks`` if ``cut`` holds their path and content, joined by exclusive or. An element that stands aside by
    its tag or name is read after all, and the page anew, if it holds the page's first article or nearly all of its text.
    """

    def __init__(self, html: str, cut: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.cut, self._spared = cut, set()
        self._read(html)
        while more := self._holding_the_text() - self._spared:
            self._spared |= more
            self.reset()
            self._read(html)

    def _read(self, html: str) -> None:
        self.blocks, self.nodes = [], {}
        self._elements = 0
        self._asides: dict[int, int] = {}  # characters of text in each form, and each element that only its name sets aside
        self._around_article: set[int] | None = None
        self._shown = 0
        self._line: list[str] = []
        self._within: list[int] = []
        self._around: list[list[int]] = []  # for each block the paths of the elements around it
        self._open: list[list] = [["", 1, False, 0, 0, 0]]  # tag, path, skipped, text before, pieces before, layout
        self._beside: list[int] = [0]  # for each open element its number if it stands aside, -1 if it is hidden
        self._text = self._pieces = 0
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._leave()
        self._end_block()
        if boilerplate := {path for path, (content, _) in self.nodes.items() if path ^ content in self.cut}:
            self.blocks = [b for b, around in zip(self.blocks, self._around) if boilerplate.isdisjoint(around)]

    def _holding_the_text(self) -> set[int]:
        """Elements that stand aside but hold the first article, or the most text of a page with hardly any other."""
        if self._around_article is not None:
            return self._around_article
        longest = max(self._asides, key=self._asides.get, default=0)
        return {longest} if longest and self._asides[longest] > NEARLY_ALL * self._shown else set()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._line).split()):
            self.blocks.append(text)
            self._around.append(self._within)
        self._line = []

    def _leave(self) -> None:
        tag, path, skipped, text, pieces, layout = self._open.pop()
        self._beside.pop()
        if tag in BLOCKS:
            self._end_block()
        if not skipped and tag in BRANCHES:
            content = (self._text - text * pow(31, self._pieces - pieces, PRIME)) % PRIME
            old = self.nodes.get(path, (0, 0))
            self.nodes[path] = ((old[0] * 37 + content) % PRIME, (old[1] * 37 + layout) % PRIME)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags`` with all it holds, but not beyond an element of ``within``."""
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                while len(self._open) > i:
                    self._leave()
                return
            if self._open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._elements += 1
        if tag not in HEAD_CONTENT and any(x[0] == "head" for x in self._open[:3]):
            self._close({"head"}, set())
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
            self._end_block()
        if tag in ENDS:
            self._close(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        if tag == "br":
            self._line.append("\n")
        parent = self._open[-1]
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        path = _hash(parent[1], tag, named.get("class", ""))
        parent[5] = (parent[5] * 41 + path) % PRIME
        if tag in VOID:
            return
        if tag in ("article", "main") and self._around_article is None and -1 not in self._beside:
            self._around_article = {n for n in self._beside if n}
        hidden = tag in HIDDEN_TAGS or "hidden" in named
        aside = tag in ASIDE_TAGS or (tag not in WHOLE and names_aside(" ".join(named.values())))
        aside = aside or (tag == "header" and not any(x[0] in ("article", "main") for x in self._open))
        aside = aside and self._elements not in self._spared
        self._beside.append(-1 if hidden else self._elements if aside else 0)
        if aside and (tag == "form" or tag not in ASIDE_TAGS):
            self._asides[self._elements] = 0
        self._open.append([tag, path, parent[2] or hidden or aside, self._text, self._pieces, 0])

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"article", "body"} if tag not in ("article", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            if -1 not in self._beside:
                for n in self._asides.keys() & self._beside:
                    self._asides[n] += len(data.strip())
        else:
            self._shown += len(data.strip())
            self._line.append(data)
            if text := " ".join(data.split()):
                self._within = [x[1] for x in self._open] if self.cut else []
                self._text, self._pieces = (self._text * 31 + _hash(text)) % PRIME, self._pieces + 1


def style_nodes(pages: DataFrame, host: str, html: str) -> DataFrame:
    """Boilerplate of each host: ``(host, cut)`` with path and content, as ``Page`` takes them, of branches that several pages repeat."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, text in zip(batch["host"].to_pylist(), decoded(batch["html"])):
                page = Page(text)
                name = _hash(*page.blocks)
                rows += [(site, path, name, content, layout) for path, (content, layout) in page.nodes.items()]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "path", "page", "content", "layout"])

    known = pages.select(F.col(host).alias("host"), F.col(html).alias("html")).where("host is not null and html is not null")
    # A page that a host serves under many addresses counts once.
    nodes = known.mapInArrow(read, "host string, path long, page long, content long, layout long").distinct()
    either = nodes.select("host", "path", F.explode(F.create_map(F.lit("content"), "content", F.lit("layout"), "layout")).alias("what", "value"))
    counts = either.groupBy("host", "path", "what", "value").agg(F.count("*").alias("n"))
    variety = counts.groupBy("host", "path", "what").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same")).where("pages > 1")
    # The entropy of the values over the pages, with the number of pages as base: 0 if all are equal, 1 if all differ.
    # One page more that is like no other stands for what has not been seen: few pages prove little.
    entropy = 1 - F.col("same") / ((F.col("pages") + 1) * F.log("pages"))
    weight = F.when(F.col("what") == "content", CONTENT).otherwise(1 - CONTENT)
    importance = variety.groupBy("host", "path").agg(F.sum(weight * entropy).alias("importance"))
    repeated = counts.where("what = 'content' and n > 1").select("host", "path", F.col("path").bitwiseXOR(F.col("value")).alias("branch"))
    return importance.where(F.col("importance") < LEAST_IMPORTANCE).join(repeated, ["host", "path"]).groupBy("host").agg(F.collect_list("branch").alias("cut"))


def main_text(pages: DataFrame, html: str = "html", url: str = "url", out: str = "main_text") -> DataFrame:
    """Add the main text of every page as the string column ``out``.

    Blocks stand in page order with an empty line between them; white space within a block is one
    space. A null or empty page, or one without main text, gets an empty string. Pages
    without a host are read without a style tree. A column called ``out`` is replaced, all others stay.
    """
    site = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    hosted = pages.withColumn(out, F.when(F.length(site) > 0, site))
    cuts = stored(style_nodes(hosted, out, html), "style-nodes").select(F.col("host").alias(f"{out}_host"), F.col("cut").alias(f"{out}_cut"))

    @F.arrow_udf("string")
    def text(htmls: pa.Array, cut: pa.Array) -> pa.Array:
        return pa.array(["\n\n".join(Page(h, frozenset(c or ())).blocks) for h, c in zip(decoded(htmls), cut.to_pylist())], pa.string())

    joined = hosted.join(cuts, F.col(out) == F.col(f"{out}_host"), "left")
    return joined.withColumn(out, text(F.col(html), F.col(f"{out}_cut"))).drop(f"{out}_host", f"{out}_cut")
