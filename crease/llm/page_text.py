"""Main text of web pages, by what the pages of a host agree on.

The pages of a host come from few templates, so the main text stands in the same
container on most of them. Each page names the outermost article or main element that
holds its headings and most of its text, as a path of tags and classes with numbers
removed. Where it has none, its containers are scored by the text outside lists of links:
the innermost one that holds most of it wins, widened as long as that adds no such list,
so that titles and leads stay. The paths are counted per host, and every page is read
again with its host's winning path. A page whose headings or text stand outside this
container uses its own.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.near_duplicates import saved
from crease.session import run_folder
from crease.sources.tables import read_table

CONTAINERS = {"body", "main", "article", "section", "div", "td", "center", "content"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr", "br"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NEVER_TEXT = {"script", "style", "nav", "footer", "aside", "form", "noscript", "template", "button", "select", "svg",
              "iframe", "object", "dialog", "head", "title", "menu", "textarea", "canvas", "video", "audio"}
# Of these, parts of the page's layout, which may be left unclosed and then seem to hold what follows.
LAYOUT = {"nav", "footer", "aside", "form", "dialog", "menu"}
# Words in a class, id or role that mark parts beside the main text.
BESIDE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
          "colophon", "consent", "cookie", "cookies", "copyright", "disqus", "footer", "imprint", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
          "notice", "pagination", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social",
          "sponsor", "sponsored", "subscribe", "toolbar", "complementary", "contentinfo"}
# Words that only place or shape such a part: "sidebar-left" is one, "no-sidebar" and "comments-open" are not.
SHAPE = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "global", "inner", "item", "items", "left",
         "link", "links", "list", "main", "page", "primary", "right", "secondary", "section", "site", "slot", "top", "unit",
         "widget", "wrap", "wrapper"}
MOST = 0.8
# So many links without other text are a menu.
LIST_OF_LINKS = 2


def marks(names: str, words: set[str]) -> bool:
    """Whether one of the class names, ids or roles says that its element is one of ``words``."""
    for name in names.split():
        parts = {part for part in re.split(r"[^a-z]+", name) if part}
        if parts & words and parts <= words | BESIDE | SHAPE:
            return True
    return False


class Blocks(HTMLParser):
    """Text blocks of a page outside the parts beside the text, each with its containers.

    ``blocks`` holds (containers, text); a container is (path, number), numbered in page order.
    A part whose name sets it beside the text stays if it holds most of the page's text.
    ``links`` holds for each block how many links it consists of, 0 for headings and other text.
    Start tags at the positions ``ignored`` are read as if they were absent.
    """

    def __init__(self, html: str, ignored: frozenset[tuple] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.ignored = ignored
        self.hidden: dict[tuple, int] = {}  # characters in every skipped part, by its position
        self.unclosed: dict[str, set[tuple]] = {}  # positions of layout parts without end tag
        self.links: list[int] = []
        self.in_link = False
        self.link_count = self.link_chars = 0
        self.blocks: list[tuple[tuple, str]] = []
        # Tag, position of the skipped part if any, containers, parts named as beside the text, own position.
        self.open: list[tuple[str, tuple | None, tuple, tuple, tuple]] = []
        self.beside: list[tuple] = []  # for every block
        self.in_heading = self.in_title = False
        self.headings: set[str] = set()
        self.titles: set[str] = set()  # second-level headings included
        self.parts: list[str] = []
        self.count = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.note_unclosed(self.open)
        self.leave_out_beside()

    def note_unclosed(self, left: list) -> None:
        for tag, *_, position in left:
            if tag in LAYOUT:
                self.unclosed.setdefault(tag, set()).add(position)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((self.open[-1][2] if self.open else (), text))
            self.beside.append(self.open[-1][3] if self.open else ())
            if self.in_heading:
                self.headings.add(text)
            if self.in_title:
                self.titles.add(text)
            only_links = self.link_chars >= len(text.replace(" ", "")) and not self.in_title
            self.links.append(self.link_count if only_links else 0)
        self.link_count, self.link_chars = int(self.in_link), 0

    def leave_out_beside(self) -> None:
        inside: dict[int, int] = {}
        for (_, text), parts in zip(self.blocks, self.beside):
            for part in parts:
                inside[part] = inside.get(part, 0) + len(text)
        total = sum(len(text) for _, text in self.blocks)
        stays = [all(inside[part] >= MOST * total for part in parts) for parts in self.beside]
        self.blocks = list(compress(self.blocks, stays))
        self.links = list(compress(self.links, stays))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.in_link = True
            self.link_count += 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            if tag in VOID or not any(name in ("class", "id", "hidden", "aria-hidden") for name, _ in attrs):
                return
        else:
            self.end_block()
            self.in_heading, self.in_title = tag == "h1", tag in ("h1", "h2")
        if tag in VOID:
            return
        attributes = dict(attrs)
        skipped, containers, beside = self.open[-1][1:4] if self.open else (None, (), ())
        named = " ".join(attributes.get(name) or "" for name in ("class", "id", "role")).lower()
        in_text = any(path.rsplit("/", 1)[-1].split(".")[0] in ("article", "main") for path, _ in containers)
        if not skipped and (tag in NEVER_TEXT or (not in_text and tag == "header")
                            or "hidden" in attributes or attributes.get("aria-hidden") == "true"
                            or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()):
            if self.getpos() in self.ignored:
                return
            skipped = self.getpos()
        aside = named and tag not in ("body", "html") and not skipped and (
            marks(named, BESIDE) or (not in_text and tag not in ("article", "main") and marks(named, {"header"})))
        if aside:
            if tag in INLINE:
                self.end_block()
            self.count += 1
            beside = (*beside, self.count)
        if tag in CONTAINERS and not skipped:
            self.count += 1
            names = (attributes.get("class") or attributes.get("id") or "").lower().replace("/", "")
            classes = ".".join(sorted(re.sub(r"\d+", "", name) for name in names.split()))
            above = containers[-1][0] if containers else ""
            containers = (*containers, (f"{above}/{tag}{'.' + classes if classes else ''}", self.count))
        if tag in CONTAINERS or skipped or aside or tag in INLINE:
            self.open.append((tag, skipped, containers, beside, self.getpos()))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            self.end_block()
            self.in_heading = self.in_title = False
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if self.open[-1][3] != (self.open[i - 1][3] if i else ()):
                    self.end_block()
                self.note_unclosed(self.open[i + 1:])
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        skipped = self.open[-1][1] if self.open else None
        if skipped:
            self.hidden[skipped] = self.hidden.get(skipped, 0) + len(data.strip())
            return
        self.parts.append(data)
        if self.in_link:
            self.link_chars += len("".join(data.split()))


def read_page(html: str | None) -> Blocks:
    """The blocks of a page. A menu or the like without end tag that seems to hold most of the text holds none."""
    page = Blocks(html or "")
    ignored: frozenset[tuple] = frozenset()
    while True:
        shown = sum(len(text) for _, text in page.blocks)
        # All parts of a kind are ignored together, so a page is read again once for each kind at most.
        found = [parts for parts in page.unclosed.values() if any(page.hidden.get(part, 0) > shown for part in parts)]
        if not found:
            return page
        ignored = ignored.union(*found)
        page = Blocks(html or "", ignored)


def holds_text(page: Blocks, path: str) -> bool:
    """Whether containers of a path hold the headings and most of the text of a page.

    Lists of links don't count as text, and of headings one is enough where the containers are
    not marked as the article, since the name of the site may be a heading too.
    """
    inside = [not path or any(p == path for p, _ in containers) for containers, _ in page.blocks]
    text = [0 if links else len(text) for (_, text), links in zip(page.blocks, page.links)]
    texts = set(text_in(page.blocks, path))
    everything = {text for _, text in page.blocks}
    titled = (page.headings & everything <= texts if is_article(path)
              else bool(page.titles & texts) or not page.titles & everything)
    return titled and sum(compress(text, inside)) >= MOST * sum(text)


def is_article(path: str) -> bool:
    return path.rsplit("/", 1)[-1].split(".")[0] in ("article", "main")


def main_container(page: Blocks) -> str:
    """Path of the container with the text of a page, empty for the whole page."""
    paths = {path for containers, _ in page.blocks for path, _ in containers}
    outermost_first = sorted(paths, key=lambda path: (path.count("/"), path))
    for path in filter(is_article, outermost_first):
        if holds_text(page, path):
            return path
    inner = next((path for path in reversed(outermost_first) if holds_text(page, path)), "")
    while inner:
        outer = inner.rpartition("/")[0]
        added = sum(links for (containers, _), links in zip(page.blocks, page.links)
                    if (not outer or any(path == outer for path, _ in containers)) and all(path != inner for path, _ in containers))
        if added >= LIST_OF_LINKS:
            break
        inner = outer
    return inner


def text_in(blocks: list[tuple[tuple, str]], path: str) -> list[str]:
    """Blocks inside containers of a path; the empty path stands for the whole page."""
    return [text for containers, text in blocks if not path or any(p == path for p, _ in containers)]


def extracted_pages(pages: DataFrame, url_column: str = "url", html_column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each, blocks joined by an empty line.

    Null and empty pages, and pages without main text, have an empty text. Pages without a
    host are taken as one host. A column called ``name`` is replaced.
    """
    @F.arrow_udf("struct<path: string, chars: bigint>")
    def vote(htmls: pa.Array) -> pa.Array:
        found = [read_page(html) for html in htmls.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([main_container(page) for page in found], pa.string()),
                                           pa.array([sum(len(text) for _, text in page.blocks) for page in found], pa.int64())],
                                          ["path", "chars"])

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        texts = []
        for html, path in zip(htmls.to_pylist(), paths.to_pylist()):
            page = read_page(html)
            path = path if path and holds_text(page, path) else main_container(page)
            texts.append("\n\n".join(text_in(page.blocks, path)))
        return pa.array(texts, pa.string())

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column).cast("string"), F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    html = F.col(html_column).cast("string")
    # Called nondeterministic, it isn't run once more for the filter.
    votes = pages.select(host.alias("_host"), vote.asNondeterministic()(html).alias("v")).where("v.chars > 0")
    winners = (votes.groupBy("_host", "v.path").agg(F.count("*").alias("pages"))
                    .groupBy("_host").agg(F.max_by("path", F.struct("pages", "path")).alias("_path")))
    winners = saved(winners, run_folder(pages.sparkSession, "page_text"))
    kept = [column for column in pages.columns if column != name]
    return (pages.withColumn("_host", host).join(winners, "_host", "left")
                 .select(*kept, main_text(html, F.col("_path")).alias(name)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extracted_pages(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
