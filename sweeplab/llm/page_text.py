"""Main text of web pages by consensus of their hosts.

Pages of one host share a template, so they are judged together.  Every page
names its best container, the smallest element that still holds most of the
page's prose.  Spark counts these votes per host and generalised path (tags
with their classes, digits left out), and the text is then taken from the
host's winning path.  One odd page, such as one whose comments are longer
than its article, is outvoted.

Navigation, headers, footers, sidebars, notices, adverts, forms and comments
are told by their tags, or by what their classes and ids call them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweeplab.session import materialize

# Elements that can hold an article, and those that begin a new block of text without being looked into.
CONTAINERS = frozenset("html body main article section div center blockquote figure details fieldset table tbody thead "
                       "tfoot ul ol dl header".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr pre hr address figcaption caption summary legend".split())
# Their content is no text of the page, or never part of an article.
RAW = frozenset("script style title textarea noscript template iframe noembed noframes xmp".split())
ASIDE = frozenset("nav footer aside form button select menu dialog svg object canvas audio video map head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What classes and ids call the parts that are no article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert sidebar menu nav navbar navigation breadcrumb breadcrumbs masthead header footer comment comments "
    "commentlist disqus reply replies respond share sharing social related recommended newsletter subscribe subscription "
    "signup login popup modal overlay toolbar pagination pager".split())
# Names of elements that hold the article, whatever else they are called ("content with-sidebar").
ARTICLE_NAMES = frozenset("article content main story entry post body text wrapper container page".split())

TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)|(!--)|[!?/][^>]*+>)""")
NAMES = re.compile(r"""\b(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
WORD_IN_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"

# A container is entered while it holds this share of the prose of the one around it.
MOST = 0.6
# A path is a host's winner with this share of its votes, so a host has at most twenty.
LEAST_SHARE = 0.05


class Tags(dict):
    """What an opening tag means, remembered by its text: its step in a path, and whether it is set aside."""

    def __missing__(self, tag: tuple[str, str]) -> tuple[str, bool]:
        name, attributes = tag
        classes, words = [], set()
        for kind, *values in NAMES.findall(attributes):
            value = "".join(values)
            if kind.lower() == "class":
                classes += re.sub(r"\d+", "", value.lower()).split()
            words |= {w.lower() for w in WORD_IN_NAME.findall(value)}
        called_aside = bool(words & ASIDE_NAMES) and not words & ARTICLE_NAMES
        found = (".".join([name, *sorted(set(classes))]), name in ASIDE or called_aside and name not in ("html", "body"))
        if len(self) > 100_000:
            self.clear()
        if len(attributes) < 500:
            self[tag] = found
        return found


class Page:
    """Blocks of text of a page, each in one of its containers.

    ``parents``, ``steps`` and ``keys`` describe the containers: the one
    around, the tag with its classes, and a number for the whole path.
    ``blocks`` has (container, text, characters outside of links, heading).
    """

    def __init__(self, html: str | None, tags: Tags):
        self.parents, self.steps, self.keys = [-1], [""], [0]
        self.blocks: list[tuple[int, str, int, bool]] = []
        self.read(html or "", tags)

    def read(self, html: str, tags: Tags) -> None:
        open_tags, at = [("", 0)], 0  # name and container of every element that is open
        aside, aside_name, depth = False, "", 0  # inside an element set aside, and how many of its name are open
        pieces, plain, link, heading, headed = [], 0, 0, "", 0
        place, end = 0, html.rfind(">") + 1
        gone = {}  # closing tags of raw elements that the rest of the page lacks

        def close_block() -> None:
            nonlocal pieces, plain
            if pieces:
                text = " ".join("".join(pieces).split())
                if text and (not headed or heading):
                    self.blocks.append((at, text, plain, bool(heading)))
                pieces, plain = [], 0

        def add(text: str) -> None:
            nonlocal plain
            if text and not aside:
                text = unescape(text)
                pieces.append(text)
                if not link:
                    plain += len(text)

        while found := TAG.search(html, place, end):
            add(html[place:found.start()])
            place = found.end()
            closing, name, attributes, comment = found.groups()
            if comment:
                stop = html.find("-->", place)
                if stop < 0:
                    place = len(html)
                    break
                place = stop + 3
                continue
            if not name:
                continue
            name = name.lower()
            if aside and name not in RAW:
                if name == aside_name and not attributes.endswith("/>"):
                    depth += -1 if closing else 1
                    aside = depth > 0
                elif name == "body" and not closing and aside_name == "head":
                    aside = False
                elif closing and name in ("body", "html", "article", "main") and any(name == n for n, _ in open_tags):
                    aside = False
                else:
                    continue
                if aside or name == aside_name:
                    continue
            if name in RAW:
                if not closing:
                    last = re.compile(f"</{name}\\b[^>]*>", re.IGNORECASE)
                    stop = None if name in gone else last.search(html, place)
                    if not stop:
                        gone[name] = True
                        if name in ("script", "style", "title", "textarea"):
                            place = len(html)
                            break
                        continue
                    place = stop.end()
                continue
            if name == "a":
                link = 0 if closing else 1
            elif name in ("br", "td", "th", "img") and pieces:
                pieces.append(" ")
            if name in BLOCKS:
                close_block()
                heading = "" if closing or name not in HEADINGS else name
                link = 0
            step, set_aside = (name, False) if closing else tags[name, attributes]
            if set_aside:
                close_block()
                if not attributes.endswith("/>"):
                    aside, aside_name, depth = True, name, 1
                continue
            if name not in CONTAINERS:
                continue
            close_block()
            heading, link = "", 0
            if not closing:
                if name == "header":
                    # Above the page it is a banner; in an article, its headings belong to the article.
                    if not any(n in ("article", "main") for n, _ in open_tags):
                        aside, aside_name, depth = True, name, 1
                        continue
                    headed += 1
                self.parents.append(at)
                self.steps.append(step)
                self.keys.append(hash((self.keys[at], step)))
                at = len(self.steps) - 1
                open_tags.append((name, at))
            elif any(n == name for n, _ in reversed(open_tags)):
                while open_tags[-1][0] != name:
                    headed -= open_tags.pop()[0] == "header"
                headed -= open_tags.pop()[0] == "header"
                at = open_tags[-1][1]
        add(re.sub(r"<[a-zA-Z/!?].*", "", html[place:], flags=re.DOTALL))  # a tag that the page's end cuts off is no text
        close_block()

    def best(self) -> int:
        """The smallest container with most of the prose; a heading of its own keeps a container whole."""
        prose, titled = [0] * len(self.steps), [False] * len(self.steps)
        for at, _, plain, heading in self.blocks:
            prose[at] += plain
            titled[at] |= heading
        for at in range(len(prose) - 1, 0, -1):
            prose[self.parents[at]] += prose[at]
        largest = {}
        for at in range(1, len(prose)):
            if prose[at] > prose[largest.get(self.parents[at], 0)] or self.parents[at] not in largest:
                largest[self.parents[at]] = at
        at = 0
        while not titled[at] and (inner := largest.get(at)) and prose[inner] and prose[inner] >= MOST * prose[at]:
            at = inner
        return at

    def path(self, at: int) -> str:
        steps = []
        while at > 0:
            steps.append(self.steps[at])
            at = self.parents[at]
        return ">".join(reversed(steps))

    def text(self, paths) -> str:
        """Blocks below the first of ``paths`` that leads to text here; below the page's own best container if none does."""
        for path in [] if paths is None else paths:
            key = 0
            for step in path.split(">") if path else ():
                key = hash((key, step))
            if found := self.below([k == key for k in self.keys]):
                return found
        best = self.best()
        return self.below([at == best for at in range(len(self.keys))])

    def below(self, chosen: list[bool]) -> str:
        for at in range(1, len(chosen)):
            chosen[at] = chosen[at] or chosen[self.parents[at]]
        return "\n\n".join(text for at, text, _, _ in self.blocks if chosen[at])


def best_path(html: Column | str) -> Column:
    """Path of each page's best container; null for a page without text."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tags = Tags()
        for pages in batches:
            read = (Page(page, tags) for page in pages)
            yield pd.Series([p.path(p.best()) if p.blocks else None for p in read], dtype=object)
    return of(html)


def text_below(html: Column | str, paths: Column | str) -> Column:
    """Text of each page below the first of its ``paths``."""
    @F.pandas_udf("string")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        tags = Tags()
        for pages, chosen in batches:
            yield pd.Series([Page(page, tags).text(p) for page, p in zip(pages, chosen)], dtype=object)
    return of(html, paths)


def host_paths(pages: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(host, paths): the paths that win at least ``least_share`` of a host's votes, the one with most votes first."""
    votes = (pages.where("host <> ''").select("host", best_path("html").alias("path")).where("path is not null")
             .groupBy("host", "path").count())
    votes = materialize(votes)
    cast = votes.groupBy("host").agg(F.sum("count").alias("cast"))
    winners = votes.join(cast, "host").where(F.col("count") >= F.lit(least_share) * F.col("cast"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("votes"), "path")))
    return winners.groupBy("host").agg(ranked["path"].alias("paths"))


def with_main_text(pages: DataFrame, out: str = "text") -> DataFrame:
    """``pages`` (url, html and any others) with ``out``, the main text: blocks in page order, joined by an empty line.

    White space in a block is one space.  Null and empty pages, and pages of
    nothing but markup, have an empty text.  A page without a host in its
    url, and one that lacks its host's winning paths, is read by its own best
    container.  Repeated rows vote and are returned as often as they occur.
    """
    hosted = pages.withColumn("__host", F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST, 1))
    # Stored, so that Spark knows their size: few hosts are broadcast, many are joined by a shuffle that splits large hosts.
    winners = materialize(host_paths(hosted.select(F.col("__host").alias("host"), "html")))
    return (hosted.join(winners.withColumnRenamed("host", "__host").withColumnRenamed("paths", "__paths"), "__host", "left")
            .withColumn(out, text_below(F.col("html").cast("string"), "__paths")).drop("__host", "__paths"))
