"""Main text of web pages, without what the pages of a site have in common.

Elements are hashed with all they hold: every one outside a page's article, and
the boxes in it.  Spark counts on how many pages of each host a hash occurs;
elements that recur are the site's template and are deleted.  Elements that say
what they are, such as menus, footers, forms and adverts, go even where too few
pages are known.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.columns import ascii_lower
from stockpulse.llm.components import loose
from stockpulse.llm.url_rules import url_part
from stockpulse.session import reliable_checkpoint

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold main text.
FURNITURE = frozenset("head title script style noscript template nav footer aside menu dialog button select textarea "
                      "svg canvas iframe object video audio".split())
#: Words in a class, id or role that name furniture.
NAMED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|"
                   r"newsletter|subscribe|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|site-header|"
                   r"comments?|comment-list|respond|disqus|related|share|sharing|social|search|login|complementary|"
                   r"contentinfo)(?:$|[\s_-])", re.IGNORECASE)
#: Classes that tell an element's state or topic, not what it is, such as has-sidebar and tag-search.
STATE = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[_-]\S*", re.IGNORECASE)
#: Names of sections that are not main text even if they are longer than it.
BESIDE = re.compile(r"(?<!\S)(?:comments?|comments?[_-](?:area|list|section)|respond|disqus_thread|related)(?!\S)",
                    re.IGNORECASE)
#: An element's start tag ends open elements of these names first: (starting, ended, up to).
CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
             "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                           "menu nav ol p pre section table ul".split())

#: A template is on at least one in SHARE pages of its host.
SHARE = 5
#: A page is a copy if less than one in COPY of its characters are its own.
COPY = 5

#: Characters of site parts that are sent to all executors; more are joined by a shuffle.
SMALL = 4_000_000
#: Elements of an article that can be a box of the site's; text in others may be quoted by several articles.
BOXES = frozenset("div section ul ol dl table fieldset figure details".split())

COMMENT_END = re.compile("--!?>")

PLACED = "array<struct<hash:bigint,first:int,last:int>>"
OUTSIDE = (f"page_key string, host string, url_hash long, article long, elements {PLACED}, boxes {PLACED}, "
           "outside array<struct<at:int,text:string>>")
INSIDE = "page_id {page_type}, url string, page_key string, inside array<struct<at:int,text:string>>"


class _Element:
    __slots__ = ("name", "outer", "said", "content", "size", "named", "main", "hash", "first", "last", "in_article")

    def __init__(self, name, outer, attributes):
        self.name, self.outer = name, outer
        said = [(k, attributes[k]) for k in ("class", "id", "role") if attributes.get(k)]
        self.said = " ".join(value for _, value in said)
        self.content = [name, *(f"{k}={value}" for k, value in said)]
        self.size, self.named, self.main, self.hash, self.first, self.last = 0, False, None, None, 0, 0
        # In an article or in furniture, where another article is not the page's own.
        self.in_article = bool(outer) and (outer.in_article or outer.name in FURNITURE or outer.name in ("article", "main"))

    def around(self):
        """The element and those that enclose it, without the page itself."""
        while self.outer:
            yield self
            self = self.outer


class PageParser(HTMLParser):
    """Splits a page into blocks (text, innermost element) and finds its article and its furniture.

    ``places`` has the number of each block; an element holds those from its
    ``first`` up to but not including its ``last``.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", None, {})]
        self.open, self.blocks, self.places, self.words = self.elements[:], [], [], []
        self.depths = defaultdict(list)  # of the open elements, by name

    def end_block(self):
        if any(not data.isspace() for data, _ in self.words):
            self.blocks.append((self.words, self.open[-1]))
        self.words = []

    def parse_comment(self, i, report=1):
        """A comment may be empty, and one without an end takes the rest of the page."""
        if self.rawdata.startswith(("<!-->", "<!--->"), i):
            return self.rawdata.index(">", i) + 1
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i, report=1):
        """Markup that begins with <![ is a comment up to the next >, as in browsers."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while len(self.open) > 1:
            self.end_element()
        self.end_block()
        self.judge()
        blocks, self.blocks = self.blocks, []
        for at, (words, inner) in enumerate(blocks):
            # Named elements within the line, such as adverts, go; in a named block all do, so it keeps its text.
            text = " ".join("".join([data for data, e in words if inner.named or not e.named]).split())
            if text:
                self.blocks.append((text, inner))
                self.places.append(at)

    def judge(self):
        """Set ``named`` on elements in furniture and ``main`` (the outermost article) on elements in an article.

        A name does not make furniture of what holds the page's longest
        article, nor of what holds most of the text of its article or, on a
        page without one, of the page.
        """
        page, inner = self.elements[0], self.elements[1:]
        for element in reversed(inner):
            if element.name not in FURNITURE:
                element.outer.size += element.size
        articles = [e for e in inner if e.name in ("article", "main") and not e.in_article]
        holders = set(max(articles, key=lambda e: e.size).around()) if articles else set()
        for element in inner:
            name, outer = element.name, element.outer
            element.named = outer.named or name in FURNITURE or element not in holders and (
                name == "header" and not outer.main or self.is_named(element)
                and not self.is_most(element, outer.main or (None if articles else page)))
            if not element.named:
                element.main = outer.main or (element if name in ("article", "main") else None)

    @staticmethod
    def is_named(element):
        return element.name == "form" or element.name not in ("html", "body") and bool(
            NAMED.search(element.said) and NAMED.search(STATE.sub("", element.said)))

    @staticmethod
    def is_most(element, whole):
        return whole is not None and 2 * element.size > whole.size and not BESIDE.search(element.said)

    def hash_elements(self):
        """Hash every element: its name, its text and the elements in it, but for an article in it."""
        for element in reversed(self.elements[1:]):
            element.hash = xxhash.xxh64_intdigest("\0".join(
                [x if isinstance(x, str) else str(x.hash) for x in element.content
                 if isinstance(x, str) or x.main is element.main])) - 2**63

    def placed(self, inside):
        """The boxes in the article, or the elements outside it, that hold text of their own kind."""
        own = [0]
        kinds = dict(zip(self.places, (bool(inner.main) for _, inner in self.blocks), strict=True))
        for at in range(max(kinds, default=-1) + 1):
            own.append(own[-1] + (kinds.get(at) is inside))
        count = lambda at: own[min(at, len(own) - 1)]
        return [{"hash": e.hash, "first": e.first, "last": e.last} for e in self.elements[1:]
                if bool(e.main) is inside and (not inside or e.name in BOXES) and count(e.last) > count(e.first)]

    def end_element(self):
        """Close the innermost element."""
        if self.open[-1].name not in INLINE:
            self.end_block()
        element = self.open.pop()
        element.last = len(self.blocks)
        self.depths[element.name].pop()

    def end_through(self, names, barrier):
        """Close the innermost open element of ``names`` and all in it, unless one of ``barrier`` is nearer."""
        depth = self.innermost(names)
        if depth and depth > self.innermost(barrier - names):
            while len(self.open) > depth:
                self.end_element()

    def innermost(self, names):
        """Depth of the innermost open element of ``names``, or 0."""
        found = 0
        for name in names:
            at = self.depths.get(name)
            if at and at[-1] > found:
                found = at[-1]
        return found

    def handle_starttag(self, name, attributes):
        if name in ENDS_PARAGRAPH:
            self.end_through({"p"}, {"button", "table", "td", "th", "li", "article", "div", "section"})
        elif name in CLOSED_BY:
            self.end_through(*CLOSED_BY[name])
        if name not in INLINE or name == "br":
            self.end_block()
        if name in VOID:
            return
        element = _Element(name, self.open[-1], dict(attributes))
        element.outer.content.append(element)
        element.first = len(self.blocks)
        self.elements.append(element)
        self.depths[name].append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, name):
        self.end_through({name}, {"article", "body"})

    def handle_data(self, data):
        text, inner = data.strip(), self.open[-1]
        self.words.append((data, inner))
        inner.content.append(text)
        inner.size += len(text)


def parse_page(html: str | None) -> PageParser:
    """The page's blocks of text in page order, with the elements that hold them."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    return parser


def _outside(batches):
    for batch in batches:
        article, elements, boxes, outside = [], [], [], []
        for html in batch["html"]:
            page = parse_page(html)
            page.hash_elements()
            blocks = [(at, text, inner) for at, (text, inner) in zip(page.places, page.blocks, strict=True)]
            # Copies of an article, at other addresses or reprinted, are known by its longest block.
            longest = max(((len(text), text) for _, text, inner in blocks if inner.main), default=None)
            article.append(longest and xxhash.xxh64_intdigest(longest[1]) - 2**63)
            elements.append(page.placed(False))
            boxes.append(page.placed(True))
            outside.append([{"at": at, "text": text} for at, text, inner in blocks if not inner.main and not inner.named])
        yield batch[["page_key", "host", "url_hash"]].assign(
            article=pd.array(article, "Int64"), elements=elements, boxes=boxes, outside=outside)


def _inside(batches):
    for batch in batches:
        inside = []
        for html in batch["html"]:
            page = parse_page(html)
            inside.append([{"at": at, "text": text} for at, (text, inner) in zip(page.places, page.blocks, strict=True)
                           if inner.main])
        yield batch[["page_id", "url", "page_key"]].assign(inside=inside)


def _without(blocks: str, known: str) -> Column:
    """The ``blocks`` that lie in none of the elements (first, last) ``known``, which may be null."""
    return F.filter(blocks, lambda b: ~F.coalesce(F.exists(
        known, lambda e: (b["at"] >= e["first"]) & (b["at"] < e["last"])), F.lit(False)))


def _on_page(elements: DataFrame, template: DataFrame, known: str) -> DataFrame:
    """(page_key, ``known``): where each page has elements of ``template`` (host, hash)."""
    return elements.join(loose(template), ["host", "hash"]).groupBy("page_key").agg(
        F.collect_set(F.struct("first", "last")).alias(known))


def _known(pages: DataFrame, elements: DataFrame, template: DataFrame) -> DataFrame:
    """``pages`` with ``own``: their blocks that lie in no element of ``template`` (host, hash)."""
    on_page = _on_page(elements.join(pages.select("page_key"), "page_key", "left_semi"), template, "known")
    return pages.join(on_page, "page_key", "left").withColumn("own", _without("outside", "known"))


def _letters(blocks: Column) -> Column:
    return F.aggregate(blocks, F.lit(0), lambda n, block: n + F.length(block["text"]))


def _frequent(elements: DataFrame, told: DataFrame, min_pages: int) -> DataFrame:
    """(host, hash) of ``elements`` on ``min_pages`` or more pages of their host and on one in SHARE of them.

    ``told`` (page_key, host, content) has the pages; those of equal content count once.
    """
    hosts = told.groupBy("host").agg(F.count_distinct("content").alias("pages"))
    return (elements.join(told.select("page_key", "content"), "page_key").groupBy("host", "hash")
            .agg(F.count_distinct("content").alias("on_pages")).join(hosts, "host")
            .where((F.col("on_pages") >= min_pages) & (SHARE * F.col("on_pages") >= F.col("pages"))).select("host", "hash"))


def site_parts(pages: DataFrame, min_pages: int) -> DataFrame:
    """(page_key, left, boxes): what the other pages of a site tell about each page.

    ``left`` is the text outside the article that neither the site's template
    nor a name marks as furniture, ``boxes`` where the template's boxes lie in
    the article.  Pages without either are left out.
    """
    parsed = reliable_checkpoint(pages.select("page_key", "host", F.xxhash64("url").alias("url_hash"), "html")
                                 .mapInPandas(_outside, OUTSIDE))

    def placed(column: str) -> DataFrame:
        return parsed.select("page_key", "host", "url_hash", F.explode(column).alias("e")).select(
            "page_key", "host", "url_hash", "e.hash", "e.first", "e.last")

    elements = placed("elements")
    recurring = reliable_checkpoint(
        elements.groupBy("host", "hash").agg(F.count_distinct("url_hash").alias("urls"))
        .where(F.col("urls") >= min_pages).select("host", "hash"))
    unnamed = parsed.where("size(outside) > 0")
    # Without an article, pages that differ in little are one page at several URLs, known by its longest block.
    longest = F.array_max(F.transform("outside", lambda b: F.struct(F.length(b["text"]).alias("n"), b["text"].alias("text"))))
    copies = (_known(unnamed.where("article is null"), elements, recurring)
              .where(COPY * _letters(F.col("own")) < _letters(F.col("outside")))
              .select("page_key", F.xxhash64(longest["text"]).alias("copied")).dropDuplicates(["page_key"]))
    told = (parsed.where("size(elements) > 0").select("page_key", "host", "url_hash").distinct()
            .join(copies, "page_key", "left").select("page_key", "host", F.coalesce("copied", "url_hash").alias("content")))
    template = _frequent(elements.join(loose(recurring), ["host", "hash"]), told, min_pages)
    # A page without an article of which everything recurs is a copy of other pages, not a template.
    kept = F.when(F.col("article").isNotNull() | (F.size("own") > 0), F.col("own")).otherwise(F.col("outside"))
    left = (_known(unnamed, elements, template).select("page_key", kept.alias("left"))
            .where("size(left) > 0").dropDuplicates(["page_key"]))
    articles = parsed.where("article is not null").select("page_key", "host", F.col("article").alias("content")).distinct()
    boxes = placed("boxes")
    return left.join(_on_page(boxes, _frequent(boxes, articles, min_pages), "boxes"), "page_key", "full")


def main_text(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Elements whose whole content occurs on ``min_pages`` or more pages of the
    host, and on a fifth of them, are deleted; copies of a page or an article
    count once.  In the page's article or main element this holds for boxes
    (div, section, lists and the like), as articles may quote a paragraph.  So
    are elements whose tag, class, id or role names them as furniture.  A class, id, role or form around the article or around
    most of the text does not count as such a name.  Character references are
    decoded, white space inside a block of text becomes one space and blocks
    are joined by one in page order.  Null, empty and text-free pages give an
    empty text, repeated rows are returned as often as they occur.
    """
    page_type = pages.schema["page_id"].dataType.simpleString()
    keyed = pages.select("page_id", "url", "html", ascii_lower(url_part(F.col("url"), 1)).alias("host"),
                         F.md5(F.concat_ws("\0", F.coalesce("url", F.lit("")), "html")).alias("page_key"))
    parts = reliable_checkpoint(site_parts(keyed, min_pages))
    if parts.agg(F.coalesce(F.sum(F.length(F.to_json(F.struct("left", "boxes")))), F.lit(0))).first()[0] < SMALL:
        parts = F.broadcast(parts)
    blocks = F.array_sort(F.concat(_without("inside", "boxes"), F.coalesce("left", F.array().cast("array<struct<at:int,text:string>>"))))
    inside = keyed.select("page_id", "url", "page_key", "html").mapInPandas(_inside, INSIDE.format(page_type=page_type))
    return inside.join(parts, "page_key", "left").select("page_id", "url", F.array_join(blocks["text"], " ").alias("text"))
