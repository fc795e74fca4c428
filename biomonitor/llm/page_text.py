"""Extract the main text of web pages, learning each host's template.

A page's article is the element marked as such, wherever it lies, less the
parts whose tags or names mark them as menus, headers, footers, sidebars,
notices, adverts, forms or comments. A page without one is taken whole, less
those parts and its host's template: text that stands at the same place with
the same wording in at least half of the host's pages. Pages with nearly the
same text count as one there, since what they share may be their article.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomonitor.llm.common import read_table, slices
from biomonitor.llm.similar_texts import similar_groups
from biomonitor.session import materialize, ship_package

LEAST_PAGES = 3             # with fewer different ones nothing counts as template
WRAPPER_SHARE = 0.9         # of a page's text, from which a part is no mere side part

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
             "pre section summary table tbody td tfoot th thead tr ul".split())
UNWANTED = set("head script style noscript template iframe object svg canvas nav footer aside form button "
               "select textarea dialog menu".split())
INVISIBLE = set("head script style noscript template iframe object svg canvas".split())
UNWANTED_ROLES = set("navigation banner contentinfo complementary search dialog alert form".split())
UNWANTED_NAMES = re.compile(
    r"(?:^|\s)(?:(?:site|cookie|ad)[_-])?(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo|cookies?|consent|gdpr|"
    r"notices?|alert|popup|modal|newsletter|subscribe|signup|login|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|side|widget|related|share|social|comments?|replies|respond|disqus|footer|header|masthead)"
    r"(?:$|\s)", re.I)
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "td": {"tr"}, "th": {"tr"}, "tr": {"table", "tbody", "thead"},
                  "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


class Node:
    """An element: its tag and its children, elements and strings. One that is
    unwanted only for its name or as a form may turn out to wrap the page."""

    __slots__ = ("tag", "unwanted", "may_wrap", "kids")

    def __init__(self, tag: str, unwanted: bool = False, may_wrap: bool = False):
        self.tag, self.unwanted, self.may_wrap, self.kids = tag, unwanted, may_wrap, []


class TreeBuilder(HTMLParser):
    """Builds a tree from HTML as found: end tags may be missing or stray."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root")
        self.open = [self.root]

    def close_up_to(self, tags: set[str], barriers: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in barriers:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.close_up_to({"p"}, BLOCKS - {"p"})
        if tag in CLOSED_BY_SAME:
            self.close_up_to({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag},
                             CLOSED_BY_SAME[tag])
        found = dict(attrs)
        names = f"{found.get('class') or ''} {found.get('id') or ''}"
        in_article = any(node.tag in ("article", "main") for node in self.open)
        role = (found.get("role") or "").lower()
        surely = ((tag in UNWANTED and tag != "form") or (tag == "header" and not in_article)
                  or (role in UNWANTED_ROLES and role != "form") or "hidden" in found)
        maybe = (tag == "form" or role == "form"
                 or (tag not in ("html", "body", "main", "header") and bool(UNWANTED_NAMES.search(names))))
        node = Node(tag, surely or maybe, maybe and not surely)
        self.open[-1].kids.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.open.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag not in BLOCKS and self.open[i].tag in BLOCKS:
                return

    def handle_data(self, data):
        if data:
            self.open[-1].kids.append(data)


def parse(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(UNFINISHED_TAG.sub("", html or ""))
    builder.close()
    return builder.root


def articles(root: Node) -> list[Node]:
    """The outermost articles: wanted ones, or else those in unwanted parts."""
    for anywhere in (False, True):
        found, stack = [], [root]
        while stack:
            node = stack.pop()
            if node.tag in ("article", "main") and (anywhere or not node.unwanted):
                found.append(node)
            elif node.tag not in INVISIBLE and (anywhere or not node.unwanted):
                stack.extend(kid for kid in reversed(node.kids) if isinstance(kid, Node))
        if any(lines(node) for node in found):
            return found
    return []


def open_wrappers(root: Node) -> None:
    """Take parts that hold nearly all text of the page as wanted."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(kid for kid in node.kids if isinstance(kid, Node) and (kid.may_wrap or not kid.unwanted))
    sizes: dict[int, int] = {}
    for node in reversed(order):
        sizes[id(node)] = sum(len(kid.strip()) if isinstance(kid, str) else sizes.get(id(kid), 0) for kid in node.kids)
    for node in order:
        if node.may_wrap and sizes[id(node)] >= WRAPPER_SHARE * sizes[id(root)]:
            node.unwanted = False


def lines(root: Node) -> list[tuple[int, str]]:
    """The text of each block with a hash of the blocks it lies in, in page
    order. Inline elements dissolve in the text, and unwanted parts are left
    out. White space is one space, and none at the ends."""
    found: list[tuple[int, str]] = []
    text: list[str] = []

    def end_text(path: int) -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            found.append((path, joined))

    stack = [(iter(root.kids), 0, False)]
    while stack:
        kids, path, is_block = stack[-1]
        for kid in kids:
            if isinstance(kid, str):
                text.append(kid)
            elif kid.tag == "br":
                text.append(" ")
            elif not kid.unwanted:
                if kid.tag in BLOCKS:
                    end_text(path)
                    stack.append((iter(kid.kids), zlib.crc32(f"{kid.tag} ".encode(), path), True))
                else:
                    stack.append((iter(kid.kids), path, False))
                break
            elif kid.tag in BLOCKS:
                end_text(path)
        else:
            stack.pop()
            if is_block or not stack:
                end_text(path)
    return found


def extract(html: str | None) -> tuple[bool, list[tuple[int, str]]]:
    """Whether a page has an article, and the lines of it or of the whole page."""
    root = parse(html)
    found = articles(root)
    if not found:
        open_wrappers(root)
    return bool(found), [line for node in found or [root] for line in lines(node)]


def template_lines(pages: DataFrame) -> DataFrame:
    """``host`` and ``line`` (a hash of place and wording) of what at least half
    of a host's different pages share, for ``pages`` with ``row``, ``host``,
    ``text`` and ``places``."""
    groups = similar_groups(pages.select(F.col("row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("page"))
    grouped = materialize(pages.select("row", "host", "places").join(groups, "row").select("host", "page", "places"), "page-lines")
    different = grouped.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    shared = (grouped.select("host", "page", F.explode("places").alias("line")).distinct()
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES))
    return shared.join(different, "host").where("2 * n >= pages").select("host", "line")


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for pages with ``page_id``, ``url`` and
    ``html``, one line per block. A null or empty page has an empty text; pages
    without a host in their address share one template. Every row gives a row.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    key = pages.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [extract(html) for html in batch["html"].to_pylist()]
            texts = ["\n".join(text for _, text in lines) for _, lines in found]
            places = [None if whole else [xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"), path) >> 1 for path, text in lines]
                      for whole, lines in found]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], batch["host"], pa.array(texts, pa.string()),
                 pa.array(places, pa.list_(pa.int64()))], ["page_id", "url", "host", "text", "places"])

    parsed = materialize(
        pages.select("page_id", "url", "html", host.alias("host"))
        .mapInArrow(read, f"page_id {key}, url string, host string, text string, places array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "page-lines")
    done = parsed.where("places IS NULL").select("page_id", "url", "text")
    others = parsed.where("places IS NOT NULL")
    if others.isEmpty():
        return done
    template = template_lines(others)
    dropped = (others.select("row", "host", F.explode("places").alias("line")).join(template, ["host", "line"])
               .groupBy("row").agg(F.collect_set("line").alias("dropped")))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("dropped", F.get("places", i)))
    return done.unionByName(others.join(dropped, "row", "left").select(
        "page_id", "url", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_texts(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
