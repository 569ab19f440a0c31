"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page's DOM tree is reduced to an outline, in which a run of
like siblings is one node, and aligned with the outline of the host's reference page by simple tree
matching. A node whose text is the same on all pages of the host belongs to the template; the slots
that vary hold content. Of those, elements that say they are no content (menus, adverts, forms and so
on) are left out as well, unless they hold the article or most of the text that varies. Headers and
footers are left out around the article, but not in it.
"""

from __future__ import annotations

import functools
import html
import json
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.llm import tables

#: Comments and raw elements first, so that markup inside them isn't read; then tags and text.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)|<[!?/][^>]*(?:>|$)|([^<]+|<)", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: An attribute's name and value.
ANY_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
HIDING_STYLE = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a block ends when it begins.
ENDED = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the same kind.
REPEATED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

ASIDE = frozenset("nav aside form button menu dialog head".split())
#: Names in class, id or role of elements that hold no main text, whole or as their first or last part (site-menu, ad_box).
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie cookies consent
    gdpr notice notices alert popup modal overlay nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager sidebar aside
    complementary share sharing social related recommended
    newsletter subscribe subscription signup login search toolbar widget copyright""".split())
#: The same for readers' comments, and for what is left out around the article only.
TALK_NAMES = frozenset("comment comments disqus reply replies respond".split())
EDGE_NAMES = frozenset("header footer masthead contentinfo".split())
#: First parts of names that speak of the page (has-sidebar, no-comments), or of the article's own header and footer.
ABOUT_PAGE = frozenset("has no with without is".split())
ABOUT_ARTICLE = frozenset("entry post article content story".split())
MAIN = frozenset(("article", "main"))
#: Elements nested deeper are taken as if they stood at this depth, as browsers do.
DEEPEST = 150


@functools.lru_cache(maxsize=10_000)
def kinds(tag: str, names: str) -> tuple[bool, bool, bool]:
    """Whether an element is no content, comments, or a header or footer other than the article's, by its tag and names."""
    aside, talk, edge = tag in ASIDE, False, tag in EDGE_NAMES
    for name in names.lower().split():
        parts = re.split("[-_]+", name)
        if parts[0] in ABOUT_PAGE:
            continue
        ends = {name, parts[0], parts[-1]}
        aside = aside or not ASIDE_NAMES.isdisjoint(ends)
        talk = talk or not TALK_NAMES.isdisjoint(ends)
        edge = (edge or not EDGE_NAMES.isdisjoint(ends)) and parts[0] not in ABOUT_ARTICLE
    return aside or talk, talk, edge


def hidden(attributes: str) -> bool:
    """Whether a tag has the attribute ``hidden`` or a style that hides its element."""
    for name, *values in ANY_ATTRIBUTE.findall(attributes):
        value = next(filter(None, values), "")
        if name.lower() == "hidden" and value.lower() != "false" or name.lower() == "style" and HIDING_STYLE.search(value):
            return True
    return False


class Element:
    __slots__ = ("tag", "names", "aside", "talk", "edge", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.names = " ".join(next(filter(None, m), "") for m in ATTRIBUTE.findall(attributes)) if "=" in attributes else ""
        aside, self.talk, self.edge = kinds(tag, self.names)
        self.aside = aside or bool(attributes) and hidden(attributes)
        self.children: list[Element | str] = []


def parse(page: str) -> Element:
    """The element tree of a page, however incomplete; character references are decoded."""
    root = Element("html")
    open_ = [root]
    last_deep = held = None
    for token in TOKEN.finditer(page):
        deep = len(open_) > DEEPEST
        if token[5] and not deep:
            open_[-1].children.append(html.unescape(token[5]))
        elif token[5]:  # each block's text in an element beside those before it
            block = next(element for element in reversed(open_) if element.tag not in INLINE or element is root)
            if block is not last_deep:
                last_deep = block
                open_[DEEPEST - 1].children.append(held := Element("div"))
                held.aside = any(element.aside for element in open_[DEEPEST:])
            held.children.append(html.unescape(token[5]))
        elif token[3]:
            tag = token[3].lower()
            if token[2]:
                for i in range(len(open_) - 1, 0, -1):
                    if open_[i].tag == tag:
                        del open_[i:]
                        break
                continue
            if tag in ("html", "body"):
                continue
            if tag not in INLINE:
                ends = REPEATED.get(tag, ENDED)
                for i in range(len(open_) - 1, 0, -1):
                    if open_[i].tag in ends:
                        del open_[i:]
                        break
                    if open_[i].tag not in INLINE:
                        break
            element = Element(tag, token[4])
            if not deep:
                open_[-1].children.append(element)
            if tag not in VOID and not token[4].endswith("/"):
                open_.append(element)
    return root


class Outline(NamedTuple):
    label: str
    text: int
    children: list
    elements: list  # of the page, all of a run


def outline(element: Element, depth: int = 6) -> Outline:
    """Labels and text checksums down to ``depth``; neighbours with one label are one node."""
    children: list[Outline] = []
    checksum = 0
    for child in element.children:
        if isinstance(child, str):
            checksum = zlib.crc32(" ".join(child.split()).encode(), checksum)
            continue
        inner = outline(child, depth - 1)
        checksum = zlib.crc32(inner.text.to_bytes(4, "little"), checksum)
        if child.tag in INLINE or depth <= 0:
            continue
        if children and children[-1].label == inner.label:
            last = children[-1]
            children[-1] = Outline(last.label, zlib.crc32(inner.text.to_bytes(4, "little"), last.text), last.children, last.elements + [child])
        else:
            children.append(inner)
    return Outline(f"{element.tag} {re.sub('[0-9]+', '', element.names)}".strip(), checksum, children, [element])


def match(a: Outline, b: Outline) -> tuple[int, list[tuple[Outline, Outline]]]:
    """Simple tree matching: the largest number of like nodes in like order, and their pairs."""
    if a.label != b.label:
        return 0, []
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    inner = {}
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            inner[i, j] = match(x, y)
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + inner[i, j][0])
    pairs, i, j = [(a, b)], len(a.children), len(b.children)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            pairs += inner[i, j][1]
            i, j = i - 1, j - 1
    return best[-1][-1] + 1, pairs


def packed(node: Outline) -> list:
    return [node.label, node.text, [packed(child) for child in node.children]]


def unpacked(node: list) -> Outline:
    return Outline(node[0], node[1], [unpacked(child) for child in node[2]], [])


def numbered(node: Outline, inside: bool = False) -> Iterator[tuple[Outline, bool]]:
    """Nodes from the top down, and whether each is or lies in a main element."""
    inside = inside or node.label.split(" ")[0] in MAIN
    yield node, inside
    for child in node.children:
        yield from numbered(child, inside)


def holders(tree: Element, skipped: set[int]) -> set[int]:
    """Elements that are or hold the page's longest article, or have more than half of its text outside ``skipped`` and comments."""
    parents: dict[int, Element] = {}
    sizes: dict[int, int] = {}
    talks: dict[int, bool] = {}
    articles: list[Element] = []

    def measure(element: Element) -> int:
        size = 0
        for child in element.children:
            if isinstance(child, str):
                size += len("".join(child.split()))
            elif id(child) not in skipped:
                parents[id(child)] = element
                size += measure(child)
        sizes[id(element)], talks[id(element)] = size, element.talk
        if element.tag in MAIN and size:
            articles.append(element)
        return 0 if element.talk else size

    total = measure(tree)
    found = {key for key, size in sizes.items() if 2 * size > total and not talks[key]}
    at = max(articles, key=lambda article: sizes[id(article)], default=None)
    while at is not None:
        found.add(id(at))
        at = parents.get(id(at))
    return found


def blocks(element: Element, skipped: set[int], held: set[int], inside: bool = False) -> Iterator[str]:
    """The text of each block in page order, its white space as it stands; elements in ``held`` are never aside."""
    inside = inside or element.tag in MAIN
    for child in element.children:
        if isinstance(child, str):
            yield child
        elif child.tag == "br":
            yield " "
        elif id(child) not in skipped and (not (child.aside or child.edge and not inside) or id(child) in held):
            edge = () if child.tag in INLINE else ("\x00",)
            yield from edge
            yield from blocks(child, skipped, held, inside)
            yield from edge


def main_text(page: str, reference: Outline | None = None, constant: frozenset[int] = frozenset()) -> str:
    """The main text of a page, given its host's reference outline and the constant nodes in it."""
    tree = parse(page)
    skipped: set[int] = set()
    if reference and constant:
        number = {id(node): i for i, (node, _) in enumerate(numbered(reference))}
        for node, known in match(outline(tree), reference)[1]:
            if number[id(known)] in constant:
                skipped.update(map(id, node.elements))
    texts = (" ".join(block.split()) for block in "".join(x.replace("\x00", "") if x != "\x00" else x for x in blocks(tree, skipped, holders(tree, skipped))).split("\x00"))
    return "\n".join(filter(None, texts))


def host(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def learn_templates(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """``host, reference, constant``: each host's reference outline and its template nodes.

    A node is template if ``least_pages`` or more pages have it, all with the same text, and the
    pages differ elsewhere. Nodes in article or main elements never are. All pages count; of each,
    only the outline is shuffled.
    """
    def outlines(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [json.dumps(packed(outline(parse(page)))) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(found, pa.string())], ["host", "outline"])

    def aligned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for name, page, reference in zip(*(part.column(c).to_pylist() for c in ("host", "outline", "reference"))):
                known = unpacked(json.loads(reference))
                number = {id(node): i for i, (node, inside) in enumerate(numbered(known)) if not inside or i == 0}
                rows += [(name, number[id(b)], a.text) for a, b in match(unpacked(json.loads(page)), known)[1] if id(b) in number]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64()))], ["host", "node", "text"])

    seen = tables.stored(pages.select(host().alias("host"), tables.whole_text("html").alias("html"))
                         .mapInArrow(outlines, "host string, outline string"), "page-outlines")
    references = tables.stored(seen.groupBy("host").agg(F.min_by("outline", F.xxhash64("outline")).alias("reference")), "reference-outlines")
    nodes = (seen.join(references, "host").mapInArrow(aligned, "host string, node int, text long")
             .groupBy("host", "node").agg(F.count("*").alias("n"), (F.min("text") == F.max("text")).alias("same")))
    constant = (nodes.groupBy("host").agg(
        F.collect_list(F.when(F.col("same") & (F.col("n") >= least_pages), F.col("node"))).alias("constant"),
        F.bool_or((F.col("node") == 0) & ~F.col("same")).alias("differ")))
    return references.join(constant.where("differ").select("host", "constant"), "host", "left")


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of each row of ``pages(page_id, url, html)``.

    ``text`` has a line for each block of the main text, white space within it as one space. A page
    whose html is null, empty or without main text has an empty text. Pages without a host in their
    url are taken as one host's.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for part in parts:
            texts = []
            for name, page, reference, constant in zip(*(part.column(c).to_pylist() for c in ("host", "html", "reference", "constant"))):
                if name not in known:
                    known = known if len(known) < 1000 else {}
                    known[name] = (unpacked(json.loads(reference)) if reference else None, frozenset(constant or ()))
                texts.append(main_text(page, *known[name]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    templates = tables.stored(learn_templates(pages), "page-templates")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), tables.whole_text("html").alias("html"), host().alias("host"))
    schema = rows.select("page_id", "url").schema.add("text", "string")
    return rows.join(templates, "host", "left").mapInArrow(batches, schema)
