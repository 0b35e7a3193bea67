"""Main text of web pages, with site templates removed.

A site repeats its menus, notices and adverts beside many different texts. Every block element is
hashed with what it contains, and Spark counts beside how many different contents each hash occurs on
its host. Elements that recur there are deleted, as are those whose tag or class says that they aren't
main text. An element that recurs only because its whole page or article is copied stands beside the
same content each time, so it stays. Articles themselves are never taken for templates.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chainsignals.llm.text import map_texts, read_corpus
from chainsignals.plans.workspace import materialize

#: Elements whose content is never text of a page.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg"}
#: Elements that aren't main text wherever they stand.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
#: Classes, ids and roles that say the same, as whole names.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "banner", "popup", "notice", "consent",
    "cookie", "cookies", "cookie-banner", "cookie-notice", "newsletter", "subscribe", "social", "share",
    "nav", "navigation", "navbar", "main-nav", "menu", "breadcrumb", "breadcrumbs", "sidebar",
    "header", "site-header", "footer", "site-footer", "comment", "comments", "disqus_thread",
    "related", "related-posts", "related-articles", "related-stories",
}
#: Names of elements that hold other pages' articles, such as teasers, and never the page's own.
TEASER_NAMES = {n for n in ASIDE_NAMES if n.startswith(("related", "comment"))} | {"sidebar", "sponsored", "popup"}
#: Elements that can be a site's template.
BOXES = {"div", "section", "ul", "ol", "dl", "table", "figure", "main", "article", *ASIDE}
#: Elements that hold the main text, where a page has them.
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_BLOCKS = HEADINGS | {
    "p", "li", "dt", "dd", "blockquote", "pre", "tr", "caption", "figcaption", "hr", "address", "details", "summary",
    "fieldset", "legend", "body", "html",
}
#: Inline elements that stand apart from what is beside them.
APART = {"br", "td", "th", "option"}
#: Elements nested deeper than this count as standing beside each other.
DEPTH = 300
#: Keys that the pages of one template are dealt to.
SPREAD = 32
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
#: One attribute, or the end of the tag. Only a quote after "=" starts a quoted value.
_ATTRIBUTE = re.compile(r"""[\s/]*+(?:(>)|([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|["'])?+)?+)""")
_CLOSES = {"p": TEXT_BLOCKS | BOXES, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


@dataclass
class Element:
    tag: str
    aside: bool = False
    #: Whether only a class, id or role says that it is an aside.
    named: bool = False
    #: An aside that can't be a wrapper of the whole page, as a form can.
    closed: bool = False
    parts: list[Element | str] = field(default_factory=list)
    holds_main: bool = False

    @property
    def dropped(self) -> bool:
        return self.aside and not self.holds_main


def scan_tags(html: str) -> Iterator[tuple[str, bool, str, set[str]]]:
    """The text before each tag, whether it is an end tag, its name, and its classes, ids and roles.

    The last text comes with an empty name. Tags end where they do in a browser, comments and the content of
    RAW elements are skipped, and what isn't complete at the end of the page counts as nothing. Every
    character is read a fixed number of times.
    """
    at, text = 0, []
    while (start := html.find("<", at)) >= 0:
        text.append(html[at:start])
        found = _TAG.match(html, start)
        if not found:
            if html.startswith(("<!--", "<!", "<?", "</"), start):
                comment = html.startswith("<!--", start)
                end = html.find("-->" if comment else ">", start + 2)
                at = end + (3 if comment else 1) if end >= 0 else len(html)
            else:
                text.append("<")
                at = start + 1
            continue
        names, at = set(), found.end()
        while (part := _ATTRIBUTE.match(html, at)) and not part[1] and part[3] not in ("'", '"'):
            if part[3] and part[2].lower() in ("class", "id", "role"):
                names.update(part[3].strip("\"'").lower().split())
            at = part.end()
        if not part or not part[1]:
            at = len(html)
            break
        at, tag = part.end(), found[2].lower()
        if tag not in RAW:
            yield "".join(text), bool(found[1]), tag, names
            text = []
        elif not found[1] and html[at - 2] != "/":
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*+>", re.I).search(html, at)
            at = end.end() if end else len(html)
    text.append(html[at:])
    yield "".join(text), False, "", set()


def parse(html: str) -> Element:
    """The page as a tree. Unclosed elements end with their parent, and stray end tags count as nothing."""
    root = Element("html")
    stack = [root]
    for text, closing, tag, names in scan_tags(html):
        if text:
            stack[-1].parts.append(text)
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag:
            while stack[-1].tag in _CLOSES and tag in _CLOSES[stack[-1].tag]:
                stack.pop()
            if tag in TEXT_BLOCKS | BOXES:  # inline elements don't reach into the next block
                while stack[-1].tag not in TEXT_BLOCKS | BOXES | {"td", "th"}:
                    stack.pop()
                while stack[-1].tag in _CLOSES and tag in _CLOSES[stack[-1].tag]:
                    stack.pop()
            if tag in MAIN:
                named = not {"comment", "comments"}.isdisjoint(names)
            else:
                named = tag not in ("html", "body", *ASIDE) and not ASIDE_NAMES.isdisjoint(names)
            aside = named or tag in ASIDE
            closed = aside and (tag in MAIN or tag in ASIDE - {"form"} or not TEASER_NAMES.isdisjoint(names))
            element = Element(tag, aside, named, closed)
            stack[-1].parts.append(element)
            if tag in MAIN and not aside and not any(above.closed for above in stack):
                for above in stack:
                    above.holds_main = True
            if tag not in VOID and len(stack) < DEPTH:
                stack.append(element)
    return root


def subtree_hashes(root: Element) -> dict[int, tuple[int, int]]:
    """Hashes of a page's possible templates by element id, each with the hash of the content around it.

    That is the innermost article or main element around it, or else the page. Elements that aren't
    main text by their tag or class don't count as content of those around them. White space counts
    only as a border between words.
    """
    found: dict[int, tuple[int, int]] = {}

    def visit(element: Element, beside: list[tuple[int, int]]) -> int:
        inner = [] if element is root or element.tag in MAIN else beside
        sums = [element.tag]
        for part in element.parts:
            if isinstance(part, str):
                sums.append(" ".join(part.split()))
            elif part.dropped:
                inner.append((id(part), visit(part, [])))
            else:
                sums.append(str(visit(part, inner)))
        value = xxh64_intdigest("\0".join(sums).encode("utf-8", "replace")) >> 1
        if inner is not beside:
            found.update((box, (own, value)) for box, own in inner)
        elif element.tag in BOXES and not element.holds_main and not element.dropped:
            beside.append((id(element), value))
        return value

    visit(root, [])
    return found


def main_text(root: Element, boxes: dict[int, tuple[int, int]], recurring: set[int]) -> str:
    """The blocks of the main text in page order, one to a line.

    Templates and asides are left out first. If articles or a main element hold more than half of the
    text that remains, the rest is left out too; otherwise all of it stays. Headings in an article's own header
    stay. White space in a block becomes one space. Where class names would leave no text, they don't count.
    """

    def collect(by_name: bool) -> list[tuple[bool, str]]:
        blocks: list[tuple[bool, str]] = []
        line: list[str] = []

        def end(inside: bool) -> None:
            if text := " ".join(unescape("".join(line)).split()):
                blocks.append((inside, text))
            line.clear()

        def walk(element: Element, outer: bool, headings: bool) -> None:
            if boxes.get(id(element), (None,))[0] in recurring:
                return
            if element.dropped and (by_name or not element.named):
                if element.tag != "header" or not outer:
                    return
                headings = True
            elif element.tag in HEADINGS:
                headings = False
            block = element.tag in TEXT_BLOCKS or element.tag in BOXES
            inside = outer or element.tag in MAIN
            if block:
                end(outer)
            elif element.tag in APART:
                line.append(" ")
            for part in element.parts:
                if not isinstance(part, str):
                    walk(part, inside, headings)
                elif not headings:
                    line.append(part)
            if block:
                end(inside)
            elif element.tag in APART:
                line.append(" ")

        walk(root, False, False)
        end(False)
        return blocks

    blocks = collect(by_name=True) or collect(by_name=False)
    within = sum(len(text) for inside, text in blocks if inside)
    only = 2 * within > sum(len(text) for _, text in blocks)
    return "\n".join(text for inside, text in blocks if inside or not only)


def page_boxes(pages: DataFrame) -> DataFrame:
    """Possible templates of ``pages`` (site, page, address, html): site, page, address and boxes (hash, around)."""

    def start() -> Callable[[bytes], tuple]:
        def boxes(html: bytes) -> tuple:
            found = sorted(set(subtree_hashes(parse(html.decode())).values()))
            return ([{"hash": own, "around": around} for own, around in found],)

        return boxes

    return map_texts(pages, "html", ["site", "page", "address"], "boxes array<struct<hash: long, around: long>>", start)


def site_templates(boxes: DataFrame, min_pages: int = 5) -> DataFrame:
    """Hashes of elements that recur on a host, as (site, hash), from `page_boxes`.

    An element recurs if it stands beside ``min_pages`` different contents at least, however large the
    host is. All captures of one address count as one. Counts are summed within tasks before they
    are shuffled, so a large host isn't gathered.
    """
    each = boxes.select("site", "address", F.inline("boxes"))
    # Rows without an address are told apart by their content.
    once = each.groupBy("site", "hash", F.coalesce("address", "around").alias("address")).agg(F.min("around").alias("around"))
    counts = once.groupBy("site", "hash").agg(F.count_distinct("around").alias("n"))
    return counts.where(F.col("n") >= min_pages).select("site", "hash")


def extract_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html) as page_id, url, text and n_chars.

    ``text`` is the main text, empty for a null or blank page. Pages without a url form a site of
    their own. Repeated rows stay. Each page gets only those templates of its host that it contains.
    """
    site = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    address = F.when(F.col("url") != "", F.xxhash64("url"))
    known = pages.select(
        "page_id", "url", "html", site.alias("site"), F.xxhash64("page_id", "url", "html").alias("page"), address.alias("address")
    )
    boxes = materialize(page_boxes(known))
    # A template of a whole host is one key for most of its pages, so each is spread over several.
    spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("deal")
    of_page = (
        boxes.select("site", "page", F.pmod("page", F.lit(SPREAD)).cast("int").alias("deal"), F.explode("boxes.hash").alias("hash"))
        .join(site_templates(boxes, min_pages).select("*", spread), ["site", "hash", "deal"])
        .groupBy("site", "page")
        .agg(F.collect_set("hash").alias("recurring"))
    )

    def start() -> Callable[..., tuple]:
        def text_of(html: bytes, recurring: list[int] | None) -> tuple:
            root = parse(html.decode())
            text = main_text(root, subtree_hashes(root) if recurring else {}, set(recurring or ()))
            return text, len(text)

        return text_of

    joined = known.join(of_page, ["site", "page"], "left")
    return map_texts(joined, "html", ["page_id", "url"], "text string, n_chars long", start, beside=["recurring"])


def page_texts(spark, root: str) -> DataFrame:
    """Main text of every page of a crawl."""
    return extract_text(read_corpus(spark, root, "pages"))
