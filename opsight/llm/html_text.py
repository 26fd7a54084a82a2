"""Main text of web pages, found by agreement between the pages of a host.

A page's elements form paths of tag and class names with digits removed.
Each page votes for the container that holds its article: most of its text
outside menus, forms, notices, adverts and reader comments, with headlines
and leads that stand beside the body.  The votes are counted per host in
Spark, and every page is read again with its host's ranking, so that a short
or odd page follows the layout of the others.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast
from ..session import read_table, ship_package
from .tables import stored

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)(?:>|\Z)""", re.S)
NAME = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp noframes".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
OUTSIDE = frozenset("head nav header footer aside form button select menu dialog svg canvas audio video object".split())
NOISE = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
                  "consent gdpr notice notification alert newsletter subscribe signup paywall share sharing social related "
                  "recommended recommendations sidebar side widget menu nav navbar navigation breadcrumb breadcrumbs pagination "
                  "pager toolbar comment comments disqus reply replies respond discussion reactions footer header masthead "
                  "topbar popup modal overlay login search complementary contentinfo form".split())
#: Of these, words that longer class names inside an article also use for its own parts, as in "search-results".
SHARED = frozenset("ad alert banner discussion footer form header login menu notice notification promotion related reply "
                   "respond search side widget".split())
FRAME = frozenset("html body main article".split())
WHOLE = frozenset("main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a new one of the same group closes, up to the element that bounds the group.
CLOSES = {"li": ("li", "ul ol menu"), "p": ("p", "div section article main td th li blockquote body"),
          "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
          "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select")}
MOST = 0.8


class Element:
    """A container: its path, the element above, its text pieces in page order and its children.

    ``size`` is its amount of text, ``linked`` how much of that is in links,
    ``prose`` how many of its parts are text of an article, see ``_is_prose``.
    """

    __slots__ = ("tag", "path", "noise", "above", "parts", "children", "size", "linked", "prose")

    def __init__(self, tag: str, path: str, noise: bool, above: Element | None = None):
        self.tag, self.path, self.noise, self.above = tag, path, noise, above
        self.parts, self.children, self.size, self.linked, self.prose = [], [], 0, 0, (0, 0)


def _above_header(element: Element) -> Element:
    """For a place in the header of an article, the element that holds the header: its headlines belong there."""
    at = element
    while at.noise and at.tag != "header" and at.above:
        at = at.above
    if at.tag == "header" and not at.above.noise and any(e.tag in WHOLE for e in _all_above(at)):
        return at.above
    return element


def parse(page: str) -> Element:
    """The page's containers, without the text of noise."""
    top = Element("", "", False)
    stack, at, size = [top], 0, len(page)

    def text(upto: int) -> None:
        if upto > at and not stack[-1].noise:
            stack[-1].parts.append(html.unescape(page[at:upto]))

    while at < size:
        m = TAG.search(page, at)
        if not m:
            text(size)
            break
        text(m.start())
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
                if tag not in INLINE:
                    stack[-1].parts.append(" ")
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if tag in CLOSES:
            same, bounds = CLOSES[tag]
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in same.split():
                    del stack[depth:]
                    break
                if stack[depth].tag in bounds.split():
                    break
        parent = stack[-1]
        if tag not in INLINE:
            parent.parts.append(" ")
        if tag in VOID:
            continue
        names = {k.lower(): (a or b or c) for k, a, b, c in NAME.findall(m[3])} if m[3] else {}
        given = " ".join(names.values()).lower() if names else ""
        found = NOISE.intersection(re.findall("[a-z]+", given)) if given else ()
        if found and found <= SHARED and any(e.tag in WHOLE for e in stack):
            found = found.intersection(given.split())
        if tag in HEADINGS and parent.noise:
            parent = _above_header(parent)
        noise = parent.noise or tag in OUTSIDE or tag not in FRAME and bool(found) or bool(m[3] and HIDDEN.search(m[3]))
        kind = ".".join([tag, *sorted(re.sub(r"\d+", "", names.get("class", "")).lower().split())])
        child = Element(tag, f"{parent.path}/{kind}" if tag not in INLINE else parent.path, noise, parent)
        parent.parts.append(child)
        parent.children.append(child)
        if not m[3].endswith("/") or tag in FRAME:
            stack.append(child)
    return top


def words_of(element: Element) -> str:
    """Text below an element, white space collapsed."""
    out, todo = [], [element]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.noise:
            todo.extend(reversed(part.parts))
    return " ".join("".join(out).split())


def _is_prose(part: str | Element) -> tuple[bool, bool]:
    """Whether a part is a heading or not mostly links; and whether it is so without being a container."""
    if isinstance(part, str):
        return (any(map(str.isalnum, part)),) * 2
    if part.tag in HEADINGS:
        return (part.size > 0,) * 2
    prose = 2 * part.linked < part.size
    return prose, prose and (part.tag == "p" or part.tag in INLINE)


def _measure(top: Element) -> None:
    """Set every element's amounts of text."""
    order, todo = [], [top]
    while todo:
        element = todo.pop()
        order.append(element)
        todo.extend(element.children)
    for element in reversed(order):
        element.size = 0 if element.noise else sum(
            len(p.strip()) if isinstance(p, str) else p.size for p in element.parts)
        element.linked = element.size if element.tag == "a" else sum(c.linked for c in element.children)
        if not element.noise:
            element.prose = tuple(map(sum, zip((0, 0), *map(_is_prose, element.parts))))


def widened(element: Element) -> Element:
    """The outermost container that adds text to the element's own, or the element.

    Outside a whole article only headings, paragraphs and bare text count, not other containers.
    """
    best = at = element
    whole = False
    while at.above:
        whole = whole or at.tag in WHOLE
        if at.above.prose[whole] > _is_prose(at)[whole]:
            best = at.above
        at = at.above
    return best


def _all_above(element: Element) -> Iterator[Element]:
    while element := element.above:
        yield element


def best_container(top: Element) -> Element:
    """The container of the article in a measured page.

    It is the first article or main element with most of the page's text, or
    else the deepest container with most of it (paragraphs do not count as
    containers), widened by the text that stands beside it.
    """
    whole, at = top.size, top
    while at.tag not in WHOLE:
        inner = max((c for c in at.children if c.tag not in INLINE and c.tag not in ("p", "li", "h1", "h2", "pre", "td")),
                    key=lambda c: c.size, default=None)
        if inner is None or not inner.size or inner.size < MOST * whole:
            break
        at = inner
    return widened(at)


def vote(page: str | None) -> dict:
    """Path of the page's best container and the weight of its vote."""
    top = parse(page or "")
    _measure(top)
    best = best_container(top)
    return {"path": best.path, "weight": math.log1p(best.size)}


def main_text(page: str | None, ranking: list[str] | None) -> str:
    """Text of all elements with the first path of the ranking that the page has, or of its own best container.

    Text that stands beside those elements on this page is part of it.
    """
    top = parse(page or "")
    _measure(top)
    by_path, todo = {}, [top]
    while todo:
        element = todo.pop()
        if not element.noise and element.tag not in INLINE:
            by_path.setdefault(element.path, []).append(element)
        todo.extend(reversed(element.children))
    for path in ranking or []:
        if path and (found := [e for e in by_path.get(path, ()) if e.size]):
            wide = {id(e): e for e in map(widened, found)}
            return " ".join(words_of(e) for e in wide.values() if not any(id(a) in wide for a in _all_above(e)))
    return words_of(best_container(top))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with one more column: the page's main text, empty where there is none.

    A null page is empty.  Pages without a host in their URL share one ranking.
    """
    ship_package(pages.sparkSession)
    kind = pa.struct([("path", pa.string()), ("weight", pa.float64())])
    cast = F.arrow_udf(lambda rows: pa.array([vote(p) for p in rows.to_pylist()], kind), "path string, weight double")
    read = F.arrow_udf(lambda rows, rankings: pa.array(
        [main_text(p, r) for p, r in zip(rows.to_pylist(), rankings.to_pylist())], pa.string()), "string")
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1),
                              F.lit("")))
    votes = pages.select(host.alias("__host"), cast(F.col(page)).alias("v")).groupBy("__host", "v.path").agg(
        F.round(F.sum("v.weight"), 3).alias("votes"))
    ranked = votes.where("votes > 0").groupBy("__host").agg(F.transform(F.sort_array(F.collect_list(
        F.struct("votes", "path")), False), lambda v: v["path"]).alias("__ranking"))
    ranked = stored(ranked, "host-rankings")
    # One row for each host; below the checked size the pages themselves stay where they are.
    ranked = F.broadcast(ranked) if fits_broadcast(ranked) else ranked
    return pages.withColumn("__host", host).join(ranked, "__host", "left").withColumn(
        out, read(F.col(page), F.col("__ranking"))).drop("__host", "__ranking")


def page_main_text(spark, base: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
