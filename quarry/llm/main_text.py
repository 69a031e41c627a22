"""Main text of web pages by a minimum cut.

A page is read as a row of text blocks, each with the elements around it. A
linear classifier says how strongly a block looks like article text or like
boilerplate; that is its capacity to the source or to the sink. Neighbouring
blocks, and blocks under one element, are tied by edges whose capacity grows with
their closeness in the document tree. The minimum cut separates the two kinds so
that the classifier's costs and the cut ties are least together.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import read_table, ship_package

#: Elements whose content is never shown as text.
RAW = {"script", "style", "noscript", "template", "iframe", "object", "svg", "math", "title", "textarea", "xmp", "noembed", "noframes"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a start tag of the same kind ends.
UNNESTED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

BOILERPLATE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset"}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog", "menu", "menubar"}
_BOILERPLATE = (
    r"(?:ads?|advert[^\W_]*|sponsor[^\W_]*|promo[^\W_]*|banner|menu|nav[^\W_]*|breadcrumbs?|sidebar|footer|header|cookies?|consent|"
    r"notices?|popup|modal|overlay|comments?|replies|respond|disqus|share|sharing|social|related|recommend[^\W_]*|newsletter|"
    r"subscribe|login|signup|widget|toolbar|pagination|copyright|legal)"
)
#: Words that say where such a part stands, and words for what it consists of.
_PLACE = r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|sticky|fixed|mobile|user|reader|post|article|entry|blog|google|div|js)"
_PIECE = (
    r"(?:areas?|bars?|blocks?|body|box|buttons?|columns?|containers?|content|form|icons?|inner|items?|links?|lists?|media|message|outer|panel|"
    r"posts?|articles?|stories|section|slots?|text|thread|title|units?|widgets?|wrap|wrapper|\d[^\W_]*)"
)
#: Whole names made of such words. Others only mention a part, as has-sidebar and comments-open do.
BOILERPLATE_NAMES = re.compile(
    rf"(?:^|(?<=\s))(?:{_PLACE}[_-]+)*+{_BOILERPLATE}(?=[\s_-]|$)(?:[_-]+(?:{_BOILERPLATE}|{_PLACE}|{_PIECE})(?=[\s_-]|$))*+(?=\s|$)",
    re.IGNORECASE,
)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|text|body)(?=$|[\s_-])", re.IGNORECASE)

#: Classifier weights: within boilerplate, within content, per link share, per log length, heading, constant.
IN_BOILERPLATE, IN_CONTENT, LINKS, LENGTH, HEADING, CONSTANT = -12.0, 6.0, -4.0, 0.8, 0.5, -2.6
#: Capacity between neighbours, and what each step apart in the tree takes from it.
TIE, APART = 1.2, 0.6

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Element(NamedTuple):
    """An open element that isn't inline, with what it takes over from those around it."""

    tag: str
    around: Element | None
    depth: int
    #: Whether it or any element around it is boilerplate, content or a heading.
    in_boilerplate: bool
    in_content: bool
    in_heading: bool
    #: Whether the innermost marked element is content and not boilerplate.
    content_inside: bool


class Block(NamedTuple):
    text: str
    linked: int
    inside: Element | None


class OpenElements:
    """The elements open at a place of a page. All questions are answered without going through them."""

    def __init__(self):
        self._stack: list[tuple[str, str, Element | None]] = []
        self._open: Counter[str] = Counter()

    @property
    def innermost(self) -> Element | None:
        return self._stack[-1][2] if self._stack else None

    def __contains__(self, tag: str) -> bool:
        return self._open[tag] > 0

    def push(self, tag: str, attributes: str) -> None:
        around = self.innermost
        self._stack.append((tag, attributes, around if tag in INLINE else _element(tag, attributes, around)))
        self._open[tag] += 1

    def close(self, tag: str) -> list[tuple[str, str]]:
        """Close the last ``tag`` and all within it; returns the latter."""
        within = []
        while True:
            name, attributes, _ = self._stack.pop()
            self._open[name] -= 1
            if name == tag:
                return within[::-1]
            within.append((name, attributes))


def _element(tag: str, attributes: str, around: Element | None) -> Element:
    names, role = "", ""
    if attributes:
        for kind, *values in _NAMED.findall(attributes):
            value = next((v for v in values if v), "")
            role, names = (value.lower(), names) if kind.lower() == "role" else (role, f"{names} {value}")
    if tag in ("html", "body"):  # their class names describe the page, not a part of it
        names = ""
    others, named = BOILERPLATE_NAMES.subn("", names) if names else ("", 0)
    article = tag in CONTENT_TAGS or role in ("main", "article")
    # A name can't make an article boilerplate. But a comment that is one gets no credit for it either.
    boilerplate = tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or (bool(named) and not article)
    content = (article and not named) or bool(CONTENT_NAMES.search(others))
    return Element(
        tag,
        around,
        around.depth + 1 if around else 1,
        boilerplate or bool(around and around.in_boilerplate),
        content or bool(around and around.in_content),
        tag in HEADINGS or bool(around and around.in_heading),
        content and not boilerplate if content or boilerplate else bool(around and around.content_inside),
    )


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order; unclosed, misnested and cut-off tags are tolerated."""
    found: list[Block] = []
    elements = OpenElements()
    parts: list[str] = []
    linked = at = 0
    in_body = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, elements.innermost))
        parts.clear()
        linked = 0

    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            start = len(page)
        if start > at:
            parts.append(page[at:start])
            linked += (start - at) * ("a" in elements)
        if start == len(page):
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        match = _TAG.match(page, start)
        if not match:
            if page[start + 1 : start + 2] in ("!", "?", "/") or page[start + 1 : start + 2].isalpha():
                end = page.find(">", start)
                at = end + 1 if end >= 0 else len(page)
            else:
                parts.append("<")
                at = start + 1
            continue
        at, ends, tag = match.end(), match[1], match[2].lower()
        if tag not in INLINE:
            close()
        if ends:
            if tag in elements:
                elements.close(tag)
        elif tag in RAW:
            if not match[3].endswith("/") or tag not in ("svg", "math"):
                end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif tag not in VOID and not (in_body and tag in ("head", "body")):
            if tag in UNNESTED and elements.innermost and elements.innermost.tag == tag:
                elements.close(tag)
            elif tag == "body":
                in_body = True
                while "head" in elements:  # its end tag may be missing
                    for within in elements.close("head"):
                        elements.push(*within)
            elements.push(tag, match[3])
    close()
    return found


def lean(block: Block) -> float:
    """Positive for article text, negative for boilerplate."""
    chars, inside = len(block.text), block.inside
    score = CONSTANT + LENGTH * min(chars, 400).bit_length() + LINKS * min(1.0, block.linked / chars)
    if not inside:
        return score
    score += HEADING * inside.in_heading
    if inside.in_boilerplate and not inside.content_inside:
        return score + IN_BOILERPLATE
    return score + IN_CONTENT * inside.in_content


def steps_apart(a: Element | None, b: Element | None) -> int:
    """Steps from one element to another in the document tree."""
    steps = 0
    while a is not b:
        if b is None or (a is not None and a.depth >= b.depth):
            a = a.around
        else:
            b = b.around
        steps += 1
    return steps


def ties(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours, and from each block to the last one under the same element."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        around = id(block.inside.around) if block.inside else None
        for j in {i - 1, last.get(around, i - 1)} - {-1}:
            edges.append((j, i, TIE * APART ** max(0, steps_apart(blocks[j].inside, block.inside) - 2)))
        last[around] = i
    return edges


def minimum_cut(leans: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source's side of a minimum cut.

    A node whose own lean outweighs all its ties is on that side in some minimum
    cut, so it is settled beforehand and its ties lean on its neighbours. Shortest
    augmenting paths do the rest.
    """
    strength = [0.0] * len(leans)
    for a, b, capacity in edges:
        strength[a] += capacity
        strength[b] += capacity
    side = [x > 0 if abs(x) >= s else None for x, s in zip(leans, strength, strict=True)]
    pull = {i: x for i, x in enumerate(leans) if side[i] is None}
    room: dict[int, dict[int, float]] = {i: {} for i in pull}
    for a, b, capacity in edges:
        for i, j in ((a, b), (b, a)):
            if i in pull and j in pull:
                room[i][j] = room[i].get(j, 0.0) + capacity
            elif i in pull:
                pull[i] += capacity if side[j] else -capacity
    while True:
        came = {i: i for i, x in pull.items() if x > 1e-9}
        waiting, end = deque(came), None
        while waiting and end is None:
            i = waiting.popleft()
            for j, capacity in room[i].items():
                if capacity > 1e-9 and j not in came:
                    came[j] = i
                    waiting.append(j)
                    if pull[j] < -1e-9:
                        end = j
                        break
        if end is None:
            return [i in came if s is None else s for i, s in enumerate(side)]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        path.reverse()
        flow = min(pull[path[0]], -pull[end], *(room[a][b] for a, b in zip(path, path[1:], strict=False)))
        pull[path[0]] -= flow
        pull[end] += flow
        for a, b in zip(path, path[1:], strict=False):
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow


def main_text(page: str | None) -> str:
    """The page's article text, blocks joined by a space; empty for null, empty and textless pages."""
    blocks = blocks_of(page or "")
    kept = minimum_cut([lean(b) for b in blocks], ties(blocks))
    return " ".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())


def main_text_column(page: str = "html") -> Column:
    """Column expression for the main text of a column of pages."""
    return F.arrow_udf(_extract, "string").asNondeterministic()(F.col(page).cast("string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages`` with its number of characters."""
    ship_package(spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text_column().alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
