"""Main text of web pages by scoring the containers in their element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style noscript template svg math iframe object select textarea button form nav aside footer dialog menu".split())
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark output q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements whose text is a paragraph of the element around them.
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr caption figcaption figure summary ul ol dl table tbody thead".split())
#: An open element that a new one of the same kind ends, unless one of these lies between.
ENDS_ITSELF = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
#: Words for parts that do not belong to the article. A class, id or role means such a part if it
#: consists of these words and of words for places and boxes: ``cookie-notice`` does, ``share-price`` does not.
ASIDE = set("""ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie cookies consent disqus footer gdpr menu nav navbar navigation newsletter notice notices pagination
    pager replies reply signup sponsor sponsored subscribe""".split())
#: The same, but page builders also name boxes so that hold the article itself.
PERHAPS_ASIDE = set("banner modal popup promo promoted related share sharing sidebar social toolbar widget".split())
BOXES = set("""area article bar block body bottom box center column container content entry footer form group header inner item
    left list main outer page panel post reader right row section site thread title top user wrap wrapper""".split())
LONG_PARAGRAPH = 25


def set_aside(names: str) -> int:
    """2 if a class, id or role marks a part that is no article, 1 if it may, 0 if not."""
    most = 0
    for name in names.lower().split():
        words = {w for w in re.split(r"[^a-z]+", name) if w} - BOXES
        if words and words <= ASIDE | PERHAPS_ASIDE:
            most = max(most, 1 + (not words.isdisjoint(ASIDE)))
    return most


class Element:
    """An element with its children and texts in page order, and its points as a container."""

    __slots__ = ("tag", "parent", "parts", "aside", "score", "size", "linked", "kept")

    def __init__(self, tag: str, parent: Element | None, aside: int) -> None:
        self.tag, self.parent, self.parts, self.aside = tag, parent, [], aside
        self.score, self.size, self.linked, self.kept = 0.0, 0, 0, False


class Tree(HTMLParser):
    """Builds elements from markup, tags left open or closed twice included."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, 0)
        self.elements = [self.root]  # each after its parent
        self.open: Counter[str] = Counter()

    def leave(self, element: Element) -> None:
        """Close ``element`` and all that is open in it."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def close_open(self, tag: str, until: set[str]) -> None:
        """Leave the nearest open ``tag`` element, unless one of ``until`` is nearer."""
        element = self.at
        while self.open[tag] and element.parent and element.tag not in until:
            if element.tag == tag:
                return self.leave(element)
            element = element.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.close_open("p", {"td", "th", "li", "div", "section", "article", "main", "blockquote"})
        if tag in ENDS_ITSELF:
            self.close_open(tag, ENDS_ITSELF[tag])
        aside = set_aside(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))) if attrs else 0
        # A header outside the article is the page's own.
        if tag in UNSEEN or any(k == "hidden" for k, _ in attrs) or tag == "header" and not self.open["article"] + self.open["main"]:
            aside = 3
        element = Element(tag, self.at, aside)
        self.at.parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open[tag] += 1
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("html", "body"):
            self.leave(self.at)

    def handle_endtag(self, tag: str) -> None:
        element = self.at
        while self.open[tag] and element.parent and element.tag != tag:
            if tag in INLINE and element.tag not in INLINE:
                return
            element = element.parent
        if self.open[tag] and element.parent:
            self.leave(element)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def blocks(root: Element, hidden: int) -> list[tuple[Element, str, int]]:
    """Texts between block boundaries in page order: their element, the text, characters in links.

    Elements set aside to the degree ``hidden`` or more are left out.
    """
    out, pieces, linked, owner = [], [], 0, root

    def end() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            out.append((owner, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    todo: list[tuple[Element | str | None, Element, bool]] = [(root, root, False)]
    while todo:
        part, block, link = todo.pop()
        if part is None:  # the end of a block element
            end()
            owner = block
        elif isinstance(part, str):
            pieces.append(part)
            linked += len(part) if link else 0
        elif part.tag in INLINE and part.aside < hidden:
            if part.tag == "br":
                pieces.append(" ")
            todo += [(p, block, link or part.tag == "a") for p in reversed(part.parts)]
        elif part.aside < hidden:
            end()
            owner = part
            todo.append((None, block, link))
            todo += [(p, part, link) for p in reversed(part.parts)]
        elif part.tag not in INLINE and part.tag not in ("script", "style", "template"):
            end()
    end()
    return out


def best_container(elements: list[Element], found: list[tuple[Element, str, int]]) -> Element | None:
    """The container with the most points for its paragraphs; None if there is no text.

    A paragraph gives a point if it is long, one for each comma and one for each hundred
    characters up to three. Its container gets them all, the next one half, the one after that a
    quarter, and so on. The more of a container's text lies in links, the less its points count.
    """
    for e in elements:
        e.score, e.size, e.linked = 0.0, 0, 0
    for element, text, linked in found:
        element.score += (len(text) >= LONG_PARAGRAPH) + text.count(",") + min(len(text) / 100, 3)
        element.size += len(text)
        element.linked += linked
    for e in reversed(elements[1:]):  # from the leaves up
        e.parent.score += e.score if e.tag in PARAGRAPHS or e.tag in INLINE else e.score / 2
        e.parent.size += e.size
        e.parent.linked += e.linked
    containers = [e for e in elements if e.size and e.tag not in PARAGRAPHS and e.tag not in INLINE]
    return max(containers, key=lambda e: e.score * (1 - e.linked / e.size), default=None)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    The best container stays, with those siblings and texts beside it that are not mostly links;
    if it belongs to an article element, that is the whole article. So do first-rank headings, which may stand
    apart. Parts whose name may or may not set them aside count only if there is no long paragraph elsewhere.
    """
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    found = blocks(tree.root, 1)
    if any(e.aside == 1 for e in tree.elements) and not any(len(text) >= LONG_PARAGRAPH for _, text, _ in found):
        found = blocks(tree.root, 2)
    best = best_container(tree.elements, found)
    if best is None:
        return ""
    above = best
    while above.parent and above.tag not in ("article", "main"):
        above = above.parent
    beside = None
    if above.parent:
        best = above
    elif best.parent:
        beside = best.parent
        for part in beside.parts:
            if isinstance(part, Element):
                part.kept = part.linked * 2 < part.size
    best.kept = True
    for e in tree.elements[1:]:  # parents first
        e.kept = e.kept or e.parent.kept or e.tag == "h1"
    return "\n\n".join(text for element, text, linked in found if element.kept or element is beside and linked * 2 < len(text))


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url and text, one row per input row.

    Null and empty pages, and pages without text outside menus, notices, forms and the
    like, have an empty text. Character references are decoded and white space inside a
    block is one space. Repeated rows are treated alike; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
