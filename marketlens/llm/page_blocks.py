"""The text blocks of a web page, each with the path of containers that it stands in.

Reads HTML as it is found: unclosed paragraphs, missing or stray end tags, pages that break off. A path names the tags
and classes of the open containers without digits, so that the pages of a site which come from one template share it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

TAG = r"(/?)([a-zA-Z][^\s/>]*)"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?/][^a-zA-Z>][^>]*(?:>|\Z)|<{TAG}((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<{TAG}([^>]*)(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

RAW = {name: re.compile(rf"</{name}\b", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "iframe", "noscript", "template", "svg")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_BLOCKS = HEADINGS | {"p", "li", "dt", "dd", "pre", "blockquote", "figcaption", "caption", "td", "th", "tr", "address", "summary"}
CONTAINERS = {"body", "main", "article", "section", "div", "header", "ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "figure", "details", "center"}
DROPPED = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video"}
BLOCKS = TEXT_BLOCKS | CONTAINERS | DROPPED

#: An open element of the first kind ends where one of the second starts, unless one of the third lies between.
IMPLIED_ENDS = [
    ({"p"}, BLOCKS | {"hr"}, (BLOCKS - {"p"})),
    (HEADINGS, HEADINGS, BLOCKS - HEADINGS),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    ({"tr"}, {"tr", "tbody", "tfoot"}, {"table"}),
]

#: Words in a class, id or role that mark parts which don't belong to an article.
OTHER_PARTS = set(
    "ad ads adsense advert advertisement adverts advertising aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pagination pager popup promo promotion recommended related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Whole class names of an article's own containers, which stay whatever else they are called.
OWN_PARTS = {"article", "content", "entry", "main", "post", "story"}
#: Steps beyond this depth aren't told apart.
DEPTH = 64


@dataclass
class Element:
    tag: str
    path: tuple[str, ...]
    dropped: bool
    headings_only: bool


@dataclass
class Block:
    """Text between two block boundaries, and how much of it is links."""

    path: tuple[str, ...]
    tag: str
    text: str
    linked: int


@dataclass
class Page:
    """Open elements and finished blocks while a page is read."""

    open: list[Element] = field(default_factory=lambda: [Element("", (), False, False)])
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            holder = next((x for x in reversed(self.open) if x.tag in BLOCKS), self.open[0])
            self.blocks.append(Block(holder.path, holder.tag, text, self.linked))
        self.parts, self.linked = [], 0

    def close(self, depth: int) -> None:
        """Closes the elements from place `depth` on."""
        if any(x.tag in BLOCKS for x in self.open[depth:]):
            self.finish_block()
        del self.open[depth:]

    def start(self, tag: str, attributes: str) -> None:
        for ending, starting, between in IMPLIED_ENDS:
            if tag in starting:
                for depth in range(len(self.open) - 1, 0, -1):
                    if self.open[depth].tag in ending:
                        self.close(depth)
                        break
                    if self.open[depth].tag in between:
                        break
        if tag in BLOCKS or tag == "hr":
            self.finish_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        parent = self.open[-1]
        found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        classes = found.get("class", "").split()
        names = [*classes, found.get("id", ""), found.get("role", "")]
        words = [[word.lower() for word in WORD.findall(name)] for name in names]
        other = tag != "body" and OWN_PARTS.isdisjoint(classes) and any(w[0] not in ("has", "no", "with", "without") and not OTHER_PARTS.isdisjoint(w) for w in words if w)
        heads = tag == "header" or tag not in HEADINGS and any("header" in w for w in words)
        inside = any(x.tag in ("article", "main") for x in self.open) if heads else True
        hidden = "display:none" in found.get("style", "").replace(" ", "")
        path = parent.path
        if tag in CONTAINERS and len(path) < DEPTH:
            general = sorted({re.sub(r"\d+", "", name) for name in classes})
            path = (*path, ".".join([tag, *general]))
        dropped = parent.dropped or tag in DROPPED or other or hidden or not inside
        self.open.append(Element(tag, path, dropped, tag not in HEADINGS and (heads or parent.headings_only)))

    def end(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close(depth)
                return
            if tag not in BLOCKS and self.open[depth].tag in BLOCKS:
                return

    def say(self, text: str) -> None:
        holder = self.open[-1]
        if holder.dropped or holder.headings_only and not any(x.tag in HEADINGS for x in self.open):
            return
        text = html.unescape(text)
        self.parts.append(text)
        if any(x.tag == "a" for x in self.open[-4:]):
            self.linked += len(text)


def page_blocks(source: str) -> list[Block]:
    """Blocks of a page in their order, without scripts, styles, menus, footers, forms, notices, adverts and comments."""
    page, place = Page(), 0
    while found := MARKUP.search(source, place):
        if found.start() > place:
            page.say(source[place : found.start()])
        place = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        tag = (tag or "").lower()
        if tag in RAW and not closing:
            end = RAW[tag].search(source, place)
            place = end.start() if end else len(source)
        elif tag and tag not in RAW and tag not in ("html", "head"):
            page.end(tag) if closing else page.start(tag, attributes)
    page.say(source[place:])
    page.close(1)
    page.finish_block()
    return page.blocks
