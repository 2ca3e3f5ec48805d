"""Parse a web page into a simplified DOM tree and its text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Node roles inferred from the page's markup. FURNITURE marks boilerplate.
PLAIN, ARTICLE, BESIDE_ARTICLE, FURNITURE = range(4)

# Elements that start a text block. Matching siblings in the first set share a node.
_TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption tr th".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset table td address center "
    "details summary dialog menu".split()
)
# Form controls and media, which appear inside a block but contribute no text.
_WIDGET_TAGS = frozenset("button select label svg object audio video canvas".split())
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("header footer nav aside form dialog menu".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination header masthead footer contentinfo copyright sidebar "
    "complementary related widget share sharing social newsletter subscribe notice cookie cookies "
    "consent popup modal comment comments replies hidden".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
        |(/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)>?
        |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{64,};?")


@dataclass(eq=False)
class Branch:
    """A tree node: one element, or a group of matching text elements under the same parent.

    ``step`` is its path segment from the parent, which is stable across a site's pages. ``style``
    lists its children's segments in order, and ``n_chars`` is the text length of its subtree.
    """

    number: int
    parent: Branch | None
    tag: str
    step: str
    role: int = PLAIN
    n_chars: int = 0
    style: list[str] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: ``branches``, parents first, and ``blocks`` of (node, text, link length)."""

    branches: list[Branch]
    blocks: list[tuple[int, str, int]]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating missing and unmatched end tags as a browser does."""
    layout, blocks = _LayoutBuilder(), []
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    text_buffer = [parts[0]]
    n_link_chars = 0
    in_link = False
    widget_depth = 0

    tags = zip(parts[2::5], parts[3::5], parts[4::5], parts[5::5])
    for closing, tag, attributes, text in (*tags, ("", "br", "", "")):
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in _WIDGET_TAGS and not attributes.endswith("/"):
            widget_depth = max(0, widget_depth - 1) if closing else widget_depth + 1
        elif tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS or tag in ("br", "hr"):
            if text_buffer and (block := _block_text(text_buffer)):
                blocks.append(
                    (layout.path[-1].number, block, min(n_link_chars, len(block)))
                )
            text_buffer, n_link_chars = [], 0
            if closing:
                in_link, widget_depth = False, 0
                layout.close(tag)
            elif tag not in ("br", "hr"):
                layout.open(tag, _attribute_keywords(attributes) if attributes else [])
        if text and not widget_depth:
            text_buffer.append(text)
            n_link_chars += in_link * len(text)
    page = Page(list(layout.branches.values()), blocks)
    _assign_roles(page)
    return page


class _LayoutBuilder:
    """Builds the tree: ``branches`` keyed by (parent, step), and a ``path`` stack of open nodes."""

    def __init__(self) -> None:
        self.path = [Branch(0, None, "", "")]
        self.branches = {(None, ""): self.path[0]}
        self._n_siblings = Counter()
        self._n_open = Counter()

    def open(self, tag: str, keywords: list[str]) -> None:
        while self.path[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self.close(self.path[-1].tag)
        parent = self.path[-1]
        step = ".".join([tag, *keywords])
        if tag in _CONTAINER_TAGS:
            self._n_siblings[parent, step] += 1
            step = f"{step}#{self._n_siblings[parent, step]}"
        if (parent, step) not in self.branches:
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(keywords)
            )
            role = FURNITURE if is_boilerplate else PLAIN
            self.branches[parent, step] = Branch(
                len(self.branches), parent, tag, step, role
            )
        parent.style.append(step)
        self.path.append(self.branches[parent, step])
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self.path.pop().tag
            self._n_open[closed_tag] -= 1


def _block_text(fragments: list[str]) -> str:
    decoded = [
        unescape(_OVERLONG_CHAR_REF.sub("\ufffd", s)) if "&" in s else s
        for s in fragments
    ]
    return " ".join("".join(decoded).split())


def _attribute_keywords(attributes: str) -> list[str]:
    """Extract keywords from an element's class, id and role, adding "hidden" if it is hidden."""
    keywords = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            keywords += [word.lower() for word in _NAME_WORD.findall(value)]
        elif name == "hidden" or (name == "style" and _DISPLAY_NONE.search(value)):
            keywords.append("hidden")
    return keywords


def _assign_roles(page: Page) -> None:
    """Propagate roles down the tree, ignoring boilerplate hints on nodes that wrap the article."""
    root, *nodes = page.branches
    for node_index, text, _ in page.blocks:
        page.branches[node_index].n_chars += len(text)
    contains_h1, contains_main = set(), set()
    for node in reversed(nodes):
        node.parent.n_chars += node.n_chars
        if node.tag == "h1" or node in contains_h1:
            contains_h1 |= {node, node.parent}
        if node.tag == "main" or node in contains_main:
            contains_main |= {node, node.parent}

    article_roots = []
    for node in nodes:
        is_wrapper = node in contains_main or (
            node in contains_h1 and 2 * node.n_chars > root.n_chars
        )
        is_article_header = node in contains_h1 and node.parent.role == ARTICLE
        if node.role != FURNITURE or is_wrapper or is_article_header:
            node.role = node.parent.role
        if node.role == PLAIN and node.tag in ("article", "main"):
            node.role = ARTICLE
            article_roots.append(node)
    if len(article_roots) == 1:
        for node in page.branches:
            if node.role == PLAIN and (
                node.tag != "h1" or article_roots[0] in contains_h1
            ):
                node.role = BESIDE_ARTICLE
