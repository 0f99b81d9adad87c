"""Parse HTML pages into trees of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser
from typing import NamedTuple

import numpy

# Content hints derived from an element's markup. The strongest article hint takes precedence.
NO_CLAIM, NAMED_ARTICLE, MAIN, ARTICLE, NAMED_FURNITURE, FURNITURE = range(6)

# Block-level tags grouped by content kind; text leaves have kind 0.
_KINDS = (
    "",
    "body",
    "h1",
    "h2 h3 h4 h5 h6 summary legend",
    "p pre blockquote address figcaption caption",
    "li dt dd td th",
    "ul ol dl menu table thead tbody tfoot tr figure hgroup",
    "div section article main header footer nav aside form fieldset center details dialog search",
)
TEXT, ROOT, TITLE, HEADING, PARAGRAPH, ITEM, LIST, BOX = range(len(_KINDS))
_KIND_OF = {tag: kind for kind, tags in enumerate(_KINDS) for tag in tags.split()}

# Elements whose content is not rendered as text, and void elements, which have no end tag.
_NON_RENDERED_TAGS = {
    *(
        "script",
        "style",
        "title",
        "noscript",
        "template",
        "iframe",
        "object",
        "svg",
        "canvas",
    ),
    *(
        "video",
        "audio",
        "select",
        "datalist",
        "textarea",
        "button",
        "noframes",
        "noembed",
    ),
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class/id words that mark an element as main content or boilerplate.
_TAG_HINTS = {
    **dict.fromkeys(
        ("nav", "menu", "header", "footer", "aside", "dialog", "search"), FURNITURE
    ),
    **{"form": NAMED_FURNITURE, "article": ARTICLE, "main": MAIN},
}
_ROLE_HINTS = {
    **dict.fromkeys(
        ("navigation", "menu", "menubar", "banner", "contentinfo"), FURNITURE
    ),
    **dict.fromkeys(
        ("complementary", "search", "form", "dialog", "alertdialog"), FURNITURE
    ),
    **{"alert": FURNITURE, "article": ARTICLE, "main": MAIN},
}
_BOILERPLATE_WORDS = {
    *"nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar".split(),
    *"header masthead topbar footer foot copyright sidebar side aside widget rail".split(),
    *"related recommended trending popular share sharing social newsletter subscribe".split(),
    *"notice cookie cookies consent gdpr banner popup modal overlay login signup".split(),
    *"ad ads adsense advert adverts advertisement advertising promo sponsor sponsored".split(),
    *"comment comments commentlist reply replies respond discussion disqus".split(),
}
_ARTICLE_WORDS = {"article", "content", "main", "post", "entry", "story"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes that do not identify an element's role, and generic affixes to strip from names.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)-\S+|\S+-(?:open|closed|enabled)(?!\S))"
)
_NAME_AFFIX = re.compile(
    r"^(?:top|site|main|page)|(?:bar|box|slot|unit|area|list|wrap|wrapper)$"
)
# Headings that mark their container as boilerplate.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader |user )?comments?(?: \(\d+\))?|\d+ (?:repl(?:y|ies)|responses?)"
    r"|leave a (?:comment|reply)|(?:related|popular|recent|more) (?:articles|posts|stories)"
    r"|most (?:read|popular)|you m(?:ay|ight) also like|share this(?: \w+)?",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACES = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")


@dataclass(frozen=True)
class Forest:
    """The nodes of a batch of pages, in document order. Each page's root is its own parent.

    ``chars`` and ``link_chars`` are character counts for text leaves; ``blocks`` holds their text.
    """

    pages: numpy.ndarray
    parents: numpy.ndarray
    depths: numpy.ndarray
    kinds: numpy.ndarray
    claims: numpy.ndarray
    chars: numpy.ndarray
    link_chars: numpy.ndarray
    blocks: list[str]

    @cached_property
    def levels(self) -> list[numpy.ndarray]:
        """Indices of non-root nodes grouped by depth, shallowest first."""
        order = numpy.argsort(self.depths, kind="stable")
        return numpy.split(order, numpy.bincount(self.depths).cumsum())[1:-1]

    def gathered(self, values: numpy.ndarray) -> numpy.ndarray:
        """Return the sum of ``values`` over each node's subtree."""
        sums = values.astype(numpy.int64)
        for nodes in reversed(self.levels):
            numpy.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def inherited(self, flags: numpy.ndarray) -> numpy.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for nodes in self.levels:
            flags[nodes] |= flags[self.parents[nodes]]
        return flags

    def page_max(self, values: numpy.ndarray) -> numpy.ndarray:
        """Return, for each node, the maximum value on its page."""
        return numpy.maximum.reduceat(values, numpy.flatnonzero(self.depths == 0))[
            self.pages
        ]


class _Node(NamedTuple):
    page: int
    parent: int
    depth: int
    kind: int
    claim: int
    chars: int
    link_chars: int


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse HTML leniently, as browsers do: accept any text and tolerate missing end tags."""
    nodes: list[_Node] = []
    blocks: list[str] = []
    for page_index, html in enumerate(pages):
        builder = _ForestBuilder(page_index, nodes, blocks)
        # Treat marked sections as comments, as browsers do; some Python versions raise on them.
        builder.feed(html.replace("<![", "<! ["))
        builder.close()
    return Forest(*numpy.array(nodes, numpy.int64).reshape(-1, 7).T, blocks)


class _ForestBuilder(HTMLParser):
    """Parser that appends one page's nodes and text blocks to lists shared across pages."""

    def __init__(self, page_index: int, nodes: list[_Node], blocks: list[str]) -> None:
        super().__init__()
        self._page = page_index
        self._nodes = nodes
        self._blocks = blocks
        self._path = [len(nodes)]
        nodes.append(_Node(page_index, len(nodes), 0, ROOT, NO_CLAIM, 0, 0))
        # Stack of open elements as (tag, is_block, is_hidden).
        self._open: list[tuple[str, bool, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._hiding = 0
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._hiding:
                self._end_block()
            return
        if tag in _KIND_OF and not self._hiding:
            self._end_block()
            self._end_implied(tag)
        elif tag == "a" and self._open and self._open[-1][0] == "a":
            self._end("a")

        attributes = dict(attrs)
        is_hidden = tag in _NON_RENDERED_TAGS or "hidden" in attributes
        is_hidden = is_hidden or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        is_block = tag in _KIND_OF and not self._hiding
        self._open.append((tag, is_block, is_hidden))
        self._open_tags[tag] += 1
        self._hiding += is_hidden
        if is_block:
            self._add_node(
                _KIND_OF[tag], NO_CLAIM if is_hidden else self._claim(tag, attributes)
            )
            self._path.append(len(self._nodes) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end(tag)
        elif tag in ("p", "br") and not self._hiding:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._text.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()

    def _claim(self, tag: str, attributes: dict[str, str | None]) -> int:
        hint = _ROLE_HINTS.get(attributes.get("role")) or _TAG_HINTS.get(tag, NO_CLAIM)
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        words = {
            word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
        }
        words |= {_NAME_AFFIX.sub("", word) for word in words}
        if self._open_tags["article"]:
            # A header inside an article contains its title, so it is not boilerplate.
            hint = NO_CLAIM if tag == "header" else hint
            words.discard("header")
        if hint != FURNITURE and words & _BOILERPLATE_WORDS:
            return NAMED_FURNITURE
        return hint or (NAMED_ARTICLE if words & _ARTICLE_WORDS else NO_CLAIM)

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._end("p")
        sibling_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[other] for other in sibling_tags):
            tags = (other for other, _, _ in reversed(self._open))
            nearest = next(
                other for other in tags if other in sibling_tags or other in scope_tags
            )
            if nearest in sibling_tags:
                self._end(nearest)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag not in _KIND_OF and not self._hiding:
            self._end_inline(tag)
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_block, is_hidden = self._open.pop()
            if is_block:
                self._end_block()
                self._path.pop()
            self._open_tags[closed_tag] -= 1
            self._hiding -= is_hidden

    def _end_inline(self, tag: str) -> None:
        """Close only the inline element, so that a misnested end tag does not close any block."""
        indices = reversed(range(len(self._open)))
        del self._open[next(index for index in indices if self._open[index][0] == tag)]
        self._open_tags[tag] -= 1

    def _end_block(self) -> None:
        if not self._text:
            return
        text = _SPACES.sub(" ", "".join(self._text)).strip(" ")
        if _BOILERPLATE_HEADING.fullmatch(text):
            self._name_headed_box()
        if text.strip():
            self._add_node(TEXT, NO_CLAIM, len(text), min(self._link_chars, len(text)))
            self._blocks.append(text)
        self._text, self._link_chars = [], 0

    def _name_headed_box(self) -> None:
        """Mark a container with no hint as boilerplate if the open heading is its first child."""
        parent = len(self._nodes) - 2
        heading = len(self._nodes) - 1
        if (
            self._path[-2:] == [parent, heading]
            and self._nodes[heading].kind == HEADING
        ):
            if (
                self._nodes[parent].kind == BOX
                and self._nodes[parent].claim == NO_CLAIM
            ):
                self._nodes[parent] = self._nodes[parent]._replace(
                    claim=NAMED_FURNITURE
                )

    def _add_node(
        self, kind: int, hint: int, chars: int = 0, link_chars: int = 0
    ) -> None:
        parent, depth = self._path[-1], len(self._path)
        self._nodes.append(
            _Node(self._page, parent, depth, kind, hint, chars, link_chars)
        )
