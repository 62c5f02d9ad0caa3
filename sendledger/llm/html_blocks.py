"""Parse a web page into leaf blocks: runs of visible text between block-level tags, with their ancestors."""

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start a new text block, and elements whose content is not rendered as page text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICITLY_CLOSED_TAGS["tr"] = ("td", "th", "tr")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``names`` concatenates its id, classes and role, plus ``hidden`` for hidden elements."""

    tag: str
    names: str
    parent: "Element | None"


class Block(NamedTuple):
    """A run of text with whitespace collapsed, its number of link characters, and its enclosing element."""

    text: str
    link_chars: int
    element: Element


class Page(NamedTuple):
    """A parsed page: its title, its elements (parents before children) and its blocks in document order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any text as HTML. Unclosed elements end with their parent, and unmatched end tags only end a block."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return Page(" ".join("".join(parser.title).split()), parser.elements, parser.blocks)


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._current = Element("html", "", None)
        self.title, self.elements, self.blocks = [], [self._current], []
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._unseen, self._in_link = None, False

    def handle_starttag(self, tag, attrs):
        if self._unseen and tag != "body":
            return
        self._unseen = tag if tag in NON_TEXT_TAGS else None
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                self._close_current()
            self._current = Element(
                tag, _extract_attribute_hints(attrs) if attrs else "", self._current
            )
            self.elements.append(self._current)
            self._open[tag] += 1
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in ("br", "hr"):
            self._pieces.append(" ")

    def handle_endtag(self, tag):
        if self._unseen:
            self._unseen = None if tag == self._unseen else self._unseen
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            self._in_link = False
            while self._open[tag] and self._close_current() != tag:
                pass

    def handle_data(self, data):
        if not self._unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
        elif self._unseen == "title":
            self.title.append(data)

    def parse_marked_section(self, i, report=1):
        # Browsers treat ``<![...>`` as a comment, whereas the base class raises an error for most such sections.
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._current)
            )
        self._pieces, self._link_chars = [], 0

    def _close_current(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _extract_attribute_hints(attrs: list[tuple[str, str | None]]) -> str:
    attributes = {name: value or "" for name, value in attrs}
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return " ".join(
        [
            *(
                attributes[name]
                for name in ("id", "class", "role")
                if name in attributes
            ),
            *["hidden"] * is_hidden,
        ]
    )
