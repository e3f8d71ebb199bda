"""Parse HTML into an outline: a DOM tree of block-level elements and the text blocks they contain."""

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

# Page layout elements.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "table tbody td tfoot thead tr".split()
)
# Other elements that start a text block.
_FLOW_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 legend li ol p pre summary th ul".split()
)
# Elements whose content is not readable text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Raw text elements, whose content is ignored and not parsed as markup.
_RAW_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")
# Void elements, which have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with optional end tags: tag -> (open tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Matches a comment, raw text element, tag or declaration, even if truncated at the end of the input. The standard
# library's parser is avoided because malformed markup can make it raise or take quadratic time.
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>{"|".join(_RAW_TAGS)})[\s>].*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# These references are not valid characters, and Python's int conversion raises on thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element(NamedTuple):
    """A DOM element. ``names`` holds the words of its id, class and role. ``parent`` is an earlier element's index."""

    tag: str
    names: str
    parent: int


class Block(NamedTuple):
    """Text directly inside an element. ``plain_chars`` is the number of characters outside links."""

    element: int
    text: str
    plain_chars: int


class Page(NamedTuple):
    """A parsed page. Both lists are in document order, and the first element is the root."""

    elements: list[Element]
    blocks: list[Block]

    def pack(self) -> bytes:
        return zlib.compress(
            json.dumps(self, ensure_ascii=False, separators=",:").encode(), 1
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "Page":
        elements, blocks = json.loads(zlib.decompress(packed))
        return cls(
            [Element(*element) for element in elements],
            [Block(*block) for block in blocks],
        )


def parse_outline(html: str) -> Page:
    """Parse HTML into a ``Page``. Never raises: missing and unmatched end tags are handled much as in a browser."""
    builder, pos = _OutlineBuilder(), 0
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        if markup["end"]:
            builder.end_tag(markup["tag"].lower())
        elif markup["tag"]:
            builder.start_tag(markup["tag"].lower(), markup["attributes"])
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.page


class _OpenTagStack:
    """A stack of open tags with constant-time lookup of a tag's innermost occurrence."""

    def __init__(self):
        self._tags: list[str] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def __len__(self) -> int:
        return len(self._tags)

    def push(self, tag: str) -> None:
        self._tags.append(tag)
        self._depths[tag].append(len(self._tags))

    def depth_of(self, tags: Iterable[str]) -> int:
        """Return the 1-based depth of the innermost open tag in ``tags``, or 0 if none is open."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def close_from(self, depth: int) -> None:
        while len(self._tags) >= depth:
            self._depths[self._tags.pop()].pop()


class _OutlineBuilder:
    def __init__(self):
        self.page = Page([Element("body", "", -1)], [])
        self._open = _OpenTagStack()
        # Indices of the root and the open elements, ordered by depth.
        self._path = [0]
        self._muted = _OpenTagStack()
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attrs)}
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
        is_empty = tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and (self._muted or tag in _IGNORED_TAGS)
        )
        if is_empty or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._muted:
                self.end_block()
        elif self._muted or tag in _IGNORED_TAGS:
            self._muted.push(tag)
        elif tag in LAYOUT_TAGS or tag in _FLOW_TAGS:
            names = " ".join(attrs.get(name, "") for name in ("id", "class", "role"))
            self._begin(
                tag,
                " ".join(_NAME_WORDS.findall(names)).lower()
                + (" hidden" if is_hidden else ""),
            )
        elif is_hidden:
            self._muted.push(tag)
        elif tag == "a":
            self._in_link = "href" in attrs

    def end_tag(self, tag: str) -> None:
        if self._muted and (depth := self._muted.depth_of([tag])):
            self._muted.close_from(depth)
        elif tag == "a":
            self._in_link = False
        elif tag in LAYOUT_TAGS or tag in _FLOW_TAGS:
            self.end_block()
            if self._close({tag}, {"table"} - {tag}):
                self._muted.close_from(1)
                self._in_link = False

    def add_text(self, escaped: str) -> None:
        if escaped and not self._muted:
            text = unescape(_OVERSIZED_CHAR_REFERENCE.sub("&#xFFFD", escaped))
            self._parts.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(
                Block(self._path[-1], text, max(len(text) - self._link_chars, 0))
            )
        self._parts, self._link_chars = [], 0

    def _begin(self, tag: str, names: str) -> None:
        self.end_block()
        if self.page.elements[self._path[-1]].tag == "p":
            self._close({"p"}, set())
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        self.page.elements.append(Element(tag, names, self._path[-1]))
        self._open.push(tag)
        self._path.append(len(self.page.elements) - 1)

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is nested deeper."""
        depth = self._open.depth_of(tags)
        if depth <= self._open.depth_of(boundary_tags):
            return False
        self._open.close_from(depth)
        del self._path[depth:]
        return True
