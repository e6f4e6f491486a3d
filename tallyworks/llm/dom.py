"""Parse HTML, including malformed markup, into a flattened tree of element and text nodes."""

import re
from collections import defaultdict
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text. All others, including unknown tags, are inline.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Void elements have no content or end tag. Ignored tags carry no structural information.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset("body head html".split())
# Inline elements whose end tag does not close blocks opened inside them.
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "tbody": ("caption", "tbody", "td", "th", "thead", "tr"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("caption", "td", "th", "tr"),
}
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node:
    """An element, or a text node (``tag`` is None) that belongs to the text block numbered ``block``."""

    __slots__ = ("attributes", "block", "parent", "tag", "text")

    def __init__(
        self,
        tag: str | None,
        parent: int,
        attributes: dict | None = None,
        text: str = "",
        block: int = 0,
    ):
        self.tag = tag
        self.parent = parent
        self.attributes = attributes
        self.text = text
        self.block = block


def parse_html(html: str) -> list[Node]:
    """Return the page's nodes in document order. The first is the body, and ``parent`` is an index into the list."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", 0)]
        self._open = [0]
        self._open_blocks = [0]
        self._awaiting_end = defaultdict(list)
        self._ended_early = set()
        self._block = 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            self._block += tag in ("br", "hr")
            return
        if tag in BLOCK_TAGS:
            while _is_implicitly_closed_by(
                open_tag := self.nodes[self._open_blocks[-1]].tag, tag
            ):
                self.handle_endtag(open_tag)
            self._open_blocks.append(len(self.nodes))
            self._block += 1
        elif tag == "a":
            self.handle_endtag(tag)
        self.nodes.append(Node(tag, self._open[-1], dict(attrs)))
        self._open.append(len(self.nodes) - 1)
        self._awaiting_end[tag].append(self._open[-1])

    def handle_endtag(self, tag):
        open_indices = self._awaiting_end.get(tag)
        if not open_indices:
            self._block += tag in ("br", "p")
        elif tag in _FORMATTING_TAGS and open_indices[-1] < self._open_blocks[-1]:
            # Defer closing until the nested blocks close. They may span the rest of the page, so drop the link.
            self.nodes[open_indices[-1]].attributes.pop("href", None)
            self._ended_early.add(open_indices.pop())
        else:
            self._close(open_indices[-1])

    def _close(self, element_index: int) -> None:
        while self._open[-1] >= element_index or self._open[-1] in self._ended_early:
            closed_index = self._open.pop()
            if closed_index not in self._ended_early:
                self._awaiting_end[self.nodes[closed_index].tag].pop()
            if closed_index == self._open_blocks[-1]:
                self._open_blocks.pop()
                self._block += 1

    def handle_data(self, data):
        self.nodes.append(Node(None, self._open[-1], None, data, self._block))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i, j):
        """Skip line and column tracking, which is unused here."""
        return j


def _is_implicitly_closed_by(open_tag: str, start_tag: str) -> bool:
    return (
        open_tag == "p"
        or (open_tag in HEADING_TAGS and start_tag != "div")
        or open_tag in _IMPLIED_END_TAGS.get(start_tag, ())
    )
