"""Weight HTML elements by how strongly their markup indicates boilerplate, such as menus, ads or comments.

Text density separates prose from link lists, but not an article from a long comment or notice. These
weights help resolve such cases. They never apply to inline elements within a sentence.
"""

import re
from collections import defaultdict
from itertools import dropwhile

from tallyworks.llm.dom import BLOCK_TAGS, HEADING_TAGS, Node

# Text weights for hidden content, explicit boilerplate, suspected boilerplate and regular content.
UNREAD = 0.0
DECLARED = 0.05
SUSPECTED = 0.5
PLAIN = 1.0
# Tags that hold article text, and their child tags.
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre table ul".split())
PROSE_CHILD_TAGS = frozenset("dd dt figcaption li tbody tfoot thead".split())

# Tags that hold no readable page text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags and ARIA roles that explicitly mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Keywords in class, id and microdata property names. The first two sets mark boilerplate at the end of a name,
# ignoring layout words, as in "legal-notice-box". Ambiguous words also have ordinary meanings, as in "share-price",
# so only the first set also marks boilerplate at the start of a name.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts breadcrumb breadcrumbs byline comment comments cookie disqus
    footer gdpr masthead nav navbar newsletter pager pagination popup promo replies sidebar signup sponsored
    subscribe toolbar topbar widget""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """advertising aside banner consent cookies copyright disclaimer discussion foot header login menu modal
    navigation notice related reply respond share sharing side social sponsor""".split()
)
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box buttons col column container content cta form icons inline
    inner item left links list main page panel post posts primary right secondary site stories text thread tools
    top wrap wrapper""".split()
)
# A name that starts with one of these describes a layout or a topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag topic with without".split())

_COMMENTS_HEADING = re.compile(
    r"\W*(\d+ |(all|readers?'?|user|your) )?(comments?|replies|responses|leave an? (comment|reply))[\W\d]*",
    re.I,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Maximum length of a comment byline, or of a heading that only labels a container.
_LABEL_CHARS = 60


class ContentOutline:
    """The readable content of a page. ``weights`` and ``in_link`` have one entry per node, in document order."""

    def __init__(self, nodes: list[Node]):
        self._nodes = nodes
        self.weights = [PLAIN] * len(nodes)
        self.in_link = [False] * len(nodes)
        self._in_article = [False] * len(nodes)
        for index, node in enumerate(nodes):
            if self.weights[node.parent] == UNREAD or (
                node.tag and _is_non_content(node)
            ):
                self.weights[index] = UNREAD
            self.in_link[index] = self.in_link[node.parent] or (
                node.tag == "a" and "href" in node.attributes
            )
            self._in_article[index] = self._in_article[node.parent] or node.tag in (
                "article",
                "main",
            )

        # An element's label is its text, truncated if long. Only nodes with text count as children.
        self._labels = [""] * len(nodes)
        self._children = defaultdict(list)
        for index in range(len(nodes) - 1, 0, -1):
            node = nodes[index]
            if (
                self.weights[index] != UNREAD
                and (label := node.text or self._labels[index]).strip()
            ):
                self._labels[node.parent] = (
                    f"{label.strip()} {self._labels[node.parent]}"[: _LABEL_CHARS + 1]
                )
                self._children[node.parent].append(index)
        for children in self._children.values():
            children.reverse()

        for parent, children in list(self._children.items()):
            self._weigh_children(parent, children)
        for wrapper in self._page_wrappers():
            self.weights[wrapper] = PLAIN

    def _weigh_children(self, parent: int, children: list[int]) -> None:
        nodes = self._nodes
        elements = [child for child in children if nodes[child].tag]
        is_inline_text = (
            len(elements) < len(children)
            or nodes[parent].tag in PROSE_TAGS
            or nodes[parent].tag not in BLOCK_TAGS
        )
        for child in elements:
            if nodes[child].tag in BLOCK_TAGS or not is_inline_text:
                self.weights[child] = self._by_markup(child)

        comments = list(
            dropwhile(lambda child: not self._heads_comments(child), children)
        )
        if (
            len(with_byline := [child for child in elements if self._is_signed(child)])
            > 1
        ):
            comments += with_byline
        for index in (
            [parent]
            if parent and children[0] in comments and children[-1] in comments
            else comments
        ):
            self.weights[index] = DECLARED

    def _by_markup(self, index: int) -> float:
        """Return the lowest weight implied by an element's tag, roles, identifiers or content."""
        element = self._nodes[index]
        exempt_names = {"header"} if self._in_article[element.parent] else set()
        roles = (element.attributes.get("role") or "").lower().split()
        if (
            element.tag in _BOILERPLATE_TAGS - exempt_names
            or _BOILERPLATE_ROLES.intersection(roles)
        ):
            return DECLARED
        weight = self.weights[index]
        for attribute in element.attributes.keys() & {"class", "itemprop", "id"}:
            for name in (element.attributes[attribute] or "").split():
                words = [
                    word for word in _split_identifier(name) if word not in exempt_names
                ]
                is_topic = element.tag in HEADING_TAGS or (
                    attribute == "id" and self._is_anchor(index, words)
                )
                weight = min(
                    weight,
                    max(_get_name_weight(words), SUSPECTED if is_topic else DECLARED),
                )
        return weight

    def _is_anchor(self, index: int, words: list[str]) -> bool:
        """Check whether an id is a topic anchor, either naming a section or matching the element's heading."""
        first_child = self._children[index][0]
        if (
            self._nodes[first_child].tag in HEADING_TAGS
            and _split_identifier(self._labels[first_child]) == words
        ):
            return not (_BOILERPLATE_WORDS | _LAYOUT_WORDS).issuperset(words)
        return self._nodes[
            index
        ].tag == "section" and not _BOILERPLATE_WORDS.intersection(words)

    def _heads_comments(self, index: int) -> bool:
        return self._nodes[index].tag in HEADING_TAGS - {"h1"} and bool(
            _COMMENTS_HEADING.fullmatch(self._labels[index])
        )

    def _is_signed(self, index: int) -> bool:
        """Check for a byline (a short line starting with a link, name or time) followed by text blocks."""
        first_child, *rest = self._children[index]
        if self._nodes[index].tag not in ("article", "div") or not any(
            self._nodes[i].tag in BLOCK_TAGS for i in rest
        ):
            return False
        tags = set()
        is_short = len(self._labels[first_child]) <= _LABEL_CHARS
        while is_short and self._nodes[first_child].tag:
            tags.add(self._nodes[first_child].tag)
            first_child = self._children[first_child][0]
        is_byline = self.in_link[first_child] > self.in_link[index] or bool(
            tags & {"cite", "time"}
        )
        return is_short and is_byline and not tags & (HEADING_TAGS | {"li"})

    def _page_wrappers(self) -> list[int]:
        """Return the containers of the page title and most paragraph text, which are never treated as boilerplate."""
        nodes = self._nodes
        char_counts = [0] * len(self._nodes)
        in_boilerplate = [False] * len(self._nodes)
        for index in sorted(self._children, reverse=True):
            is_paragraph = nodes[index].tag == "p"
            char_counts[index] = sum(
                char_counts[child] + is_paragraph * len(nodes[child].text)
                for child in self._children[index]
            )
        titles = []
        for index in sorted(self._children):
            node = nodes[index]
            first_child = self._children[index][0]
            can_wrap = (
                node.tag in ("article", "div", "form", "main", "section")
                and 2 * char_counts[index] > char_counts[0]
            )
            in_boilerplate[index] = in_boilerplate[node.parent] or (
                self.weights[index] == DECLARED and not can_wrap
            )
            if not in_boilerplate[index] and (
                node.tag == "main"
                or (node.tag in HEADING_TAGS and not self.in_link[first_child])
            ):
                titles.append(("" if node.tag == "main" else node.tag, index))
        wrappers = [min(titles)[1]] if titles else [0]
        while wrappers[-1]:
            wrappers.append(nodes[wrappers[-1]].parent)
        return wrappers


def _is_non_content(element: Node) -> bool:
    attributes = element.attributes or {}
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        element.tag in _NON_CONTENT_TAGS
        or is_hidden
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _split_identifier(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _get_name_weight(words: list[str]) -> float:
    matched_keywords = (_BOILERPLATE_WORDS | _AMBIGUOUS_WORDS).intersection(words)
    if not matched_keywords or words[0] in _MODIFIER_WORDS:
        return PLAIN
    last_word = next(word for word in reversed(words) if word not in _LAYOUT_WORDS)
    return (
        DECLARED
        if last_word in matched_keywords or words[0] in _BOILERPLATE_WORDS
        else SUSPECTED
    )
