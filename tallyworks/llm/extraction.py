"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

The article is the subtree with the highest sum of child densities, extended with adjacent content using a density
threshold taken from its path to the body. Text that ``furniture`` flags as likely boilerplate is down-weighted.
"""

import math
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm.dom import BLOCK_TAGS, HEADING_TAGS, Node, parse_html
from tallyworks.llm.furniture import (
    DECLARED,
    PROSE_CHILD_TAGS,
    PLAIN,
    PROSE_TAGS,
    SUSPECTED,
    UNREAD,
    ContentOutline,
)
from tallyworks.llm.tasks import map_texts

# Multiplier for sibling paragraphs of the main heading, so that a short article outranks unlabeled comments.
TITLED_WEIGHT = 4
# To be selected as the article, declared boilerplate must score as high as a plain paragraph of this length.
_SENTENCE_CHARS = 50


def extract_main_text(
    pages_df: DataFrame, keep_cols: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return each row's ``keep_cols`` and the article ``text`` extracted from its ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. The text is empty if the HTML is null or contains no article. Pages are parsed in full
    regardless of length or depth, and density sum ties go to the first block. Duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[main_text(html) for html in html_batch.to_pylist()]]

    return map_texts(pages_df, keep_cols, extract_batch, "text string", text="html")


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    nodes = parse_html(html)
    outline = ContentOutline(nodes)
    tree = DensityTree(nodes, outline.weights, outline.in_link)
    if (densest_index := tree.densest_subtree()) is None:
        return ""
    text_nodes = DensityTree(
        nodes, tree.settled_weights(densest_index), outline.in_link
    ).runs_around(densest_index)
    blocks = (
        "".join(node.text for node in block)
        for _, block in groupby(text_nodes, attrgetter("block"))
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(
    chars: float,
    tags: float,
    link_chars: float,
    link_tags: float,
    page_link_share: float,
) -> float:
    """Compute characters per tag, penalized by the link share of each. Denominators are clamped to at least 1."""
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_share * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


class DensityTree:
    """Per-node counts and text densities in document order. A node's weight scales its contribution to its parent."""

    def __init__(self, nodes: list[Node], weights: list[float], in_link: list[bool]):
        self.nodes, self.weights = nodes, weights
        self.chars, self.link_chars, tags, link_tags = (
            [0.0] * len(nodes) for _ in range(4)
        )
        self.children: dict[int, list[int]] = {}
        for index in range(len(nodes) - 1, 0, -1):
            node, weight = nodes[index], weights[index]
            if node.tag is None and weight:
                self.chars[index] = len(node.text.strip())
                self.link_chars[index] = self.chars[index] * in_link[index]
            if self.chars[index]:
                self.chars[node.parent] += weight * self.chars[index]
                self.link_chars[node.parent] += weight * self.link_chars[index]
                tags[node.parent] += weight * (tags[index] + (node.tag is not None))
                link_tags[node.parent] += weight * (
                    link_tags[index] + (node.tag == "a")
                )
                self.children.setdefault(node.parent, []).append(index)

        self.link_share = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        node_counts = zip(self.chars, tags, self.link_chars, link_tags, strict=True)
        self.density = [
            composite_density(*counts, self.link_share) if counts[0] >= 1 else 0.0
            for counts in node_counts
        ]

    def densest_subtree(self) -> int | None:
        """Return the index of the block with the highest density sum, scaled by the minimum weight on its path."""
        min_weights = self.weights.copy()
        for index, node in enumerate(self.nodes):
            min_weights[index] = min(min_weights[index], min_weights[node.parent])
        blocks = sorted(
            index for index in self.children if self.nodes[index].tag in BLOCK_TAGS
        )
        scores = {
            index: min_weights[index] * self._density_sum(index) for index in blocks
        }
        min_score = composite_density(_SENTENCE_CHARS, 1, 0, 0, self.link_share)
        return max(
            (i for i in blocks if min_weights[i] > DECLARED or scores[i] >= min_score),
            key=scores.get,
            default=None,
        )

    def settled_weights(self, densest_index: int) -> list[float]:
        """Binarize the weights. Suspected boilerplate off the article's path is kept if it is prose or dense enough."""
        path, threshold = self._path_and_threshold(densest_index)
        path_indices = set(path)
        binary_weights = [PLAIN] * len(self.nodes)
        for index, (node, weight) in enumerate(
            zip(self.nodes, self.weights, strict=True)
        ):
            should_keep = weight == PLAIN or index in path_indices
            if weight == SUSPECTED and not should_keep:
                is_prose = any(
                    self.nodes[i].tag in PROSE_TAGS
                    for i in (index, *self.children[index])
                )
                has_few_links = 4 * self.link_chars[index] < self.chars[index]
                should_keep = (
                    is_prose and has_few_links
                ) or weight * self._density_sum(index) >= threshold
            binary_weights[index] = (
                binary_weights[node.parent] if should_keep else UNREAD
            )
        return binary_weights

    def runs_around(self, densest_index: int) -> list[Node]:
        """Return the text nodes of a subtree and the adjacent article content, excluding link lists."""
        if not self.chars[densest_index]:
            return []
        path, threshold = self._path_and_threshold(densest_index)
        roots = self._article_roots(path, threshold)
        is_selected = [0 in roots] * len(self.nodes)
        for index, node in enumerate(self.nodes):
            in_article = index in roots or is_selected[node.parent]
            is_selected[index] = (
                in_article
                and self.weights[index] > 0
                and not self._is_link_list(index, threshold)
            )
        return [
            text_node
            for index, text_node in enumerate(self.nodes)
            if text_node.text and (is_selected[index] or text_node.text.isspace())
        ]

    def _path_and_threshold(self, index: int) -> tuple[list[int], float]:
        path = [index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path, min(self.density[index] for index in path)

    def _density_sum(self, index: int) -> float:
        title_boost = TITLED_WEIGHT if self._has_main_heading(index) else 1
        return sum(
            self.density[child]
            * self.weights[child]
            * (title_boost if self.nodes[child].tag == "p" else 1)
            for child in self.children[index]
        )

    def _is_main_heading(self, index: int) -> bool:
        return self.nodes[index].tag == "h1" and not self.link_chars[index]

    def _has_main_heading(self, index: int) -> bool:
        return any(map(self._is_main_heading, self.children.get(index, ())))

    def _article_roots(self, path: list[int], threshold: float) -> set[int]:
        """Expand the densest subtree along its path to the body for as long as its siblings continue the text.

        Siblings inside the same ``article`` element are always included. Outside it, only a title is.
        """
        roots, has_title = {path[0]}, self._has_main_heading(path[0]) or self._is_title(
            self.children[path[0]][-1]
        )
        article_depths = (
            depth
            for depth, index in enumerate(path)
            if self.nodes[index].tag == "article"
        )
        article_depth = next(article_depths, -1)
        for depth, index in enumerate(path[:-1]):
            siblings = [
                sibling
                for sibling in self.children[self.nodes[index].parent]
                if sibling != index
            ]
            continuations = [
                sibling for sibling in siblings if self._continues(sibling, index)
            ]
            prose_siblings = [
                sibling for sibling in siblings if self._is_prose(sibling)
            ]
            should_expand = self._is_prose(index) or any(
                self.density[sibling] >= threshold
                for sibling in continuations + prose_siblings
            )
            if self.nodes[index].tag in PROSE_CHILD_TAGS or depth < article_depth:
                new_roots = siblings
            elif should_expand and article_depth < 0:
                new_roots = continuations + prose_siblings
            else:
                new_roots = [
                    sibling
                    for sibling in siblings
                    if sibling < index and not has_title and self._is_title(sibling)
                ]
                if len(new_roots) < len(siblings):
                    return roots.union(new_roots)
            roots.update(new_roots)
            has_title = has_title or any(map(self._is_title, new_roots))
        return roots

    def _kind(self, index: int) -> tuple[str | None, str | None]:
        node = self.nodes[index]
        attributes = node.attributes or {}
        return node.tag, attributes.get("class") or (
            attributes.get("id") if node.tag == "div" else None
        )

    def _is_prose(self, index: int) -> bool:
        tag = self.nodes[index].tag
        return tag in PROSE_TAGS or tag not in BLOCK_TAGS

    def _is_title(self, index: int) -> bool:
        while (
            self.nodes[index].tag not in HEADING_TAGS
            and len(self.children.get(index, ())) == 1
        ):
            index = self.children[index][0]
        return (
            self.nodes[index].tag in HEADING_TAGS or self._has_main_heading(index)
        ) and not self.link_chars[index]

    def _continues(self, sibling: int, article: int) -> bool:
        """Check whether a sibling matches the article container's tag and class or ID, or has enough paragraph text."""
        is_same_kind = self._kind(sibling) == self._kind(article)
        if is_same_kind and self._kind(sibling) not in (
            ("div", None),
            ("td", None),
            ("tr", None),
        ):
            return True
        paragraph_lengths = [
            self.chars[child]
            for child in self.children.get(sibling, ())
            if self.nodes[child].tag == "p"
        ]
        return len(paragraph_lengths) > 1 and sum(paragraph_lengths) >= self.chars[
            article
        ] / (3 if is_same_kind else 1)

    def _is_link_list(self, index: int, threshold: float) -> bool:
        tag = self.nodes[index].tag
        is_container = (
            tag in BLOCK_TAGS
            and tag not in HEADING_TAGS
            and tag not in ("p", "li", "td", "th", "tr")
        )
        return (
            is_container
            and 2 * self.link_chars[index] > self.chars[index]
            and self.density[index] < max(threshold, 1)
        )
