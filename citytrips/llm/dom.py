"""Parse web pages into trees of block elements and compute per-node features."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np

from citytrips.llm.arrays import lengths_to_offsets, segment_ids

# Tags that start a text block, grouped by kind.
TAG_KINDS = {
    "box": "div section center details summary address hgroup",
    "paragraph": "p pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "group": "ul ol dl table thead tbody tfoot tr blockquote figure",
    "item": "li dt dd td th caption figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "chrome": "nav aside footer form fieldset menu dialog button select textarea label",
}
KIND = {name: index for index, name in enumerate([*TAG_KINDS, "loose_text"])}
KIND_OF_TAG = {
    tag: KIND[name] for name, tags in TAG_KINDS.items() for tag in tags.split()
}
NON_CONTENT_TAGS = {
    "script",
    "style",
    "title",
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
}
OPTIONAL_END_TAGS = {"li", "dt", "dd", "td", "th", "tr"}

# Keywords in class, id and role attributes that indicate main content or boilerplate.
CONTENT_WORDS = set(
    "article blog body content entry main post prose story text".split()
)
BOILERPLATE_WORDS = set(
    """ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright disclaimer
    discussion foot footer gdpr hidden legal login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo rail recommended related replies reply
    responses search share sharing side sidebar signup social sponsor sponsored subscribe tags
    teaser toolbar topbar trending widget""".split()
)
ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _count_attribute_hints(attributes: list[tuple[str, str | None]]) -> tuple[int, int]:
    words = set()
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            words.update(map(str.lower, ATTRIBUTE_WORD.findall(value or "")))
        elif name == "hidden" or (
            name == "style" and re.search(r"display:\s*none", value or "")
        ):
            words.add("hidden")
    return len(words & CONTENT_WORDS), len(words & BOILERPLATE_WORDS)


class Page(HTMLParser):
    """An HTML page parsed into nodes and text blocks. Unclosed and unmatched tags are tolerated.

    ``nodes`` holds (parent, depth, kind, content hints, boilerplate hints) tuples, with the root at
    index 0 and parents before their children. ``blocks`` holds (node, text, link character count,
    inline tag count) tuples in document order. Each block has its own leaf node.
    """

    def __init__(self, html: str | None):
        super().__init__()
        self.nodes = [(0, 0, KIND["box"], 0, 0)]
        self.blocks = []
        self._open, self._open_tags = [("", 0)], Counter()
        self._pieces = []
        self._linked = 0
        self._inline = 0
        self._unseen = 0
        self._link_depth = 0
        self.feed((html or "").replace("<![", "<!-["))
        self.close()
        self._end_block()
        child_counts = Counter(node[0] for node in self.nodes) + Counter(
            block[0] for block in self.blocks
        )
        for i, (node, *content) in enumerate(self.blocks):
            if child_counts[node] > 1:
                self.blocks[i] = (len(self.nodes), *content)
                self.nodes.append(
                    (node, self.nodes[node][1] + 1, KIND["loose_text"], 0, 0)
                )

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._linked, len(text))
                self.blocks.append((self._open[-1][1], text, link_chars, self._inline))
            self._pieces, self._linked, self._inline = [], 0, 0

    def _close_last(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._unseen -= tag in NON_CONTENT_TAGS
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _is_ended_by(self, tag: str) -> bool:
        open_tag = self._open[-1][0]
        if open_tag in OPTIONAL_END_TAGS and tag in OPTIONAL_END_TAGS:
            return open_tag != "tr" or tag == "tr"
        return open_tag == "p" and tag not in ("button", "select", "textarea", "label")

    def handle_starttag(self, tag, attrs):
        if tag in NON_CONTENT_TAGS or self._unseen and tag in KIND_OF_TAG:
            self._unseen += tag in NON_CONTENT_TAGS
            self._open.append((tag, self._open[-1][1]))
            self._open_tags[tag] += 1
        elif tag in KIND_OF_TAG:
            self._end_block()
            while self._is_ended_by(tag):
                self._close_last()
            hints = _count_attribute_hints(attrs) if attrs else (0, 0)
            self.nodes.append(
                (self._open[-1][1], len(self._open), KIND_OF_TAG[tag], *hints)
            )
            self._open.append((tag, len(self.nodes) - 1))
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        else:
            self._inline += 1
            if tag == "a":
                self._link_depth = len(self._open)

    def handle_endtag(self, tag):
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags.get(tag):
            if tag in KIND_OF_TAG and not self._unseen:
                self._end_block()
            while self._close_last() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data):
        if not self._unseen:
            self._pieces.append(data)
            if self._link_depth:
                self._linked += len(data)


class DomForest:
    """DOM trees of multiple pages, stored in flat arrays to vectorize operations level by level."""

    def __init__(self, htmls: list[str | None]):
        pages = [Page(html) for html in htmls]
        n_nodes = [len(page.nodes) for page in pages]
        n_blocks = [len(page.blocks) for page in pages]
        roots = lengths_to_offsets(n_nodes)[:-1]
        self.block_offsets = lengths_to_offsets(n_blocks)
        nodes = np.array([node for page in pages for node in page.nodes])
        parent, self.depth, self.kind, self.content_hints, self.clutter_hints = nodes.T
        self.root = np.repeat(roots, n_nodes)
        self.parent = self.root + parent
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(
            by_depth, lengths_to_offsets(np.bincount(self.depth))[1:-1]
        )[1:]

        blocks = [block for page in pages for block in page.blocks]
        self.texts = [text for _, text, _, _ in blocks]
        counts = [
            (node, len(text), text.count("."), *rest) for node, text, *rest in blocks
        ]
        leaf, *self._block_counts = np.array(counts, np.int64).reshape(-1, 5).T
        self.leaf = roots[segment_ids(n_blocks)] + leaf

    def below(self, values: np.ndarray, agg_func: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree, including the node itself."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            agg_func.at(totals, self.parent[level], totals[level])
        return totals

    def distance(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's distance to its nearest ancestor-or-self in ``mask``, or infinity."""
        distances = np.where(mask, 0, np.inf)
        for level in self.levels:
            distances[level] = np.minimum(
                distances[level], distances[self.parent[level]] + 1
            )
        return distances

    def at_leaves(self, values, fill_value: float = 0.0) -> np.ndarray:
        """Scatter per-block values to their leaf nodes, using ``fill_value`` for other nodes."""
        node_values = np.full(len(self.parent), fill_value)
        node_values[self.leaf] = values
        return node_values

    def is_a(self, *kinds: str) -> np.ndarray:
        """Return a boolean mask of the nodes of the given kinds."""
        return np.isin(self.kind, [KIND[kind] for kind in kinds])

    def _over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(self.parent))

    def features(self) -> np.ndarray:
        """Return one row per node of markup, subtree density, sibling and landmark features."""
        parent, root = self.parent, self.root
        chars, periods, link_chars, inline_tags = (
            self.below(self.at_leaves(n)) for n in self._block_counts
        )
        non_link_chars = chars - link_chars
        n_elements = self.below(np.ones(len(parent)))
        n_blocks = self.below(self.at_leaves(1))
        first_block = self.below(
            self.at_leaves(np.arange(len(self.leaf)), len(self.leaf)), np.minimum
        )
        n_siblings = self._over_children(chars > 0)[parent]
        is_prose = self.is_a("paragraph", "loose_text")
        prose_chars = self._over_children(non_link_chars * is_prose)
        n_paragraphs = self._over_children(is_prose)
        is_boilerplate = self.is_a("chrome") | (self.clutter_hints > 0)
        outside_boilerplate = np.isinf(self.distance(is_boilerplate))
        max_prose_chars = self.below(prose_chars * outside_boilerplate, np.maximum)[
            root
        ]

        columns = [self.kind == kind for kind in KIND.values()]
        columns += [
            self.depth,
            chars,
            n_blocks,
            n_paragraphs,
            chars / (n_elements + inline_tags),
        ]
        columns += [
            link_chars / (chars + 1),
            periods / (chars + 1),
            non_link_chars / (non_link_chars[root] + 1),
        ]
        columns += [n_siblings, n_paragraphs[parent], chars / (chars[parent] + 1)]
        columns += [(chars[parent] - chars) / np.maximum(n_siblings - 1, 1)]
        columns += [(link_chars[parent] - link_chars) / (chars[parent] - chars + 1)]
        columns += [
            first_block - first_block[parent],
            (first_block + n_blocks)[parent] - first_block - n_blocks,
        ]
        landmarks = [
            self.is_a("chrome"),
            self.is_a("header"),
            self.clutter_hints > 0,
            self.content_hints > 0,
            self.is_a("article") & outside_boilerplate,
            self.is_a("main"),
            (prose_chars == max_prose_chars) & (prose_chars > 0),
        ]
        for mask in landmarks:
            has_landmark = self.below(mask) > 0
            columns += [self.distance(mask), has_landmark, has_landmark[root]]
        title_block = self.below(
            np.where(self.is_a("title"), first_block, -1), np.maximum
        )
        columns += [
            self.distance(title_block >= 0),
            np.sign(first_block - title_block[root]),
            outside_boilerplate,
        ]
        columns += [self.distance(self.is_a("box", "article", "main")), is_boilerplate]
        return np.array(columns, np.float32).T
