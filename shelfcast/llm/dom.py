"""HTML parsing into trees of block-level elements, with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

TEXT = "#text"
ROOT = "#root"

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by their next sibling: tag -> (sibling tags, container tags).
_IMPLIED_END_TAG_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_TAG_START = re.compile("<[a-zA-Z/!?]")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Forest:
    """DOM nodes of multiple pages in document order, so each subtree is a contiguous range.

    A root's parent is -1. `names` holds an element's class, id, role and itemprop. Only `TEXT`
    nodes have `texts`; `lengths` counts their characters and `linked` those inside links.
    """

    parents: np.ndarray
    depths: np.ndarray
    ends: np.ndarray
    linked: np.ndarray
    lengths: np.ndarray
    tags: np.ndarray
    names: list[str]
    texts: list[str]

    @staticmethod
    def parse(pages: Iterable[str]) -> Forest:
        """Parse any strings into trees, handling missing and unmatched end tags like a browser."""
        builder = _TreeBuilder()
        for html in pages:
            builder.add_page(html)
        lengths = [len(text) for text in builder.texts]
        int_fields = (
            builder.parents,
            builder.depths,
            builder.ends,
            builder.linked,
            lengths,
        )
        arrays = [np.array(values, np.int64) for values in int_fields]
        return Forest(*arrays, np.array(builder.tags), builder.names, builder.texts)

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.parents < 0)

    def pages(self) -> np.ndarray:
        """Return the page index of each node."""
        return np.cumsum(self.parents < 0) - 1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def holds(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its descendants is set in `mask`."""
        return self.subtree_sums(mask) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in `mask`."""
        end_counts = np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Propagate each root's value to every node in its page."""
        return values[self.roots][self.pages()]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.parents = []
        self.depths = []
        self.ends = []
        self.linked = []
        self.tags, self.names, self.texts = [], [], []
        self._pieces = []
        self._n_linked = 0
        self._inline_names = ""
        self._open: list[tuple[str, int | None]] = []
        self._places_of: dict[str, list[int]] = defaultdict(list)
        self._block_places: list[int] = []
        self._hidden_from: int | None = None

    def add_page(self, html: str) -> None:
        self.reset()
        self._push(ROOT, self._add_node(ROOT))
        # A page may be truncated mid-tag, and the parser fails on very long numeric references.
        partial_tag = _TAG_START.search(html, html.rfind(">") + 1)
        self.feed(
            _OVERLONG_REFERENCE.sub(
                "\ufffd", html[: partial_tag.start()] if partial_tag else html
            )
        )
        self.close()
        self._close_from(0)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base method raises on most of them."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        elif tag == "a":
            self.handle_endtag(tag)
        attributes, node = dict(attrs), None
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if self._hidden_from is None:
            names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
            if is_hidden or tag in _NON_TEXT_TAGS:
                self._hidden_from = len(self._open)
            elif tag in _BLOCK_TAGS:
                self._end_text()
                node = self._add_node(tag, names)
            elif not self._pieces:
                self._inline_names = names or self._inline_names
        self._push(tag, node)

    def handle_endtag(self, tag: str) -> None:
        stack_index = self._innermost([tag])
        if stack_index >= 0 and (
            tag in _BLOCK_TAGS or stack_index > self._block_places[-1]
        ):
            self._close_from(stack_index)
        elif tag == "a" and stack_index >= 0:
            self._open[self._places_of[tag].pop()] = ("", None)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._hidden_from is not None or not (self._pieces or data.strip()):
            return
        self._pieces.append(data)
        if self._places_of["a"]:
            self._n_linked += len(data)
        if self._inline_names and self._open[-1][1] is not None and data.strip():
            self._inline_names = ""

    def _close_implied(self, tag: str) -> None:
        block_tag, _ = self._open[self._block_places[-1]]
        if self._hidden_from is None and (
            block_tag == "p" or block_tag in _HEADING_TAGS
        ):
            self._close_from(self._block_places[-1])
        siblings, containers = _IMPLIED_END_TAG_RULES.get(tag, ((), ()))
        if siblings and self._innermost(siblings) > self._innermost(containers):
            self._close_from(self._innermost(siblings))
        if self._open[-1][0] == "p":
            self._close_from(len(self._open) - 1)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._places_of[tag][-1] for tag in tags if self._places_of[tag]),
            default=-1,
        )

    def _push(self, tag: str, node: int | None) -> None:
        self._places_of[tag].append(len(self._open))
        if node is not None:
            self._block_places.append(len(self._open))
        self._open.append((tag, node))

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, node = self._open[-1]
            if node is not None:
                self._end_text()
                self.ends[node] = len(self.ends)
                self._block_places.pop()
            del self._open[-1], self._places_of[tag][-1:]
        if self._hidden_from is not None and self._hidden_from >= stack_index:
            self._hidden_from = None

    def _end_text(self) -> None:
        """Flush buffered text to a node. Text fully inside inline elements inherits their names."""
        if text := " ".join("".join(self._pieces).split()):
            self._add_node(
                TEXT, self._inline_names, text, min(self._n_linked, len(text))
            )
        self._pieces, self._n_linked, self._inline_names = [], 0, ""

    def _add_node(
        self, tag: str, names: str = "", text: str = "", n_link_chars: int = 0
    ) -> int:
        node = len(self.tags)
        self.parents.append(self._open[self._block_places[-1]][1] if self._open else -1)
        self.depths.append(len(self._block_places))
        self.ends.append(node + 1)
        self.linked.append(n_link_chars)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        return node
