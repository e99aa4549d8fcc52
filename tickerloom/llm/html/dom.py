"""Parse HTML pages into trees of block elements and text nodes."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard HTML elements, grouped by how they affect text flow.
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INLINE_TAGS = _name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby"
    " s samp small span strike strong sub sup time tt u var"
)
NON_CONTENT_TAGS = _name_set(
    "audio canvas datalist iframe noscript object script select style svg template textarea title"
    " video"
)
DOCUMENT_STRUCTURE_TAGS = _name_set("html head body")

# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Node kinds and their tags. Unlisted elements default to the last kind.
TAGS_BY_KIND = {
    "text": "",
    "paragraph": "p pre blockquote figcaption",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table tbody tr",
    "item": "li dt dd td th",
    "box": "",
}

# Semantic roles of elements, and the tags and attribute tokens that suggest each role.
CUES = {
    "article": "article main content post story entry prose articlebody",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination",
    "header": "header masthead topbar banner logo hdr",
    "footer": "footer foot ftr contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending"
    " share sharing social tags",
    "notice": "dialog notice notification alert cookie cookies consent gdpr popup modal overlay"
    " newsletter subscribe paywall disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored"
    " promo promotion",
    "form": "form button label fieldset search login signin signup",
    "comment": "comment comments commentlist reply replies respond responses discussion disqus"
    " feedback",
}

# One bit flag per cue. The first indicates article content; the rest indicate boilerplate.
CUE_BITS = {name: 1 << bit for bit, name in enumerate(CUES)}
ARTICLE_CUE = CUE_BITS["article"]

_KIND_OF_TAG = {
    tag: kind for kind, tags in enumerate(TAGS_BY_KIND.values()) for tag in tags.split()
}
_CUE_OF_TOKEN = {
    token: CUE_BITS[name] for name, tokens in CUES.items() for token in tokens.split()
}
_CUE_ATTRIBUTES = _name_set("class id role itemprop")
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def is_boilerplate(cues):
    """Return whether a cue bitmask has boilerplate cues only. Works element-wise on arrays."""
    return (cues > 0) & (cues & ARTICLE_CUE == 0)


def _parse_cues(name: str) -> int:
    """Return the cue bitmask of a class or id. Boilerplate takes precedence, as in "main-nav"."""
    cues = sum(
        {_CUE_OF_TOKEN.get(token.lower(), 0) for token in _TOKEN_PATTERN.findall(name)}
    )
    return cues & ~ARTICLE_CUE or cues


class DomForest:
    """The DOM nodes of a batch of pages, stored as parallel arrays in document order.

    The subtree of node ``i`` spans the indices ``[i, end[i])``. A root is its own parent.
    Only "text" leaves contain text, which is decoded, trimmed and whitespace-normalised.
    """

    def __init__(self, pages: Iterable[str | None]) -> None:
        builder = _TreeBuilder()
        self.roots = np.array(
            [builder.add_page(html or "") for html in pages], np.int64
        )
        self.texts = builder.texts
        self.end = np.array(builder.ends, np.int64)
        columns = np.array(builder.nodes, np.int64).reshape(-1, 4).T
        self.parent, self.kind, self.cues, self.link_chars = columns

    def __len__(self) -> int:
        return len(self.parent)

    def is_kind(self, kind: str) -> np.ndarray:
        """Return a boolean mask of the nodes of ``kind``, a key of ``TAGS_BY_KIND``."""
        return self.kind == list(TAGS_BY_KIND).index(kind)

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def path_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(self) + 1)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(self)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


class _TreeBuilder(HTMLParser):
    """Parses pages into flat node lists, repairing unclosed and unmatched tags as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes: list[tuple[int, int, int, int]] = []
        self.texts: list[str] = []
        self.ends: list[int] = []

    def add_page(self, html: str) -> int:
        """Parse a page and return the index of its root node."""
        self.reset()
        self.block = root = len(self.nodes)
        self._add_node(len(TAGS_BY_KIND) - 1)
        # Stack of open elements: (tag, enclosing block, whether the element hides its content).
        self.open: list[tuple[str, int, bool]] = []
        self.n_open: Counter[str] = Counter()
        self.block_tags = [""]
        self.pieces: list[str] = []
        self.n_hiding = self.n_linked = 0
        # HTMLParser can fail on "<![" and on overlong character references. Browsers read
        # these as a comment and as U+FFFD respectively.
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.replace("<![", "<!-[")))
        self.close()
        self._close_down_to(0)
        self._end_text()
        self.ends[root] = len(self.nodes)
        return root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in DOCUMENT_STRUCTURE_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        cues = _CUE_OF_TOKEN.get(tag, 0)
        is_hidden = tag in NON_CONTENT_TAGS
        for name, value in attrs:
            if name in _CUE_ATTRIBUTES:
                for token in (value or "").split():
                    cues |= _parse_cues(token)
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_hidden = True

        is_node = not (is_hidden or self.n_hiding) and (
            tag not in INLINE_TAGS or is_boilerplate(cues)
        )
        if is_node and tag not in INLINE_TAGS:
            while self.block_tags[-1] == "p" or self.block_tags[
                -1
            ] in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self.block_tags[-1])
        self.open.append((tag, self.block, is_hidden))
        self.n_open[tag] += 1
        self.n_hiding += is_hidden
        if is_node:
            self._end_text()
            self.block = self._add_node(
                _KIND_OF_TAG.get(tag, len(TAGS_BY_KIND) - 1), cues
            )
            self.block_tags.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self.n_open[tag]:
            if tag == "p":
                self._end_text()
            return
        depth = len(self.open) - 1
        while self.open[depth][0] != tag:
            depth -= 1
        _, outer_block, is_hidden = self.open[depth]
        inner_block = (
            self.open[depth + 1][1] if depth + 1 < len(self.open) else self.block
        )
        if inner_block == outer_block != self.block and not is_hidden:
            # A misnested inline end tag, as in <b><p></b>, must not close the inner block.
            self.open[depth] = ("", outer_block, False)
            self.n_open.update({tag: -1, "": 1})
        else:
            self._close_down_to(depth)

    def handle_data(self, data: str) -> None:
        if not self.n_hiding:
            self.pieces.append(data)
            if self.n_open["a"]:
                self.n_linked += len(data)

    def _close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, outer_block, is_hidden = self.open.pop()
            self.n_open[tag] -= 1
            self.n_hiding -= is_hidden
            if outer_block != self.block:
                self._end_text()
                self.ends[self.block] = len(self.nodes)
                self.block = outer_block
                self.block_tags.pop()

    def _end_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self._add_node(0, text=text, link_chars=min(self.n_linked, len(text)))
            self.pieces, self.n_linked = [], 0

    def _add_node(
        self, kind: int, cues: int = 0, text: str = "", link_chars: int = 0
    ) -> int:
        self.nodes.append((self.block, kind, cues, link_chars))
        self.texts.append(text)
        self.ends.append(len(self.nodes))
        return len(self.nodes) - 1
