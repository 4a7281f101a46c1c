"""Parse a page's HTML into a tree of layout elements and their text blocks.

Inline markup is excluded from the tree, and sibling paragraphs, list items and rows with the same
class share one node. Each node is identified by a hash of its site and path, so a site's page trees
can be merged by grouping on that hash. Malformed markup is parsed leniently, as in a browser.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape

import xxhash


class NodeHint(IntEnum):
    """Content type suggested by a node's markup. ``FURNITURE`` means boilerplate."""

    FURNITURE = -1
    NONE = 0
    ARTICLE_TEXT = 1


# Text block elements, layout elements, and void elements (no end tag).
_TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr pre blockquote caption figcaption".split()
)
_LAYOUT_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup "
    "main menu nav ol section summary table tbody td tfoot th thead ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]) .*? (?:</\1\s*+>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@lru_cache(maxsize=4096)
def _describe_element(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's label, with page-specific digits removed, and its boilerplate flags."""
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("id", "class", "role")).split()
    identifiers = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    flags = _BOILERPLATE_KEYWORDS.intersection(
        re.findall("[a-z]+", identifiers)
    ) | _BOILERPLATE_TAGS & {tag}
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        flags |= {"hidden"}
    return ".".join([tag, *sorted(re.sub(r"\d+", "", identifiers).split())]), flags


@dataclass(slots=True)
class Node:
    """A page element. ``parent`` is an index into the page's nodes, or -1 for the root."""

    name: int
    parent: int
    label: str
    hint: NodeHint = NodeHint.NONE
    children: dict[tuple[str, int], int] = field(default_factory=dict)

    @property
    def style(self) -> int:
        """Layout fingerprint: a hash of the element's child labels, in order."""
        return _hash(" ".join(label for label, _ in self.children))


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class Outline:
    """A parsed page: ``nodes`` (parents first) and ``blocks`` of (node index, text, link text length)."""

    def __init__(self, site: str, html: str) -> None:
        self.nodes = [Node(_hash(site), -1, "body")]
        self.blocks: list[tuple[int, str, int]] = []
        self._open = [("body", 0)]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        self._muted_tag, self._muted_depth = "", 0

        leading_text, *rest = _MARKUP_PATTERN.split(html)
        self._text(leading_text)
        for _, slash, tag, attributes, text in zip(*[iter(rest)] * 5, strict=True):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        if not self._muted_depth:
            if "&" in text:
                text = unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
            self._pieces.append(text)
            self._linked += len(text) * self._in_link

    def _child(self, parent: int, label: str, ordinal: int = 0) -> int:
        parent_node = self.nodes[parent]
        index = parent_node.children.setdefault((label, ordinal), len(self.nodes))
        if index == len(self.nodes):
            self.nodes.append(
                Node(_hash(f"{label} {ordinal}", parent_node.name), parent, label)
            )
        return index

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                tag, node = self._open[-1]
                leaf = node if tag in _TEXT_BLOCK_TAGS else self._child(node, "#text")
                self.blocks.append((leaf, text, min(self._linked, len(text))))
            self._pieces, self._linked = [], 0

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link, self._muted_depth = False, 0
        return tag

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
            self._open_element(tag, attributes)
        elif tag in ("br", "hr"):
            self._end_block()
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            if _describe_element(tag, attributes)[1] and not attributes.endswith("/"):
                # Keep text inside <pre>: syntax highlighting uses spans with the class "comment".
                self._muted_tag, self._muted_depth = tag, int(
                    not self._open_tags["pre"]
                )
            elif tag == "a":
                self._in_link = "href" in attributes.lower()

    def _open_element(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent_tag, parent = self._open[-1]
        label, flags = _describe_element(tag, attributes)
        if self._open_tags["article"]:
            flags -= {"header"}
        label += "!" * bool(flags)
        self._siblings[parent, label] += tag in _LAYOUT_TAGS
        index = self._child(parent, label, self._siblings[parent, label])
        if tag == "main" and not self._open_tags["main"]:
            # An ancestor of <main> is never boilerplate, even if it is a <form>.
            for _, ancestor in self._open:
                self.nodes[ancestor].hint = NodeHint.NONE
        elif flags:
            self.nodes[index].hint = NodeHint.FURNITURE
        elif parent_tag == "article" and (label == "p" or tag == "h1"):
            self.nodes[index].hint = NodeHint.ARTICLE_TEXT
        self._open.append((tag, index))
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            self._end_block()
            while self._close() != tag:
                pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_tag
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()
