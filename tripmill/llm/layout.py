"""Parse an HTML page into a tree of layout nodes and a list of text blocks in document order."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags by category. Unlisted tags are treated as inline.
_UNRENDERED_TAGS = "script|style|title|textarea|noscript|noframes|iframe"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_REGION_TAGS = set(
    "article aside center details dialog div fieldset footer form header".split()
)
_REGION_TAGS |= set("main menu nav search section".split())
_GROUP_TAGS = set(
    "blockquote dl figure hgroup ol table tbody td tfoot th thead tr ul".split()
)
_PARAGRAPH_TAGS = set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary".split()
)
_BLOCK_TAGS = _REGION_TAGS | _GROUP_TAGS | _PARAGRAPH_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags, roles and class or id keywords that identify the boilerplate around an article.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer form masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    search share sharing side sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
# Tags and roles that indicate main content; higher values are more specific.
_FOCUS_BY_TAG = {"main": 1, "article": 2}

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    | ({_UNRENDERED_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | [!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# These references are far outside the Unicode range and may exceed Python's int parsing limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class _Element(NamedTuple):
    # Tag plus class, id and role. Digits are stripped because they tend to vary between pages.
    signature: str
    is_hidden: bool
    focus: int
    is_header: bool
    is_surrounding: bool


@dataclass(slots=True, eq=False)
class Node:
    """A node in a page's layout tree. Its `path` is stable across pages that share a template."""

    path: int
    parent: "Node | None" = None
    # 1 inside the page's main content, 2 inside an article.
    focus: int = 0
    has_headline: bool = False
    in_prose: bool = False
    is_marked: bool = False
    # Presentation style: the signatures of its direct child blocks.
    style: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)
    n_chars: int = 0
    n_linked: int = 0


class Page:
    """A parsed page: layout `nodes` in pre-order, and text `blocks` paired with their nodes.

    Tolerates malformed HTML: unmatched end tags are ignored, and unclosed elements are closed with
    their parent.
    """

    def __init__(self, html: str):
        self.nodes = [Node(0)]
        self.blocks: list[tuple[Node, str]] = []
        self._open = [("", self.nodes[0])]
        self._open_tags = Counter()
        self._parts = []
        self._n_linked = 0
        self._in_link = False

        first, *rest = _MARKUP.split(html)
        self._add_text(first)
        for slash, tag, attributes, text in zip(
            rest[1::5], rest[2::5], rest[3::5], rest[4::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._finish_block()

    def marked_nodes(self) -> set[Node]:
        """Return the nodes in subtrees marked as boilerplate, such as menus, ads and comments.

        Markers are ignored on wrappers, which contain the headline and most of the page's text.
        """
        subtree_chars = {node: node.n_chars for node in self.nodes}
        for node in reversed(self.nodes[1:]):
            subtree_chars[node.parent] += subtree_chars[node]
        content_nodes = [node for node in self.nodes if node.focus or node.has_headline]
        node = max(
            content_nodes, key=lambda n: (n.has_headline, n.focus > 0), default=None
        )
        wrappers = set()
        while node is not None:
            if 2 * subtree_chars[node] > subtree_chars[self.nodes[0]]:
                wrappers.add(node)
            node = node.parent
        boilerplate_nodes = set()
        for node in self.nodes:
            if node.parent in boilerplate_nodes or (
                node.is_marked and node not in wrappers
            ):
                boilerplate_nodes.add(node)
        return boilerplate_nodes

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, _parse_element(tag, attributes))
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            # Track same-name tags nested in a hidden element so their end tags do not close it.
            if (
                tag in _CONTROL_TAGS
                or self._open_tags.get(tag)
                or _parse_element(tag, attributes).is_hidden
            ):
                self._push(tag, None)

    def _start_block(self, tag: str, element: _Element) -> None:
        self._finish_block()
        while (
            open_tag := self._open[-1][0]
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(open_tag)
        node = self._open[-1][1]
        if node is None or element.is_hidden:
            node = None
        else:
            node.style.append(element.signature)
            # Treat lists and tables as layout unless they appear inside prose.
            is_plain = element.signature == tag and (
                tag in _PARAGRAPH_TAGS or node.in_prose
            )
            if tag in _REGION_TAGS or not is_plain:
                node = self._add_node(node, element)
            node.has_headline |= tag == "h1"
        if tag not in _VOID_TAGS:
            self._push(tag, node)

    def _add_node(self, parent: Node, element: _Element) -> Node:
        ordinal = parent.children[element.signature] = (
            parent.children.get(element.signature, 0) + 1
        )
        node = Node(
            xxh3_64_intdigest(f"{element.signature} {ordinal}".encode(), parent.path),
            parent,
            focus=max(parent.focus, element.focus),
            in_prose=parent.in_prose or element.focus > 0,
            is_marked=element.is_surrounding
            or (element.is_header and not parent.focus),
        )
        self.nodes.append(node)
        return node

    def _push(self, tag: str, node: Node | None) -> None:
        """Push an open element. Its text belongs to `node`, or is hidden if `node` is None."""
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
        if tag == "a" or tag in _REGION_TAGS:
            self._in_link = False
        closed_tag = None
        while closed_tag != tag and self._open_tags.get(tag):
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            text = (
                unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            if self._in_link:
                self._n_linked += len(text.strip())

    def _finish_block(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        if text:
            node = next(node for _, node in reversed(self._open) if node is not None)
            node.n_chars += len(text)
            node.n_linked += min(self._n_linked, len(text))
            node.in_prose |= node.parent is not None
            self.blocks.append((node, text))
        self._parts, self._n_linked = [], 0


@lru_cache(maxsize=1 << 12)
def _parse_element(tag: str, attributes: str) -> _Element:
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = set(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", names)))
    return _Element(
        signature=".".join([tag, *sorted(words)]),
        is_hidden="hidden" in values
        or "display:none" in values.get("style", "").replace(" ", ""),
        focus=_FOCUS_BY_TAG.get(tag) or _FOCUS_BY_TAG.get(values.get("role"), 0),
        is_header="header" in {tag, *words} and words.isdisjoint(_ARTICLE_WORDS),
        is_surrounding=not _BOILERPLATE_WORDS.isdisjoint({tag, *words}),
    )
