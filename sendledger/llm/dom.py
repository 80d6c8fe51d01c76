"""Parse possibly malformed HTML into a tree of block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

MAX_DEPTH = 100

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup li main menu nav ol p pre section summary table"
    " td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")


class TextBlock(NamedTuple):
    """Whitespace-normalized text and its number of non-link characters (``prose``)."""

    text: str
    prose: int


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element and the tokens from its class, id and role attributes.

    A node has either ``children`` or ``blocks``. Adjacent leaves with the same tag and names, such
    as an article's paragraphs, are merged into one node with multiple blocks so that their count
    doesn't affect tree alignment.
    """

    tag: str
    names: frozenset[str] = frozenset()
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)


def parse_page(html: str) -> Node:
    """Parse a page into a tree, skipping scripts, styles, form controls and hidden elements."""
    builder = _TreeBuilder()
    # HTMLParser can raise on "<![" and overlong character references, which browsers treat as a
    # comment and an invalid character respectively.
    builder.feed(_OVERLONG_CHAR_REF.sub("&#0", html.replace("<![", "<! [")))
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    muted: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_OpenElement("", Node("body"), muted=False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def finish(self) -> Node:
        self.close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        return _compact(self._open[0].node)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].muted:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        attr_map = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attr_map, hidden)
        elif hidden or tag in _NON_TEXT_TAGS or self._open[-1].muted:
            self._push(_OpenElement(tag, self._open[-1].node, muted=True))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _open_block(self, tag: str, attr_map: dict[str, str], hidden: bool) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        _, node, muted = self._open[-1]
        if not muted:
            self._end_block()
        if not (muted or hidden) and len(self._open) < MAX_DEPTH:
            node.children.append(Node(tag, _extract_name_tokens(tag, attr_map)))
            node = node.children[-1]
        self._push(_OpenElement(tag, node, muted or hidden))

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        if not self._open[-1].muted:
            self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = TextBlock(text, max(0, len(text) - self._link_chars))
            self._open[-1].node.children.append(Node("#text", blocks=[block]))
        self._pieces, self._link_chars = [], 0


def _extract_name_tokens(tag: str, attr_map: dict[str, str]) -> frozenset[str]:
    # A heading's id just repeats its text and carries no structural information.
    keys = ("class",) if tag in HEADING_TAGS else ("class", "id", "role")
    attr_text = _GENERATED_NAME.sub("", " ".join(attr_map.get(key, "") for key in keys))
    return frozenset(map(str.lower, _NAME.findall(attr_text)))


def _compact(node: Node) -> Node:
    children: list[Node] = []
    for child in map(_compact, node.children):
        prev = children[-1] if children else Node("")
        if (
            prev.blocks
            and child.blocks
            and (prev.tag, prev.names) == (child.tag, child.names)
        ):
            prev.blocks += child.blocks
        elif child.blocks or child.children:
            children.append(child)
    if [child.tag for child in children] == ["#text"]:
        node.blocks = children.pop().blocks
    node.children = children
    return node
