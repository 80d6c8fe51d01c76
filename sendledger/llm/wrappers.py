"""Induce a site's wrapper from its pages and use it to extract each page's article.

Pages are aligned one by one with a growing tree of slots, by simple tree matching (Yang, 1991).
Text that is constant in its slot is treated as template text. Of the slots whose text varies,
the one that contains most of the site's prose is treated as the article.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from sendledger.llm.dom import HEADING_TAGS, TextBlock, Node

# A few articles may share a plain paragraph by chance, so prose uses stricter thresholds.
PAGES_FOR_CONSTANT_PROSE = 5
SHARE_FOR_CONSTANT_PROSE = 0.9
PAGES_FOR_CONSTANT, SHARE_FOR_CONSTANT = 2, 0.5
ARTICLE_SHARE = 0.6
_SIBLINGS_PER_ALIGNMENT = 64

_PROSE_TAGS = HEADING_TAGS | frozenset(
    "#text blockquote dd dt figcaption li p pre td th".split()
)
_LANDMARKS = frozenset({"body", "main", "article"})
# Common boilerplate markup. Alignment alone can't detect boilerplate whose text varies by page.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter"
    " notice pagination popup promo related replies share sidebar social sponsored".split()
)


@dataclass(slots=True, eq=False)
class Slot:
    """A position in the site template, with the number of pages on which each text occurs there."""

    tag: str
    names: frozenset[str]
    children: list["Slot"] = field(default_factory=list)
    texts: Counter[str] = field(default_factory=Counter)
    varying_prose: int = 0


class Alignment(NamedTuple):
    """A match score and a (node index, slot index, alignment) tuple for each matched child."""

    score: int
    pairs: tuple[tuple[int, int, "Alignment"], ...] = ()


_NO_MATCH = Alignment(0)


def match_trees(slot: Slot, node: Node) -> Alignment:
    """Return the maximum-weight matching that preserves ancestry and sibling order.

    Long sibling lists are matched in chunks to keep the running time linear.
    """
    is_compatible = (
        slot.names == node.names or slot.names & node.names or node.tag in _LANDMARKS
    )
    if slot.tag != node.tag or not is_compatible:
        return _NO_MATCH
    score = (
        1
        + len(slot.names & node.names)
        + any(text in slot.texts for text, _ in node.blocks)
    )
    pairs = ()
    num_slots = len(slot.children)
    num_nodes = len(node.children)
    num_chunks = math.ceil(max(num_slots, num_nodes) / _SIBLINGS_PER_ALIGNMENT)
    for start, end in pairwise(range(num_chunks + 1)):
        node_indices = range(
            num_nodes * start // num_chunks, num_nodes * end // num_chunks
        )
        dp_row = [_NO_MATCH] * (len(node_indices) + 1)
        for i in range(num_slots * start // num_chunks, num_slots * end // num_chunks):
            prev_row, dp_row = dp_row, [_NO_MATCH]
            for j, diagonal, without_slot in zip(node_indices, prev_row, prev_row[1:]):
                best = (
                    dp_row[-1]
                    if dp_row[-1].score >= without_slot.score
                    else without_slot
                )
                match = match_trees(slot.children[i], node.children[j])
                if diagonal.score + match.score > best.score:
                    best = Alignment(
                        diagonal.score + match.score, (*diagonal.pairs, (j, i, match))
                    )
                dp_row.append(best)
        score = score + dp_row[-1].score
        pairs = pairs + dp_row[-1].pairs
    return Alignment(score, pairs)


class SiteTemplate:
    """The structure and text shared by the given pages of one site."""

    def __init__(self, pages: Sequence[Node]):
        self._page_count = len(pages)
        self._slots: dict[Node, Slot] = {}
        self._root = Slot("body", frozenset())
        for page in pages:
            self._absorb(self._root, page, match_trees(self._root, page))
        for page in pages:
            _remove_boilerplate(page, _count_prose_chars(page))
            self._weigh(page)

    def article_of(self, page: Node) -> str:
        """Extract the article from one of the template's source pages, one text block per line."""
        leaves = (
            leaf for node in self._article_nodes(page) for leaf in _iter_leaves(node)
        )
        blocks = [(leaf, block) for leaf in leaves for block in leaf.blocks]
        texts = [
            block.text for leaf, block in blocks if not self._is_template(leaf, block)
        ]
        if not texts and (
            _contains_tag(page, {"article"}) or not self._root.varying_prose
        ):
            # No text varies because the pages are duplicates of one article.
            texts = [block.text for _, block in blocks]
        return "\n".join(texts)

    def _absorb(self, slot: Slot, node: Node, alignment: Alignment) -> None:
        """Merge a node into its slot, counting texts and inserting slots for unmatched children."""
        self._slots[node] = slot
        slot.texts.update({text for text, _ in node.blocks})
        matches = {j: (i, child_alignment) for j, i, child_alignment in alignment.pairs}
        old_children, slot.children, next_index = slot.children, [], 0
        for j, child in enumerate(node.children):
            i, child_alignment = matches.get(j, (None, _NO_MATCH))
            if i is None:
                slot.children.append(Slot(child.tag, child.names))
            else:
                slot.children += old_children[next_index : i + 1]
                next_index = i + 1
            self._absorb(slot.children[-1], child, child_alignment)
        slot.children += old_children[next_index:]

    def _weigh(self, node: Node) -> int:
        weight = sum(map(self._weigh, node.children))
        weight += sum(
            block.prose for block in node.blocks if not self._is_common(node, block)
        )
        self._slots[node].varying_prose += weight
        return weight

    def _is_common(
        self,
        leaf: Node,
        block: TextBlock,
        min_pages: int = PAGES_FOR_CONSTANT,
        min_share: float = SHARE_FOR_CONSTANT,
    ) -> bool:
        return self._slots[leaf].texts[block.text] >= max(
            min_pages, min_share * self._page_count
        )

    def _is_template(self, leaf: Node, block: TextBlock) -> bool:
        if leaf.tag in _PROSE_TAGS and not leaf.names:
            return self._is_common(
                leaf, block, PAGES_FOR_CONSTANT_PROSE, SHARE_FOR_CONSTANT_PROSE
            )
        return self._is_common(leaf, block)

    def _article_nodes(self, node: Node) -> list[Node]:
        """Find the article and its titles, descending while one slot has most varying prose."""
        if node.tag == "article" or not node.children:
            return [node]
        weights = {child: self._slots[child].varying_prose for child in node.children}
        landmark_children = [
            child for child in node.children if _contains_tag(child, _LANDMARKS)
        ]
        main = max(landmark_children or node.children, key=weights.get)
        siblings = [
            child for child in node.children if child is not main and weights[child]
        ]
        if not landmark_children:
            is_content = main.tag not in ("div", "table", "tr", "td", "form")
            has_prose = any(
                child.tag in ("p", "#text", "section") for child in siblings
            )
            if (
                is_content
                or has_prose
                or weights[main] <= ARTICLE_SHARE * sum(weights.values())
            ):
                return [
                    child
                    for child in node.children
                    if weights[child] or _is_prose(child)
                ]
        article_nodes = []
        for child in node.children:
            if child is main:
                article_nodes += self._article_nodes(main)
            elif child.tag == main.tag == "article":
                article_nodes.append(child)
            else:
                titles = (leaf for leaf in _iter_leaves(child) if leaf.tag == "h1")
                article_nodes += [
                    title for title in titles if self._slots[title].varying_prose
                ]
        return article_nodes


def _iter_leaves(node: Node) -> Iterator[Node]:
    if node.blocks:
        yield node
    for child in node.children:
        yield from _iter_leaves(child)


def _count_prose_chars(node: Node) -> int:
    return sum(block.prose for leaf in _iter_leaves(node) for block in leaf.blocks)


def _is_prose(node: Node) -> bool:
    return node.tag in _PROSE_TAGS or _count_prose_chars(node) > 0


def _contains_tag(node: Node, tags: Collection[str]) -> bool:
    return node.tag in tags or any(
        _contains_tag(child, tags) for child in node.children
    )


def _remove_boilerplate(
    node: Node, page_prose_chars: int, in_article: bool = False
) -> None:
    """Remove nodes marked as boilerplate in place, unless they wrap the whole article."""
    retained = []
    for child in node.children:
        markers = child.names & (
            {"comment"} if child.tag in _LANDMARKS else _BOILERPLATE_NAMES
        )
        if child.tag == "header" and in_article:
            retained += [
                leaf for leaf in _iter_leaves(child) if leaf.tag in HEADING_TAGS
            ]
        elif (
            not (markers or child.tag in _BOILERPLATE_TAGS)
            or _contains_tag(child, {"main"})
            or (
                child.tag != "header"
                and _contains_tag(child, {"h1"})
                and 2 * _count_prose_chars(child) > page_prose_chars
            )
        ):
            _remove_boilerplate(
                child, page_prose_chars, in_article or child.tag in _LANDMARKS
            )
            retained.append(child)
    node.children = retained
