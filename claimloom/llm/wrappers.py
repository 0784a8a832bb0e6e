"""Wrapper induction for pages from one site, merging their DOM trees with simple tree matching (Yang, 1991).

Each page node maps to one *slot* in the wrapper. Text that appears in the same slot on nearly all pages is template
text. The article is extracted from the slot with the most non-template text.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from heapq import nlargest
from itertools import chain

from claimloom.llm.dom import Node, parse_html

_TEMPLATE_THRESHOLD = 0.8
_MIN_SUPPORT = 4
_SIGNIFICANT_SHARE = 0.1
_LARGEST_TABLE, _MOST_COMPARISONS = 2500, 100_000
_NUMBER_PATTERN = re.compile(r"\d+")
_TEXT_FLOW_TAGS = {
    "blockquote",
    "details",
    "dl",
    "figure",
    "li",
    "ol",
    "table",
    "td",
    "tr",
    "ul",
}


class Slot:
    """A container position aligned across pages, with its template text and content score."""

    def __init__(self, node: Node) -> None:
        self.tag = node.tag
        self.name = node.name
        self.label = _match_key(node)
        self.children: list[Slot] = []
        self.template: set[str] = set()
        self.prose = 0.0


class Wrapper:
    """A site template induced from a set of pages, used to locate each page's article."""

    def __init__(self, pages: Sequence[tuple[Node, str]]) -> None:
        self._root = Slot(Node("body"))
        self._slot_of: dict[Node, Slot] = {}
        self._prose_of: dict[Node, dict[Node, float]] = {}
        for tree, _ in pages:
            self._merge(self._root, tree, {})
        # Deduplicate pages first, or the text of a repeated article would be classified as template.
        unique_pages = {
            (title, *nlargest(3, _iter_content_text(tree), key=len)): tree
            for tree, title in pages
        }
        self._find_template(list(unique_pages.values()))
        for tree, _ in pages:
            self._prose_of[tree] = self._prose(tree)
            for node, score in self._prose_of[tree].items():
                self._slot_of[node].prose += score

    def article(self, tree: Node) -> str:
        """Return a page's article text, one block per line."""
        scores = self._prose_of[tree]
        # An empty, unnamed div may just be misaligned. Any other container in the top-scoring slot is the article.
        candidates = (
            node for node in scores if scores[node] or node.name or node.tag != "div"
        )
        body = max(candidates, key=lambda node: self._slot_of[node].prose)
        article_root = _expand_to_article(body)
        headline = self._headline(tree)
        blocks = list(self._content(article_root, body))
        if headline and not any(leaf.tag == "h1" for leaf in blocks):
            blocks[:0] = self._opening(article_root, headline)
        return "\n".join(leaf.text for leaf in blocks)

    def _merge(self, slot: Slot, node: Node, memo: dict) -> None:
        """Align a node's child containers with a slot's children, inserting new slots for unmatched containers."""
        self._slot_of[node] = slot
        matched = dict(match_children(slot, node, memo)[1])
        merged = []
        position = 0
        for child in node.children:
            if not child.text:
                end = matched[child] + 1 if child in matched else position
                merged += slot.children[position:end] or [Slot(child)]
                position = end
                self._merge(merged[-1], child, memo)
        slot.children = merged + slot.children[position:]

    def _find_template(self, trees: Sequence[Node]) -> None:
        texts_by_slot = defaultdict(list)
        for node in chain.from_iterable(map(_iter_containers, trees)):
            if texts := {leaf.text for leaf in node.children if leaf.text}:
                texts_by_slot[self._slot_of[node]].append(texts)
        for slot, texts in texts_by_slot.items():
            slot.template = _find_template_texts(texts, len(trees), slot.tag)

    def _prose(self, tree: Node) -> dict[Node, float]:
        """Score non-boilerplate containers by their non-template, non-link text length plus half of their children's.

        The smallest container with the headline and a significant share of that text is the likely article region.
        Text outside it, such as a long comment thread, is down-weighted.
        """
        scores, subtree_lengths = {}, {}

        def visit(node: Node) -> int:
            template = self._slot_of[node].template
            containers = [
                child
                for child in node.children
                if not (child.text or child.is_furniture)
            ]
            text_length = sum(
                len(leaf.text) - leaf.linked
                for leaf in node.children
                if leaf.text not in template
            )
            scores[node] = text_length + sum(map(visit, containers)) / 2
            subtree_lengths[node] = text_length + sum(
                map(subtree_lengths.get, containers)
            )
            return text_length

        visit(tree)
        if headline := self._headline(tree):
            threshold = len(headline.text) + _SIGNIFICANT_SHARE * subtree_lengths[tree]
            article_nodes = set(
                _iter_containers(
                    next(
                        (
                            node
                            for node in headline.lineage()
                            if subtree_lengths.get(node, 0) > threshold
                        ),
                        tree,
                    )
                )
            )
            return {
                node: score * (1 if node in article_nodes else _SIGNIFICANT_SHARE)
                for node, score in scores.items()
            }
        return scores

    def _content(self, node: Node, body: Node | None = None) -> Iterator[Node]:
        """Yield a node's leaves, skipping template text, boilerplate and, if ``body`` is given, widgets."""
        for child in node.children:
            if child.text:
                if not self._is_template(child):
                    yield child
            elif child.is_furniture:
                if "header" in f"{child.tag} {child.name}".lower() and node.parent:
                    yield from (
                        leaf for leaf in self._content(child) if leaf.tag == "h1"
                    )
            elif body is None or child in body.lineage() or not self._is_box(child):
                yield from self._content(child, body)

    def _is_template(self, leaf: Node) -> bool:
        return leaf.text in self._slot_of[leaf.parent].template

    def _is_box(self, node: Node) -> bool:
        """Return whether a container is a widget: mostly links, or starting with template text such as "Comments"."""
        leaves = list(node.leaves())
        if sum(2 * leaf.linked - len(leaf.text) for leaf in leaves) > 0:
            return node.tag not in ("li", "td", "tr")
        has_prose = any(
            child.text or child.tag in _TEXT_FLOW_TAGS for child in node.children[1:]
        )
        may_be_widget = node.tag == "div" or (node.tag == "section" and not has_prose)
        return may_be_widget and any(map(self._is_template, leaves[:1]))

    def _headline(self, tree: Node) -> Node | None:
        return next((leaf for leaf in self._content(tree) if leaf.tag == "h1"), None)

    def _opening(self, article_root: Node, headline: Node) -> list[Node]:
        """Return a headline outside the article, plus any lead text if the headline is in a preceding sibling."""
        if not article_root.parent:
            return [headline]
        siblings = article_root.parent.children
        sibling_leaves = {
            leaf
            for sibling in siblings[: siblings.index(article_root)]
            for leaf in sibling.leaves()
        }
        preceding = [
            leaf
            for leaf in self._content(article_root.parent, article_root)
            if leaf in sibling_leaves
        ]
        return (
            preceding[preceding.index(headline) :]
            if headline in preceding
            else [headline]
        )


def extract_articles(pages: Sequence[str]) -> list[str]:
    """Induce a wrapper from one site's pages and use it to extract each page's article."""
    parsed = {html: parse_html(html) for html in sorted(set(pages))}
    wrapper = Wrapper(list(parsed.values()))
    articles = {html: wrapper.article(tree) for html, (tree, _) in parsed.items()}
    return [articles[html] for html in pages]


def match_children(
    slot: Slot, node: Node, memo: dict
) -> tuple[int, list[tuple[Node, int]]]:
    """Run simple tree matching and return the best order- and depth-preserving match's score and top-level pairs.

    Containers match if their tags and names are equal, ignoring digits in names. Exact matches count double. Falls
    back to greedy matching for lists and trees too large for the dynamic programming table.
    """
    if (slot, node) in memo:
        return memo[slot, node]
    slots = slot.children
    nodes = [child for child in node.children if not child.text]
    labels = {child: _match_key(child) for child in nodes}

    def score_match(position: int, child: Node) -> int:
        if slots[position].label != labels[child]:
            return 0
        return (
            1
            + (slots[position].name == child.name)
            + match_children(slots[position], child, memo)[0]
        )

    if len(slots) * len(nodes) > _LARGEST_TABLE or len(memo) > _MOST_COMPARISONS:
        pairs = _match_in_order(slots, nodes)
        best = [(sum(score_match(position, child) for child, position in pairs), pairs)]
    else:
        best = [(0, [])] * (len(slots) + 1)
        for child in nodes:
            prev_row, best = best, best[:1]
            for position, (score, pairs) in enumerate(prev_row[:-1]):
                best_if_skipped = (
                    prev_row[position + 1]
                    if prev_row[position + 1][0] >= best[position][0]
                    else best[position]
                )
                score += score_match(position, child)
                best.append(
                    (score, [*pairs, (child, position)])
                    if score > best_if_skipped[0]
                    else best_if_skipped
                )
    memo[slot, node] = best[-1]
    return best[-1]


def _match_key(node: Node) -> tuple[str, str]:
    return node.tag, node.name and _NUMBER_PATTERN.sub("", node.name)


def _find_template_texts(
    page_texts: Sequence[set[str]], num_pages: int, tag: str
) -> set[str]:
    """Return a slot's template texts, given each page's texts in that slot.

    If pages rarely have unique text in the slot, any repeated text is template. Otherwise, and in lists and tables,
    the text must appear on nearly all pages. An ``article`` element that would be mostly template is assumed to hold
    versions of the same article and is left intact.
    """
    counts = Counter(chain.from_iterable(page_texts))
    is_layout_slot = tag not in _TEXT_FLOW_TAGS and len(page_texts) >= min(
        num_pages, _MIN_SUPPORT
    )
    is_boilerplate = is_layout_slot and sum(
        min(map(counts.get, texts)) > 1 for texts in page_texts
    ) >= _TEMPLATE_THRESHOLD * len(page_texts)
    min_count = (
        2
        if is_boilerplate
        else max(_MIN_SUPPORT, min(num_pages, _TEMPLATE_THRESHOLD * num_pages + 2))
    )
    template = {text for text, count in counts.items() if count >= min_count}
    excess_template_chars = sum(
        len(text) * (count if text in template else -count)
        for text, count in counts.items()
    )
    return set() if tag == "article" and excess_template_chars > 0 else template


def _match_in_order(
    slots: Sequence[Slot], nodes: Sequence[Node]
) -> list[tuple[Node, int]]:
    positions_by_label: dict[tuple[str, str], list[int]] = {}
    for position in reversed(range(len(slots))):
        positions_by_label.setdefault(slots[position].label, []).append(position)
    pairs = []
    for node in nodes:
        available = positions_by_label.get(_match_key(node), [])
        while available and pairs and available[-1] <= pairs[-1][1]:
            available.pop()
        if available:
            pairs.append((node, available.pop()))
    return pairs


def _expand_to_article(body: Node) -> Node:
    """Return the article enclosing ``body``: an ``article`` element, or the parent of a list or of similar sections."""
    lineage = body.lineage()
    for node in lineage:
        if node.tag == "article":
            return node
    for node, parent in zip(lineage, lineage[1:]):
        num_similar = sum(
            (sibling.tag, sibling.name) == (node.tag, node.name)
            for sibling in parent.children
        )
        is_section = num_similar > 1 and (node.name or node.tag == "section")
        if node.tag == "td" or not (
            node.tag in _TEXT_FLOW_TAGS or is_section or len(parent.children) == 1
        ):
            return node
    return lineage[-1]


def _iter_containers(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        if not child.text:
            yield from _iter_containers(child)


def _iter_content_text(node: Node) -> Iterator[str]:
    for child in node.children:
        if child.text:
            yield child.text
        elif not child.is_furniture:
            yield from _iter_content_text(child)
