"""Parse an HTML page into a tree of block-level elements, with text runs as leaves."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

# HTML tags grouped by how they are handled. All others are inline: they neither open a node nor end a text run.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address br caption dd dt figcaption hr legend p pre summary th".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article blockquote center details div dl fieldset figure li main ol section table td tr ul".split()
)

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|disqus|footer"
    r"|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply"
    r"|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Deeper elements are flattened into their ancestor at this depth, as in browsers. Their text is preserved.
_MAX_DEPTH = 120


class Node:
    """A container with ``children``, or a leaf with ``text`` whose ``tag`` is ``h1`` for a headline, otherwise ``p``.

    ``is_furniture`` flags boilerplate markup such as menus and adverts. ``linked`` counts characters inside links.
    """

    def __init__(
        self,
        tag: str,
        name: str = "",
        is_boilerplate: bool = False,
        text: str = "",
        linked: int = 0,
    ) -> None:
        self.tag = tag
        self.name = name
        self.is_furniture = is_boilerplate
        self.text = text
        self.linked = linked
        self.children: list[Node] = []
        self.parent: Node | None = None

    def add(self, child: "Node") -> None:
        """Append a child."""
        self.children.append(child)
        child.parent = self

    def lineage(self) -> list["Node"]:
        """Return this node and its ancestors, innermost first."""
        return [self, *self.parent.lineage()] if self.parent else [self]

    def leaves(self) -> Iterator["Node"]:
        """Yield the text nodes in this subtree, in document order."""
        if self.text:
            yield self
        for child in self.children:
            yield from child.leaves()


def parse_html(html: str) -> tuple[Node, str]:
    """Parse possibly malformed HTML into a tree and a title. Blocks matching most of the title become headlines."""
    builder = _TreeBuilder()
    # Browsers read an unknown marked section as a comment, while some versions of the parser raise on it.
    builder.feed(html.replace("<![", "<!x["))
    builder.close()
    builder.end_run()
    tree = builder.path[0]
    title = " ".join("".join(builder.title).split())
    for leaf in tree.leaves():
        if leaf.text in title and 2 * len(leaf.text) > len(title):
            leaf.tag = "h1"
    _unflag_article_containers(tree)
    return tree, title


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path, self.title = [Node("body")], []
        self._run = []
        self._linked = 0
        self._in_link = False
        self._in_title = False
        self._leaf_tag = "p"
        self._skipped: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped and not (tag in ("p", "li") and self._skipped == [tag]):
            if tag not in _VOID_TAGS:
                self._skipped.append(tag)
            return
        self._skipped = []
        name, has_boilerplate_name, is_hidden = (
            _parse_attributes(dict(attrs)) if attrs else ("", False, False)
        )
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.end_run()
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        if (
            is_hidden
            or tag in _IGNORED_TAGS
            or (
                has_boilerplate_name
                and tag not in _CONTAINER_TAGS
                and tag not in _HEADING_TAGS
            )
        ):
            self._skipped = [tag]
        elif tag in _CONTAINER_TAGS:
            self._open(
                Node(tag, name, has_boilerplate_name or tag in _BOILERPLATE_TAGS)
            )
        elif tag in _PARAGRAPH_TAGS:
            self._leaf_tag = "h1" if tag == "h1" else "p"
        elif tag == "a":
            self._in_link = any(key == "href" for key, _ in attrs)
        self._in_title = tag == "title"

    def handle_endtag(self, tag: str) -> None:
        if tag in self._skipped[-_MAX_DEPTH:]:
            while self._skipped.pop() != tag:
                pass
        elif tag in _CONTAINER_TAGS and any(node.tag == tag for node in self.path):
            self.end_run()
            self._skipped, self._in_link = [], False
            while self.path.pop().tag != tag:
                pass
        elif tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.end_run()
            self._leaf_tag = "p"
        elif tag in ("a", "title"):
            self._in_link = self._in_title = False

    def handle_data(self, data: str) -> None:
        if self._in_title:
            self.title.append(data)
        elif not self._skipped:
            self._run.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self.path[-1].add(
                    Node(self._leaf_tag, text=text, linked=min(self._linked, len(text)))
                )
            self._run, self._linked = [], 0

    def _open(self, node: Node) -> None:
        implicitly_closed_tags = {"li": ("li",), "td": ("td",), "tr": ("td", "tr")}.get(
            node.tag, ()
        )
        while self.path[-1].tag in implicitly_closed_tags:
            self.path.pop()
        if len(self.path) < _MAX_DEPTH:
            self.path[-1].add(node)
            self.path.append(node)


def _parse_attributes(attributes: dict[str, str | None]) -> tuple[str, bool, bool]:
    """Return an element's name (id, class and role), whether that indicates boilerplate, and whether it is hidden."""
    name = " ".join(filter(None, map(attributes.get, ("id", "class", "role"))))
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    parts = _NAME_PART_PATTERN.findall(_LAYOUT_MODIFIER_PATTERN.sub("", name))
    return (
        name,
        any(_BOILERPLATE_NAME_PATTERN.fullmatch(part.lower()) for part in parts),
        is_hidden,
    )


def _unflag_article_containers(node: Node) -> None:
    """Recursively clear the boilerplate flag on containers that wrap the article, regardless of their names.

    The largest non-header child with a headline qualifies if it has over two blocks and over 10% of the non-link text.
    """
    text_lengths = {
        child: sum(len(leaf.text) - leaf.linked for leaf in child.leaves())
        for child in node.children
    }
    candidates = [
        child
        for child in text_lengths
        if child.tag != "header" and any(leaf.tag == "h1" for leaf in child.leaves())
    ]
    largest = max(candidates, key=text_lengths.get, default=None)
    if (
        largest
        and len([*largest.leaves()]) > 2
        and 10 * text_lengths[largest] > sum(text_lengths.values())
    ):
        largest.is_furniture = False
        _unflag_article_containers(largest)
