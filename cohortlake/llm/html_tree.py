"""A lenient HTML parser that builds a tree of a page's visible block elements."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe label noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references far outside the Unicode range, which Python can fail to convert.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text run with its inline markup if ``tag`` is empty. Counts cover the whole subtree."""

    tag: str = ""
    parent: "Node | None" = None
    names: str = ""
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0

    def walk(
        self, skip: Callable[["Node"], bool] = lambda node: False
    ) -> Iterator["Node"]:
        """Traverse the subtree in document order, pruning at any descendant for which ``skip`` returns true."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(child for child in reversed(node.children) if not skip(child))

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, ending with the body."""
        node = self
        while node:
            yield node
            node = node.parent


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_style_match = HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style_match)
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.body = self.current = Node("body")
        self.open_tags = Counter()
        self.run = Node()
        self.parts = []
        self.in_link = False

    def end_run(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            run = self.run
            run.parent, run.text, run.chars = self.current, text, len(text)
            run.link_chars = min(run.link_chars, run.chars)
            self.current.children.append(run)
        self.run, self.parts = Node(), []

    def leave(self) -> str:
        tag, self.current = self.current.tag, self.current.parent
        self.open_tags[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.end_run()
            return
        attributes = dict(attrs)
        is_skipped = tag in SKIPPED_TAGS or (bool(attrs) and _is_hidden(attributes))
        if is_skipped or tag in BLOCK_TAGS or self.open_tags[tag]:
            self.end_run()
            while tag in BLOCK_TAGS and (
                self.current.tag == "p"
                or self.current.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.in_link = False
                self.leave()
            names = " ".join(filter(None, map(attributes.get, ("id", "class", "role"))))
            node = Node(tag, self.current, names)
            if not is_skipped:
                self.current.children.append(node)
            self.current = node
            self.open_tags[tag] += 1
        elif tag == "a" and "href" in attributes:
            self.in_link = True
            self.run.links += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self.end_run()
            while self.leave() != tag:
                pass
        if tag == "a" or tag in BLOCK_TAGS:
            self.in_link = False

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.in_link:
            self.run.link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![`` as a comment, as browsers do. The standard library parser fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)


def parse_html(html: str) -> Node:
    """Parse a page and return its body, excluding scripts, styles, controls, hidden elements and comments."""
    builder = _TreeBuilder()
    builder.feed(OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    builder.end_run()
    return builder.body


def compute_subtree_counts(body: Node) -> list[Node]:
    """Recompute each element's counts from its current children and return all nodes in document order."""
    nodes = list(body.walk())
    for node in nodes:
        if node.tag:
            node.chars = node.link_chars = node.links = 0
        node.tags = node.links
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
        # A text run with siblings is an implicit paragraph, so it counts as a tag.
        parent.tags += node.tags + (bool(node.tag) or len(parent.children) > 1)
    return nodes
