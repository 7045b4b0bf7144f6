"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Article content has many characters per tag and little link text. Each node is scored by this density, and the element
with the highest sum of child densities is the content root. The minimum density on the path from that root to the
body is the threshold used to filter the blocks in and around it.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length

from cohortlake.llm.columns import coalesce_to_empty
from cohortlake.llm.frames import read_corpus
from cohortlake.llm.html_tree import Node, compute_subtree_counts, parse_html

# Tags and id/class/role keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
PROSE_TAGS = HEADING_TAGS | {"", "blockquote", "p", "pre"}
PROSE_CONTENT_TAGS = PROSE_TAGS | {"dl", "ol", "table", "tbody", "ul"}
MENU_LINK_RATIO = 0.6


def _extract_name_words(node: Node) -> set[str]:
    return {word.lower() for word in NAME_WORD_PATTERN.findall(node.names)}


def _get_boilerplate_markers(node: Node) -> set[str]:
    return (_extract_name_words(node) & BOILERPLATE_KEYWORDS) | (
        {node.tag} & BOILERPLATE_TAGS
    )


def _find_tagged_and_ancestors(nodes: list[Node], *tags: str) -> set[Node]:
    """Return the elements matching any of ``tags``, along with their ancestors."""
    matches = set()
    for node in reversed(nodes):
        if node.tag in tags or node in matches:
            matches.update((node, node.parent))
    return matches


def _find_tagged_and_descendants(nodes: list[Node], *tags: str) -> set[Node]:
    """Return the elements matching any of ``tags``, along with their descendants."""
    matches = set()
    for node in nodes:
        if node.tag in tags or node.parent in matches:
            matches.add(node)
    return matches


def _remove_boilerplate(body: Node) -> None:
    """Remove elements marked as boilerplate in place, preserving the article's wrappers and title."""
    nodes = compute_subtree_counts(body)
    main_containers = _find_tagged_and_ancestors(nodes, "main")
    title_containers = _find_tagged_and_ancestors(nodes, "h1")
    article_nodes = _find_tagged_and_descendants(nodes, "article")

    def should_keep(node: Node) -> bool:
        if (
            not node.tag
            or not (markers := _get_boilerplate_markers(node))
            or node in main_containers
        ):
            return True
        if markers == {"header"} and (
            node in article_nodes or _extract_name_words(node) & ARTICLE_KEYWORDS
        ):
            if node.tag not in HEADING_TAGS:
                node.children = [
                    child
                    for child in node.children
                    if child.tag in HEADING_TAGS or child in title_containers
                ]
            return True
        return (
            node in title_containers
            and node.tag != "header"
            and 2 * (node.chars - node.link_chars) > body.chars
        )

    for node in body.walk():
        node.children = list(filter(should_keep, node.children))


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted to favour nodes with less link content than the page as a whole."""
    if not node.chars:
        return 0.0
    tag_count = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_weight = (
        node.chars / non_link_chars * node.link_chars
        + max(body.link_chars, 1) / body.chars * node.chars
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tag_count / max(node.links, 1)
    )
    return (
        node.chars
        / tag_count
        * math.log(inverse_link_ratio, math.log(link_weight + math.e))
    )


def _find_content_root(nodes: list[Node], density: dict[Node, float]) -> Node:
    """Return the element with the highest sum of child densities. Ties favour one inside ``main`` or ``article``."""
    preferred_nodes = _find_tagged_and_descendants(nodes, "main", "article")
    return max(
        nodes,
        key=lambda node: (
            sum(density[child] for child in node.children),
            node in preferred_nodes,
        ),
    )


def _is_title(node: Node) -> bool:
    """Check whether the node has no links and is an ``h1`` or a container of only headings that includes one."""
    elements = [node] if node.tag == "h1" else node.children
    return (
        not node.links
        and "h1" in (tags := {element.tag for element in elements})
        and tags <= HEADING_TAGS
    )


def _select_article_subtrees(
    nodes: list[Node], content_root: Node, density: dict[Node, float], threshold: float
) -> list[Node]:
    """Select the article's subtrees: the content root plus siblings that continue it at each level up to the body.

    The ``article`` element enclosing the root is never split. Sibling articles are included if they meet the threshold.
    """
    article_containers = _find_tagged_and_ancestors(nodes, "article")
    title_containers = _find_tagged_and_ancestors(nodes, "h1")
    enclosing_article = next(
        (node for node in content_root.path() if node.tag == "article"), None
    )
    selected, article_has_title = [content_root], False
    for node in content_root.path():
        if node is enclosing_article:
            selected, article_has_title = [node], node in title_containers
        if node.parent is None:
            break
        if selected == [node] and node.tag in PROSE_CONTENT_TAGS and node.parent.parent:
            selected = [node.parent]
            continue
        has_title = article_has_title or any(
            child.tag == "h1"
            for subtree in selected
            for child in (subtree, *subtree.children)
        )
        expanded = []
        for sibling in node.parent.children:
            has_same_markup = (sibling.tag, sibling.names) == (
                node.tag,
                node.names,
            ) and (node.names or node.tag == "section")
            is_sibling_article = (
                sibling.tag == node.tag
                and sibling in article_containers
                and node in article_containers
            )
            is_continuation = (
                has_same_markup
                or is_sibling_article
                or (sibling.tag in PROSE_TAGS and not has_title)
            )
            if sibling is node:
                expanded += selected
            elif (_is_title(sibling) and not has_title) or (
                is_continuation and density[sibling] >= threshold
            ):
                expanded.append(sibling)
        selected = expanded
    return selected


def _iter_content_blocks(html: str) -> Iterator[str]:
    body = parse_html(html)
    _remove_boilerplate(body)
    nodes = compute_subtree_counts(body)
    density = {node: composite_density(node, body) for node in nodes}
    content_root = _find_content_root(nodes, density)
    threshold = min(density[node] for node in content_root.path())

    def is_menu(node: Node) -> bool:
        return (
            node.tag not in PROSE_TAGS
            and density[node] <= threshold
            and node.link_chars > MENU_LINK_RATIO * node.chars
        )

    for subtree in _select_article_subtrees(nodes, content_root, density, threshold):
        yield from (node.text for node in subtree.walk(is_menu) if node.text)


def extract_main_text(html: str) -> str:
    """Return the article text in document order, with entities decoded and whitespace collapsed to single spaces."""
    return " ".join(_iter_content_blocks(html))


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the main text of each row's full ``html``, without shuffling, dropping or merging rows.

    Null, empty and boilerplate-only pages produce an empty string. Malformed and arbitrarily nested markup is supported.
    Density ties are resolved in favour of a subtree inside ``main`` or ``article``, then by document order.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py()) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract_text_udf(coalesce_to_empty("html")))


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = with_main_text(read_corpus(spark, corpus, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
