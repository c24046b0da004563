"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011)."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from framelake.llm.page_tree import Node, parse_page
from framelake.llm.workers import with_text_results

# Fraction of the largest density sum that a separate subtree must reach to count as content.
_CANDIDATE_SCORE_RATIO = 0.5
_CONTAINER_TAGS = frozenset(
    {"article", "body", "center", "div", "form", "main", "section", "td"}
)
_LINK_BLOCK_TAGS = frozenset({"div", "dl", "ol", "section", "table", "ul"})


def _descendants(root: Node) -> list[Node]:
    """Return ``root`` and all its descendants in document order."""
    nodes, stack = [], [root]
    while stack:
        nodes.append(node := stack.pop())
        stack += reversed(node.children)
    return nodes


def _path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _aggregate_subtree_counts(nodes: list[Node]) -> None:
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.link_tags += node.link_tags


def _composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, penalized by the link density of the node and the page."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_tags = max(node.link_tags, 1)
    link_chars = max(node.link_chars, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_penalty = node.chars * (
        link_chars / non_link_chars + body.link_chars / body.chars
    )
    inverse_link_density = node.chars / link_chars * tags / link_tags
    return (
        node.chars
        / tags
        * math.log(inverse_link_density, math.log(link_penalty + math.e))
    )


def _find_article_wrappers(nodes: list[Node]) -> set[Node]:
    """Find blocks that wrap the article, kept even if marked with e.g. ``class="has-sidebar"``.

    A wrapper contains a ``main``, an ``article`` with an ``h1``, or an ``h1`` and most of the
    page's non-link text.
    """
    body = nodes[0]
    nodes_with_h1 = set()
    wrappers = set()
    for node in reversed(nodes):
        if node.tag == "h1" or node in nodes_with_h1:
            nodes_with_h1.update((node, node.parent))
        has_most_text = (
            2 * (node.chars - node.link_chars) > body.chars - body.link_chars
        )
        is_article = node.tag == "article" or (has_most_text and node.tag != "header")
        if (
            node.tag == "main"
            or node in wrappers
            or (is_article and node in nodes_with_h1)
        ):
            wrappers.update((node, node.parent))
    return wrappers


def _score_nodes(body: Node) -> list[Node]:
    """Compute node densities, prune boilerplate, and sum the densities of remaining children."""
    nodes = _descendants(body)
    _aggregate_subtree_counts(nodes)
    wrappers = _find_article_wrappers(nodes)
    for node in reversed(nodes):
        non_empty = (child for child in node.children if child.chars)
        node.children = [
            child for child in non_empty if not child.is_furniture or child in wrappers
        ]
        node.density = _composite_density(node, body)
        node.density_sum = sum(child.density for child in node.children)
    return _descendants(body)


def _find_outermost(root: Node, *tags: str) -> list[Node]:
    matches, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag in tags:
            matches.append(node)
        else:
            stack += reversed(node.children)
    return matches


def _text_length(root: Node) -> int:
    return sum(len(node.text) for node in _descendants(root))


def _max_density_sum(root: Node) -> float:
    return max(node.density_sum for node in _descendants(root))


def _find_densest_container(nodes: list[Node]) -> Node:
    """Return the nearest container at or above the node with the largest density sum."""
    densest = max(nodes, key=lambda node: node.density_sum)
    return next(node for node in _path_to_body(densest) if node.tag in _CONTAINER_TAGS)


def _prune_boilerplate_wrappers(nodes: list[Node], top_node: Node) -> list[Node]:
    """Remove boilerplate nodes that were kept as candidate wrappers but don't wrap the article."""
    protected = set(_path_to_body(top_node))
    protected.update(
        node for node in _descendants(top_node) if 2 * node.chars > top_node.chars
    )
    for node in reversed(nodes):
        if node.tag == "main" or node in protected:
            protected.update((node, node.parent))
        node.children = [
            child
            for child in node.children
            if not child.is_furniture or child in protected
        ]
    return _descendants(nodes[0])


def _find_lead_blocks(nodes: list[Node], top_node: Node, tag: str) -> list[Node]:
    """If ``top_node`` has no ``h1``, return the preceding ``tag`` blocks that are or contain one."""
    if _find_outermost(top_node, "h1"):
        return []
    preceding = set(nodes[: nodes.index(top_node)])
    blocks = (
        node for node in _find_outermost(nodes[0], "article", "h1") if node in preceding
    )
    return [node for node in blocks if node.tag == tag and _find_outermost(node, "h1")]


def _find_thread_posts(block: Node) -> list[Node]:
    """Return the posts if ``block`` is a thread: no ``h1``, and most text in multiple articles."""
    posts = _find_outermost(block, "article")
    if len(posts) < 2 or _find_outermost(block, "h1"):
        return []
    return posts if 2 * sum(map(_text_length, posts)) > _text_length(block) else []


def _find_story_above_thread(nodes: list[Node], top_node: Node) -> Node | None:
    """Return the densest container of the article above a thread, if it outscores every reply."""
    if (posts := _find_thread_posts(top_node)) and (
        articles := _find_lead_blocks(nodes, top_node, "article")
    ):
        if _max_density_sum(articles[-1]) > max(map(_max_density_sum, posts)):
            return _find_densest_container(_descendants(articles[-1]))
    return None


def _is_content_sibling(
    sibling: Node, path_node: Node, top_node: Node, threshold: float
) -> bool:
    """Return whether a sibling of a node on the path from ``top_node`` to the body is content."""
    if (sibling.tag, sibling.classes) == (path_node.tag, path_node.classes):
        is_continuation = (
            sibling.classes and path_node is top_node and sibling.tag != "article"
        )
        if sibling.tag == "section" or is_continuation:
            return 2 * sibling.link_chars < sibling.chars
    elif sibling.tag == "p" and sibling.parent.tag != "body":
        return sibling.density >= threshold
    elif _find_thread_posts(sibling):
        return False
    candidate = max(_descendants(sibling), key=lambda node: node.density_sum)
    is_dense = max(sibling.density, candidate.density) >= threshold
    return (
        is_dense
        and candidate.density_sum >= _CANDIDATE_SCORE_RATIO * top_node.density_sum
    )


def _find_content_roots(
    nodes: list[Node], path: list[Node], threshold: float
) -> set[Node]:
    """Return the top-scoring subtree, its article and headline, and other qualifying blocks."""
    top_node = path[0]
    roots = {top_node, *(node for node in path if node.tag == "article")}
    for path_node, parent in zip(path, path[1:]):
        siblings = (child for child in parent.children if child is not path_node)
        roots.update(
            node
            for node in siblings
            if _is_content_sibling(node, path_node, top_node, threshold)
        )
    outermost_root = next(node for node in reversed(path) if node in roots)
    articles = _find_lead_blocks(nodes, outermost_root, "article")[-1:]
    roots.update(
        article for article in articles if _max_density_sum(article) >= threshold
    )
    return roots.union(_find_lead_blocks(nodes, outermost_root, "h1")[-1:])


def _is_link_block(node: Node, threshold: float) -> bool:
    mostly_links = node.link_tags > 1 and 2 * node.link_chars > node.chars
    return node.tag in _LINK_BLOCK_TAGS and mostly_links and node.density < threshold


def extract_main_text(page: str) -> str:
    """Return the main text of a page, one line per text block, in document order."""
    nodes = _score_nodes(parse_page(page))
    top_node = _find_densest_container(nodes)
    nodes = _prune_boilerplate_wrappers(nodes, top_node)
    path = _path_to_body(_find_story_above_thread(nodes, top_node) or top_node)
    threshold = min(node.density for node in path)
    content_nodes = _find_content_roots(nodes, path, threshold)
    for node in nodes:
        if node.parent in content_nodes and not _is_link_block(node, threshold):
            content_nodes.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its code point count ``n_chars``, without a shuffle.

    Each node gets a link-adjusted text density, and the subtree with the largest sum of child
    densities is the core of the article. The minimum density on its path to the body is the
    threshold for including further blocks and removing link blocks. Elements marked as boilerplate
    (menus, ads, forms, comments, etc.) contribute to densities but are never selected.

    Character references are decoded, whitespace within a block is collapsed, and a line break ends
    a block. Null, empty and textless pages produce an empty string, and malformed HTML is parsed
    on a best-effort basis. All rows are preserved, and output columns overwrite input columns of
    the same name.
    """

    def extract_batch(batch: pa.StringArray) -> list[tuple[str]]:
        return [(extract_main_text(page),) for page in batch.to_pylist()]

    extracted = with_text_results(pages, html_col, extract_batch, "text string")
    return extracted.withColumn("n_chars", length("text").cast("long"))
