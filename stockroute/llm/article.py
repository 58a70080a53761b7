"""Extract the article from a page's DOM tree, after the site's wrapper has separated content from template."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Mapping
from itertools import pairwise

from stockroute.llm.dom import HEADING_TAGS, Node
from stockroute.llm.furniture import DECLARED, HINTED, NAMED
from stockroute.llm.templates import BYLINE_CHARS
from stockroute.llm.wrappers import LAYOUT_TAGS, assign_shape_ids


def drop_declared_boilerplate(root: Node) -> None:
    """Remove ``DECLARED`` boilerplate, except article headlines and page-level containers such as an enclosing form."""
    nodes = root.nodes()
    page_prose_chars = sum(node.prose for node in nodes)
    parent_of = _build_parent_map(nodes)
    main_ancestors, h1_ancestors = (
        _collect_with_ancestors([node for node in nodes if node.tag == tag], parent_of)
        for tag in ("main", "h1")
    )
    _prune_nodes(
        nodes,
        lambda node: node.mark == DECLARED
        and node not in main_ancestors
        and node not in h1_ancestors,
    )
    if not any(node.mark == DECLARED for node in h1_ancestors - main_ancestors):
        return

    prose_chars = _sum_subtrees(nodes, lambda node: node.prose)
    article_nodes = set()
    for node in nodes:
        if node.tag in ("article", "main") or parent_of.get(node) in article_nodes:
            article_nodes.add(node)
    for node in reversed(nodes):
        retained_children = []
        for child in node.children:
            if (
                child.mark != DECLARED
                or child in main_ancestors
                or (
                    child.tag in LAYOUT_TAGS
                    and 2 * prose_chars[child] > page_prose_chars
                )
            ):
                retained_children.append(child)
            elif node in article_nodes:
                retained_children.extend(
                    leaf for leaf in child.leaves() if leaf.tag == "h1"
                )
        node.children = retained_children


def extract_article_leaves(
    root: Node, content_leaves: Container[Node], site_prose_chars: Mapping[Node, int]
) -> list[Node]:
    """Return the article's leaves in document order, given the non-template leaves and site-wide prose length per slot.

    The tree is pruned in place.
    """
    original_children = {node: node.children for node in root.nodes()}
    all_leaves = [node for node in original_children if node.text]
    drop_declared_boilerplate(root)
    _drop_suspected_boilerplate(root, content_leaves)
    nodes = root.nodes()
    subheadings = {
        node for node in nodes if node.tag in HEADING_TAGS and node.tag != "h1"
    }
    _prune_nodes(nodes, lambda node: not node.children and node not in content_leaves)
    article_leaves = _select_densest_leaves(root, original_children, site_prose_chars)

    # Restore subheadings shared by all articles, such as "Ingredients": they look like template text but are content.
    selected_leaves = set(article_leaves)
    candidate_leaves = (
        all_leaves[all_leaves.index(article_leaves[0]) :] if article_leaves else []
    )
    for next_leaf, leaf in pairwise(reversed(candidate_leaves)):
        if (
            leaf in subheadings
            and next_leaf in selected_leaves
            and next_leaf.tag != "h1"
        ):
            selected_leaves.add(leaf)
    return [leaf for leaf in candidate_leaves if leaf in selected_leaves]


def _drop_suspected_boilerplate(root: Node, content_leaves: Container[Node]) -> None:
    """Remove elements flagged by a keyword in their names, unless the wrapper found article prose in them.

    Any body text is enough to keep a ``HINTED`` element. A ``NAMED`` element must contain the headline or the first
    paragraph, and more prose than the rest of the page.
    """
    nodes = root.nodes()
    if not any(node.mark in (HINTED, NAMED) for node in nodes):
        return
    leaves = [node for node in nodes if node in content_leaves]
    parent_of = _build_parent_map(nodes)
    prose_chars = _sum_subtrees(
        nodes, lambda node: node.prose * (node in content_leaves)
    )
    link_chars = _sum_subtrees(nodes, lambda node: node.link_chars)
    paragraph_ancestors = _collect_with_ancestors(
        [leaf for leaf in leaves if leaf.tag not in LAYOUT_TAGS or _is_paragraph(leaf)],
        parent_of,
    )

    named_nodes = set()
    for node in nodes:
        if node.mark == NAMED or parent_of.get(node) in named_nodes:
            named_nodes.add(node)
    other_prose_chars = sum(
        leaf.prose
        for leaf in leaves
        if leaf not in named_nodes and leaf.tag not in HEADING_TAGS
    )
    leaves_from_headline = (
        leaves[leaves.index(_find_headline(leaves)) :] if leaves else []
    )
    headline_ancestors = _collect_with_ancestors(
        [leaf for leaf in leaves_from_headline[:1] if leaf.tag in HEADING_TAGS],
        parent_of,
    )
    lead_ancestors = _collect_with_ancestors(
        [leaf for leaf in leaves_from_headline if _is_paragraph(leaf)][:1], parent_of
    )
    main_ancestors = _collect_with_ancestors(
        [node for node in nodes if node.tag == "main"], parent_of
    )

    def is_boilerplate(node: Node) -> bool:
        if (
            node.mark not in (HINTED, NAMED)
            or node in main_ancestors
            or (node.tag == "article" and node in headline_ancestors)
        ):
            return False
        if node.mark == HINTED:
            return node not in lead_ancestors and (
                node not in paragraph_ancestors or prose_chars[node] <= link_chars[node]
            )
        return (
            node not in headline_ancestors and node not in lead_ancestors
        ) or prose_chars[node] <= other_prose_chars

    _prune_nodes(nodes, is_boilerplate)


def _select_densest_leaves(
    root: Node,
    original_children: dict[Node, list[Node]],
    site_prose_chars: Mapping[Node, int],
) -> list[Node]:
    """Return the leaves of the element enclosing the slot with the most prose, preceded by their headline and lead."""

    def is_article_fragment(node: Node) -> bool:
        matching_siblings = [
            sibling
            for sibling in parent_of[node].children
            if (sibling.tag, sibling.name) == (node.tag, node.name)
        ]
        if not node.name and node.tag != "section":
            matching_siblings = [
                sibling
                for sibling in matching_siblings
                if shape_ids[sibling] == shape_ids[node]
            ]
        return node.tag not in LAYOUT_TAGS or len(matching_siblings) > 1

    nodes = root.nodes()
    leaves = [node for node in nodes if node.text]
    parent_of = _build_parent_map(nodes)
    container = max(
        _find_main_element(nodes, leaves, parent_of).nodes(),
        key=lambda node: (site_prose_chars[node], _count_direct_prose_chars(node)),
    )
    within_article = any(
        node.tag == "article"
        for node in _collect_with_ancestors([container], parent_of)
    )
    shape_ids = {} if within_article else _shapes(original_children)
    while (
        container is not root
        and container.tag != "article"
        and (within_article or is_article_fragment(container))
    ):
        container = parent_of[container]

    body_leaves = container.leaves()
    preceding_leaves = leaves[: leaves.index(body_leaves[0])] if body_leaves else []
    headline_indices = [
        index for index, leaf in enumerate(preceding_leaves) if leaf.tag == "h1"
    ]
    if not headline_indices or any(leaf.tag == "h1" for leaf in body_leaves):
        return body_leaves
    return [
        leaf
        for leaf in preceding_leaves[headline_indices[-1] :]
        if leaf.tag == "p" or leaf.tag in HEADING_TAGS
    ] + body_leaves


def _find_main_element(
    nodes: list[Node], leaves: list[Node], parent_of: Mapping[Node, Node]
) -> Node:
    """Return the ``article`` containing the first paragraph after the headline, whatever follows it, or else the root.

    If the page has several ``article`` elements, the match must also contain the ``h1``, as it could be just a teaser.
    """
    if not leaves:
        return nodes[0]
    headline = _find_headline(leaves)
    lead_paragraph = [
        leaf for leaf in leaves[leaves.index(headline) :] if _is_paragraph(leaf)
    ][:1]
    ancestors, articles = _collect_with_ancestors(lead_paragraph, parent_of), [
        node for node in nodes if node.tag == "article"
    ]
    if len(articles) > 1:
        ancestors &= (
            _collect_with_ancestors([headline], parent_of)
            if headline.tag == "h1"
            else set()
        )
    return next((article for article in articles if article in ancestors), nodes[0])


def _shapes(children_of: dict[Node, list[Node]]) -> dict[Node, int]:
    """Return each node's shape id in the tree described by ``children_of``, whose keys must be in document order."""
    tree_copy = Node.from_rows(
        [(node.tag, len(children), node.name) for node, children in children_of.items()]
    )
    return dict(
        zip(children_of, map(assign_shape_ids(tree_copy).get, tree_copy.nodes()))
    )


def _find_headline(leaves: list[Node]) -> Node:
    return min(
        leaves, key=lambda leaf: (leaf.tag != "h1", leaf.tag not in HEADING_TAGS)
    )


def _is_paragraph(leaf: Node) -> bool:
    return leaf.tag not in HEADING_TAGS and leaf.prose >= BYLINE_CHARS


def _count_direct_prose_chars(node: Node) -> int:
    """Count the non-link characters in a node's own text and in its child paragraphs, headings and list items."""
    return node.prose + sum(
        child.prose for child in node.children if child.tag not in LAYOUT_TAGS
    )


def _build_parent_map(nodes: list[Node]) -> dict[Node, Node]:
    return {child: node for node in nodes for child in node.children}


def _collect_with_ancestors(
    nodes: Iterable[Node], parent_of: Mapping[Node, Node]
) -> set[Node]:
    """Return the given nodes and all their ancestors."""
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = parent_of.get(node)
    return visited


def _sum_subtrees(
    nodes: list[Node], value_fn: Callable[[Node], int]
) -> dict[Node, int]:
    """Sum ``value_fn`` over each node's subtree, including the node itself. ``nodes`` must be in document order."""
    sums = {}
    for node in reversed(nodes):
        sums[node] = value_fn(node) + sum(sums[child] for child in node.children)
    return sums


def _prune_nodes(nodes: list[Node], should_remove: Callable[[Node], bool]) -> None:
    """Remove matching nodes and their subtrees bottom-up, evaluating each node after its children."""
    for node in reversed(nodes):
        if node.children:
            node.children = [
                child for child in node.children if not should_remove(child)
            ]
