"""Connected components using depth-first search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack.extend(neighbours[node])
    return component_by_node


def find_components_by_shared_tags(node_tags: Iterable[tuple]) -> dict:
    """Find connected components of nodes linked by shared tags; ``None`` tags never match."""
    first_node_by_tag = {}
    return find_connected_components(
        (node, node if tag is None else first_node_by_tag.setdefault(tag, node))
        for node, tag in node_tags
    )
