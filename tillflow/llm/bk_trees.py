"""BK-trees of 64-bit fingerprints. Many trees are built or searched at once, level by level.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, everything
within `radius` of a query lies under edges within `radius` of the query's own distance to the node.
"""

import numpy as np

from tillflow.llm.ragged import Ragged, expand_ranges

# One slot per distance from 0 to 64, so a (node, distance) pair packs into one sortable key.
_EDGES_PER_NODE = 65


def build_trees(fingerprints: Ragged) -> Ragged:
    """Build a tree per non-empty row and return row-relative parent indices, -1 for the root."""
    values = fingerprints.values
    roots = fingerprints.offsets[fingerprints.owners]
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        edge_keys = parents[pending] * _EDGES_PER_NODE + _hamming_distance(
            values[pending], values[parents[pending]]
        )
        _, first_indices, group_ids = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][group_ids]
        should_descend = children != pending
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    parents -= roots
    parents[fingerprints.offsets[:-1]] = -1
    return Ragged(parents, fingerprints.offsets)


def search_trees(
    fingerprints: Ragged, parents: Ragged, queries: Ragged, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search each row's tree and return the query and node indices of matches within `radius`."""
    values = fingerprints.values
    children = np.flatnonzero(parents.values >= 0)
    parent_indices = (parents.values + fingerprints.offsets[fingerprints.owners])[
        children
    ]
    edge_keys = parent_indices * _EDGES_PER_NODE + _hamming_distance(
        values[children], values[parent_indices]
    )
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]

    query_indices = np.arange(len(queries.values))
    nodes = fingerprints.offsets[queries.owners]
    matches = [np.empty((2, 0), np.int64)]
    while len(nodes):
        distances = _hamming_distance(queries.values[query_indices], values[nodes])
        is_match = distances <= radius
        matches.append(np.stack([query_indices[is_match], nodes[is_match]]))
        min_keys = nodes * _EDGES_PER_NODE + np.maximum(distances - radius, 0)
        max_keys = nodes * _EDGES_PER_NODE + np.minimum(
            distances + radius, _EDGES_PER_NODE - 1
        )
        starts = np.searchsorted(edge_keys, min_keys)
        counts = np.searchsorted(edge_keys, max_keys, side="right") - starts
        query_indices = np.repeat(query_indices, counts)
        nodes = children[expand_ranges(starts, counts)]
    return tuple(np.concatenate(matches, axis=1))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
