"""Single-machine reference implementations used to validate the Spark graph algorithms."""

from collections import Counter

import numpy as np


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    return components


def pagerank(nodes, edges, damping=0.85):
    """Compute exact PageRank scores, normalized to mean 1, by solving the linear system."""
    index = {node: i for i, node in enumerate(nodes)}
    size = len(nodes)
    out_degrees = Counter(source for source, _ in set(edges))
    transition = np.zeros((size, size))
    for source, target in set(edges):
        transition[index[target], index[source]] = 1 / out_degrees[source]
    transition[:, [index[node] for node in nodes if node not in out_degrees]] = 1 / size
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(size) - damping * transition, np.full(size, 1 - damping)
            ),
            strict=True,
        )
    )
