"""Graph algorithms over ``nodes`` (column ``node``) and ``edges`` (``source``, ``target``).

A node's edges are never collected into a single task, so the algorithms tolerate any degree skew.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.sources.scratch import materialize, materialize_with_metrics

# Number of Arrow batches of edges a task holds in memory at once (10,000 rows each by default).
BATCHES_PER_PIECE = 100
# Number of PageRank iterations to run before materializing the scores and checking convergence.
_STEPS_PER_PASS = 6


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reversed_edge)))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, identified by an arbitrary representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the node
    with the smallest hash in its neighbourhood, repeating until no edges remain. Each iteration is expected
    to remove a constant fraction of the nodes, regardless of topology. Here the neighbourhood extends to
    all nodes reachable within one task's chunk of edges, which eliminates most of the later iterations.
    """
    links, stats = materialize_with_metrics(
        _to_undirected_edges(edges), links=count("*")
    )
    contractions = []
    while stats["links"]:
        node_mapping = _compute_contraction(links, seed=len(contractions))
        contractions.append(node_mapping)
        for endpoint in ("source", "target"):
            links = (
                lookup_join(links, node_mapping.toDF(endpoint, "to"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("to", endpoint)
            )
        links, stats = materialize_with_metrics(
            _to_undirected_edges(links), links=count("*")
        )

    # Later contractions are smaller, so compose the mappings in reverse order.
    labels, *earlier_mappings = reversed([nodes.select("node", "node"), *contractions])
    for node_mapping in earlier_mappings:
        labels = _compose_node_mappings(node_mapping, labels)
    return labels.toDF("node", "component")


def merge_roots(root: np.ndarray, source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Merge edges into a task-local union-find. ``root`` maps each node to the smallest node in its component."""
    root = root.copy()
    # Link each edge's higher root to its lower root, then apply path compression.
    while (root[source] != root[target]).any():
        np.minimum.at(
            root,
            np.maximum(root[source], root[target]),
            np.minimum(root[source], root[target]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's ``in_degree`` and PageRank ``score``, normalised to a mean of 1.

    Edges are deduplicated. Dangling nodes distribute their score uniformly, which is equivalent to
    discarding it and renormalising at the end. Every score is within the relative ``tolerance`` of
    its exact value: if an iteration changes each score by between ``low`` and ``high`` times the
    base score, the error after normalisation is at most ``(high - low) / (1 - high)``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and the tolerance above 0")
    transitions = materialize(_build_transition_edges(nodes, edges))
    delta = col("score") - col("previous")
    scores = nodes.withColumn("score", lit(1.0))
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = (
                lookup_join(
                    transitions,
                    scores.select(col("node").alias("source"), "score"),
                    ["source"],
                )
                .groupBy(col("target").alias("node"))
                .agg(
                    count("degree").alias("in_degree"),
                    (1 + damping * F.sum(col("score") * col("share"))).alias("score"),
                    F.max(when(isnull("degree"), col("score"))).alias("previous"),
                )
            )
        scores, stats = materialize_with_metrics(
            scores, low=F.min(delta), high=F.max(delta), mean=avg("score")
        )
        if stats["mean"] is None or stats["high"] - stats["low"] <= tolerance * (
            1 - stats["high"]
        ):
            return scores.select(
                "node", "in_degree", (col("score") / stats["mean"]).alias("score")
            )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, ignoring direction."""
    sorted_endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.filter("source != target").selectExpr(*sorted_endpoints).distinct()


def _compute_contraction(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative (``to``): the minimum-hash node reachable within any chunk of edges."""
    batches_per_chunk = BATCHES_PER_PIECE

    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays(
                [
                    batch[endpoint]
                    for endpoint in ("source", "target")
                    for batch in chunk
                ]
            )
            codes = endpoints.field("node").dictionary_encode().indices.to_numpy()
            nodes = endpoints.take(np.unique(codes, return_index=True)[1])
            hash_order = np.argsort(nodes.field("hash").to_numpy())
            root = merge_roots(
                np.arange(len(nodes)), *np.argsort(hash_order)[codes].reshape(2, -1)
            )
            yield pa.record_batch(
                {
                    "node": nodes.field("node").take(hash_order),
                    "to": nodes.take(hash_order[root]),
                }
            )

    hashed_edges = links.selectExpr(
        *(
            f"struct(xxhash64({seed}, {c}) AS hash, {c} AS node) AS {c}"
            for c in links.columns
        )
    )
    representatives = hashed_edges.mapInArrow(
        find_local_representatives,
        hashed_edges.selectExpr("source.node", "target AS to").schema,
    )
    return materialize(
        representatives.groupBy("node").agg(F.min("to")["node"].alias("to"))
    )


def _compose_node_mappings(moves: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Compose two ``(node, to)`` mappings, keeping the target from ``moves`` if ``next_mapping`` has no match."""
    joined_df = lookup_join(
        moves.toDF("node", "via"), next_mapping.toDF("via", "to"), ["via"], "left"
    )
    return joined_df.selectExpr("node", "coalesce(to, via) AS to")


def _build_transition_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Weight each edge by the inverse of its source's out-degree, and add a zero-weight self-loop per node.

    The self-loops retain nodes with no incoming edges and carry each node's previous score forward.
    """
    edges = edges.distinct()
    out_degrees = edges.groupBy("source").agg(count("*").alias("degree"))
    weighted_edges = lookup_join(edges, out_degrees, ["source"]).withColumn(
        "share", 1 / col("degree")
    )
    self_loops = nodes.select("node", "node", lit(0.0)).toDF(
        "source", "target", "share"
    )
    return union_all([weighted_edges, self_loops])
