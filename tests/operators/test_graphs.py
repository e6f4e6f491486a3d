from itertools import pairwise

import pytest

from tallyworks.operators import graphs
from tests import brute_force
from tests.support import make_df, session_with

NODES = list(range(400))
# A long path, a star, a cycle, a duplicated and reversed edge, and a self-loop. All other nodes are isolated.
EDGES = [
    *pairwise(range(200)),
    *((leaf, 200) for leaf in range(201, 350)),
    *((200, leaf) for leaf in range(201, 220)),
    *pairwise([350, 351, 352, 350]),
    *[(360, 361), (360, 361), (361, 360), (370, 370)],
]


def make_graph(spark, edges):
    return make_df(spark, "node long", [(node,) for node in NODES]), make_df(
        spark, "source long, target long", edges
    )


@pytest.mark.parametrize(
    ("edges", "batch_size"),
    [(EDGES, 1000), (EDGES, 8), ([], 8)],
    ids=["whole", "cut", "none"],
)
def test_connected_components_match_brute_force(spark, monkeypatch, edges, batch_size):
    monkeypatch.setattr(graphs, "BATCHES_PER_PIECE", 3)
    session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    )
    labels = dict(graphs.connected_components(*make_graph(session, edges)).collect())
    components = {
        node: {other for other in NODES if labels[other] == labels[node]}
        for node in NODES
    }
    assert components == brute_force.connected_components(NODES, edges)


@pytest.mark.parametrize("edges", [EDGES, []], ids=["mixed", "no edges"])
def test_pagerank_matches_brute_force_within_tolerance(spark, edges):
    scores_df = graphs.pagerank(*make_graph(spark, edges), tolerance=0.01)
    assert dict(scores_df.select("node", "score").collect()) == pytest.approx(
        brute_force.pagerank(NODES, edges), rel=0.01
    )


def test_pagerank_respects_damping_factor(spark):
    scores = dict(
        graphs.pagerank(*make_graph(spark, EDGES), damping=0.4)
        .select("node", "score")
        .collect()
    )
    assert scores == pytest.approx(
        brute_force.pagerank(NODES, EDGES, damping=0.4), rel=0.01
    )


def test_pagerank_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError, match="damping"):
        graphs.pagerank(*make_graph(spark, []), damping=1)
