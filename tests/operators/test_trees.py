import pytest

from tallyworks.operators import trees
from tests.support import make_df

COLUMNS = "node string, parent string"


def test_excludes_nodes_with_no_path_to_a_root(spark):
    rooted = [("root", None), ("child", "root"), ("", "child"), ("other root", None)]
    unrooted = [
        ("a", "b"),
        ("b", "a"),
        ("below cycle", "a"),
        ("own", "own"),
        ("lost", "Root"),
        ("deeper", "lost"),
    ]
    tree_df = make_df(spark, COLUMNS, rooted + unrooted)
    assert dict(trees.compute_depths(tree_df).collect()) == {
        "root": 0,
        "child": 1,
        "": 2,
        "other root": 0,
    }
    assert dict(trees.compute_ancestors(tree_df).collect()) == {
        "root": [],
        "child": ["root"],
        "": ["root", "child"],
        "other root": [],
    }


@pytest.mark.parametrize("length", [0, 5, 6, 25, 700])
def test_depth_has_no_limit(spark, length):
    chain_df = make_df(
        spark, COLUMNS, [(str(i), str(i - 1) if i else None) for i in range(length)]
    )
    assert dict(trees.compute_depths(chain_df).collect()) == {
        str(i): i for i in range(length)
    }
