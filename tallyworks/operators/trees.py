"""Traverse parent links up to the root in O(log depth) passes.

The input has the columns ``node`` and ``parent``, which is null for a root. Nodes in or below a
cycle, or below an unknown parent, never reach a root and are excluded.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    size,
    when,
)

from tallyworks.operators.joins import lookup_join
from tallyworks.sources.scratch import materialize_with_metrics

_JUMPS_PER_PASS = 4


def compute_depths(tree: DataFrame) -> DataFrame:
    """Return each node with its ``depth``, the number of its ancestors."""
    initial_depth = col("parent").isNotNull().cast("int")
    return _traverse_ancestors(
        tree, initial_depth, extend=add, length=col("trail")
    ).toDF("node", "depth")


def compute_ancestors(tree: DataFrame) -> DataFrame:
    """Return each node with an array of its ``ancestors``, root first."""
    initial_path = array_compact(array("parent"))
    return _traverse_ancestors(
        tree, initial_path, extend=concat, length=size("trail")
    ).toDF("node", "ancestors")


def _traverse_ancestors(
    tree: DataFrame,
    initial_path: Column,
    extend: Callable[[Column, Column], Column],
    length: Column,
) -> DataFrame:
    """Traverse by pointer jumping: extend each node's path with that of the highest ancestor reached so far."""
    state = tree.select("node", col("parent").alias("top"), initial_path.alias("trail"))
    reached_root = col("top").isNull()
    levels_covered = 1
    while True:
        ancestor_state = state.toDF("top", "next_top", "upper_trail")
        for _ in range(_JUMPS_PER_PASS):
            extended_path = coalesce(extend(col("upper_trail"), col("trail")), "trail")
            state = (
                lookup_join(state, ancestor_state, ["top"], "left")
                .filter(reached_root | col("upper_trail").isNotNull())
                .select(
                    "node", col("next_top").alias("top"), extended_path.alias("trail")
                )
            )
        state, metrics = materialize_with_metrics(
            state, levels=F.max(when(reached_root, length + 1))
        )
        levels_covered *= _JUMPS_PER_PASS + 1
        if (metrics["levels"] or 0) < levels_covered:
            return state.filter(reached_root).select("node", "trail")
