"""Choose partition counts based on input size.

Adaptive query execution (AQE) sizes a task by the compressed bytes that it reads. A stage that repeatedly sorts and
aggregates those rows needs many times that much memory, so such a stage sets its partition count explicitly.
"""

import math

from pyspark.sql import DataFrame

# Target amount of Parquet input per task.
INPUT_BYTES_PER_TASK = 6 * 2**20
# Upper bound on the task count, unless the session has more shuffle partitions.
MAX_TASKS = 4096

_UNKNOWN_SIZE = 2**60


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, ignoring unknown sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def is_single_scan(rows: DataFrame) -> bool:
    """Return whether the plan has a single scan, so that recomputing it does not repeat a join."""
    return rows._jdf.queryExecution().analyzed().collectLeaves().size() == 1


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's automatic broadcast join threshold in bytes."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the whole input is small enough to broadcast, so saving a shuffle is not worth an extra job."""
    return estimate_input_bytes(rows) <= get_broadcast_threshold(rows)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count that keeps every core busy and bounds the input per task."""
    spark = rows.sparkSession
    max_partitions = max(MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(
        min(
            math.ceil(estimate_input_bytes(rows) / INPUT_BYTES_PER_TASK), max_partitions
        ),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with input size. AQE sets the count for small inputs."""
    num_partitions = estimate_num_partitions(rows)
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)
