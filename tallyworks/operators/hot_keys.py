"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits partitions by compressed size, and not in stateful streams. Rows with the
same key compress so well that AQE may miss the skew, so these joins use row counts instead.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.sizing import (
    get_broadcast_threshold,
    repartition_by_size,
    estimate_num_partitions,
)

# Upper bound on the number of hot keys, regardless of the partition count.
MAX_HOT_KEYS = 4096

# Sketch counters per potential hot key. Bounds the error to an eighth of the hot key threshold.
_COUNTERS_PER_KEY = 32
# Approximate number of salt buckets per partition that a hot key would fill, enough to balance the load.
_PARTS_PER_PARTITION = 16
# Clustered joins replicate many rows to each salt bucket, so they use fewer buckets.
_CLUSTER_PARTS_PER_TASK = 4
_SALT_COLUMN = "_salt"
_MATCH_COLUMN = "_match"


def detect_hot_keys(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> dict[object, float]:
    """Return the keys that would each fill at least half a shuffle partition, mapped to their fraction of rows.

    Runs in one pass with a bounded frequent-items sketch per task. Keys near the threshold may or may not be
    detected, which only affects how a join is distributed. Null keys never match in a join and are ignored.
    """
    max_keys = min(2 * (num_partitions or _get_shuffle_partitions(df)), MAX_HOT_KEYS)
    sketch = call_function(
        "approx_top_k", col(key), lit(max_keys), lit(max_keys * _COUNTERS_PER_KEY)
    )
    top_keys, total_rows = df.dropna(subset=key).agg(sketch, F.count("*")).first()
    return {
        value: count / total_rows
        for value, count in top_keys
        if count * max_keys >= total_rows
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Mapping[object, float],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``lookup_join``, salting ``hot_keys`` with a hash of column ``spread_by`` to distribute them across tasks.

    Only hot key rows of ``lookup_df`` are replicated, in proportion to key frequency. ``df`` may be a stream.
    """
    if not hot_keys:
        return lookup_join(df, lookup_df, [key], how)
    num_buckets = _salt_bucket_count(
        col(key), hot_keys, _get_shuffle_partitions(df) * _PARTS_PER_PARTITION
    )
    salted_df = df.withColumn(_SALT_COLUMN, pmod(F.hash(spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1))
    )
    return lookup_join(salted_df, replicated_df, [key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def clustered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[object, float],
    spread_by: str,
    part: str,
) -> DataFrame:
    """Inner join on ``keys``, partitioning the output by only the first key and a new salt column ``part``.

    A downstream aggregation whose grouping keys include both columns needs no shuffle. ``hot_keys`` holds the
    skewed values of the first key, which are salted with a hash of column ``spread_by``. That column must be non-null.
    """
    num_buckets = _salt_bucket_count(
        col(keys[0]), hot_keys, estimate_num_partitions(df) * _CLUSTER_PARTS_PER_TASK
    )
    lookup_values = struct(
        *(column for column in lookup_df.columns if column not in keys)
    ).alias(_MATCH_COLUMN)
    salted_df = df.withColumn(part, pmod(xxhash64(spread_by), num_buckets).cast("int"))
    replicated_df = lookup_df.select(
        *keys, lookup_values, explode(sequence(lit(0), num_buckets - 1)).alias(part)
    )
    return (
        repartition_by_size(
            union_all([salted_df, replicated_df]).dropna(subset=[*keys]), keys[0], part
        )
        .withColumn(
            _MATCH_COLUMN,
            collect_list(_MATCH_COLUMN).over(Window.partitionBy(*keys, part)),
        )
        .filter(col(spread_by).isNotNull())
        .select(*salted_df.columns, inline(_MATCH_COLUMN))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold, so joining it needs no shuffle."""
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= get_broadcast_threshold(df)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_bucket_count(
    key: Column, hot_keys: Mapping[object, float], total_buckets: int
) -> Column:
    """Return a key's salt bucket count (1 unless hot), rounded up to a power of two to limit the set lookups."""
    keys_by_bucket_count = defaultdict(list)
    for value, fraction in hot_keys.items():
        keys_by_bucket_count[
            2 ** math.ceil(math.log2(max(fraction * total_buckets, 1)))
        ].append(value)
    return coalesce(
        *(
            when(key.isin(values), num_buckets)
            for num_buckets, values in keys_by_bucket_count.items()
        ),
        lit(1)
    )
