"""DataFrame join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

_KEY_HASH_COLUMN = "_key_hash"
# Above this many ranges, the range filter is not worth applying.
_MAX_RANGES = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, allowing hot keys in ``df`` to be split across tasks.

    Spark broadcasts one side if it is small enough, and otherwise shuffles both. Adaptive query execution
    then splits skewed partitions, but only if the join does not share its partitioning with another
    operator, such as the aggregation that produced ``lookup_df``. Adding the key hash to the join keys
    gives the join its own partitioning without changing the result.
    """
    key_types = [
        {key: dict(side.dtypes)[key] for key in keys} for side in (df, lookup_df)
    ]
    if key_types[0] != key_types[1]:
        raise TypeError(f"join keys differ in type: {key_types[0]} and {key_types[1]}")
    key_hash = F.hash(*keys).alias(_KEY_HASH_COLUMN)
    joined_df = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [_KEY_HASH_COLUMN, *keys], how
    )
    return joined_df.drop(_KEY_HASH_COLUMN)


def build_range_filter(probe_df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches every non-null value of ``column`` in ``probe_df``.

    Applied before a join on the column, it lets Parquet skip most of a large table sorted by that column.
    Ranges are built per month for dates and timestamps, or per string length for ids, so that an
    outlier cannot widen a single range to cover the whole table.
    """
    dtype = dict(probe_df.dtypes)[column]
    string_col = col(column).cast("string")
    bucket = (
        string_col.substr(1, 7)
        if dtype in ("date", "timestamp_ntz")
        else length(string_col)
    )
    bounds = (agg_func(column).cast("string") for agg_func in (F.min, F.max))
    ranges = (
        probe_df.dropna(subset=column)
        .groupBy(bucket)
        .agg(*bounds)
        .take(_MAX_RANGES + 1)
    )
    if len(ranges) > _MAX_RANGES:
        return lit(True)
    predicates = (
        col(column).between(lit(low).cast(dtype), lit(high).cast(dtype))
        for _, low, high in ranges
    )
    return reduce(or_, predicates, lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
