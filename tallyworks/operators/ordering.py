"""Distributed row numbering, ranking and lag for tables and groups too large for one task.

Rows are range-partitioned on the full sort key into partitions of similar size, so even a heavily
skewed group is distributed. Each partition is processed independently, and one aggregate value per
partition propagates the result across partition boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.sources.scratch import materialize

_POSITION = "_position"
_PARTITION_ID = "_slice"
_VALUE = "_value"

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    count: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> NumberedRows:
    """Add column ``name`` with consecutive row numbers ordered by ``order_by``, starting at ``after + 1``."""
    partitioned_df = _materialize_sorted_partitions(df, order_by)
    partition_sizes = _aggregate_per_partition(partitioned_df, F.count("*"))
    offsets = list(accumulate((size or 0 for size in partition_sizes), initial=0))
    index_in_partition = col(_POSITION) % (1 << _ROW_BITS)
    partition_offset = expr(f"array({', '.join(map(str, offsets))})[{_PARTITION_ID}]")
    row_number = partition_offset + index_in_partition + (after + 1)
    return NumberedRows(
        partitioned_df.withColumn(name, row_number).drop(_POSITION, _PARTITION_ID),
        offsets[-1],
    )


def with_surrogate_ids(
    df: DataFrame,
    schema: StructType,
    order_by: Sequence[Column | str],
    after: int,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Conform ``df`` to ``schema`` for appending, generating surrogate ids for the schema's first column.

    Ids are consecutive from ``after + 1``. Missing columns are filled from ``defaults``, or with null.
    """
    numbered_df = add_row_numbers(df, order_by, schema.names[0], after).rows
    column_exprs = {name: lit(value) for name, value in (defaults or {}).items()}
    column_exprs |= {name: col(name) for name in numbered_df.columns}
    return numbered_df.select(
        *(
            column_exprs.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def with_rank(df: DataFrame, score: str, unique: str, name: str) -> DataFrame:
    """Add rank column ``name``: one plus the number of rows with a higher, non-null ``score``.

    The ``unique`` column is only used to distribute heavily tied scores across partitions.
    """
    numbered_df = add_row_numbers(df, [desc(score), unique], name).rows
    ranks = numbered_df.groupBy(score).agg(F.min(name).alias(name))
    return lookup_join(numbered_df.drop(name), ranks, [score], "left")


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` from the preceding rows of the group.

    Equivalent to ``lag`` when ``value`` is never null. On a union of two tables where only one
    supplies the values, it acts as an as-of join.
    """
    partitioned_df = _materialize_sorted_partitions(
        df.withColumn(_VALUE, value), [*keys, *order_by]
    )
    preceding_window = (
        Window.partitionBy(_PARTITION_ID, *keys)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_boundary_rows(partitioned_df)
        .withColumn(name, last(_VALUE, ignorenulls=True).over(preceding_window))
        .filter(shiftright(_POSITION, _ROW_BITS) == col(_PARTITION_ID))
        .drop(_POSITION, _PARTITION_ID, _VALUE)
    )


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 for an empty table."""
    return df.agg(F.max(column)).first()[0] or 0


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition, sort and materialize ``df``. Bounds are sampled, so partitions are stable only once materialized."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                _PARTITION_ID: spark_partition_id(),
                _POSITION: monotonically_increasing_id(),
            }
        )
    )


def _aggregate_per_partition(
    partitioned_df: DataFrame, agg_expr: Column
) -> list[int | None]:
    """Collect one aggregate per partition (None if empty). The result size is bounded by the shuffle partition count."""
    values_by_partition = dict(
        partitioned_df.groupBy(_PARTITION_ID).agg(agg_expr).collect()
    )
    return [
        values_by_partition.get(partition_id)
        for partition_id in range(max(values_by_partition, default=-1) + 1)
    ]


def _with_boundary_rows(partitioned_df: DataFrame) -> DataFrame:
    """Copy the last preceding row with a non-null value into each partition."""
    last_non_null_positions = _aggregate_per_partition(
        partitioned_df, F.max(when(col(_VALUE).isNotNull(), col(_POSITION)))
    )
    forward_filled_positions = accumulate(
        last_non_null_positions[:-1],
        lambda previous, current: previous if current is None else current,
    )
    boundaries = [
        {_PARTITION_ID: partition_id, _POSITION: position}
        for partition_id, position in enumerate(forward_filled_positions, start=1)
        if position is not None
    ]
    if not boundaries:
        return partitioned_df
    boundaries_df = partitioned_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(boundaries)
    )
    return union_all(
        [
            partitioned_df,
            partitioned_df.drop(_PARTITION_ID).join(boundaries_df, _POSITION),
        ]
    )
