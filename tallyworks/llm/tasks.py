"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target size of a chunk of texts. A single text that exceeds it is never split.
CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 64
# Tree aggregation: the number of blocks each array is shuffled in, and the number of partial sums merged at once.
_AGGREGATION_BLOCKS = 256
FAN_IN = 512


def sanitize_text(column: str = "text") -> Column:
    """Prepare a text column for tasks by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks at row boundaries. The last column must contain the text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64)
            + _BYTES_PER_ROW
        )
        chunk_starts = np.flatnonzero(
            np.diff(cumulative_bytes // CHUNK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    rows: DataFrame,
    keep: Sequence[str],
    func: Callable[[pa.Array], Sequence],
    columns: str,
    text: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of texts and return the ``keep`` columns followed by its output ``columns`` (DDL)."""
    added_schema = StructType.fromDDL(columns)
    types = to_arrow_schema(added_schema).types
    names = [*keep, *added_schema.names]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            *passthrough_columns, texts = chunk.columns
            yield pa.record_batch(
                [*passthrough_columns, *map(pa.array, func(texts), types)], names
            )

    selected = rows.select(*keep, sanitize_text(text).alias("_whole_text"))
    return selected.mapInArrow(
        process_partition, StructType(selected.schema.fields[:-1] + added_schema.fields)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    columns: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups and their sizes, and return its output ``columns`` (DDL).

    Small groups are batched into one call. ``keys`` must be non-null and numeric, and callers must bound group size.
    """
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_groups(
        groups: pa.RecordBatch, group_starts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            list(func(groups, np.diff(group_starts, append=len(groups)))), schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            buffered = pa.concat_batches([*pending, batch])
            key_changed = np.any(
                [np.diff(buffered[key].to_numpy()) for key in keys], axis=0
            )
            *group_starts, last_start = np.flatnonzero(np.append(True, key_changed))
            if group_starts:
                yield process_groups(
                    buffered.slice(0, last_start), np.array(group_starts)
                )
            pending = [buffered.slice(last_start)]
        yield from (process_groups(group, np.array([0])) for group in pending)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, columns)
    )


def sum_over_partitions(
    rows: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
    n_partitions: int | None = None,
) -> np.ndarray:
    """Sum the arrays of fixed ``shape`` that ``aggregate_partition`` returns for each partition.

    Executors tree-aggregate the arrays block by block, so only the total is collected to the driver. Each array
    is shuffled in its own type, which may be narrower than the ``dtype`` of the sums. Pass ``n_partitions`` if
    ``rows`` comes from a shuffle, since looking up the partition count would run that shuffle again.
    """
    block_schema = "block int, branch int, kind string, cells binary"

    def to_record_batch(block: int, branch: int, values: np.ndarray) -> pa.RecordBatch:
        ids = {
            "block": pa.array([block], pa.int32()),
            "branch": pa.array([branch // FAN_IN], pa.int32()),
        }
        return pa.record_batch(
            {**ids, "kind": [values.dtype.str], "cells": [values.tobytes()]}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, values in enumerate(
            np.array_split(aggregate_partition(batches).ravel(), _AGGREGATION_BLOCKS)
        ):
            if values.any():
                yield to_record_batch(block, TaskContext.get().partitionId(), values)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for block, branch, block_dtype, values in zip(*batch.columns, strict=True):
                key = block.as_py(), branch.as_py()
                sums[key] = sums.get(key, 0) + np.frombuffer(
                    values.as_buffer(), block_dtype.as_py()
                ).astype(dtype)
        return (to_record_batch(*key, values) for key, values in sums.items())

    n_partial_sums = n_partitions or rows.rdd.getNumPartitions()
    blocks = rows.mapInArrow(compute_partial_sums, block_schema)
    while n_partial_sums > 1:
        blocks = blocks.repartition("block", "branch").mapInArrow(
            merge_partial_sums, block_schema
        )
        n_partial_sums = -(-n_partial_sums // FAN_IN)
    total = np.zeros(shape, dtype)
    block_views = np.array_split(total.reshape(-1), _AGGREGATION_BLOCKS)
    for block, _, block_dtype, values in blocks.collect():
        block_views[block] += np.frombuffer(values, block_dtype)
    return total
