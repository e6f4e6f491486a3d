"""Exact top-k inner product search, with vectors bucketed by norm (Teflioudi and Gemulla, 2016).

If a query already has k scores of at least t, a bucket with maximum norm l can only improve them at a
cosine similarity of ``t / (|q| * l)`` or more. Above 1, this local threshold prunes the bucket and all
buckets with smaller norms. A high threshold restricts candidate coordinates to narrow ranges; otherwise
only norm-based pruning applies. The remaining candidates are verified with exact inner products.

Candidates are sorted by norm, materialized once, and never shuffled again. Each query batch scans them in
descending norm order, in growing ranges. After each range, a query's minimum score is raised to its k-th
best score, so each range emits roughly as many scores as the previous one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
    sqrt,
    transform,
)

from tallyworks.llm.words import positions_within_runs
from tallyworks.operators.joins import union_all
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.sources.scratch import materialize, materialize_with_metrics

# The end offset of each candidate range is this multiple of the previous one.
_SCAN_GROWTH_FACTOR = 16
# Maximum number of vector components in a query batch (32 MB).
_QUERY_BATCH_COMPONENTS = 1 << 22
# Number of queries that a task scores against a bucket at a time.
_BLOCK_ROWS = 4_096
# Compute products pairwise if less than this fraction of pairs survives pruning; otherwise a matrix product is faster.
_SPARSE_FRACTION = 1 / 16
# A bucket ends where norms drop below this fraction of its maximum norm, subject to these size limits.
_BUCKET_SPREAD = 0.9
_MIN_BUCKET = 32
_MAX_BUCKET = 512
# At or above this local threshold, prune using the query's few largest coordinates.
_COORDINATE_THRESHOLD, _FOCUS_COORDINATES = 0.8, 3
# Floating-point bounds are widened by this much so that rounding errors never prune a tie.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)
_SCORES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` of ``floor(scale * x)``, clamped to the range of a long.

    Rows are dropped if their id or ``embedding`` is null, or if any component is null or not finite.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(isnotnull("vec_id") & is_finite).select(
        "vec_id", vector.alias("vector")
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    first_stretch: int = 16_384,
    wave_rows: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, as ``query_id, rank, vec_id, score``.

    Both inputs use the output schema of ``quantize``. ``first_stretch`` is the size of the first candidate
    range. At most ``wave_rows`` queries are broadcast per batch, or fewer for high-dimensional vectors.
    Neither size affects the result.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns them all. Rows are
    deduplicated by id, keeping the first vector in sort order. Shorter vectors are zero-padded, and scores are
    clamped to the range of a long. Other columns are ignored, and an empty input produces no rows.
    """
    if min(k, first_stretch, wave_rows) < 1:
        raise ValueError("k and the sizes of stretches and waves must be at least 1")
    spark, queries = queries.sparkSession, add_row_numbers(
        _with_norm(queries), ["vec_id"], "place"
    )
    sorted_candidates = add_row_numbers(
        _with_norm(candidates), [desc("length"), "vec_id"], "place"
    )
    candidates_df, metrics = materialize_with_metrics(
        sorted_candidates.rows, width=F.max(size("vector"))
    )
    width = metrics["width"] or 1
    wave_rows = min(wave_rows, max(_QUERY_BATCH_COMPONENTS // width, 1))
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    empty_df = spark.createDataFrame(
        [], "query_id long, rank int, vec_id long, score long"
    ).limit(0)

    def search_batch(query_batch: _Vectors) -> DataFrame:
        top_k_df = empty_df
        min_scores = np.full(len(query_batch.ids), _INT64_INFO.min)
        start = 0
        queries_bc = spark.sparkContext.broadcast(query_batch)
        while start < sorted_candidates.count:
            end = max(first_stretch, start * _SCAN_GROWTH_FACTOR)
            min_norm = (min_scores / np.maximum(query_batch.lengths, 1)).min()
            range_df = candidates_df.filter(col("place").between(start + 1, end))
            range_df = range_df.filter(
                col("length") >= float(min_norm) * (1 - _TOLERANCE)
            )
            scores_df = union_all(
                [
                    top_k_df,
                    _score_query_batch(
                        range_df, queries_bc, min_scores.copy(), k, exclude_own_id
                    ),
                ]
            )
            top_k_df = materialize(
                scores_df.select("query_id", rank, "vec_id", "score").filter(
                    col("rank") <= k
                )
            )
            kth_rows = top_k_df.filter(col("rank") == k).toArrow()
            (
                min_scores[
                    np.searchsorted(query_batch.ids, kth_rows["query_id"].to_numpy())
                ],
                start,
            ) = (kth_rows["score"].to_numpy(), end)
        queries_bc.destroy()
        return top_k_df

    starts = range(0, queries.count, wave_rows)
    batch_dfs = (
        queries.rows.filter(col("place").between(start + 1, start + wave_rows))
        for start in starts
    )
    query_batches = (
        _Vectors.of(batch_df.toArrow().sort_by("vec_id"), width)
        for batch_df in batch_dfs
    )
    return union_all([empty_df, *map(search_batch, query_batches)])


def _with_norm(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    deduplicated_df = top_n_per_group(
        vectors.select(col("vec_id").cast("long"), "vector").dropna(),
        ["vec_id"],
        ["vector"],
    )
    return deduplicated_df.withColumn("length", sqrt(squared_norm))


def _score_query_batch(
    candidates: DataFrame,
    queries_bc: Broadcast,
    min_scores: np.ndarray,
    k: int,
    exclude_own_id: bool,
) -> DataFrame:
    """Return each query's top ``k`` scores per partition, keeping only those at or above its minimum score."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            slice(start, start + _BLOCK_ROWS)
            for start in range(0, len(min_scores), _BLOCK_ROWS)
        )
        searches = [
            _TopKSearch(
                queries_bc.value.take(block),
                min_scores[block].copy(),
                k,
                exclude_own_id,
            )
            for block in blocks
        ]
        for batch in batches:
            for bucket in _iter_norm_buckets(
                _Vectors.of(batch, queries_bc.value.matrix.shape[1])
            ):
                for search in searches:
                    search.meet(bucket)
        return (search.scores() for search in searches)

    return candidates.select("vec_id", "vector").mapInArrow(
        search_partition, _SCORES_SCHEMA
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> "_Vectors":
        """Load vectors, padded or truncated to the candidates' width. Extra components would be multiplied by zero."""
        components = pc.list_slice(rows["vector"], 0, width)
        sizes = pc.list_value_length(components).to_numpy()
        matrix = np.zeros((len(rows), width), np.int64)
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(
            components
        ).to_numpy()
        return cls(rows["vec_id"].to_numpy(), matrix, np.linalg.norm(matrix, axis=1))

    def take(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.lengths, 1)[:, None]


class _TopKSearch:
    """Running top-k candidates for each query in a block."""

    def __init__(
        self, queries: _Vectors, min_scores: np.ndarray, k: int, exclude_own_id: bool
    ):
        self.queries = queries
        self.floors = min_scores
        self.k = k
        self.exclude_own_id = exclude_own_id
        # A candidate that ties a query's minimum score qualifies only if its id is at most this value.
        self.tie_ids = np.full(len(min_scores), _INT64_INFO.max)
        self.best = np.empty((3, 0), np.int64)

    def meet(self, bucket: _Vectors) -> None:
        """Update the top k from a bucket, choosing each query's pruning strategy by its local threshold."""
        queries = self.queries
        min_scores = self.floors
        top_k = self.best
        thresholds = (
            np.where(
                min_scores > 0,
                min_scores / np.maximum(queries.lengths * bucket.lengths[0], 1),
                -1,
            )
            - _TOLERANCE
        )
        norm_rows = np.flatnonzero(thresholds < _COORDINATE_THRESHOLD)
        coordinate_rows = np.flatnonzero(
            (thresholds >= _COORDINATE_THRESHOLD) & (thresholds <= 1)
        )
        for rows, prune in (
            (norm_rows, _prune_by_norm),
            (coordinate_rows, _prune_by_coordinates),
        ):
            subset = queries.take(rows)
            query_idx, candidate_idx, scores = _verify_candidates(
                subset,
                bucket,
                prune(subset, bucket, thresholds[rows]),
                min_scores[rows],
            )
            query_idx = rows[query_idx]
            ids = bucket.ids[candidate_idx]
            qualifies = (scores > min_scores[query_idx]) | (
                ids <= self.tie_ids[query_idx]
            )
            if self.exclude_own_id:
                qualifies &= queries.ids[query_idx] != ids
            top_k = np.hstack(
                [top_k, [query_idx[qualifies], ids[qualifies], scores[qualifies]]]
            )
        if top_k.size > self.best.size:
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = positions_within_runs(np.bincount(top_k[0]))
            filled_idx, kth_ids, kth_scores = top_k[:, ranks == self.k - 1]
            min_scores[filled_idx], self.tie_ids[filled_idx], self.best = (
                kth_scores,
                kth_ids,
                top_k[:, ranks < self.k],
            )

    def scores(self) -> pa.RecordBatch:
        query_idx, ids, scores = self.best
        return pa.record_batch(
            {"query_id": self.queries.ids[query_idx], "vec_id": ids, "score": scores}
        )


def _iter_norm_buckets(vectors: _Vectors) -> Iterator[_Vectors]:
    """Yield buckets of vectors with similar norms, in descending norm order."""
    order = np.lexsort((vectors.ids, -vectors.lengths))
    negated_norms, start = -vectors.lengths[order], 0
    while start < len(order):
        num_similar = (
            np.searchsorted(
                negated_norms, _BUCKET_SPREAD * negated_norms[start], side="right"
            )
            - start
        )
        # Keep early buckets small, as they are searched before the queries have tight score bounds.
        end = start + np.clip(min(num_similar, start), _MIN_BUCKET, _MAX_BUCKET)
        yield vectors.take(order[start:end])
        start = end


def _prune_by_norm(
    queries: _Vectors, bucket: _Vectors, thresholds: np.ndarray
) -> np.ndarray:
    """Return a per-query mask of the candidates whose norm is large enough to reach the minimum score."""
    return bucket.lengths >= (thresholds * bucket.lengths[0]).reshape(
        len(queries.ids), 1
    )


def _prune_by_coordinates(
    queries: _Vectors, bucket: _Vectors, thresholds: np.ndarray
) -> np.ndarray:
    """Return a per-query mask of the candidates that may lie within the maximum angle of the query.

    Such a candidate's angle to each axis differs from the query's by at most that maximum angle.
    """
    feasible = _prune_by_norm(queries, bucket, thresholds)
    max_angles = np.arccos(thresholds)
    unit_queries = queries.directions()
    candidate_coords = bucket.directions().T
    for axes in np.argsort(-np.abs(unit_queries), axis=1).T[:_FOCUS_COORDINATES]:
        angles = np.arccos(np.clip(unit_queries[np.arange(len(axes)), axes], -1, 1))
        low, high = (
            np.cos(np.clip(angles + sign * max_angles, 0, np.pi))[:, None]
            for sign in (1, -1)
        )
        feasible &= (candidate_coords[axes] >= low - _TOLERANCE) & (
            candidate_coords[axes] <= high + _TOLERANCE
        )
    return feasible


def _verify_candidates(
    queries: _Vectors, bucket: _Vectors, feasible: np.ndarray, min_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and exact scores for feasible pairs that reach the minimum score."""
    # Doubles are exact for integers below 2 ** 53; fall back to Python integers for larger values.
    dtype = (
        float if queries.lengths.max(initial=0) * bucket.lengths[0] < 2**52 else object
    )
    if np.count_nonzero(feasible) < _SPARSE_FRACTION * feasible.size:
        query_idx, candidate_idx = np.nonzero(feasible)
        scores = _products(
            queries.matrix[query_idx, None],
            bucket.matrix[candidate_idx, :, None],
            dtype,
        ).ravel()
        qualifies = scores >= min_scores[query_idx]
        return query_idx[qualifies], candidate_idx[qualifies], scores[qualifies]
    rows = np.flatnonzero(feasible.any(axis=1))
    columns = np.flatnonzero(feasible.any(axis=0))
    scores = _products(queries.matrix[rows], bucket.matrix[columns].T, dtype)
    query_idx, candidate_idx = np.nonzero(scores >= min_scores[rows, None])
    return rows[query_idx], columns[candidate_idx], scores[query_idx, candidate_idx]


def _products(left: np.ndarray, right: np.ndarray, kind: type) -> np.ndarray:
    products = left.astype(kind) @ right.astype(kind)
    return (
        np.clip(products, _INT64_INFO.min, _INT64_INFO.max)
        if kind is object
        else products
    ).astype(np.int64)
