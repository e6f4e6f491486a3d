"""Set similarity candidate search with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` MinHash tokens on average,
and each set is assigned to one child bucket per sample, along with the sets that share that token. A pair at
the threshold therefore keeps one common path on average, while dissimilar pairs are quickly separated. Small
buckets are searched by brute force and large ones are split again, unless their mean similarity is high.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, lit, sequence, xxhash64

from tallyworks.llm.shingles import SKETCH_SIZE, unpack_sketches
from tallyworks.llm.tasks import map_groups
from tallyworks.llm.words import positions_within_runs, mix_hash64
from tallyworks.operators.graphs import merge_roots
from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.sources.scratch import materialize_with_metrics

# Bucket sizes are checked after each pass of splits. The initial run count assumes a depth that is rarely
# exceeded, and a bucket that is still large at the maximum depth is verified in full.
_SPLITS_PER_PASS = 3
_PLANNED_DEPTH = 9
_LAST_DEPTH = 60
# Stop splitting a bucket once the mean similarity of a small sample reaches this fraction of the threshold.
_PROBES, _ALIKE = 24, 0.9


@dataclass(frozen=True)
class ChosenPathSettings:
    """Search settings: a pair with similarity >= ``threshold`` is found with probability >= ``recall``.

    Buckets with at most ``small_bucket`` sets are searched by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 256

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.small_bucket >= 2
        ):
            raise ValueError(
                "the threshold and the recall must be fractions, and a small bucket at least 2"
            )

    def min_agreement(self) -> int:
        """Return how many sketch positions must match, using at most 10% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()),
                (1 - self.recall) / 10,
                side="right",
            )
        )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall when buckets are split ``depth`` times."""
        agreement, (p_extra, num_samples) = np.linspace(
            0, 1, SKETCH_SIZE + 1
        ), math.modf(1 / self.threshold)
        p_collision = np.ones_like(agreement)
        for _ in range(depth):
            p_miss = 1 - agreement * p_collision
            p_collision = 1 - p_miss**num_samples * (1 - p_extra + p_extra * p_miss)
        p_collision[: self.min_agreement()] = 0
        pmf = self._agreement_chances()
        return next(
            num_runs
            for num_runs in count(1)
            if pmf @ (1 - (1 - p_collision) ** num_runs) >= self.recall
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching sketch positions for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def find_candidate_cells(sets_df: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Return ``cell, id`` rows for ``sets_df`` (``id``, ``sketch``). Sets that share a cell are candidate matches.

    A cell is a cluster of matching sketches in a small bucket, or a large bucket with high mean similarity.
    Each bucket therefore emits at most one row per member, rather than one per pair. If buckets are split
    deeper than planned, more runs are added until the target recall is also met at that depth.
    """
    cell_dfs = []
    completed_runs = 0
    max_depth = _PLANNED_DEPTH
    while (required_runs := settings.runs_needed(max_depth)) > completed_runs:
        root_paths = sequence(lit(completed_runs).cast("long"), lit(required_runs - 1))
        pending_df = sets_df.select("id", root_paths.alias("paths"), "sketch")
        for depth in range(_SPLITS_PER_PASS, _LAST_DEPTH + 1, _SPLITS_PER_PASS):
            members_df, metrics = materialize_with_metrics(
                _get_shared_buckets(_split_buckets(pending_df, settings), sets_df),
                size=F.max("size"),
            )
            is_small = col("size") <= settings.small_bucket
            cell_dfs.append(
                _cluster_by_brute_force(members_df.filter(is_small), settings)
            )
            max_depth = max(max_depth, depth)
            if (metrics["size"] or 0) <= settings.small_bucket:
                break
            cutoff = _ALIKE * settings.threshold if depth < _LAST_DEPTH else 0.0
            similarity_df = _estimate_mean_similarities(
                members_df.filter(~is_small)
            ).withColumn("alike", col("mean") >= cutoff)
            similarity_df, metrics = materialize_with_metrics(
                similarity_df, all_alike=bool_and("alike")
            )
            flagged_df = lookup_join(
                members_df.filter(~is_small), similarity_df, ["path"]
            )
            cell_dfs.append(flagged_df.filter("alike").selectExpr("path AS cell", "id"))
            if metrics["all_alike"]:
                break
            pending_df = flagged_df.filter("NOT alike").select(
                "id", array("path").alias("paths"), "sketch"
            )
        completed_runs = required_runs
    return union_all(cell_dfs).distinct()


def _split_buckets(members_df: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Return the buckets (``path``) that each set (``id``) reaches from its ``paths`` in one pass of splits."""

    def extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = unpack_sketches(batch["sketch"])
            paths = batch["paths"].flatten().to_numpy()
            indices = np.repeat(
                np.arange(len(batch)), batch["paths"].value_lengths().to_numpy()
            )
            for _ in range(_SPLITS_PER_PASS):
                path_hashes = mix_hash64(paths)
                sample_counts = (
                    1 / settings.threshold + path_hashes / 2.0**64
                ).astype(int)
                indices = np.repeat(indices, sample_counts)
                sample_hashes = mix_hash64(
                    np.repeat(path_hashes, sample_counts)
                    + positions_within_runs(sample_counts).astype(np.uint64)
                )
                paths = mix_hash64(
                    sample_hashes ^ tokens[indices, sample_hashes % SKETCH_SIZE]
                )
            yield pa.record_batch(
                {"path": paths.view(np.int64), "id": batch["id"].take(indices)}
            )

    return members_df.mapInArrow(extend_paths, "path long, id long")


def _get_shared_buckets(paths_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Drop singleton buckets, then join the bucket size and sketch onto the remaining members only."""
    sizes_df = (
        paths_df.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return lookup_join(
        lookup_join(paths_df, sizes_df, ["path"]),
        sets_df.select("id", "sketch"),
        ["id"],
    )


def _cluster_by_brute_force(
    members_df: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Cluster each bucket by comparing all sketches. Cluster IDs hash the member IDs, so they match across runs."""
    min_agreement = settings.min_agreement()

    def cluster_buckets(
        buckets: pa.RecordBatch, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = buckets["id"].to_numpy()
        tokens = unpack_sketches(buckets["sketch"])
        roots = np.arange(len(buckets))
        for pairs in _iter_group_pairs(sizes):
            left, right = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
            is_match = (
                np.count_nonzero(tokens[left] == tokens[right], axis=1) >= min_agreement
            )
            roots = merge_roots(roots, left[is_match], right[is_match])
        cluster_ids = np.zeros(len(ids), np.uint64)
        np.add.at(cluster_ids, roots, mix_hash64(ids))
        indices = np.flatnonzero(np.bincount(roots)[roots] > 1)
        return cluster_ids.view(np.int64)[roots[indices]], ids[indices]

    return map_groups(
        members_df.select("path", "id", "sketch"),
        ["path"],
        cluster_buckets,
        "cell long, id long",
    )


def _estimate_mean_similarities(members_df: DataFrame) -> DataFrame:
    """Estimate each bucket's ``mean`` pairwise similarity from a sample of its members."""

    def estimate_means(
        buckets: pa.RecordBatch, sizes: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        tokens = unpack_sketches(buckets["sketch"])
        offsets = np.cumsum(sizes) - sizes
        sums = np.zeros(len(buckets))
        for left, right in _iter_group_pairs(sizes):
            sums[left] += (tokens[left] == tokens[right]).mean(axis=1)
        return buckets["path"].take(offsets), np.add.reduceat(sums, offsets) / (
            sizes * (sizes - 1) / 2
        )

    hashed_df = members_df.select(
        "path", "sketch", xxhash64("path", "id").alias("draw")
    )
    return map_groups(
        top_n_per_group(hashed_df, ["path"], ["draw"], _PROBES),
        ["path"],
        estimate_means,
        "path long, mean double",
    )


def _iter_group_pairs(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row index pairs within each contiguous group, one offset at a time to limit memory use."""
    indices = np.arange(sizes.sum())
    rows_after = np.repeat(sizes - 1, sizes) - positions_within_runs(sizes)
    for offset in range(1, sizes.max()):
        indices = indices[rows_after[indices] >= offset]
        yield np.stack([indices, indices + offset])
