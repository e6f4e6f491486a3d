"""Near-duplicate detection using a Jaccard similarity self-join on word shingle sets.

Documents with identical sets are deduplicated first. The Chosen Path algorithm then buckets candidate sets
into cells. Overlapping cells are merged into neighbourhoods, which are partitioned into blocks of bounded
size. Each set is verified exactly against only the blocks containing a set it shares a cell with, so cost
scales with its candidates rather than its neighbourhood size. Links (matching pairs) are counted within
each task and never materialised as rows. In a large neighbourhood, sets close enough to the centre that
they must all match each other form a *core*, whose pairs skip verification.
"""

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyworks.llm.chosen_paths import ChosenPathSettings, find_candidate_cells
from tallyworks.llm.columns import bloom_filter_predicate, deduplicate_by_keys
from tallyworks.llm.shingles import (
    compute_shingle_sets,
    compute_jaccard_matrix,
    compute_minhash_sketches,
)
from tallyworks.llm.tasks import map_groups, map_texts, iter_text_chunks, sanitize_text
from tallyworks.operators.graphs import connected_components, merge_roots
from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.sources.scratch import materialize, materialize_with_metrics

# Target block size, in sets or shingles, when partitioning a neighbourhood. A tile is a pair of blocks.
BLOCK_SETS, _BLOCK_SHINGLES = 1024, 1 << 19
# Number of sets sampled per neighbourhood. Its centre consists of the shingles found in a majority of them.
_CENTRE_SAMPLE_SIZE = 9
# Maximum number of merge passes. Each more than doubles a neighbourhood along a chain of document revisions.
_MERGING_PASSES = 4
_TILE_KEYS = ["low", "high"]


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    settings: ChosenPathSettings = ChosenPathSettings(),
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, class_id, n_links`` for each document.

    Two documents are linked if their similarity is at least the threshold. There are no false positives, and
    ``settings`` determines recall. ``class_id`` is the smallest id in the document's connected component.
    ``n_links`` is the number of documents it is linked to, including exact duplicates.

    Texts are compared in full, by word and case-sensitively. A text shorter than ``shingle_words`` is a single
    shingle, so it only matches the same word sequence; null and blank texts match each other. Rows with a null
    id are dropped. Rows sharing an id are deduplicated, keeping the text with the smallest hash. Other columns
    are ignored, and empty input returns an empty result.
    """
    return _run_similarity_join(docs, shingle_words, settings).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    settings: ChosenPathSettings = ChosenPathSettings(),
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, with all its columns.

    Rows with a null id are dropped, and only one null or blank text is kept. Among rows sharing an id, one with
    the compared text is chosen deterministically. Texts are never truncated. Empty input returns an empty result.
    """
    representatives = (
        _run_similarity_join(docs, shingle_words, settings)
        .filter("doc_id = class_id")
        .select("doc_id", "version")
    )
    matched_rows = docs.select(*_document_key_columns(), struct("*").alias("row")).join(
        representatives, representatives.columns, "left_semi"
    )
    return deduplicate_by_keys(matched_rows, representatives.columns).select("row.*")


def _document_key_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("long"), xxhash64(sanitize_text()).alias("version")


def _run_similarity_join(
    docs: DataFrame, shingle_words: int, settings: ChosenPathSettings
) -> DataFrame:
    docs = docs.select(*_document_key_columns(), sanitize_text()).filter(
        "doc_id IS NOT NULL"
    )
    signatures = materialize(
        top_n_per_group(
            _compute_signatures(docs, shingle_words), ["doc_id"], ["version"]
        )
    )
    distinct_sets = materialize(
        signatures.groupBy("digest").agg(
            F.min("doc_id").alias("id"),
            min_by("version", "doc_id").alias("version"),
            count("*").alias("copies"),
            *(first(column).alias(column) for column in ("n_shingles", "sketch")),
        )
    )
    cells = materialize(find_candidate_cells(distinct_sets, settings))
    neighbours = materialize(
        _assign_neighbourhoods(cells).join(
            distinct_sets.select("id", "version", "copies", "n_shingles"), "id"
        )
    )
    members = _with_core_flag(
        _with_texts(neighbours, docs), shingle_words, settings.threshold
    )
    verified = _verify_candidates(
        _tiles(members, cells), shingle_words, settings.threshold
    )
    clusters = _assign_classes(
        materialize(union_all([verified, _count_core_links(members)]))
    )

    clusters_by_digest = distinct_sets.join(clusters, "id", "left").selectExpr(
        "digest",
        "coalesce(class_id, id) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return lookup_join(
        signatures.select("doc_id", "version", "digest"), clusters_by_digest, ["digest"]
    ).drop("digest")


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_chunk_signatures(texts: pa.Array) -> list[list]:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        return [
            list(map(xxh3_128_digest, shingle_sets)),
            list(map(len, shingle_sets)),
            [sketch.tobytes() for sketch in compute_minhash_sketches(shingle_sets)],
        ]

    return map_texts(
        docs,
        ["doc_id", "version"],
        compute_chunk_signatures,
        "digest binary, n_shingles long, sketch binary",
    )


def _assign_neighbourhoods(cells: DataFrame) -> DataFrame:
    """Assign each ``id`` a neighbourhood label, ``area``.

    Each pass merges the neighbourhoods that have the same minimum label hash across their cells.
    """

    def relabel(rows: DataFrame, label_updates: DataFrame) -> DataFrame:
        joined = lookup_join(rows, label_updates, ["area"], "left")
        return joined.withColumn("area", coalesce("leader", "area")).drop("leader")

    cell_labels = cells.selectExpr("cell", "id AS area")
    labels = cells.select("id").distinct().withColumn("area", col("id"))
    for seed in range(_MERGING_PASSES):
        leaders = cell_labels.groupBy("cell").agg(
            expr(f"min(xxhash64({seed}, area)) leader"), expr("count(*) n")
        )
        leaders_by_area = lookup_join(
            cell_labels, leaders.filter("n > 1"), ["cell"]
        ).groupBy("area")
        label_updates, metrics = materialize_with_metrics(
            leaders_by_area.agg(F.min("leader").alias("leader")), moves=count("*")
        )
        if not metrics["moves"]:
            break
        cell_labels = materialize(relabel(cell_labels, label_updates).distinct())
        labels = relabel(labels, label_updates)
    return labels


def _required_block_count(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the sets matching ``condition``."""
    total_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(count_if(condition) / BLOCK_SETS, total_shingles / _BLOCK_SHINGLES)
    )


def _with_texts(neighbours: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each set's ``text`` and an ``is_large`` flag for neighbourhoods that need more than one block."""
    size_flags = neighbours.groupBy("area").agg(
        (_required_block_count(lit(True)) > 1).alias("is_large")
    )
    texts = docs.filter(
        bloom_filter_predicate("doc_id", neighbours.select("id"))
    ).withColumnRenamed("doc_id", "id")
    return (
        lookup_join(neighbours, size_flags, ["area"])
        .join(texts, ["id", "version"])
        .dropDuplicates(["id", "version"])
    )


def _with_core_flag(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Add an ``in_core`` flag marking the sets in their neighbourhood's core.

    If two sets together are missing m of the centre's c shingles and have e extra shingles, their similarity is
    at least ``(c - m) / (c + e)``. A set is in the core if it uses less than half the slack the threshold allows.
    """

    def compute_centres(
        samples: pa.RecordBatch, group_sizes: np.ndarray
    ) -> tuple[pa.Array, list[bytes]]:
        shingle_sets = _iter_shingle_sets(samples, shingle_words)
        shingle_counts = (
            np.unique(
                np.concatenate(list(islice(shingle_sets, size))), return_counts=True
            )
            for size in group_sizes
        )
        centres = [
            shingles[2 * counts > size].tobytes()
            for (shingles, counts), size in zip(
                shingle_counts, group_sizes, strict=True
            )
        ]
        return samples["area"].take(np.cumsum(group_sizes) - 1), centres

    def is_near_centre(centre: np.ndarray, shingles: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(centre, shingles, assume_unique=True))
        return (
            len(centre) - n_shared + threshold * (len(shingles) - n_shared)
            < (1 - threshold) * len(centre) / 2
        )

    @arrow_udf("boolean")
    def in_core(centres: pa.Array, texts: pa.Array) -> pa.Array:
        centre_sets = (np.frombuffer(centre.as_py(), np.uint64) for centre in centres)
        return pa.array(
            map(
                is_near_centre,
                centre_sets,
                _iter_shingle_sets(pa.record_batch({"text": texts}), shingle_words),
            ),
            pa.bool_(),
        )

    members, metrics = materialize_with_metrics(members, any_large=bool_or("is_large"))
    small_neighbourhoods = members.filter("NOT is_large").withColumn(
        "in_core", lit(False)
    )
    if not metrics["any_large"]:
        return small_neighbourhoods
    large_neighbourhoods = members.filter("is_large")
    sample_candidates = large_neighbourhoods.select(
        "area", xxhash64("id").alias("draw"), "text"
    )
    samples = top_n_per_group(
        sample_candidates, ["area"], ["draw"], _CENTRE_SAMPLE_SIZE
    )
    centres = map_groups(samples, ["area"], compute_centres, "area long, centre binary")
    flagged = (
        lookup_join(large_neighbourhoods, centres, ["area"])
        .withColumn("in_core", in_core("centre", "text"))
        .drop("centre")
    )
    return union_all([small_neighbourhoods, materialize(flagged)])


def _count_core_links(members: DataFrame) -> DataFrame:
    core_members = members.filter("in_core").select("area", "id", "copies")
    totals = core_members.groupBy("area").agg(
        F.sum("copies").alias("documents"), F.min("id").alias("root")
    )
    return lookup_join(core_members, totals, ["area"]).selectExpr(
        "id", "documents - copies AS links", "root"
    )


def _tiles(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Replicate each set's text to every tile (``low``, ``high``) pairing its ``block`` with a candidate's block.

    A core is represented as one block range until a set's routes are deduplicated, and is never paired with itself.
    """
    in_core = col("in_core")
    block_counts = members.groupBy("area").agg(
        _required_block_count(~in_core).alias("fringe"),
        _required_block_count(in_core).alias("core"),
    )
    block_assignments = (
        lookup_join(members, materialize(block_counts), ["area"])
        .withColumn("region", xxhash64("area", "in_core"))
        .withColumn("number", expr("pmod(xxhash64(id), if(in_core, core, fringe))"))
        .withColumn("block", xxhash64("region", "number"))
    )
    cell_members = materialize(
        cells.join(
            block_assignments.select(
                "id", "in_core", "core", "region", "number", "block"
            ),
            "id",
        )
    )
    block_ranges = cell_members.selectExpr(
        "cell",
        "region AS other_region",
        "if(in_core, 0, number) AS first",
        "if(in_core, core - 1, number) AS last",
    )
    is_outside_range = expr(
        "region != other_region OR number NOT BETWEEN first AND last"
    )
    routes = lookup_join(cell_members, block_ranges.distinct(), ["cell"]).filter(
        is_outside_range
    )
    cross_block_rows = (
        block_assignments.join(
            routes.select("id", "other_region", "first", "last").distinct(), "id"
        )
        .withColumn("other_number", explode(sequence("first", "last")))
        .withColumn("other", xxhash64("other_region", "other_number"))
    )
    return union_all(
        [
            block_assignments.filter(~in_core).withColumn("other", col("block")),
            cross_block_rows,
        ]
    ).selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "id",
        "copies",
        "text",
    )


def _iter_shingle_sets(
    rows: pa.RecordBatch, shingle_words: int
) -> Iterator[np.ndarray]:
    return chain.from_iterable(
        compute_shingle_sets(chunk["text"], shingle_words)
        for chunk in iter_text_chunks([rows])
    )


def _verify_candidates(
    tiles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the linked document count (``links``) and local component ``root`` of each matched set, per tile."""

    def verify_tiles(
        rows: pa.RecordBatch, tile_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ids, copies, block, low, high = (
            rows[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
        )
        set_iterator = _iter_shingle_sets(rows, shingle_words)
        link_counts = np.zeros(len(rows), np.int64)
        roots = ids.copy()
        for tile in np.split(np.arange(len(rows)), np.cumsum(tile_sizes)[:-1]):
            shingle_sets = list(islice(set_iterator, len(tile)))
            left, right = (
                np.flatnonzero(block[tile] == side[tile]) for side in (low, high)
            )
            if low[tile[0]] == high[tile[0]]:
                is_link = np.triu(
                    compute_jaccard_matrix(shingle_sets, shingle_sets) >= threshold, 1
                )
            elif len(left) and len(right):
                is_link = (
                    compute_jaccard_matrix(
                        [shingle_sets[i] for i in left],
                        [shingle_sets[i] for i in right],
                    )
                    >= threshold
                )
            else:
                continue
            link_counts[tile[left]] += is_link @ copies[tile[right]]
            link_counts[tile[right]] += copies[tile[left]] @ is_link
            left_matches, right_matches = np.nonzero(is_link)
            roots[tile] = ids[
                tile[
                    merge_roots(
                        np.arange(len(tile)), left[left_matches], right[right_matches]
                    )
                ]
            ]
        return (
            ids[link_counts > 0],
            link_counts[link_counts > 0],
            roots[link_counts > 0],
        )

    return map_groups(tiles, _TILE_KEYS, verify_tiles, "id long, links long, root long")


def _assign_classes(verified: DataFrame) -> DataFrame:
    """Assign each linked set a ``class_id`` by connected component and sum its ``links`` across tiles."""
    totals = verified.groupBy(col("id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(
        totals, verified.selectExpr("id AS source", "root AS target")
    )
    labelled = materialize(totals.join(components, "node"))
    class_ids = labelled.groupBy("component").agg(F.min("node").alias("class_id"))
    return lookup_join(labelled, class_ids, ["component"]).selectExpr(
        "node AS id", "class_id", "links"
    )
