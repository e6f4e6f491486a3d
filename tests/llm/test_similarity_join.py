from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tallyworks.llm import queries, similarity_join
from tallyworks.llm.chosen_paths import ChosenPathSettings
from tallyworks.llm.similarity_join import drop_near_duplicates, cluster_near_duplicates
from tests import brute_force
from tests.llm.support import make_documents_df, prose, run_corpus_sql, words_of
from tests.support import make_df, collect_sorted_rows


def brute_force_classes(texts):
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    clusters = brute_force.connected_components(range(len(shingles)), edges)
    endpoints = [node for edge in edges for node in edge]
    return [
        (doc_id, min(clusters[doc_id]), endpoints.count(doc_id))
        for doc_id in range(len(shingles))
    ]


def mutate_text(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_sample_corpus_clusters_match_brute_force(spark, small_tables):
    texts = [
        text
        for (text,) in run_corpus_sql(
            "SELECT text FROM documents ORDER BY doc_id", small_tables
        )
    ]
    assert collect_sorted_rows(
        queries.near_duplicates(spark, small_tables)
    ) == brute_force_classes(texts)


def test_large_clusters_shared_passages_and_chains_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 16)
    variants = [mutate_text(prose(0, 150), seed, seed % 5) for seed in range(120)]
    shared_prefix_texts = [
        f"{prose(1, 60)} {prose(seed, 30)}" for seed in range(10, 110)
    ]
    chain = [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts = variants + shared_prefix_texts + chain
    actual = cluster_near_duplicates(
        make_documents_df(spark, texts), settings=ChosenPathSettings(small_bucket=32)
    )
    assert collect_sorted_rows(actual) == brute_force_classes(texts)


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", f"concat('{prose(0, 60)} ', id) AS text"
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(docs).groupBy("class_id", "n_links").count()
    ) == [(0, 39_999, 40_000)]


def test_work_scales_linearly_with_revision_chain_length(spark, monkeypatch):
    original_tiles = similarity_join._tiles
    observations = []

    def observe_tiles(*args):
        observations.append(Observation())
        return original_tiles(*args).observe(
            observations[-1], count("*").alias("texts")
        )

    monkeypatch.setattr(similarity_join, "_tiles", observe_tiles)
    # The texts are sliding windows with a two-word stride, so each is linked only to its two neighbours.
    text_expr = "array_join(transform(sequence(2 * id, 2 * id + 33), word -> string(word)), ' ') AS text"
    for size in (25_000, 100_000):
        clusters = cluster_near_duplicates(
            spark.range(size).selectExpr("id AS doc_id", text_expr)
        )
        degree_counts = dict(clusters.groupBy("n_links").count().collect())
        assert max(degree_counts) == 2 and degree_counts[2] >= 0.998 * size
    short_chain_rows, long_chain_rows = (
        observation.get["texts"] for observation in observations
    )
    assert long_chain_rows < 4.4 * short_chain_rows and long_chain_rows < 2 * 100_000


def test_conflicting_texts_for_same_id_resolve_independently_of_row_order(spark):
    rows = [
        (1, prose(1), "a"),
        (1, prose(2), "b"),
        (1, prose(1), "c"),
        (1, prose(2), "d"),
    ]
    rows += [(2, prose(1), "e"), (3, prose(2), "f")]
    baseline, reordered = (
        collect_sorted_rows(
            drop_near_duplicates(
                make_df(
                    spark, "doc_id long, text string, note string", input_rows
                ).coalesce(1)
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert baseline == reordered and sorted(text for _, text, _ in baseline) == sorted(
        [prose(1), prose(2)]
    )


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    pairs = [
        (prose(seed, 54), " ".join(prose(seed, 54).split()[: 44 - seed % 2]))
        for seed in range(2_000)
    ]
    linked = cluster_near_duplicates(
        make_documents_df(spark, [text for pair in pairs for text in pair])
    ).filter("n_links = 1")
    pair_ids = {doc_id // 2 for (doc_id,) in collect_sorted_rows(linked, "doc_id")}
    assert pair_ids <= set(range(0, 2_000, 2)) and len(pair_ids) >= 998


def test_higher_recall_and_deeper_splits_require_more_runs():
    assert (
        ChosenPathSettings(recall=0.9).runs_needed(9)
        < ChosenPathSettings().runs_needed(9)
        < ChosenPathSettings().runs_needed(30)
    )
    assert ChosenPathSettings(threshold=1).runs_needed(9) == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathSettings(recall=1)


def test_handles_null_short_long_and_duplicate_documents(spark):
    long_text = prose(0, 200_000)
    same_prefix = long_text[:700_000] + prose(1, 99_000)
    docs = make_documents_df(
        spark,
        [
            None,
            " ",
            "a b",
            "a  b\n",
            "b a",
            long_text,
            mutate_text(long_text, 0, 99),
            same_prefix,
        ],
    )
    docs = docs.union(docs.filter("doc_id = 2")).union(
        docs.filter("doc_id = 4").replace(4, None, "doc_id")
    )
    expected = [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 1),
        (3, 2, 1),
        (4, 4, 0),
        (5, 5, 1),
        (6, 5, 1),
        (7, 7, 0),
    ]
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == expected
    deduped = drop_near_duplicates(docs.filter("doc_id < 5"))
    assert deduped.dtypes == docs.dtypes and collect_sorted_rows(
        deduped, "doc_id", "text"
    ) == [(0, None), (2, "a b"), (4, "b a")]
    assert cluster_near_duplicates(docs.limit(0)).count() == 0
