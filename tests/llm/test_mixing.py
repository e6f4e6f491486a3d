from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyworks.llm import queries
from tallyworks.llm.mixing import mix_sources, repeat_documents
from tallyworks.sources.scratch import materialize
from tests.llm.support import run_corpus_sql, with_conflicting_columns, words_of
from tests.support import assert_same_rows, make_df, physical_plan, collect_sorted_rows


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, source string, text string", rows)
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(scattered):
    # In code-point order the weights are 5, 2, 1, 5. With a 1,000-word budget, "10" and null are capped first, then "2".
    doc_counts = {"10": 2, "2": 15, "a": 80, None: 3}
    rows = [
        (source, "w " * 10)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    mix = mix_sources(
        make_corpus_df(scattered, [(n, *row) for n, row in enumerate(rows)]), (5, 2, 1)
    )
    actual = mix.groupBy("source", "source_size", "target").agg(
        expr("sum(times * size)"), F.max("times")
    )
    expected = [
        ("10", 20, 60, 60, 3),
        ("2", 150, 450, 450, 3),
        ("a", 800, 400, 400, 1),
        (None, 30, 90, 90, 3),
    ]
    assert_same_rows(actual.collect(), expected)


def test_sample_approximates_targets_using_full_epochs_first(
    spark, scattered, medium_tables
):
    result = queries.source_mix(spark, medium_tables)
    sizes = {
        doc_id: len(words_of(text))
        for doc_id, text, *_ in run_corpus_sql("FROM documents", medium_tables)
    }
    assert dict(result.select("doc_id", "size").collect()) == sizes
    by_source = defaultdict(list)
    for row in result.collect():
        by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for _, _, target in by_source) == pytest.approx(
        sum(sizes.values())
    )
    for (_, size, target), rows in by_source.items():
        assert sum(row.size for row in rows) == size
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.05)
        assert {row.times for row in rows} <= {
            target // size,
            min(target // size + 1, 3),
        }
    assert collect_sorted_rows(result) == collect_sorted_rows(
        queries.source_mix(scattered, medium_tables)
    )
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def reference_sample_counts(rows):
    """Compute how many times each document of one source is sampled, using a sort and a cumulative sum."""

    def fill_greedily(gap, candidates):
        selected = []
        for fits in (lambda size: size <= gap, lambda size: size < 2 * gap):
            for row in candidates:
                if fits(row.size) and row not in selected:
                    selected, gap = [*selected, row], gap - row.size
        return abs(gap), set(selected)

    epochs, budget = divmod(rows[0].target, rows[0].source_size)
    ranked = sorted(
        (row for row in rows if row.size), key=lambda row: (row.key, row.doc_id)
    )
    cutoff, cumulative_size = next(
        pair
        for pair in enumerate(accumulate(row.size for row in ranked))
        if pair[1] > budget
    )
    add_error, added = fill_greedily(
        budget - (cumulative_size - ranked[cutoff].size), ranked[cutoff + 1 :]
    )
    remove_error, removed = fill_greedily(
        cumulative_size - budget, ranked[:cutoff][::-1]
    )
    sample = (
        set(ranked[:cutoff]) | added
        if add_error <= remove_error
        else set(ranked[: cutoff + 1]) - removed
    )
    return {row.doc_id: epochs + (row in sample) for row in rows}


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables", "large_tables"])
def test_sample_counts_match_reference_and_approximate_targets(
    scattered, request, tables
):
    by_source = defaultdict(list)
    docs = queries.read_table(scattered, request.getfixturevalue(tables), "documents")
    for row in mix_sources(docs, queries.SOURCE_WEIGHTS).collect():
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert {row.doc_id: row.times for row in rows} == reference_sample_counts(rows)
        # Small sources need a wider tolerance: with ten documents, an average one holds 10% of the words.
        tolerance = 0.05 if len(rows) > 10 else 0.1
        assert sum(row.times * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=tolerance
        )


def test_skips_oversized_document_without_selecting_zero_quality_document(spark):
    sizes_and_qualities = [(500, 1e9), *[(40, 1.0)] * 7, (10, 0.0)]
    rows = [
        (doc_id, "s", "w " * size, quality)
        for doc_id, (size, quality) in enumerate(sizes_and_qualities)
    ]
    docs = make_df(spark, "doc_id long, source string, text string, grade double", rows)
    mix = mix_sources(docs, {"s": 1}, budget_share=90 / 790, quality=col("grade"))
    assert collect_sorted_rows(mix.where("times > 0"), "size") == [(40,), (40,)]


def test_rows_with_duplicate_ids_keep_their_own_text(spark):
    docs = make_corpus_df(
        spark,
        [(1, "s", "one"), (1, "s", "two"), (None, "s", "three"), (None, "s", "four")],
    )
    repeated = repeat_documents(docs, mix_sources(docs, {"s": 1}, budget_share=2))
    assert collect_sorted_rows(repeated) == collect_sorted_rows(docs.union(docs))


def test_repeat_documents_shuffles_each_input_once(scattered, small_tables):
    docs = queries.read_table(scattered, small_tables, "documents")
    assert (
        physical_plan(
            repeat_documents(docs, materialize(mix_sources(docs, (1,))))
        ).count("Exchange")
        == 2
    )


def test_fractional_epoch_of_large_source_is_weighted_by_quality(scattered):
    docs = scattered.range(30_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "'w' AS text", "id % 3 AS grade"
    )
    mix = mix_sources(docs, {"hot": 1}, budget_share=0.05, quality=col("grade") ** 2)
    counts_by_grade = dict(mix.groupBy(col("doc_id") % 3).sum("times").collect())
    assert counts_by_grade[0] == 0 and counts_by_grade[1] + counts_by_grade[2] == 1_500
    assert counts_by_grade[2] / 1_500 == pytest.approx(0.8, abs=0.04)


def test_handles_null_empty_long_and_duplicate_documents(spark):
    rows = [
        (1, "a", "w " * 500_000),
        (2, "a", None),
        (3, "b", ""),
        (4, "unnamed", "w " * 500_008),
    ]
    docs = make_corpus_df(spark, [*rows, *[(5, None, "w")] * 2, (None, None, "w w")])
    mix = mix_sources(docs, {"a": 1, "b": 1, None: 1}, quality=lit(float("nan")))
    assert collect_sorted_rows(mix, "doc_id", "size", "target", "times") == [
        (1, 500_000, 1_000_000, 2),
        (2, 0, 1_000_000, 2),
        (3, 0, 0, 0),
        (4, 500_008, 0, 0),
        *[(5, 1, 12, 3)] * 2,
        (None, 2, 12, 3),
    ]
    repeated = repeat_documents(docs, mix)
    assert repeated.dtypes == docs.dtypes
    assert collect_sorted_rows(repeated.groupBy("doc_id").count()) == [
        (1, 2),
        (2, 2),
        (5, 6),
        (None, 3),
    ]
    assert mix_sources(docs.limit(0), (1,)).count() == 0


def test_rejects_invalid_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(make_corpus_df(spark, []), (1, -1))
