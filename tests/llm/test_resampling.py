import math

import pytest

from tallyworks.llm import queries
from tallyworks.llm.columns import deterministic_uniform
from tallyworks.llm.ngram_ratio import NgramSettings
from tallyworks.llm.resampling import (
    EXAMPLE_NGRAMS,
    estimate_target_size,
    gumbel_top_k,
    resample_by_importance,
)
from tests.llm.support import (
    SPAM,
    make_documents_df,
    junk,
    make_labels_df,
    reference_log_ratios,
    prose,
)
from tests.support import make_df, collect_sorted_rows


def test_predicts_held_out_labels(spark, medium_tables):
    docs, labels = (
        queries.read_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    held_out = resample_by_importance(docs, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_weights_and_ranks_match_reference_and_exclude_duplicated_spam(spark):
    texts = [*map(prose, range(200)), *map(junk, range(15)), *[SPAM] * 1_000]
    labels = make_labels_df(
        spark, [*((n, 1) for n in range(100)), (200, 0), (201, 0), (202, 0)]
    )
    result = resample_by_importance(
        make_documents_df(spark, texts), labels, settings=NgramSettings(bucket_bits=21)
    )
    rows = sorted(
        result.withColumn(
            "draw", deterministic_uniform("resampling", 0, "doc_id")
        ).collect()
    )
    expected = reference_log_ratios(texts, range(100))
    assert [row.log_weight / EXAMPLE_NGRAMS for row in rows] == pytest.approx(
        expected, abs=0.02
    )
    rows.sort(key=lambda row: math.log(-math.log(row.draw)) - row.log_weight)
    assert [row.rank for row in rows] == list(range(1, len(texts) + 1))
    assert sorted(row.doc_id for row in rows if row.kept) == list(range(200))


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark, scattered):
    def sample(session, num_partitions):
        ids = session.range(60_000, numPartitions=num_partitions)
        weighted = ids.selectExpr("id AS doc_id", "ln(1 + id % 2 * 2) AS log_weight")
        return collect_sorted_rows(
            gumbel_top_k(weighted, 2_000).filter("kept"), "doc_id"
        )

    sampled = sample(spark, 2)
    assert len(sampled) == 2_000 and sampled == sample(scattered, 5)
    assert sum(doc_id % 2 for (doc_id,) in sampled) / 2_000 == pytest.approx(
        0.75, abs=0.03
    )


@pytest.mark.parametrize(
    ("known", "size"),
    [
        ([(0, 0), (4, 1)], 3),
        ([(0, 0), (1, 0), (2, 0), (3, 1)], 2),
        ([(4, 1)], 5),
        ([(0, 1), (4, 0)], 5),
        ([(1, None)], 5),
    ],
)
def test_target_size_uses_threshold_between_negative_and_positive_labels(
    spark, known, size
):
    weighted = make_df(
        spark,
        "doc_id long, log_weight double",
        list(enumerate([-100.0, -70.0, -20.0, 0.0, 5.0, None])),
    )
    assert estimate_target_size(weighted, make_labels_df(spark, known)) == size


def test_handles_null_empty_long_and_duplicate_documents(spark):
    docs = make_documents_df(
        spark,
        [*map(prose, range(60)), *map(junk, range(15)), None, " ", prose(99, 300_000)],
    )
    docs = docs.union(docs.filter("doc_id = 59"))
    labels = make_labels_df(
        spark,
        [
            *((n, 1) for n in range(30)),
            (60, 0),
            (61, 0),
            (62, 0),
            (63, None),
            (None, 1),
            (999, 0),
        ],
    )
    result = resample_by_importance(docs, labels).collect()
    assert sorted(row.doc_id for row in result if row.kept) == [*range(60), 59, 77]
    assert sorted(row.rank for row in result) == list(range(1, 80))
    assert sorted((row.rank, row.doc_id) for row in result if row.key is None) == [
        (78, 75),
        (79, 76),
    ]
    assert all(math.isfinite(row.key) for row in result if row.kept)
    assert resample_by_importance(docs.limit(0), labels).count() == 0
