import math

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import queries
from tallyworks.llm.definitions import BASE_QUALITY_SQL
from tallyworks.llm.ngram_ratio import NgramSettings, fit_ratio
from tallyworks.llm.quality_rules import evaluate_quality, filter_by_quality
from tallyworks.llm.words import split_words
from tests.llm.support import (
    SPAM,
    make_documents_df,
    junk,
    make_labels_df,
    reference_log_ratios,
    prose,
    run_corpus_sql,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def test_base_metrics_match_reference_sql(spark, corpus):
    verdicts = queries.quality_verdicts(spark, corpus).collect()
    assert_same_rows(
        [row[:7] for row in verdicts], run_corpus_sql(BASE_QUALITY_SQL, corpus)
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_log_ratios_match_smoothed_multinomials_including_duplicates(spark):
    texts = [prose(0), prose(1), junk(2), *[prose(3)] * 4]
    settings = NgramSettings(bucket_bits=9, smoothing=2)
    labels = make_labels_df(spark, [(0, 1), (1, 1), (1, 1), (2, 0), (None, 1)])
    model = fit_ratio(make_documents_df(spark, texts), labels, settings)
    buckets = (
        settings.buckets(split_words(pa.array(subset))) for subset in (texts[:2], texts)
    )
    target, raw = (
        np.bincount(bucket_ids.ravel(), minlength=512) for bucket_ids in buckets
    )
    target, raw = target + 2, raw + 2 * raw.sum() / target.sum()
    assert model.log_ratios == pytest.approx(
        np.log(target / target.sum() / (raw / raw.sum())), abs=1e-6
    )


def test_log_ratios_and_verdicts_match_exact_count_reference(spark):
    texts = [*map(prose, range(60)), *map(junk, range(15)), *[SPAM] * 40]
    docs = make_documents_df(spark, texts)
    expected = reference_log_ratios(texts, range(30))
    model = fit_ratio(docs, make_labels_df(spark, [(n, 1) for n in range(30)]))
    _, log_ratios, kept_flags = zip(
        *collect_sorted_rows(
            evaluate_quality(docs, model), "doc_id", "log_ratio", "kept"
        ),
        strict=True,
    )
    # The tolerance allows for a few n-gram hash collisions.
    assert list(log_ratios) == pytest.approx(expected, abs=0.02)
    assert list(kept_flags) == [log_ratio >= math.log(3 / 4) for log_ratio in expected]


@pytest.mark.parametrize("borrowed_phrases", [0, 0.75])
def test_rejects_heavily_duplicated_unlabelled_spam(
    spark, medium_tables, borrowed_phrases
):
    spam = spark.range(-1_000, 0).selectExpr("id AS doc_id", f"'{SPAM}' AS text")
    docs = (
        queries.read_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .union(spam)
    )
    labels = queries.read_table(spark, medium_tables, "labels")
    verdicts = evaluate_quality(
        spam, fit_ratio(docs, labels, NgramSettings(borrowed_phrases=borrowed_phrases))
    )
    assert collect_sorted_rows(verdicts.groupBy("base_failed", "kept").count()) == [
        (False, False, 1_000)
    ]


@pytest.mark.parametrize("max_labels", [60, 200_000])
def test_predicts_held_out_labels(spark, medium_tables, max_labels):
    docs, labels = (
        queries.read_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    model = fit_ratio(
        docs, labels.filter("doc_id % 2 = 0"), NgramSettings(max_labels=max_labels)
    )
    held_out = (
        evaluate_quality(docs, model)
        .filter("doc_id % 2 = 1 AND NOT base_failed")
        .join(labels, "doc_id")
    )
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_borrowed_phrases_preserves_rows_and_schema_of_clean_corpus_with_duplicates(
    spark,
):
    duplicates = [prose(100)] * 30 + [f"{prose(101)} {prose(n, 2)}" for n in range(60)]
    docs = make_documents_df(spark, [*map(prose, range(100)), *duplicates])
    labels = make_labels_df(spark, [(n, 1) for n in range(40)])
    filtered = filter_by_quality(
        docs, fit_ratio(docs, labels, NgramSettings(borrowed_phrases=0.75))
    )
    assert filtered.schema == docs.schema and collect_sorted_rows(
        filtered
    ) == collect_sorted_rows(docs)


def test_handles_threshold_boundaries_nulls_and_duplicates_without_labelled_text(spark):
    at_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows = [
        (1, at_threshold),
        (1, at_threshold),
        (2, at_threshold[:-3]),
        (3, prose(0, 10)),
        (4, prose(0, 9)),
        (None, None),
    ]
    docs = make_df(spark, "doc_id long, text string", rows)
    verdicts = evaluate_quality(docs, fit_ratio(docs, make_labels_df(spark, [])))
    expected = [(1, True), (1, True), (2, False), (3, True), (4, False), (None, False)]
    assert collect_sorted_rows(verdicts, "doc_id", "kept") == expected
    assert (
        evaluate_quality(
            docs.limit(0), fit_ratio(docs.limit(0), make_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )
