"""Check that the approximate reports match the exact results within their error bounds."""

from collections import defaultdict

import pytest

from tallyworks.definitions import get_definition_sql
from tallyworks.retail import queries
from tests.support import run_sql


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_cutoffs_are_within_rank_error(spark, folder):
    _, metrics = run_sql(get_definition_sql("customer_metrics"), folder)
    scores_by_metric = {
        "average_check": [
            average_check
            for _, _, average_check, _, _ in metrics
            if average_check is not None
        ],
        "frequency": [-frequency for _, _, _, frequency, _ in metrics],
    }
    rows = queries.approx_segment_cutoffs(spark, folder).collect()
    assert {(row.metric, row.top_percent) for row in rows} == {
        (metric, percent) for metric in scores_by_metric for percent in (10, 35)
    }
    for row in rows:
        scores = scores_by_metric[row.metric]
        assert row.customers == len(scores)
        if not scores:
            assert row.cutoff is None
            continue
        cutoff = row.cutoff if row.metric == "average_check" else -row.cutoff
        target_rank, rank_error, epsilon = (
            len(scores) * row.top_percent / 100,
            0.001 * len(scores) + 1,
            1e-12 * abs(cutoff),
        )
        assert (
            sum(score > cutoff + epsilon for score in scores)
            <= target_rank + rank_error
        )
        assert (
            sum(score >= cutoff - epsilon for score in scores)
            >= target_rank - rank_error
        )


def test_approx_reach_is_within_five_percent(spark, folder):
    buyers = defaultdict(list)
    for customer_id, _, day, group_id, *_ in run_sql(
        get_definition_sql("purchase_history"), folder
    )[1]:
        for period in (day.isoformat()[:7], str(day.year), "all"):
            buyers[group_id, period].append(customer_id)
    rows = queries.approx_group_reach(spark, folder).collect()
    assert {(row.group_id, row.period): row.purchases for row in rows} == {
        key: len(ids) for key, ids in buyers.items()
    }
    for row in rows:
        assert row.customers_estimate == pytest.approx(
            len(set(buyers[row.group_id, row.period])), rel=0.05
        )
