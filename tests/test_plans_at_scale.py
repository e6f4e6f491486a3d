"""Test the physical plan properties that determine how jobs scale to large tables."""

import re
from dataclasses import replace
from datetime import date

import pytest

from tallyworks.registry import QUERIES
from tallyworks.retail import cleaning
from tallyworks.school.settings import DEFAULT_SETTINGS
from tallyworks.sources.scratch import materialize
from tests.support import executed_plan, physical_plan, session_with

# Maximum shuffle count, with broadcast joins disabled, for reports that build a single lazy plan.
SHUFFLE_BUDGETS = {
    "customer_metrics": 4,
    "purchase_history": 11,
    "groups_view": 12,
    "group_churn": 12,
    "receipt_reconciliation": 3,
    "check_outcomes": 2,
    "pair_point_balance": 1,
    "points_change": 2,
    "total_xp": 4,
    "peers_stayed_all_day": 1,
    "longest_on_campus": 3,
}
OTHER_LAZY_REPORTS = [
    "offer_average_check_by_period",
    "offer_average_check_by_count",
    "offer_visit_frequency",
    "offer_cross_sell",
    "retail_validate_keys",
    "peer_validate_keys",
    "recommended_reviewer",
    "campus_peak_occupancy",
    "review_log_audit",
]


@pytest.fixture(scope="module")
def huge(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    return session_with(spark, conf_overrides)


@pytest.mark.parametrize("name", [*SHUFFLE_BUDGETS, *OTHER_LAZY_REPORTS])
def test_plan_has_no_single_partition_broadcast_cross_join_or_python_udf(
    huge, small_tables, name
):
    plan = physical_plan(QUERIES[name](huge, small_tables))
    assert (
        re.findall(r"SinglePartition|Broadcast|CartesianProduct|EvalPython", plan) == []
    )
    if name in SHUFFLE_BUDGETS:
        assert plan.count("Exchange") <= SHUFFLE_BUDGETS[name]


def test_scan_uses_predicate_pushdown_and_column_pruning(huge, small_tables):
    plan = physical_plan(QUERIES["frequent_leavers"](huge, small_tables))
    assert "EqualTo(state,2), GreaterThanOrEqual(track_date,2021-03-29)" in plan
    assert "ReadSchema: struct<peer:string,track_date:date,state:int>" in plan


def test_daily_report_pushes_down_date_filter(huge, small_tables):
    report_df = QUERIES["longest_on_campus"](
        huge, small_tables, replace(DEFAULT_SETTINGS, report_day=date(2022, 1, 3))
    )
    assert "EqualTo(track_date,2022-01-03)" in physical_plan(report_df)


def test_store_rankings_share_one_receipts_scan(huge, small_tables):
    plan = executed_plan(QUERIES["primary_store"](huge, small_tables))
    assert plan.count("receipts.parquet") == 1


def test_cross_sell_scans_receipts_and_lines_once(huge, small_tables, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(cleaning, "materialize", record_plan_and_materialize)
    plans.append(physical_plan(QUERIES["offer_cross_sell"](huge, small_tables)))
    assert [
        sum(plan.count(f"{table}.parquet") for plan in plans)
        for table in ("receipt_lines", "receipts")
    ] == [1, 1]
