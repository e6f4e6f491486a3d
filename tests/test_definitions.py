"""Test that every exact report, job and stream matches its reference SQL definition."""

import pytest

from tallyworks.definitions import get_definition_sql
from tallyworks.registry import QUERIES
from tests.support import assert_query_matches_sql, collect_sorted_rows

# Queries whose SQL definition is named after the output rather than the query.
DEFINITION_ALIASES = {
    "retail_validate_rows": "retail_bad_values",
    "retail_validate_keys": "retail_key_problems",
    "peer_validate_rows": "school_bad_values",
    "peer_validate_keys": "school_key_problems",
    "retail_refresh_marts": "mart_control_totals",
    "peer_export_csv": "school_records",
    "peer_report_run": "report_row_counts",
    "stream_customer_metrics": "customer_metrics",
    "stream_purchase_history": "purchase_history",
    "stream_point_transfers": "point_balances",
    "stream_xp_gate": "validate_xp",
    "stream_peer_standing": "peer_standings",
    "stream_award_settlement": "award_decisions",
    "stream_review_matching": "matched_reviews",
    "stream_campus_time": "daily_presence",
}
# Approximate queries, graph algorithms and ML models are tested separately.
WITHOUT_DEFINITION = {
    "approx_segment_cutoffs",
    "approx_group_reach",
    "friend_circles",
    "reviewer_reputation",
    "customer_churn_model",
    "customer_clusters",
    "cross_sell_recommender",
    "discount_response_model",
}
# Predicates that must hold for every output row, regardless of the input.
INVARIANTS = [
    ("customer_segments", "segment BETWEEN 1 AND 27"),
    ("store_share", "abs(sum(visit_share) OVER (PARTITION BY customer_id) - 1) < 1e-9"),
    (
        "customer_retention",
        "retained_share <= 1 AND (months_since > 0 OR retained_share = 1)",
    ),
    (
        "groups_view",
        "group_affinity_index > 0 AND group_affinity_index <= 1 AND group_discount_share <= 1",
    ),
    (
        "offer_average_check_by_period",
        "offer_discount_depth % 5 = 0 AND count(*) OVER (PARTITION BY customer_id) = 1",
    ),
    ("offer_cross_sell", "offer_discount_depth % 5 = 0 AND offer_discount_depth > 0"),
    ("retail_refresh_marts", "purchases = history_rows"),
    (
        "block_participation",
        "round(started_block1 + started_block2 - started_both_blocks + started_no_blocks) = 100",
    ),
    ("campus_peak_occupancy", "peak_peers BETWEEN 1 AND visitors"),
    (
        "task_funnel",
        "attempts >= peers_tried AND peers_tried >= peers_passed AND peers_passed >= passed_first_try",
    ),
]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in WITHOUT_DEFINITION]
)
def test_query_matches_sql_definition(
    name, spark, scattered, medium_tables, awkward_tables, empty_tables
):
    cases = [(spark, medium_tables), (scattered, awkward_tables), (spark, empty_tables)]
    statement = get_definition_sql(DEFINITION_ALIASES.get(name, name))
    sample_row_count, edge_case_row_count, _ = assert_query_matches_sql(
        QUERIES[name], statement, cases
    )
    assert sample_row_count > 0
    assert edge_case_row_count > 0


@pytest.mark.parametrize(
    ("name", "invariant"), INVARIANTS, ids=[name for name, _ in INVARIANTS]
)
def test_invariant_holds_for_all_rows(spark, name, invariant, awkward_tables):
    assert set(
        collect_sorted_rows(QUERIES[name](spark, awkward_tables).selectExpr(invariant))
    ) == {(True,)}
