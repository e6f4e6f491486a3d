"""Test reports on the example school and small datasets against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyworks.registry import QUERIES
from tallyworks.school import (
    attendance,
    experience,
    outcomes,
    points,
    progress,
    queries,
    social,
)
from tallyworks.school.records import School
from tallyworks.school.reports import get_standard_report_builders
from tallyworks.school.settings import SchoolSettings
from tests.examples import parse_day
from tests.support import collect_sorted_rows, school

SETTINGS = SchoolSettings(
    passed_tasks=("C_basics", "DO_shell"),
    unpassed_task="C_trees",
    lucky_run=2,
    today=parse_day("06-03"),
)
DAY = date(2022, 1, 1)
FIRST = parse_day("05-13")
SECOND = parse_day("05-14")
THIRD = parse_day("06-03")
PEERS = ["ada", "ben", "cyd", "dov", "eli", "fay"]
CHANGES = [-6, 2, 2, -2, 4, 0]

EXPECTED = {
    "pair_point_balance": [("ben", "ada", 2), ("cyd", "dov", 2), ("eli", "ada", 4)],
    "successful_check_xp": [
        (1, "ada", "C_basics", 100),
        (2, "ben", "C_basics", 90),
        (5, "ada", "C_lists", 160),
        (6, "ada", "DO_shell", 150),
        (7, "dov", "SQL", 80),
    ],
    "peers_stayed_all_day": [
        (FIRST, "ben"),
        (FIRST, "cyd"),
        (SECOND, "ada"),
        (THIRD, "dov"),
        (THIRD, "eli"),
    ],
    "points_change": list(zip(PEERS, CHANGES, strict=True)),
    "points_change_from_pairs": list(
        zip(PEERS, CHANGES, [2, 1, 1, 1, 1, 0], strict=True)
    ),
    "most_checked_task_per_day": [
        (FIRST, "C_basics", 2),
        (SECOND, "C_lists", 2),
        (THIRD, "C_trees", 1),
        (THIRD, "SQL", 1),
    ],
    "block_completion": [("ada", SECOND)],
    "recommended_reviewer": [
        *(("ada", "dov", 2), ("ben", "eli", 1), ("cyd", "ben", 1)),
        *((peer, None, 0) for peer in PEERS[3:]),
    ],
    "block_participation": [tuple(map(Decimal, ["50", "16.67", "16.67", "50"]))],
    "birthday_check_rates": [(Decimal("33.33"), Decimal("33.33"))],
    "passed_two_not_third": [("ada",)],
    "task_depth": [
        ("C_basics", 0),
        ("C_lists", 1),
        ("C_trees", 2),
        ("DO_shell", 1),
        ("SQL", 0),
    ],
    "lucky_days": [(FIRST, 2), (SECOND, 2)],
    "top_xp_peer": [("ada", 410)],
    "early_arrivals": [("ada", 3)],
    "frequent_leavers": [("ada", 3)],
    "early_entry_rate_by_month": [("June", 0, 50), ("May", 50, 60)],
}
OTHER_QUERIES = {
    "peer_scorecard": [
        ("ada", 4, 3, 410, 1, -7, 3, 46_800),
        ("ben", 2, 1, 90, 2, 2, 1, 25_200),
        ("cyd", 1, 0, 0, 4, 2, 1, 9_000),
        ("dov", 1, 1, 80, 3, -2, 1, 3_600),
        ("eli", 0, 0, 0, 4, 5, 0, 5_400),
        ("fay", 0, 0, 0, 4, 0, 0, 0),
    ],
    "task_funnel": [
        ("C_basics", 2, 2, 2, 2, 1_500),
        ("C_lists", 3, 2, 1, 0, 2_400),
        ("C_trees", 1, 1, 0, 0, None),
        ("DO_shell", 1, 1, 1, 1, 1_500),
        ("SQL", 1, 1, 1, 1, 900),
    ],
    "missing_prerequisites": [
        (3, "cyd", "C_lists", 1, "C_basics"),
        (8, "ben", "C_trees", 1, "C_lists"),
    ],
    "unlocked_tasks": [
        ("ada", "C_trees", SECOND, 0),
        ("ben", "C_lists", FIRST, 0),
        ("ben", "DO_shell", FIRST, 0),
    ],
    "reviewer_agreement": [
        ("ada", 2, 1, 0, 0, None),
        ("ben", 2, 2, 1, 0, 0),
        ("cyd", 1, 1, 1, 1, 100),
        ("dov", 1, 1, 1, 0, 0),
        ("eli", 1, 1, 1, 0, 0),
    ],
    "derive_transferred_points": [
        *(("ada", "ben", 2), ("ada", "cyd", 1), ("ben", "ada", 2)),
        *(("cyd", "ada", 1), ("dov", "ada", 1), ("eli", "dov", 1)),
    ],
    "derive_recommendations": [
        *((2, "ada", "ben"), (7, "ben", "ada"), (12, "ada", "cyd")),
        *((16, "ada", "dov"), (21, "ada", "ben"), (24, "dov", "eli")),
    ],
    "derive_xp": [(1, 100), (2, 100), (5, 160), (6, 120), (7, 80)],
    "apply_point_transfers": [
        ("ada", "ben", 1, 2, 3, "updated"),
        ("ada", "cyd", 0, 1, 1, "inserted"),
        ("ben", "ada", 3, 2, 5, "updated"),
        ("cyd", "ada", 0, 1, 1, "inserted"),
        ("cyd", "dov", 2, 0, 2, "unchanged"),
        ("dov", "ada", 0, 1, 1, "inserted"),
        ("eli", "ada", 4, 0, 4, "unchanged"),
        ("eli", "dov", 0, 1, 1, "inserted"),
    ],
    "append_with_ids": [
        (1, "ben", "ada", 3, False),
        (2, "ada", "ben", 1, False),
        (3, "cyd", "dov", 2, False),
        (4, "eli", "ada", 4, False),
        (15, "ada", "cyd", 0, True),
        (16, "cyd", "ada", 0, True),
        (17, "dov", "ada", 0, True),
        (18, "eli", "dov", 0, True),
    ],
}


@pytest.fixture(scope="module")
def example(spark, example_tables):
    return School.open(spark, example_tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_standard_report_on_example_data(example, name):
    assert (
        collect_sorted_rows(get_standard_report_builders(example, SETTINGS)[name]())
        == EXPECTED[name]
    )


@pytest.mark.parametrize("name", OTHER_QUERIES)
def test_other_query_on_example_data(spark, example_tables, name):
    assert (
        collect_sorted_rows(QUERIES[name](spark, example_tables)) == OTHER_QUERIES[name]
    )


def test_other_reports_on_example_data(example):
    outcomes_df = outcomes.check_outcomes(example)
    assert collect_sorted_rows(outcomes.check_success_rates(outcomes_df)) == [
        (8, Decimal("62.5"), 25)
    ]
    assert collect_sorted_rows(outcomes.last_review_duration(outcomes_df)) == [
        (7, 15 * 60)
    ]
    assert collect_sorted_rows(social.top_peers_by_friends(example, 3)) == [
        ("ada", 3, 1),
        ("ben", 1, 2),
        ("cyd", 1, 3),
    ]
    assert collect_sorted_rows(progress.top_peer_by_tasks(example)) == [("ada", 3)]


def test_attendance_on_example_data(example):
    tied_day_df = example.swipes.filter(f"track_date = '{FIRST}'")
    assert collect_sorted_rows(
        attendance.longest_on_campus(tied_day_df), "peer", "campus_seconds"
    ) == [("ada", 7 * 3600)]
    assert collect_sorted_rows(attendance.last_arrival(tied_day_df), "peer") == [
        ("ben",)
    ]
    assert collect_sorted_rows(
        attendance.long_absences(example.swipes, longer_than=89 * 60), "peer"
    ) == [("ada",)]


def test_rejects_only_award_above_maximum(example):
    validated_df = experience.validate_awards(
        example.source("xp"), experience.award_limits(example)
    )
    assert collect_sorted_rows(
        validated_df.filter("NOT accepted"), "check_id", "reason"
    ) == [(6, "above_maximum")]


def make_school_with_checks(spark, logs, **tables):
    """Build a school with one check of task T by peer p for each list of ``stage status`` log entries."""
    entries = [
        (check_id, *entry.split()) for check_id, log in enumerate(logs) for entry in log
    ]
    return school(
        spark,
        task_checks=[(check_id, "p", "T", DAY) for check_id in range(len(logs))],
        check_log=[
            (i, check_id, stage, "r", status)
            for i, (check_id, stage, status) in enumerate(entries)
        ],
        **tables,
    )


def test_derives_check_outcome_from_log(spark):
    cases = [
        ([], "Pending"),
        (["p2p Start", "p2p success", "auto Success"], "Pending"),
        (["p2p Success", "auto Start"], "Success"),
        (["p2p Success", "p2p Failure"], "Success"),
        (["p2p Success", "auto Success", "auto Failure"], "Failure"),
        (["auto Failure"], "Failure"),
    ]
    outcomes_df = outcomes.check_outcomes(
        make_school_with_checks(spark, [log for log, _ in cases])
    )
    assert collect_sorted_rows(outcomes_df, "check_id", "outcome") == list(
        enumerate(outcome for _, outcome in cases)
    )


def test_audit_reports_each_review_violation(spark):
    cases = [
        (["p2p Start", "p2p Success", "auto Start", "auto Success", "xp -"], []),
        ([], ["no_start"]),
        (["p2p Start", "p2p Start"], ["repeated_start", "unfinished"]),
        (
            ["p2p Start", "p2p Failure", "p2p Failure", "auto start"],
            ["repeated_verdict", "test_without_pass"],
        ),
        (
            ["p2p Start", "p2p Success", "p2p Failure"],
            ["conflicting_verdicts", "missing_award", "repeated_verdict"],
        ),
        (
            ["p2p Start", "p2p Success", "auto Start", "xp -", "xp -"],
            ["repeated_award", "unfinished"],
        ),
    ]
    audit_df = outcomes.audit_review_log(
        make_school_with_checks(spark, [log for log, _ in cases])
    )
    assert collect_sorted_rows(audit_df) == [
        (check_id, problem)
        for check_id, (_, problems) in enumerate(cases)
        for problem in problems
    ]
    log = [(1, 1, "p2p", "p", "Start"), (2, 1, "p2p", "p", "Failure")]
    self_review_school = school(spark, task_checks=[(1, "p", "T", DAY)], check_log=log)
    assert collect_sorted_rows(outcomes.audit_review_log(self_review_school)) == [
        (1, "self_review")
    ]


def test_success_streak_resets_on_failure_but_not_on_pending_check(scattered):
    logs = {"S": ["p2p Success"], "F": ["p2p Failure"], "-": []}
    outcomes_df = outcomes.check_outcomes(
        make_school_with_checks(scattered, [logs[code] for code in "SSFSS-SSFSSS"])
    )
    assert collect_sorted_rows(outcomes.lucky_days(outcomes_df, min_run=3)) == [
        (DAY, 4)
    ]


def test_review_duration_spans_midnight(spark):
    log = [
        (1, 1, "p2p", "r", "Start", 86_000),
        (2, 1, "p2p", "r", "Success", 200),
        (3, 1, "p2p", "r", "Failure", 900),
    ]
    school_data = school(spark, task_checks=[(1, "p", "T", DAY)], check_log=log)
    assert collect_sorted_rows(
        outcomes.last_review_duration(outcomes.check_outcomes(school_data))
    ) == [(1, 600)]


def test_task_passed_twice_with_equal_xp_counts_once(spark):
    checks = [(1, "p", "T", DAY), (2, "p", "T", DAY)]
    awards = [(check_id, check_id, "xp", None, None, None, 300) for check_id in (1, 2)]
    assert collect_sorted_rows(
        experience.total_xp(school(spark, task_checks=checks, check_log=awards))
    ) == [("p", 300, 1)]


def test_failed_attempt_at_third_task_does_not_count_as_passed(spark):
    checks = [(check_id, "p", task, DAY) for check_id, task in enumerate("ABC")]
    log = [
        (check_id, check_id, "p2p", "r", status)
        for check_id, status in enumerate(["Success", "Success", "Failure"])
    ]
    outcomes_df = outcomes.check_outcomes(
        school(spark, task_checks=checks, check_log=log)
    )
    assert collect_sorted_rows(
        progress.passed_two_not_third(outcomes_df, "A", "B", "C")
    ) == [("p",)]
    assert (
        collect_sorted_rows(progress.passed_two_not_third(outcomes_df, "A", "C", "D"))
        == []
    )


def test_recommended_reviewer_excludes_self_and_uses_runner_up(spark):
    links = [
        (9, "friend", "f", "p"),
        *((link_id, "recommend", "f", name) for link_id, name in enumerate("ppr")),
    ]
    assert collect_sorted_rows(
        social.recommended_reviewer(school(spark, peers=[("p", DAY)], peer_links=links))
    ) == [("p", "r", 1)]


def test_pair_balance_is_netted_in_direction_of_first_row(spark):
    ledger = [("b", "a", 1), ("a", "b", 5), ("a", "b", None), ("a", "a", 9)]
    links = [(link_id, "points", *row) for link_id, row in enumerate(ledger)]
    assert collect_sorted_rows(
        points.pair_point_balance(school(spark, peer_links=links))
    ) == [("b", "a", -4)]


def test_points_change_from_pairs_matches_points_change(spark, awkward_tables):
    from_pairs_df = queries.points_change_from_pairs(spark, awkward_tables)
    assert collect_sorted_rows(
        from_pairs_df, "peer", "points_change"
    ) == collect_sorted_rows(queries.points_change(spark, awkward_tables))


def test_empty_block_has_no_completions(example):
    assert progress.block_completion(example, "^do").count() == 0
