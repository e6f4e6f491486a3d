import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from tallyworks.sources.store import Store
from tallyworks.streaming import queries, settlement
from tests.support import collect_sorted_rows, stopped_before_commit, write_tables


def make_check(check_id):
    return check_id, "ann", "T", date(2024, 6, 5)


def make_award(log_id, check_id, amount=10):
    return log_id, check_id, "xp", None, None, None, amount


def passed(check_id):
    return 100 + check_id, check_id, "p2p", "bob", "Success"


def make_auto_test_failure(check_id):
    return 200 + check_id, check_id, "auto", None, "Failure"


def test_awards_are_reevaluated_only_during_hold_period(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", study_tasks=[("T", None, 100)])
    root = f"{tmp_path}/store"

    def process_day(day, **tables):
        """Process the day's files and return each award's reason and final flag. Awards are held for a week."""
        for file in Path(write_tables(folder, **tables)).glob("*/*.parquet"):
            os.utime(file, (10**9 + day * 86_400,) * 2)
        decisions_df = queries.stream_award_settlement(
            spark, folder, store=Store(spark, root)
        )
        return collect_sorted_rows(decisions_df, "log_id", "reason", "is_final")

    awards = [
        *(make_award(i, i) for i in range(1, 6)),
        make_award(6, 2, 101),
        make_award(7, None),
    ]
    assert process_day(
        0,
        task_checks=[make_check(2), make_check(3), make_check(8)],
        check_log=[*awards, *map(passed, (2, 3, 8))],
    ) == [
        (1, "unknown_check", False),
        (2, None, False),
        (3, None, False),
        (4, "unknown_check", False),
        (5, "unknown_check", False),
        (6, "above_maximum", True),
        (7, "unknown_check", True),
    ]
    assert process_day(
        6,
        task_checks=[make_check(1), make_check(5)],
        check_log=[
            passed(1),
            make_auto_test_failure(2),
            make_award(4, 4),
            make_award(8, 8),
        ],
    ) == [
        (1, None, False),
        (2, "not_successful", True),
        (3, None, False),
        (4, "unknown_check", False),
        (5, "not_successful", False),
        (6, "above_maximum", True),
        (7, "unknown_check", True),
        (8, None, False),
    ]
    with stopped_before_commit():
        process_day(7, check_log=[passed(5)])
    reasons = [
        None,
        "not_successful",
        None,
        "unknown_check",
        None,
        "above_maximum",
        "unknown_check",
    ]
    expected_settled = list(enumerate(reasons, start=1))
    expected_after_hold = [(*decision, True) for decision in expected_settled] + [
        (8, None, False)
    ]
    assert process_day(7) == expected_after_hold
    assert (
        process_day(
            8,
            task_checks=[make_check(4)],
            check_log=[passed(4), make_auto_test_failure(3), make_award(4, 4)],
        )
        == expected_after_hold
    )
    assert (
        collect_sorted_rows(
            Store(spark, root).read(settlement.SETTLED), "log_id", "reason"
        )
        == expected_settled
    )


def test_rejects_negative_hold_period():
    with pytest.raises(ValueError, match="negative time"):
        settlement.stream_award_settlement(None, None, None, None, timedelta(days=-1))
