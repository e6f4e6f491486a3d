from datetime import date

import pytest

from tallyworks.school import attendance
from tallyworks.school.records import ENTRY, EXIT
from tests.support import collect_sorted_rows, table

DAY = date(2022, 1, 1)
SWIPES = {
    "double": [(100, ENTRY), (110, ENTRY), (200, EXIT), (210, EXIT), (4000, ENTRY)],
    "instant": [(150, ENTRY), (150, EXIT)],
    "relay": [(200, ENTRY), (250, 3), (None, EXIT), (300, EXIT)],
    "reversed": [(150, EXIT), (150, ENTRY)],
    "within": [(120, ENTRY), (130, EXIT)],
}


@pytest.fixture(scope="module")
def swipes(spark):
    rows = [
        (peer, DAY, *swipe)
        for peer, peer_swipes in SWIPES.items()
        for swipe in peer_swipes
    ]
    return table(
        spark, "time_tracking", [(track_id, *row) for track_id, row in enumerate(rows)]
    )


def test_visit_requires_consecutive_entry_and_exit(swipes):
    expected = {"double": 90, "instant": 0, "relay": 100, "within": 10}
    assert (
        dict(
            collect_sorted_rows(
                attendance.time_on_campus(swipes), "peer", "campus_seconds"
            )
        )
        == expected
    )
    assert collect_sorted_rows(attendance.longest_on_campus(swipes)) == [
        (DAY, "relay", 100)
    ]


def test_absence_starts_at_last_consecutive_exit_and_must_exceed_threshold(swipes):
    assert collect_sorted_rows(attendance.long_absences(swipes, longer_than=3789)) == [
        (DAY, "double", 3790)
    ]
    assert collect_sorted_rows(attendance.long_absences(swipes, longer_than=3790)) == []


def test_last_arrival_ignores_reentries(swipes):
    assert collect_sorted_rows(attendance.last_arrival(swipes)) == [(DAY, "relay", 200)]


def test_peak_occupancy_excludes_zero_duration_visits(swipes):
    assert collect_sorted_rows(attendance.peak_occupancy(swipes)) == [(DAY, 3, 2, 120)]


def test_daily_presence(swipes):
    assert collect_sorted_rows(
        attendance.daily_presence(swipes).drop("track_date")
    ) == [
        ("double", 1, 90, 100, True),
        ("instant", 1, 0, 150, False),
        ("relay", 1, 100, 200, False),
        ("reversed", 0, 0, 150, True),
        ("within", 1, 10, 120, False),
    ]
