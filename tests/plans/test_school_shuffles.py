"""Tests for the data shuffled by the school jobs. All records are synthetic."""

from tallyworks.plans.school_import import import_csv
from tallyworks.plans.school_merge import merge_delivery
from tallyworks.sources.store import Store
from tests.support import (
    noting_shuffles,
    collect_sorted_rows,
    session_with,
    write_files,
)


def test_import_does_not_shuffle_records(spark, tmp_path):
    store = Store(
        session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}),
        f"{tmp_path}/store",
    )
    tracking_csv = (
        "peer,date,time,state\nann,2022-01-01,9:05,1\nann,2022-01-01,18:00:07.9,2\n"
    )
    with noting_shuffles() as shuffles:
        import_csv(
            store, write_files(tmp_path / "files", {"tracking.csv": tracking_csv})
        )
    assert [columns for columns in shuffles if columns & {"record_hash", "place"}] == []
    assert collect_sorted_rows(store.read("tracking"), "track_id", "time_of_day") == [
        (1, 32_700),
        (2, 64_807),
    ]


def test_merge_sorts_only_stages_with_rejected_records(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    files = {
        "checks.csv": "id,peer,task,date\n1,ann,A,2022-01-01\n2,bob,A,2022-01-01\n",
        "auto.csv": "check,status,time\n2,Start,9:00\n1,Start,9:01\n",
        "xp.csv": "check,xp\n1,5\n",
    }
    with noting_shuffles() as shuffles:
        merge_delivery(store, write_files(tmp_path / "whole", files))
    assert [columns for columns in shuffles if "status" in columns] == []

    files = {
        "auto.csv": "check,status,time\n7,Start,9:02\n2,Success,9:03\n",
        "xp.csv": "check,xp\n2,6\n",
    }
    merge_delivery(store, write_files(tmp_path / "with_stray", files))
    expected = [
        (1, "auto", 2),
        (2, "auto", 1),
        (3, "xp", 1),
        (4, "auto", 2),
        (5, "xp", 2),
    ]
    assert (
        collect_sorted_rows(store.read("check_log"), "log_id", "stage", "check_id")
        == expected
    )
