import pytest

from tallyworks.plans import ledger, queries, review_batches, school_reports
from tallyworks.plans.school_export import export_csv
from tallyworks.plans.school_run import reconcile, run_school_job
from tallyworks.school.queries import peer_scorecard, points_change
from tallyworks.school.records import School
from tallyworks.sources.store import Store
from tests.examples import EVENING_CALLS, MORNING_CALLS, SCHOOL_DATA, parse_day
from tests.support import (
    collect_sorted_rows,
    school,
    stopped_before_commit,
    table,
    write_files,
    write_tables,
)

DAY = parse_day("06-04")
LAST_LOG_ID = max(row[0] for row in SCHOOL_DATA["check_log"])


def test_a_review_spans_batches_and_no_call_is_applied_twice(spark, tmp_path):
    def close(folder):
        return collect_sorted_rows(
            queries.review_batch_close(spark, folder, Store(spark, f"{tmp_path}/store"))
        )

    folder = write_tables(
        tmp_path / "tables", **SCHOOL_DATA, review_calls=MORNING_CALLS
    )
    still_open = (10, "ada", "C_trees", DAY, True, 1, 0, "Pending", None, 4)
    assert close(folder) == [
        (9, "fay", "C_basics", DAY, True, 1, 0, "Pending", None, 1),
        still_open,
    ]
    write_tables(folder, review_calls=EVENING_CALLS)
    with stopped_before_commit():
        close(folder)
    copy = write_tables(
        tmp_path / "copy", **SCHOOL_DATA, review_calls=MORNING_CALLS + EVENING_CALLS
    )
    for path in (folder, copy):
        assert close(path) == [
            (9, "fay", "C_basics", DAY, True, 2, 1, "Success", 100, 1),
            still_open,
        ]

    store = Store(spark, f"{tmp_path}/store")
    assert collect_sorted_rows(
        School.open(spark, store.root).log.filter(f"log_id > {LAST_LOG_ID}")
    ) == [
        (LAST_LOG_ID + 1, 9, "p2p", "eli", "Start", 9 * 3600, None),
        (LAST_LOG_ID + 2, 10, "p2p", "ben", "Start", 10 * 3600, None),
        (LAST_LOG_ID + 3, 9, "auto", None, "Success", 18 * 3600, None),
        (LAST_LOG_ID + 4, 9, "p2p", "eli", "Success", 18 * 3600, None),
        (LAST_LOG_ID + 5, 9, "xp", None, None, None, 100),
    ]
    assert store.read("task_checks").count() == 10
    assert {("eli", "fay", 1), ("ben", "ada", 4), ("cyd", "dov", 2)} <= set(
        collect_sorted_rows(store.read(ledger.BALANCES))
    )
    assert [
        change for _, change in collect_sorted_rows(points_change(spark, store.root))
    ] == [-7, 3, 2, -2, 5, -1]
    balances = collect_sorted_rows(
        peer_scorecard(spark, store.root), "peer", "points_balance"
    )
    assert [balance for _, balance in balances] == [-8, 3, 2, -2, 6, -1]
    assert collect_sorted_rows(
        store.read(review_batches.QUARANTINE), "call_id", "result", "reason"
    ) == [
        (3, "unmatched", "no_passed_review"),
        (4, "invalid", "unknown_task"),
        (7, "unmatched", "no_open_review"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        queries.record_p2p_reviews,
        queries.apply_point_transfers,
        queries.append_with_ids,
        queries.validate_xp,
        queries.derive_transferred_points,
    ],
    ids=lambda job: job.__name__,
)
def test_running_a_job_again_changes_nothing(spark, tmp_path, awkward_tables, job):
    def run():
        store = Store(spark, str(tmp_path))
        result = collect_sorted_rows(job(spark, awkward_tables, store=store))
        return result, {
            name: collect_sorted_rows(store.read(name)) for name in store.tables()
        }

    assert run() == run()


@pytest.mark.parametrize(
    ("job", "entry", "new_row"),
    [
        (
            queries.apply_point_transfers,
            (99, 7, "p2p", "fay", "Start"),
            ("fay", "dov", 0, 1, 1, "inserted"),
        ),
        (
            queries.validate_xp,
            (99, 7, "xp", None, None, None, 81),
            (99, 7, 81, False, "above_maximum"),
        ),
    ],
    ids=["transfers", "awards"],
)
def test_log_rows_are_recognised_by_id_and_not_by_path(
    spark, tmp_path, example_tables, job, entry, new_row
):
    def run(folder):
        return collect_sorted_rows(
            job(spark, folder, Store(spark, f"{tmp_path}/store"))
        )

    first = run(example_tables)
    copy = write_tables(tmp_path / "copy", **SCHOOL_DATA)
    assert run(copy) == first
    assert run(write_tables(copy, check_log=[entry])) == [*first, new_row]


def test_the_whole_job_shows_later_calls_and_later_files_once(spark, tmp_path):
    def run(calls):
        folders = run_school_job(
            spark, files, table(spark, "review_calls", calls), f"{tmp_path}/output"
        )
        return collect_sorted_rows(reconcile(spark, folders))

    files = export_csv(
        spark, school(spark, **SCHOOL_DATA), f"{tmp_path}/files", with_ids=["checks"]
    )
    with stopped_before_commit(2):
        run(MORNING_CALLS)
    assert run(MORNING_CALLS)[-1] == ("fay", 0, -1, 1, 0, 1, -1)
    assert run(MORNING_CALLS + EVENING_CALLS) == [
        ("ada", -6, -7, 2, 410, 5, -7),
        ("ben", 2, 3, 1, 90, 2, 3),
        ("cyd", 2, 2, 1, 0, 1, 2),
        ("dov", -2, -2, 1, 80, 1, -2),
        ("eli", 4, 5, 2, 0, 0, 5),
        ("fay", 0, -1, 1, 100, 1, -1),
    ]
    late = {
        "checks": "9,cyd,SQL,2024-06-05",
        "p2p": "9,eli,Success,10:00",
        "xp": "9,70",
    }
    write_files(
        files,
        {
            f"{source}/late.csv": f"header\n{record}\n"
            for source, record in late.items()
        },
    )
    assert run([])[2::3] == [("cyd", 2, 2, 1, 70, 2, 2), ("fay", 0, -1, 1, 100, 1, -1)]


def test_a_report_run_that_stops_leaves_the_run_before(spark, tmp_path, example_tables):
    counts = school_reports.run_reports(
        Store(spark, str(tmp_path)), School.open(spark, example_tables)
    )
    with stopped_before_commit():
        school_reports.run_reports(Store(spark, str(tmp_path)), school(spark))
    store = Store(spark, str(tmp_path))
    assert {name: store.read(name).count() for name in store.tables()} == dict(
        counts.collect()
    )
    assert len(store.tables()) == 17
    assert collect_sorted_rows(store.read("top_xp_peer")) == [("ada", 410)]
