"""All records in these files, including the invalid ones, are synthetic test data."""

from tallyworks.plans import deliveries, ledger
from tallyworks.plans.review_batches import close_review_batch, initialize_store
from tallyworks.plans.school_export import export_csv
from tallyworks.plans.school_merge import build_check_report, merge_delivery
from tallyworks.school import quality
from tallyworks.school.records import School
from tallyworks.sources.store import Store
from tests.examples import MORNING_CALLS, SCHOOL_DATA
from tests.support import (
    collect_sorted_rows,
    school,
    stopped_before_commit,
    table,
    write_files,
)


def write_delivery(folder, **records):
    """Write one CSV file per source with a header and the given lines."""
    return write_files(
        folder,
        {
            f"{source}.csv": "\n".join(["header", *lines])
            for source, lines in records.items()
        },
    )


def test_interleaved_deliveries_and_calls_leave_no_duplicate_or_orphan_keys(
    spark, tmp_path
):
    def open_store():
        return Store(spark, f"{tmp_path}/store")

    def snapshot_tables():
        return {
            name: collect_sorted_rows(open_store().read(name))
            for name in open_store().tables()
            if name != deliveries.IMPORTED_FILES
        }

    merge_delivery(
        open_store(),
        export_csv(
            spark,
            school(spark, **SCHOOL_DATA),
            f"{tmp_path}/first",
            with_ids=["checks"],
        ),
    )
    close_review_batch(open_store(), table(spark, "review_calls", MORNING_CALLS))
    second_dir = write_delivery(
        tmp_path / "second",
        peers=["gus,2000-01-01", "ada,1990-01-01", "gus,2001-01-01"],
        checks=[
            "10,gus,SQL,2024-06-05",
            "9,cyd,SQL,2024-06-05",
            "3,cyd,SQL,2024-06-05",
            "40,gus,SQL,soon",
        ],
        p2p=[
            "9,ada,Start,10:00",
            "9,ada,Success,10:30",
            "10,eli,Start,11:00",
            "8,ada,Failure,12:30",
        ],
    )
    third_records = {
        "auto": ["9,Failure,11:00", "40,Start,9:00", ",Start,9:00"],
        "xp": ["1,100"],
        "points": ["gus,ada,7"] * 2,
    }
    with stopped_before_commit():
        merge_delivery(open_store(), second_dir)
    merge_delivery(open_store(), second_dir)
    merge_delivery(open_store(), write_delivery(tmp_path / "third", **third_records))

    report = collect_sorted_rows(
        build_check_report(open_store()).drop("task", "check_date")
    )
    assert report[0] == (1, 1, "ada", 2, 2, 2, "Success", -21)
    assert report[7:] == [
        (8, 8, "ben", 2, 0, 0, "Failure", 3),
        (9, None, "fay", 1, 0, 0, "Pending", -1),
        (10, None, "ada", 1, 0, 0, "Pending", -21),
        (11, 9, "cyd", 2, 1, 0, "Failure", 2),
        (12, 10, "gus", 1, 0, 0, "Pending", 14),
    ]
    assert collect_sorted_rows(
        open_store().read(deliveries.QUARANTINE).selectExpr("source", "violations[0]")
    ) == [
        ("auto", ("check_id", "undelivered_check", "40")),
        ("checks", ("check_date", "unreadable", "soon")),
        ("checks", ("check_id", "repeated_key", "3")),
        ("peers", ("nickname", "repeated_key", "ada")),
        ("peers", ("nickname", "repeated_key", "gus")),
    ]
    assert (
        collect_sorted_rows(
            quality.key_problems(School.open(spark, open_store().root).source)
        )
        == []
    )
    assert ("gus", "ada", 14) in collect_sorted_rows(open_store().read(ledger.BALANCES))

    before = snapshot_tables()
    merge_delivery(open_store(), second_dir)
    merge_delivery(
        open_store(), write_delivery(tmp_path / "third again", **third_records)
    )
    close_review_batch(open_store(), table(spark, "review_calls", MORNING_CALLS))
    assert snapshot_tables() == before


def test_delivery_can_reference_checks_in_store_initialized_from_tables(
    spark, tmp_path, example_tables
):
    store = Store(spark, f"{tmp_path}/store")
    initialize_store(store, example_tables)
    close_review_batch(store, table(spark, "review_calls", MORNING_CALLS))
    delivery_dir = write_delivery(
        tmp_path / "files",
        checks=["stranger,SQL,2024-06-05"],
        xp=["3,1", "9,2", "10,3"],
    )
    merge_delivery(store, delivery_dir, with_ids=())
    awards_df = School.open(spark, store.root).source("xp").filter("xp_amount < 10")
    assert collect_sorted_rows(awards_df, "check_id", "xp_amount") == [(3, 1), (11, 2)]
    assert collect_sorted_rows(store.read(deliveries.ORPHANS)) == [
        ("checks", "peer", "orphan", "stranger", 1)
    ]
