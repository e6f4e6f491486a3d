"""Tests for corrected deliveries. The corrupt records in the input files are synthetic."""

from collections import Counter
from random import Random

import pytest

from tallyworks.plans import deliveries
from tallyworks.plans.school_import import import_csv
from tallyworks.plans.school_merge import merge_delivery
from tallyworks.sources.files import Folder
from tallyworks.sources.store import Store
from tests.support import (
    collect_sorted_rows,
    session_with,
    stopped_before_commit,
    write_files,
)


def make_awards_csv(*check_ids):
    return "check,xp\n" + "".join(f"{check_id},0\n" for check_id in check_ids)


def read_stored_checks(spark, root):
    return [
        check_id
        for _, check_id, _ in collect_sorted_rows(Store(spark, root).read("xp"))
    ]


def test_correction_adds_fixed_and_new_records_exactly_once(spark, tmp_path, caplog):
    root = f"{tmp_path}/store"
    folder = write_files(
        tmp_path / "in",
        {"xp/a": make_awards_csv(1, "two", 3), "xp/b": make_awards_csv("bad", 4)},
    )
    import_csv(Store(spark, root), folder)
    write_files(
        folder,
        {"xp/a": make_awards_csv(4, 1, 2), "xp/b": make_awards_csv(5, "bad", 3, 1)},
    )
    with stopped_before_commit():
        import_csv(Store(spark, root), folder, corrected=True)
    for _ in range(2):
        import_csv(Store(spark, root), folder, corrected=True)

    store = Store(spark, root)
    assert collect_sorted_rows(store.read("xp"), "log_id", "check_id") == list(
        enumerate([1, 3, 4, 2, 5, 1], start=1)
    )
    assert store.read(deliveries.QUARANTINE).count() == 2
    reimported_files_df = store.read(deliveries.IMPORTED_FILES).filter("reading > 1")
    assert collect_sorted_rows(
        reimported_files_df, "reading", "name", "records", "known_records"
    ) == [
        (2, "a", 3, 2),
        (2, "b", 4, 2),
        (3, "a", 3, 3),
        (3, "b", 4, 4),
    ]
    assert "not in its correction" not in caplog.text


def test_multi_partition_correction_matches_multiset_difference(
    spark, tmp_path, caplog
):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "1024"})
    rng = Random(0)
    original_ids, corrected_ids = (
        [max(rng.randrange(-200, 400), 0) for _ in range(size)] for size in (1000, 1500)
    )
    unmatched_counts = Counter(original_ids)
    added_ids = []
    for check_id in corrected_ids:
        unmatched_counts[check_id] -= 1
        added_ids += [check_id] * (unmatched_counts[check_id] < 0)

    root = f"{tmp_path}/store"
    corrected_files = {
        "xp/a b": make_awards_csv(*corrected_ids[:700]),
        "xp/a!": make_awards_csv(*corrected_ids[700:]),
    }
    import_csv(
        Store(session, root),
        write_files(tmp_path / "old", {"xp.csv": make_awards_csv(*original_ids)}),
        delivery="may",
    )
    import_csv(
        Store(session, root),
        write_files(tmp_path / "new", corrected_files),
        delivery="may",
        corrected=True,
    )
    assert read_stored_checks(spark, root) == original_ids + added_ids
    assert (
        f" {(+unmatched_counts).total()} good records of may are not in its correction"
        in caplog.text
    )


def test_correction_of_duplicate_delivery_must_target_original_and_ignores_other_deliveries(
    spark, tmp_path
):
    root = f"{tmp_path}/store"
    for folder, check_ids in (("other", [3]), ("first", [1, 2]), ("resent", [1, 2])):
        import_csv(
            Store(spark, root),
            write_files(tmp_path / folder, {"xp.csv": make_awards_csv(*check_ids)}),
        )
    corrected_folder = write_files(
        tmp_path / "resent", {"xp.csv": make_awards_csv(1, 3, 2)}
    )
    with pytest.raises(ValueError, match="repeated an earlier delivery"):
        import_csv(Store(spark, root), corrected_folder, corrected=True)
    import_csv(
        Store(spark, root),
        corrected_folder,
        delivery=Folder(spark, f"{tmp_path}/first").uri(),
        corrected=True,
    )
    assert read_stored_checks(spark, root) == [3, 1, 2, 3]
    with pytest.raises(ValueError, match="no delivery misspelt"):
        import_csv(
            Store(spark, root), f"{tmp_path}/first", delivery="misspelt", corrected=True
        )


def test_corrected_merge_links_new_log_records_to_existing_checks(spark, tmp_path):
    root = f"{tmp_path}/store"
    checks_csv = "id,peer,task,date\n7,ann,T,2022-01-01\n"
    folder = write_files(
        tmp_path / "in", {"checks.csv": checks_csv, "xp.csv": "check,xp\n7,ten\n7,20\n"}
    )
    merge_delivery(Store(spark, root), folder)
    merge_delivery(
        Store(spark, root),
        write_files(folder, {"xp.csv": "check,xp\n7,10\n7,20\n"}),
        corrected=True,
    )
    store = Store(spark, root)
    assert collect_sorted_rows(
        store.read("check_log"), "log_id", "check_id", "xp_amount"
    ) == [(1, 7, 20), (2, 7, 10)]
    assert (
        store.read("task_checks").count()
        == store.read(deliveries.QUARANTINE).count()
        == 1
    )
