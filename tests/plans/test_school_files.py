"""The corrupted records in these files are synthetic test data."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallyworks.plans import deliveries, school_export
from tallyworks.plans.school_export import export_csv, read_export
from tallyworks.plans.school_import import import_csv
from tallyworks.school.records import SOURCES, TABLES, School
from tallyworks.sources import publishing, versions
from tallyworks.sources.delimited import CSV
from tallyworks.sources.files import Folder
from tallyworks.sources.store import Store
from tests.awkward import EDGE_CASE_TEXTS
from tests.examples import SCHOOL_DATA
from tests.support import (
    assert_same_frames,
    collect_sorted_rows,
    school,
    session_with,
    stopped_before_commit,
    write_files,
)


def test_export_import_round_trip(spark, tmp_path):
    original = school(
        spark,
        **SCHOOL_DATA
        | {
            "peers": SCHOOL_DATA["peers"]
            + [(name, date(2000, 2, 29)) for name in EDGE_CASE_TEXTS]
        },
    )
    store = Store(spark, f"{tmp_path}/store")
    import_csv(
        store, export_csv(spark, original, f"{tmp_path}/files"), with_ids=SOURCES
    )
    imported = School.open(spark, store.root)
    for table in TABLES:
        assert_same_frames(imported.table(table), original.table(table))


@pytest.mark.parametrize("from_tasks", [True, False])
def test_only_successful_export_overwrites_previous_files(
    spark, tmp_path, monkeypatch, from_tasks
):
    tmp_path /= "odd name+100%"
    if from_tasks:
        monkeypatch.delattr(Folder, "move")
    else:
        monkeypatch.setitem(publishing._ARROW_SCHEMES, "file", "unknown")
    old_school = school(
        spark, peer_links=[(link_id, "friend", "old", "old") for link_id in range(50)]
    )
    new_school = school(
        spark, peer_links=[(9, "friend", "a", "b"), (2, "friend", "c", "d")]
    )
    failing_school = old_school.with_tables(
        {
            "peers": spark.range(1).selectExpr(
                "raise_error('stop') nickname", "null birthday"
            )
        }
    )
    layout = replace(CSV, names={"friend": "friends"})
    folder = write_files(tmp_path, {"xp/_notes.txt": "mine"})
    export_csv(
        spark,
        old_school.with_tables(
            {"peer_links": old_school.table("peer_links").repartition(3)}
        ),
        folder,
        layout=layout,
    )
    export_csv(spark, new_school, folder, with_ids=(), layout=layout)
    with pytest.raises(Exception, match="stop"):
        export_csv(spark, failing_school, folder, layout=layout)

    contents = [file.read_text() for file in sorted(tmp_path.glob("friends/*.csv"))]
    assert contents == ["peer1,peer2\nc,d\na,b\n", "peer1,peer2\n", "peer1,peer2\n"]
    assert collect_sorted_rows(spark.read.csv(f"{folder}/friends", header=True)) == [
        ("a", "b"),
        ("c", "d"),
    ]
    assert [file.read_text() for file in tmp_path.glob("xp/*.csv")] == [
        "check_id,xp_amount\n"
    ]
    assert not any(b"old" in file.read_bytes() for file in tmp_path.rglob("*.csv"))
    assert Path(folder, "xp/_notes.txt").read_text() == "mine"


def test_partially_published_export_is_rejected(spark, tmp_path, monkeypatch):
    def publish_peers_then_fail(session, root, staging, blanks, suffix):
        publishing.publish_parts(
            session, root, staging, {"peers": blanks["peers"]}, suffix
        )
        raise RuntimeError("stopped for the test")

    folder = export_csv(spark, school(spark, **SCHOOL_DATA), f"{tmp_path}/files")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(school_export, "publish_parts", publish_peers_then_fail)
        export_csv(spark, school(spark), folder)
    with pytest.raises(FileNotFoundError, match="no complete export"):
        read_export(spark, folder)
    with pytest.raises(FileNotFoundError, match="no complete export"):
        import_csv(Store(spark, f"{tmp_path}/store"), folder)
    assert [
        df.count()
        for df in read_export(spark, export_csv(spark, school(spark), folder)).values()
    ] == [0] * 10


def test_file_changes_are_detected_by_ordered_records_not_mtime(spark, tmp_path):
    def import_files(folder, files):
        """Import the files and return the added check IDs, in order, and the state of each file read."""
        store = Store(spark, f"{tmp_path}/store")
        max_id = store.mark("highest_id/xp") or 0
        manifest_count = len(list(tmp_path.glob("store/_manifests/*.json")))
        import_csv(store, write_files(tmp_path / folder, files))
        states = collect_sorted_rows(
            store.read(deliveries.IMPORTED_FILES).filter(f"reading > {manifest_count}"),
            "name",
            "state",
        )
        return [
            check_id
            for _, check_id, _ in collect_sorted_rows(
                store.read("xp").filter(f"log_id > {max_id}")
            )
        ], dict(states)

    csv_a = "check,xp\n1,0\nbad,0\n2,0\n"
    csv_b = "check,xp\n3,0\n4,0\n"
    assert import_files("d1", {"xp/a": csv_a, "xp/b": csv_b}) == (
        [1, 2, 3, 4],
        {"a": "new", "b": "new"},
    )
    assert import_files("d1", {}) == ([], {})
    os.utime(tmp_path / "d1/xp/a", (10**9, 10**9))
    assert import_files("d1", {"xp/b": csv_b.replace("\n", "\r\n")}) == (
        [],
        {"a": "unchanged", "b": "unchanged"},
    )
    assert import_files("d1", {"xp/a": csv_a + "2,0\nworse,0\n5,0\n"}) == (
        [2, 5],
        {"a": "grown"},
    )
    assert import_files("d1", {"xp/a": csv_a}) == ([], {"a": "unchanged"})
    assert import_files(
        "d1", {"xp/a": csv_a + '2,0\nworse,0\n5,0\n7,0\n"wor\nst",0'}
    ) == ([7], {"a": "grown"})
    assert import_files("d1", {"xp/b": "check,xp\n4,0\n3,0\n"}) == (
        [4, 3],
        {"b": "rewritten"},
    )
    assert import_files("d2", {"xp/b": csv_b}) == ([3, 4], {"b": "new"})
    assert import_files("d3", {"xp/a": csv_a, "xp/b": csv_b}) == (
        [],
        {"a": "resent", "b": "resent"},
    )
    assert import_files("d3", {"xp/b": csv_b + "6,0"}) == ([6], {"b": "grown"})
    assert Store(spark, f"{tmp_path}/store").read(deliveries.QUARANTINE).count() == 3


def test_import_loads_new_files_in_known_folder_and_skips_copied_folder(
    spark, tmp_path
):
    def import_files(folder, files, **options):
        import_csv(
            Store(spark, f"{tmp_path}/store"),
            write_files(tmp_path / folder, files),
            **options,
        )
        return collect_sorted_rows(
            Store(spark, f"{tmp_path}/store").read("xp"), "log_id", "check_id"
        )

    initial_files = {
        "xp/day=1/part.csv": "check,xp\n1,0\n2,0\n",
        "xp/day=2/part.csv": "check,xp\n3,0\n4,0\n",
    }
    identical_file = {"xp/day=3/part.csv": initial_files["xp/day=2/part.csv"]}
    assert import_files("in box", initial_files) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert import_files("in box", identical_file)[4:] == [(5, 3), (6, 4)]
    assert len(import_files("copy", initial_files | identical_file)) == 6
    assert len(import_files("again", initial_files, delivery="meant as new")) == 10


def test_ids_are_contiguous_across_deliveries_and_skip_invalid_records(spark, tmp_path):
    first_delivery = {
        "checks.csv": "id,peer,task,date\n7,ann,T,2022-01-01\n8,ann,T,01.01.2022\n",
        "p2p/b.csv": "any header\n7,bob,Success,10:30:15\n",
        "p2p/a b+c.csv": "any header\n7,bob,Start,10:00\n7,,start,10:00\n7,bob\n7,bob,,\n",
    }
    second_delivery = {
        "peers.csv": "any header\nann,2000-01-01\n",
        "checks.csv": "any header\nann,T,2022-01-02\n",
        "p2p.csv": "any header\n9,bob,Failure,0:00\n",
    }
    root = f"{tmp_path}/store"
    import_csv(Store(spark, root), write_files(tmp_path / "first", first_delivery))
    with stopped_before_commit():
        import_csv(
            Store(spark, root),
            write_files(tmp_path / "second", second_delivery),
            with_ids=(),
        )
    for _ in range(2):
        import_csv(Store(spark, root), f"{tmp_path}/second", with_ids=())

    store = Store(spark, root)
    assert collect_sorted_rows(store.read("p2p")) == [
        (1, 7, "bob", "Start", 36_000),
        (2, 7, "bob", None, None),
        (3, 7, "bob", "Success", 37_815),
        (4, 9, "bob", "Failure", 0),
    ]
    assert collect_sorted_rows(
        store.read(deliveries.QUARANTINE), "file", "violations"
    ) == [
        (
            "a b+c.csv",
            [("checking_peer", "not_null", None), ("status", "status", "start")],
        ),
        ("a b+c.csv", [("unsplit_record", "field_count", "7,bob")]),
        (
            "checks.csv",
            [
                ("check_date", "unreadable", "01.01.2022"),
                ("check_date", "not_null", "01.01.2022"),
            ],
        ),
    ]
    assert collect_sorted_rows(store.read("checks"), "check_id") == [(7,), (8,)]
    assert collect_sorted_rows(store.read(deliveries.ORPHANS)) == [
        ("checks", "task", "orphan", "T", 2),
        ("p2p", "check_id", "orphan", "9", 1),
        ("p2p", "checking_peer", "orphan", "bob", 4),
    ]


def test_ids_follow_line_order_across_input_partitions(spark, tmp_path):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "1024"})
    input_dir = write_files(
        tmp_path / "files",
        {"xp.csv": "check,xp\n" + "".join(f"{i},0\n" for i in range(1, 2001))},
    )
    store = Store(session, f"{tmp_path}/store")
    import_csv(store, input_dir)
    assert collect_sorted_rows(store.read("xp")) == [(i, i, 0) for i in range(1, 2001)]


def test_ids_follow_record_order_in_appended_multiline_csv(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "_BLOCK_RECORDS", 64)
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "1024"})
    friends = [
        (link_id, str(link_id), "many\nlines\n" * (link_id % 4) + "end")
        for link_id in range(1, 901)
    ]
    for row_count in (500, 900):
        text = "peer1,peer2\n" + "".join(
            f'{peer1},"{peer2}"\n' for _, peer1, peer2 in friends[:row_count]
        )
        store = Store(session, f"{tmp_path}/store")
        import_csv(store, write_files(tmp_path / "files", {"friend.csv": text}))
        assert collect_sorted_rows(store.read("friend")) == friends[:row_count]


def test_import_rejects_folder_without_sources(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none of the sources"):
        import_csv(Store(spark, f"{tmp_path}/store"), str(tmp_path))
