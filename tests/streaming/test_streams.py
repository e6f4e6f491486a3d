"""Test that streaming results match batch results regardless of row order, micro-batch boundaries and restarts."""

import os
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.definitions import get_definition_sql
from tallyworks.operators.joins import lookup_join
from tallyworks.plans import ledger
from tallyworks.plans.queries import apply_point_transfers
from tallyworks.retail.queries import customer_metrics
from tallyworks.retail.settings import RetailSettings
from tallyworks.school.records import School
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Store
from tallyworks.streaming import queries, standing
from tallyworks.streaming.feeds import start_batch_sink, read_table_stream
from tallyworks.streaming.retail import EARLY_LINES, MALFORMED_RECEIPTS
from tallyworks.streaming.school import stream_point_transfers
from tests import awkward
from tests.examples import SCHOOL_DATA, RETAIL_DATA
from tests.support import (
    TINY_SKEW_LIMITS,
    assert_matches_sql,
    assert_same_frames,
    executed_plan,
    make_skewed_df,
    collect_sorted_rows,
    session_with,
    stopped_before_commit,
    write_tables,
)

STREAMS = [
    (queries.stream_customer_metrics, ["receipts"], "customer_metrics"),
    (
        queries.stream_purchase_history,
        ["receipts", "receipt_lines"],
        "purchase_history",
    ),
    (queries.stream_point_transfers, ["check_log"], "point_balances"),
    (queries.stream_review_matching, ["review_calls"], "matched_reviews"),
    (queries.stream_campus_time, ["time_tracking"], "daily_presence"),
]


def run_in_batches(spark, tmp_path, stream, static_tables, batches):
    """Restart the stream for each batch of files, interrupting the second batch once before it commits."""
    folder = write_tables(tmp_path / "tables", **static_tables)
    for i, batch in enumerate(batches):
        write_tables(folder, **batch)
        if i == 1:
            with stopped_before_commit():
                stream(spark, folder, store=Store(spark, f"{tmp_path}/store"))
        result_df = stream(spark, folder, store=Store(spark, f"{tmp_path}/store"))
    return result_df


@pytest.mark.parametrize(
    ("stream", "feeds", "defined_as"), STREAMS, ids=[name for _, _, name in STREAMS]
)
def test_out_of_order_micro_batches_match_batch_result(
    spark, tmp_path, awkward_tables, stream, feeds, defined_as
):
    static_tables = awkward.tables()
    shuffled = {
        feed: sorted(static_tables.pop(feed), key=lambda _, rng=Random(0): rng.random())
        for feed in feeds
    }
    batches = [{feed: rows[i::3] for feed, rows in shuffled.items()} for i in range(3)]
    assert_matches_sql(
        run_in_batches(spark, tmp_path, stream, static_tables, batches),
        get_definition_sql(defined_as),
        awkward_tables,
    )


def test_streaming_award_validation_matches_batch_result(
    spark, tmp_path, awkward_tables
):
    static_tables = awkward.tables()
    awards = [row for row in static_tables["check_log"] if row[2] == "xp"]
    static_tables["check_log"] = [
        row for row in static_tables["check_log"] if row[2] != "xp"
    ]
    batches = [{"check_log": awards[i::2]} for i in range(2)]
    result_df = run_in_batches(
        spark, tmp_path, queries.stream_xp_gate, static_tables, batches
    )
    assert_matches_sql(result_df, get_definition_sql("validate_xp"), awkward_tables)


def test_standings_ledger_and_awards_converge_with_out_of_order_input(
    spark, tmp_path, awkward_tables
):
    static_tables, rng = awkward.tables(), Random(0)
    shuffled = {
        feed: sorted(static_tables.pop(feed), key=lambda _: rng.random())
        for feed in ("task_checks", "check_log")
    }
    batches = [
        {feed: rows[i::3] + rows[:9] for feed, rows in shuffled.items()}
        for i in range(3)
    ]
    standings_df = run_in_batches(
        spark, tmp_path, queries.stream_peer_standing, static_tables, batches
    )
    store = Store(spark, f"{tmp_path}/store")
    assert_matches_sql(
        standings_df, get_definition_sql("peer_standings"), awkward_tables
    )
    assert_matches_sql(
        store.read(ledger.BALANCES),
        get_definition_sql("point_balances"),
        awkward_tables,
    )
    assert_matches_sql(
        store.read(standing.AWARDS), get_definition_sql("validate_xp"), awkward_tables
    )


def add_file_atomically(folder, table, rows):
    """Append rows to a table atomically so that a running stream never sees a partially written file."""
    staged_file = Path(
        write_tables(f"{folder}-{rows[0][0]}", **{table: rows}),
        f"{table}.parquet/part-0.parquet",
    )
    os.link(staged_file, f"{folder}/{table}.parquet/{rows[0][0]}.parquet")


def test_ledger_credits_review_of_check_added_after_stream_start(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", **SCHOOL_DATA)
    root = f"{tmp_path}/store"
    log_df = read_table_stream(spark, "check_log", f"{folder}/check_log.parquet")
    static_school = School.open(spark, folder)
    stream = stream_point_transfers(
        log_df,
        static_school,
        Store(spark, root),
        "100 milliseconds",
        lambda: School.open(spark, folder).checks,
    )
    try:
        stream.processAllAvailable()
        add_file_atomically(
            folder, "task_checks", [(20, "eli", "SQL", date(2024, 6, 5))]
        )
        add_file_atomically(folder, "check_log", [(90, 20, "p2p", "fay", "Start")])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert ("fay", "eli", 1) in collect_sorted_rows(
        Store(spark, root).read(ledger.BALANCES)
    )


def test_running_stream_accepts_then_revokes_award_as_check_and_verdicts_arrive(
    spark, tmp_path
):
    folder = write_tables(tmp_path / "tables", **SCHOOL_DATA)
    source_dfs = (
        read_table_stream(spark, table, f"{folder}/{table}.parquet")
        for table in ("task_checks", "check_log")
    )
    root = f"{tmp_path}/store"
    stream = standing.stream_peer_standing(
        *source_dfs, School.open(spark, folder), Store(spark, root), "100 milliseconds"
    )

    def process_rows(table, *rows):
        """Stream more rows, then return the new award's rejection reason and its peer's standing."""
        add_file_atomically(folder, table, rows)
        stream.processAllAvailable()
        store = Store(spark, root)
        reason = store.read(standing.AWARDS).filter("log_id = 90").first().reason
        return (
            reason,
            *store.read(standing.STANDINGS).filter("peer = 'ben'").first()[1:],
        )

    try:
        early_log_rows = (90, 20, "xp", None, None, None, 95), (
            91,
            20,
            "p2p",
            "fay",
            "Start",
        )
        assert process_rows("check_log", *early_log_rows) == (
            "unknown_check",
            5,
            3,
            1,
            0,
            90,
        )
        assert process_rows(
            "task_checks", (20, "ben", "C_basics", date(2024, 6, 5))
        ) == ("not_successful", 5, 4, 1, 1, 90)
        assert process_rows("check_log", (92, 20, "p2p", "fay", "Success")) == (
            None,
            5,
            4,
            2,
            0,
            95,
        )
        assert process_rows(
            "check_log", (93, 20, "auto", None, "Failure"), *early_log_rows
        ) == ("not_successful", 5, 4, 1, 1, 90)
    finally:
        stream.stop()


def test_stored_ledger_updates_incrementally_and_replay_is_idempotent(spark, tmp_path):
    def get_balance_after(*log_ids):
        write_tables(
            folder, check_log=[(log_id, 1, "p2p", "ben", "Start") for log_id in log_ids]
        )
        queries.stream_point_transfers(spark, folder, Store(spark, root))
        return {
            row[:2]: row[2]
            for row in collect_sorted_rows(Store(spark, root).read(ledger.BALANCES))
        }["ben", "ada"]

    folder = write_tables(tmp_path / "tables", **SCHOOL_DATA)
    root = f"{tmp_path}/store"
    apply_point_transfers(spark, folder, Store(spark, root))
    assert [get_balance_after(), get_balance_after(90)] == [5, 6]
    # Delete the checkpoint's commit log entry so that Spark replays the batch.
    for commit_file in Path(root, "_checkpoints/point_transfers/commits").glob("*1*"):
        commit_file.unlink()
    assert [get_balance_after(90), get_balance_after(91)] == [6, 7]
    with pytest.raises(ValueError, match="kept by the stream"):
        apply_point_transfers(spark, folder, Store(spark, root))


def make_numbered_rows(numbers):
    """Build one uniquely keyed row per number for each feed; higher numbers sort later."""
    return {
        "receipts": [
            (f"{n:04}", str(n), "5", "01.01.2022 10:00:00", "A") for n in numbers
        ],
        "receipt_lines": [(f"{n:04}", "1", "1", "5", "5", "0") for n in numbers],
        "check_log": [(n, n, "p2p", "r", "Start") for n in numbers],
        "review_calls": [
            (n, "p2p", "p", "p", "T", "Start", datetime(2022, 1, 1) + timedelta(n))
            for n in numbers
        ],
    }


@pytest.mark.parametrize(
    ("stream", "feeds", "defined_as"),
    STREAMS[:4],
    ids=[name for _, _, name in STREAMS[:4]],
)
def test_small_batch_does_not_scan_existing_state(
    spark, tmp_path, stream, feeds, defined_as
):
    static_tables = {
        "loyalty_cards": [(str(n), str(n)) for n in range(501)],
        "task_checks": [(n, str(n), "T", date(2022, 1, 1)) for n in range(501)],
        "peers": [("p",)],
        "study_tasks": [("T",)],
    }
    folder = write_tables(
        tmp_path / "tables",
        **RETAIL_DATA | static_tables | make_numbered_rows(range(500)),
    )
    root = tmp_path / "store"
    stream(spark, folder, store=Store(spark, str(root)))
    # Corrupt the Parquet data pages: files can still be skipped using footer statistics, but reading them fails.
    original_contents = {file: file.read_bytes() for file in root.glob("*/*/*.parquet")}
    for file, content in original_contents.items():
        data_size = len(content) - 12 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(content[:4] + b"\xff" * data_size + content[4 + data_size :])
        file.with_name(f".{file.name}.crc").unlink()
    write_tables(folder, **{feed: make_numbered_rows([500])[feed] for feed in feeds})
    result_df = stream(spark, folder, store=Store(spark, str(root)))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert assert_matches_sql(result_df, get_definition_sql(defined_as), folder) == 501


def test_metrics_update_when_analysis_time_changes(spark, tmp_path, example_tables):
    for day in (12, 31):
        settings = RetailSettings(analysis_time=datetime(2022, 1, day))
        streamed_df = queries.stream_customer_metrics(
            spark, example_tables, settings, Store(spark, str(tmp_path))
        )
        assert_same_frames(
            streamed_df, customer_metrics(spark, example_tables, settings)
        )


def test_late_arriving_calls_update_adjacent_reviews(spark, tmp_path):
    def make_call(call_id, day, status):
        return call_id, "p2p", "p", "p", "T", status, datetime(2022, 1, day)

    call_batches = [
        [
            make_call(1, 1, "Start"),
            make_call(2, 9, "Success"),
            make_call(3, 20, "Start"),
        ],
        [make_call(4, 5, "Start"), make_call(2, 9, "Success")],
        [
            make_call(5, 22, "Failure"),
            make_call(6, 23, "Success"),
            make_call(7, 24, "Start"),
        ],
    ]
    static_tables = {"peers": [("p",)], "study_tasks": [("T",)]}
    batches = [{"review_calls": calls} for calls in call_batches]
    reviews_df = run_in_batches(
        spark, tmp_path, queries.stream_review_matching, static_tables, batches
    )
    assert collect_sorted_rows(
        reviews_df, "call_id", "review_status", "verdict_call_id", "duration_seconds"
    ) == [
        (1, "Abandoned", None, None),
        (3, "Failure", 5, 2 * 86_400),
        (4, "Success", 2, 4 * 86_400),
        (7, "Open", None, None),
    ]


def test_buffered_lines_are_evicted_once_receipts_arrive(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", **RETAIL_DATA | {"receipts": []})
    for receipts in ([], RETAIL_DATA["receipts"][:3]):
        store = Store(spark, f"{tmp_path}/store")
        queries.stream_purchase_history(
            spark, write_tables(folder, receipts=receipts), store
        )
    assert collect_sorted_rows(store.read(EARLY_LINES), "transaction_id") == [("4",)]


def test_malformed_receipts_are_quarantined(spark, tmp_path):
    # The malformed amount is synthetic test data.
    folder = write_tables(tmp_path / "tables", receipts=[("1", "card", "12,5")])
    store = Store(spark, f"{tmp_path}/store")
    queries.stream_customer_metrics(spark, folder, store=store)
    assert collect_sorted_rows(store.read(MALFORMED_RECEIPTS), "violations") == [
        ([("transaction_summ", "amount", "12,5")],)
    ]


def test_skew_join_optimization_applies_within_micro_batch(spark, tmp_path):
    session = session_with(spark, TINY_SKEW_LIMITS)
    plans = []
    make_skewed_df(session).write.parquet(f"{tmp_path}/feed")
    source_df = session.readStream.schema("id long, key long").parquet(
        f"{tmp_path}/feed"
    )

    def join_to_totals(_, batch_df):
        plans.append(
            executed_plan(
                lookup_join(batch_df, batch_df.groupBy("key").count(), ["key"])
            )
        )

    start_batch_sink(
        source_df, Store(session, f"{tmp_path}/store"), "join", join_to_totals
    ).awaitTermination()
    assert ["skew=true" in plan for plan in plans] == [True]


def start_peer_copy_stream(spark, tmp_path, **options):
    """Start a stream that appends incoming peers to a stored table via a scratch table."""
    source_df = read_table_stream(
        spark, "peers", f"{tmp_path}/tables/peers.parquet", files_per_batch=1
    )
    store = Store(spark, f"{tmp_path}/store")
    return start_batch_sink(
        source_df,
        store,
        "copy",
        lambda commit, batch_df: commit.append("peers", materialize(batch_df)),
        **options,
    )


def read_copied_peers(spark, tmp_path):
    return [
        name
        for name, _ in collect_sorted_rows(
            Store(spark, f"{tmp_path}/store").read("peers")
        )
    ]


def test_skips_replay_of_committed_batch(spark, tmp_path):
    write_tables(tmp_path / "tables", peers=[("a",)])
    start_peer_copy_stream(spark, tmp_path).awaitTermination()
    # Delete the checkpoint's commit log entry so that Spark replays the batch.
    for commit_file in Path(tmp_path, "store/_checkpoints/copy/commits").iterdir():
        commit_file.unlink()
    start_peer_copy_stream(spark, tmp_path).awaitTermination()
    assert read_copied_peers(spark, tmp_path) == ["a"]


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    write_tables(tmp_path / "tables", peers=[("a",)])
    start_peer_copy_stream(spark, tmp_path).awaitTermination()
    shutil.rmtree(tmp_path / "store/_checkpoints")
    with pytest.raises(StreamingQueryException, match="was lost"):
        start_peer_copy_stream(spark, tmp_path).awaitTermination()


def test_running_stream_ingests_old_files_and_cleans_up_scratch_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.glob("scratch-*"))
    write_tables(tmp_path / "tables", peers=[("a",)])
    old_file = Path(
        write_tables(tmp_path / "archive", peers=[("b",)]),
        "peers.parquet/part-0.parquet",
    )
    os.utime(old_file, (10**9, 10**9))
    stream = start_peer_copy_stream(spark, tmp_path, every="100 milliseconds")
    try:
        stream.processAllAvailable()
        os.link(old_file, tmp_path / "tables/peers.parquet/old.parquet")
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert read_copied_peers(spark, tmp_path) == ["a", "b"]
    assert set(checkpoint_dir.glob("scratch-*")) == scratch_before
