"""Apply batches of review calls to the school's stored tables.

Each job commits its changes atomically, together with the decision for every call. Processing is
idempotent: a call with a stored decision is never reapplied, even if it reappears in another batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count_if,
    lit,
    max_by,
    when,
)

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.ordering import get_max_id, with_surrogate_ids
from tallyworks.plans.deliveries import IMPORTED_FILES, ORPHANS
from tallyworks.plans.ledger import (
    BALANCES,
    record_new_starts,
    credit_points,
    initialize_balances,
)
from tallyworks.school import experience, points, recording
from tallyworks.school.outcomes import check_outcomes, succeeded
from tallyworks.school.points import PAIR_KEYS
from tallyworks.school.recording import CALL_ORDER, OPENED
from tallyworks.school.records import TABLES, School
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Commit, Store
from tallyworks.sources.tables import SCHOOL_SCHEMAS

DECISIONS = "call_decisions"
QUARANTINE = "rejected_calls"
# One row per call applied when closing a batch, with a snapshot of its check at that point.
EFFECTS = "call_effects"
# Maps the source ``delivered_id`` to the stored ``check_id`` for each check not opened by a call.
CHECK_IDS = "delivered_check_ids"


def initialize_store(store: Store, folder: str) -> None:
    """Seed a store with the school tables in ``folder``, unless it is already initialized.

    The source folder is not modified. Plain Parquet tables are read in place. A source store is
    copied with its delivery metadata, so that later deliveries can be loaded incrementally.
    """
    if "task_checks" in store:
        return
    with store.commit() as commit:
        if (source_store := Store(store.spark, folder)).tables():
            school = School.open(store.spark, folder)
            metadata_tables = {
                table: source_store.read(table)
                for table in (IMPORTED_FILES, ORPHANS, CHECK_IDS)
                if table in source_store
            }
            commit.replace_all(
                {table: school.table(table) for table in TABLES} | metadata_tables
            )
        else:
            for table in TABLES:
                commit.link(table, f"{folder}/{table}.parquet", SCHOOL_SCHEMAS[table])


def record_peer_reviews(store: Store, calls: DataFrame) -> None:
    """Record only the ``p2p`` calls, adding new checks and a log row for each Start and matched verdict."""
    school = School(store.read)
    validated_calls = _validate_new_calls(
        store, calls.filter(col("stage") == "p2p"), school
    )
    decisions = union_all(
        [
            recording.get_invalid_calls(validated_calls),
            recording.resolve_peer_reviews(validated_calls, school),
        ]
    )
    with store.commit() as commit:
        _write_call_effects(commit, school, materialize(decisions))


def record_reviews(store: Store, calls: DataFrame) -> None:
    """Record the calls of both stages. An automated test may match a peer review passed in the same batch."""
    school = School(store.read)
    with store.commit() as commit:
        _write_call_effects(commit, school, _decide_new_calls(store, calls, school))


def close_review_batch(store: Store, calls: DataFrame) -> DataFrame:
    """Record new calls, transfer their points and award XP for the affected checks that are now successful.

    Returns a row for each check that any of the ``calls`` added a log row to, in this or an earlier run.
    """
    initialize_balances(store, School(store.read))
    with store.commit() as commit:
        _close(commit, calls)
    return _build_batch_report(store, calls)


def read_decisions(store: Store, stage: str) -> DataFrame:
    """Return the stored result and check id of every call in the given stage."""
    return store.read(DECISIONS).filter(col("stage") == stage).drop("stage")


def _close(commit: Commit, calls: DataFrame) -> None:
    school = School(commit.store.read)
    decisions = _decide_new_calls(commit.store, calls, school)
    checks = materialize(_get_affected_checks(decisions, school))
    batch_id = (commit.store.mark(EFFECTS) or 0) + 1
    commit.set_mark(EFFECTS, batch_id)

    def record_calls_and_points() -> None:
        new_log_rows = _write_call_effects(
            commit, school, decisions, _build_award_log_rows(checks)
        )
        credit_points(
            commit,
            record_new_starts(
                commit,
                points.paying_starts(new_log_rows.filter("stage = 'p2p'"), checks),
            ),
        )

    effects = lookup_join(
        decisions.select("call_id", "stage", "result", "checking_peer", "check_id"),
        checks,
        ["check_id"],
    )
    effects = effects.withColumn("batch", lit(batch_id))
    run_concurrently(
        commit.store.spark,
        [
            record_calls_and_points,
            lambda: commit.append(EFFECTS, effects, span="call_id"),
        ],
    )


def _validate_new_calls(store: Store, calls: DataFrame, school: School) -> DataFrame:
    """Validate the calls that have no stored decision yet."""
    if DECISIONS in store:
        calls = lookup_join(
            calls,
            store.matching(DECISIONS, calls, ["call_id"], span="call_id"),
            ["call_id"],
            "anti",
        )
    return materialize(recording.validate_calls(calls, school))


def _decide_new_calls(store: Store, calls: DataFrame, school: School) -> DataFrame:
    """Return a decision for each new call, resolving peer reviews before automated tests."""
    validated_calls = _validate_new_calls(store, calls, school)
    peer_reviews = materialize(recording.resolve_peer_reviews(validated_calls, school))
    auto_tests = recording.resolve_auto_tests(validated_calls, peer_reviews, school)
    return union_all(
        [
            recording.get_invalid_calls(validated_calls),
            peer_reviews,
            materialize(auto_tests),
        ]
    )


def _write_call_effects(
    commit: Commit, school: School, decisions: DataFrame, *extra_entries: DataFrame
) -> DataFrame:
    """Write the calls' effects and return the new log rows, numbered in call order with ``extra_entries`` last."""

    def append_log() -> DataFrame:
        entries = union_all([recording.build_log_entries(decisions), *extra_entries])
        sort_keys = [*(asc_nulls_last(column) for column in CALL_ORDER), "check_id"]
        max_id = get_max_id(school.log, "log_id")
        return commit.append(
            "check_log",
            with_surrogate_ids(entries, SCHOOL_SCHEMAS["check_log"], sort_keys, max_id),
        )

    other_tables = {
        "task_checks": recording.build_new_checks(decisions),
        DECISIONS: decisions.select("call_id", "stage", "result", "check_id"),
        QUARANTINE: decisions.dropna(subset="reason").drop("check_id"),
    }
    return run_concurrently(
        commit.store.spark, [append_log, lambda: commit.append_all(other_tables)]
    )[0]


def _get_affected_checks(decisions: DataFrame, school: School) -> DataFrame:
    """Return the updated state of each check that the calls add log rows to."""
    entries = recording.build_log_entries(decisions)
    affected_ids = entries.select("check_id").distinct()
    checks = union_all([school.checks, recording.build_new_checks(decisions)]).join(
        affected_ids, "check_id"
    )
    log = union_all(
        [lookup_join(school.log, affected_ids, ["check_id"], "semi"), entries]
    )
    outcomes = check_outcomes(
        school.with_tables({"task_checks": checks, "check_log": log})
    )
    return lookup_join(outcomes, school.tasks, ["task"], "left").select(
        *checks.columns,
        "outcome",
        "max_xp",
        (succeeded() & (col("awards") == 0)).alias("award_due"),
    )


def _build_award_log_rows(checks: DataFrame) -> DataFrame:
    """Build log rows for pending XP awards, applying the same validation as for submitted awards."""
    pending_awards = checks.filter("award_due").select(
        "check_id", col("max_xp").alias("xp_amount")
    )
    validated_awards = experience.validate_awards(pending_awards, checks)
    return validated_awards.filter("accepted").select(
        "check_id", lit("xp").alias("stage"), "xp_amount"
    )


def _build_batch_report(store: Store, calls: DataFrame) -> DataFrame:
    stage = col("stage")
    opens_check = col("result") == OPENED
    checks = (
        store.matching(EFFECTS, calls, ["call_id"], span="call_id")
        .groupBy("check_id", "peer", "task", "check_date")
        .agg(
            bool_or(opens_check).alias("is_new"),
            count_if(stage == "p2p").alias("p2p_rows_added"),
            count_if(stage == "auto").alias("auto_rows_added"),
            max_by("outcome", "batch").alias("outcome"),
            F.max(when(col("award_due"), col("max_xp"))).alias("xp_awarded"),
            F.max(when(opens_check, col("checking_peer"))).alias("opened_by"),
        )
    )
    pair_points = (
        store.read(BALANCES)
        .select(*PAIR_KEYS, "points_amount")
        .toDF("opened_by", "peer", "pair_points")
    )
    return lookup_join(checks, pair_points, ["opened_by", "peer"], "left").select(
        *checks.columns[:-1], "pair_points"
    )
