"""Resolve a batch of review calls as if they were applied sequentially.

A call is a request to record one step of a review. Each call is assigned a ``result``. Applied calls
also get the ``check_id`` they belong to; rejected calls get a ``reason`` instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from tallyworks.functions.times import seconds_between, seconds_since_midnight
from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.ordering import (
    get_max_id,
    add_row_numbers,
    with_previous_value,
)
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.school.records import START, STATUSES, SUCCESS, School

OPENED = "opened"
CLOSED = "closed"
ATTACHED = "attached"
UNMATCHED = "unmatched"
INVALID = "invalid"

CALL_ORDER = ("called_at", "call_id")
ATTEMPT_KEY = ("checked_peer", "task")
REVIEW_KEY = ("checked_peer", "checking_peer", "task")


def validate_calls(calls: DataFrame, school: School) -> DataFrame:
    """Deduplicate calls and add a rejection ``reason``, which is null for valid calls."""
    return with_rejection_reasons(calls.distinct(), school)


def with_rejection_reasons(calls: DataFrame, school: School) -> DataFrame:
    """Add a rejection ``reason``. Unlike ``validate_calls``, this keeps duplicates, so it needs no streaming state."""
    lookups = {
        "checked_peer": school.peers.select("peer"),
        "checking_peer": school.peers.select("peer"),
        "task": school.tasks.select("task"),
    }
    flagged_calls = calls
    for column, valid_keys in lookups.items():
        flags = valid_keys.toDF(column).withColumn(f"known_{column}", lit(True))
        flagged_calls = lookup_join(flagged_calls, flags, [column], "left")
    stage, status = col("stage"), col("status")
    reason = (
        when(~stage.isin("p2p", "auto"), "unknown_stage")
        .when(isnull("called_at"), "no_time")
        .when(status.isNull() | ~status.isin(*STATUSES), "unknown_status")
        .when(isnull("known_checked_peer"), "unknown_checked_peer")
        .when(isnull("known_checking_peer") & (stage == "p2p"), "unknown_checking_peer")
        .when(isnull("known_task"), "unknown_task")
    )
    return flagged_calls.select(*calls.columns, reason.alias("reason"))


def get_valid_calls(validated_calls: DataFrame, stage: str) -> DataFrame:
    """Return the valid calls for the given stage."""
    return validated_calls.filter(isnull("reason") & (col("stage") == stage))


def get_invalid_calls(validated_calls: DataFrame) -> DataFrame:
    """Return the invalid calls from all stages, with ``result`` set to ``INVALID``."""
    return validated_calls.dropna(subset="reason").withColumn("result", lit(INVALID))


def resolve_peer_reviews(validated_calls: DataFrame, school: School) -> DataFrame:
    """Resolve the valid ``p2p`` calls.

    A Start opens a new check. A verdict closes the review with the same ``REVIEW_KEY`` if the
    preceding event, taken from this batch or else from the stored log, is a Start.
    """
    calls = get_valid_calls(validated_calls, "p2p")
    is_start = col("status") == START
    starts = add_row_numbers(
        calls.filter(is_start),
        CALL_ORDER,
        "check_id",
        get_max_id(school.checks, "check_id"),
    )
    verdicts = calls.filter(~is_start)
    latest_stored = top_n_per_group(
        _read_stored_reviews(school, verdicts), REVIEW_KEY, [desc("log_id")]
    )
    events = union_all(
        [starts.rows, verdicts, latest_stored.select(*REVIEW_KEY, "status", "check_id")]
    )
    events = with_previous_value(
        events, REVIEW_KEY, CALL_ORDER, struct("status", "check_id"), "previous"
    )

    follows_start = col("previous.status") == START
    check_id = when(is_start, col("check_id")).when(
        follows_start, col("previous.check_id")
    )
    return _with_decision(
        events, check_id, when(is_start, OPENED).otherwise(CLOSED), "no_open_review"
    )


def resolve_auto_tests(
    validated_calls: DataFrame, peer_reviews: DataFrame, school: School
) -> DataFrame:
    """Resolve the valid ``auto`` calls, given the batch's resolved ``peer_reviews``.

    Each call is attached to the check for the same peer and task that most recently passed peer review.
    """
    calls = get_valid_calls(validated_calls, "auto")
    is_success = col("status") == SUCCESS
    latest_first = [desc("check_date"), desc("time_of_day"), desc("log_id")]
    latest_stored = top_n_per_group(
        _read_stored_reviews(school, calls).filter(is_success),
        ATTEMPT_KEY,
        latest_first,
    )
    passed_in_batch = peer_reviews.filter(is_success & (col("result") == CLOSED))
    events = union_all(
        [calls, passed_in_batch, latest_stored.select(*ATTEMPT_KEY, "check_id")]
    )

    is_test = col("stage") == "auto"
    events = with_previous_value(
        events,
        ATTEMPT_KEY,
        ["called_at", is_test, "call_id"],
        col("check_id"),
        "previous",
    )
    return _with_decision(
        events.filter(is_test), col("previous"), lit(ATTACHED), "no_passed_review"
    )


def pair_starts_with_next_call(calls: DataFrame) -> DataFrame:
    """Pair each Start among the valid ``p2p`` calls with the ``next`` call for the same ``REVIEW_KEY``."""
    latest_first = [desc(column) for column in CALL_ORDER]
    events = with_previous_value(
        calls, REVIEW_KEY, latest_first, struct("status", *CALL_ORDER), "next"
    )
    return events.filter(col("status") == START)


def derive_review_status(starts: DataFrame) -> DataFrame:
    """Derive each review's status from the call that follows its Start.

    A review is finished if the next call is a verdict, abandoned if it is another Start, and open if there is none.
    """
    is_finished = col("next.status") != START
    status = (
        when(is_finished, col("next.status"))
        .when(~is_finished, "Abandoned")
        .otherwise("Open")
    )
    return starts.select(
        "call_id",
        *REVIEW_KEY,
        col("called_at").alias("started_at"),
        status.alias("review_status"),
        when(is_finished, col("next.call_id")).alias("verdict_call_id"),
        when(
            is_finished, seconds_between(col("called_at"), col("next.called_at"))
        ).alias("duration_seconds"),
    )


def build_new_checks(resolved_calls: DataFrame) -> DataFrame:
    """Build the rows to insert into the checks table."""
    return resolved_calls.filter(col("result") == OPENED).select(
        "check_id",
        col("checked_peer").alias("peer"),
        "task",
        col("called_at").cast("date").alias("check_date"),
    )


def build_log_entries(resolved_calls: DataFrame) -> DataFrame:
    """Build a log row for each applied call, without assigning a ``log_id``."""
    return resolved_calls.dropna(subset="check_id").select(
        *CALL_ORDER,
        "check_id",
        "stage",
        when(col("stage") == "p2p", col("checking_peer")).alias("checking_peer"),
        "status",
        seconds_since_midnight(col("called_at")).alias("time_of_day"),
    )


def _read_stored_reviews(school: School, calls: DataFrame) -> DataFrame:
    """Read the stored peer-review rows for the (peer, task) pairs in ``calls``.

    These rows have no ``called_at``, so they sort first when unioned with calls.
    """
    checks = school.checks.withColumnRenamed("peer", "checked_peer")
    matched_checks = lookup_join(
        checks, calls.select(*ATTEMPT_KEY).distinct(), ATTEMPT_KEY, "semi"
    )
    return lookup_join(school.source("p2p"), matched_checks, ["check_id"])


def _with_decision(
    events: DataFrame, check_id: Column, matched_result: Column, unmatched_reason: str
) -> DataFrame:
    decision_columns = {
        "check_id": check_id,
        "result": when(check_id.isNull(), UNMATCHED).otherwise(matched_result),
        "reason": when(check_id.isNull(), unmatched_reason),
    }
    return (
        events.dropna(subset="call_id").withColumns(decision_columns).drop("previous")
    )
