"""Finalize XP awards whose checks and verdicts may arrive late or never.

Each award enters a *hold period* on arrival, during which new rows for its check update its decision. When the
period expires, or as soon as no row could change it, the decision becomes final and is written to an append-only
table. Decisions there are never retracted, so downstream payouts and reports can rely on them.

The clock is derived from the input: it is the latest modification time of any file that has delivered a row.
Replayed batches therefore produce the same decisions, and nothing expires while the sources or the job are down.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.school.experience import rejection_reason
from tallyworks.school.records import FAILURE, School
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Commit, Store
from tallyworks.streaming import check_facts
from tallyworks.streaming.feeds import start_batch_sink

# Every award with its current decision, an ``is_final`` flag, and its ``deadline`` in epoch milliseconds.
DECISIONS = "award_decisions"
# Final decisions only, each appended exactly once.
SETTLED = "settled_awards"
DECISION_COLUMNS = ("log_id", "check_id", "xp_amount", "accepted", "reason")

_JOB = "award_settlement"
_CLOCK_MARKER_KEY = f"{_JOB}/clock"
# ``log_id`` alone identifies an award. The other two columns are in the key so filters on them can be pushed down.
_KEY = ["deadline", "check_id", "log_id"]


def stream_award_settlement(
    checks: DataFrame,
    log: DataFrame,
    school: School,
    store: Store,
    hold_period: timedelta,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``DECISIONS`` and ``SETTLED`` from file streams of checks and log rows.

    Rows that arrive in any order within an award's ``hold_period`` count as in ``experience.validate_awards``, as
    does the rest of the batch in which that period expires. An award whose check never arrives is finalized as
    ``unknown_check``. A redelivered award counts once and keeps its original deadline. ``school`` supplies the tasks.
    """
    if hold_period < timedelta(0):
        raise ValueError("awards cannot be held for a negative time")

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        previous_ms = store.mark(_CLOCK_MARKER_KEY) or 0
        now_ms = max(previous_ms, batch.agg(F.max("dated")).first()[0] or 0)
        affected_checks = materialize(check_facts.get_affected_checks(batch, school))
        awards = _get_new_awards(
            store, batch, deadline=now_ms + hold_period // timedelta(milliseconds=1)
        )
        if DECISIONS in store:
            awards = union_all(
                [
                    awards,
                    _get_awards_to_reevaluate(
                        store, affected_checks, previous_ms, now_ms
                    ),
                ]
            )
        decisions = commit.upsert(
            DECISIONS,
            _evaluate_awards(awards, affected_checks, now_ms),
            _KEY,
            span="check_id",
        )
        commit.append(SETTLED, decisions.filter("is_final").select(*DECISION_COLUMNS))
        commit.set_mark(_CLOCK_MARKER_KEY, now_ms)

    streams = (
        stream.withColumn("dated", unix_millis("_metadata.file_modification_time"))
        for stream in (checks, log)
    )
    return start_batch_sink(
        check_facts.track_check_state(*streams, "dated"),
        store,
        _JOB,
        process_batch,
        every,
        keeps_state=True,
    )


def _get_new_awards(store: Store, batch: DataFrame, deadline: int) -> DataFrame:
    awards = (
        check_facts.get_entries(batch)
        .filter("kind = 'award'")
        .select("log_id", "check_id", "xp_amount")
    )
    if DECISIONS in store:
        awards = lookup_join(
            awards,
            store.matching(DECISIONS, awards, ["log_id"], span="log_id"),
            ["log_id"],
            "anti",
        )
    return awards.withColumns(
        {"reason": lit("unknown_check"), "deadline": lit(deadline).cast("long")}
    )


def _get_awards_to_reevaluate(
    store: Store, affected_checks: DataFrame, previous_ms: int, now_ms: int
) -> DataFrame:
    """Return the non-final awards whose deadline has passed since ``previous_ms`` or whose check outcome changed."""
    expired_awards = store.read(DECISIONS).filter(
        col("deadline").between(previous_ms + 1, now_ms)
    )
    affected_awards = store.matching(
        DECISIONS, affected_checks.filter("is_redone"), ["check_id"], span="check_id"
    )
    return union_all(
        [expired_awards, affected_awards.filter(col("deadline") > now_ms)]
    ).filter("NOT is_final")


def _evaluate_awards(
    awards: DataFrame, affected_checks: DataFrame, now_ms: int
) -> DataFrame:
    """Revalidate the awards of ``affected_checks`` and flag final decisions. Other awards keep their ``reason``."""
    limits = affected_checks.selectExpr(
        "check_id", "max_xp", "after AS outcome"
    ).dropna(subset="outcome")
    reason = when(isnull("outcome"), col("reason")).otherwise(rejection_reason())
    is_permanently_rejected = expr(
        f"check_id IS NULL OR outcome = '{FAILURE}' OR reason IN ('negative', 'above_maximum')"
    )
    is_final = is_permanently_rejected.eqNullSafe(True) | (col("deadline") <= now_ms)
    return (
        lookup_join(awards, limits, ["check_id"], "left")
        .withColumn("reason", reason)
        .withColumn("accepted", isnull("reason"))
        .select(*DECISION_COLUMNS, is_final.alias("is_final"), "deadline")
    )
