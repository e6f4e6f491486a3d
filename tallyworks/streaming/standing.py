"""Incrementally update each peer's points and validated XP as checks and log rows arrive in any order.

A check's outcome changes at most three times (see ``check_facts``). Only then are its earlier Starts and awards
reprocessed: their previous contribution is retracted and their new contribution is added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.plans import ledger
from tallyworks.school import experience, points
from tallyworks.school.points import PAIR_KEYS
from tallyworks.school.records import School
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Commit, Store
from tallyworks.streaming import check_facts
from tallyworks.streaming.check_facts import ATTEMPT_KEY
from tallyworks.streaming.feeds import start_batch_sink

STANDINGS = "standings"
# Every award with an ``accepted`` flag and, if it is rejected, the ``reason``.
AWARDS = "judged_awards"
# State persisted outside Spark's state store: all Starts and awards, and the accepted amounts per peer and task.
ENTRIES = "starts_and_awards"
ACCEPTED_AMOUNTS = "accepted_amounts"

FIGURES = ("points_earned", "points_paid", "accepted_awards", "rejected_awards", "xp")

_JOB = "peer_standing"


def stream_peer_standing(
    checks: DataFrame,
    log: DataFrame,
    school: School,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ledger balances, ``AWARDS`` and ``STANDINGS`` from streams of checks and log rows.

    ``school`` supplies the peers, the tasks and the opening ledger. Lateness is unbounded, so nothing times out:
    an award is rejected as ``unknown_check`` until its check arrives, and its decision is corrected whenever
    a late row changes it. A Start is credited once its check has arrived. Redelivered rows count only once.
    """

    def initialize_standings(commit: Commit) -> None:
        opening_balances = ledger.transfer_balance_ownership(commit, school, _JOB)
        commit.replace(
            STANDINGS,
            _sum_by_peer(
                union_all([school.peers, _unpivot_balances(opening_balances)])
            ),
            ["peer"],
        )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        affected_checks = materialize(check_facts.get_affected_checks(batch, school))
        evaluated = materialize(
            _judge(commit, check_facts.get_entries(batch), affected_checks)
        )
        awards = evaluated.filter("kind = 'award'")
        decisions = awards.filter("sign > 0").selectExpr(
            "log_id", "check_id", "xp_amount", "reason IS NULL AS accepted", "reason"
        )
        transfers, xp_deltas, _ = run_concurrently(
            store.spark,
            [
                lambda: _transfer_points(commit, evaluated.filter("kind = 'start'")),
                lambda: _compute_xp_deltas(commit, awards),
                lambda: commit.upsert(AWARDS, decisions, ["log_id"]),
            ],
        )
        award_count_deltas = awards.filter("outcome IS NOT NULL").selectExpr(
            "peer",
            "if(reason IS NULL, sign, 0) AS accepted_awards",
            "if(reason IS NULL, 0, sign) AS rejected_awards",
        )
        changes = _sum_by_peer(
            union_all([_unpivot_balances(transfers), xp_deltas, award_count_deltas])
        )
        commit.accumulate(STANDINGS, changes, ["peer"], _sum_by_peer, span="peer")

    store.apply_once(STANDINGS, initialize_standings)
    stream = check_facts.track_check_state(
        checks, ledger.drop_credited_starts(log, school, store)
    )
    return start_batch_sink(stream, store, _JOB, process_batch, every, keeps_state=True)


def read_current_standings(store: Store, school: School) -> DataFrame:
    """Return the stored standing of each of the school's peers, excluding stored rows for unknown peers."""
    return (
        school.peers.select("peer")
        .join(store.read(STANDINGS), "peer", "left")
        .fillna(0)
    )


def _judge(commit: Commit, entries: DataFrame, affected_checks: DataFrame) -> DataFrame:
    """Evaluate new and reprocessed entries against their check's current outcome (``sign`` 1).

    Each reprocessed entry also gets a retraction row (``sign`` -1), evaluated against the previous outcome.
    """
    signed_dfs = [
        commit.append_unseen(ENTRIES, entries, ["log_id"], span="log_id").withColumn(
            "sign", lit(1)
        )
    ]
    if ENTRIES in commit.store:
        stale_entries = commit.store.matching(
            ENTRIES, affected_checks.filter("is_redone"), ["check_id"], span="check_id"
        )
        signed_dfs.append(stale_entries.withColumn("sign", explode(lit([1, -1]))))
    evaluated = lookup_join(
        union_all(signed_dfs), affected_checks, ["check_id"], "left"
    )
    evaluated = evaluated.withColumn("outcome", expr("if(sign > 0, after, before)"))
    return evaluated.withColumn("reason", experience.rejection_reason())


def _transfer_points(commit: Commit, starts: DataFrame) -> DataFrame:
    """Credit the newly eligible Starts and return their points per peer pair."""
    entries = (
        starts.filter("outcome IS NOT NULL")
        .select("checking_peer", "peer", "sign")
        .toDF(*PAIR_KEYS, "points_amount")
    )
    transfers = materialize(points.sum_by_pair(entries).filter("points_amount != 0"))
    ledger.credit_points(commit, transfers, keeper=_JOB)
    return transfers


def _compute_xp_deltas(commit: Commit, awards: DataFrame) -> DataFrame:
    """Return the change in the highest accepted amount per peer and task, as ``xp``.

    Counts are stored for all accepted amounts, so the next highest is known when the highest is retracted.
    """
    keys = [*ATTEMPT_KEY, "xp_amount"]
    accepted_awards = awards.filter("reason IS NULL AND xp_amount IS NOT NULL")
    changes = materialize(
        accepted_awards.groupBy(*keys)
        .agg(F.sum("sign").alias("awards"))
        .filter("awards != 0")
    )
    amount_dfs = [changes.withColumn("counted_before", lit(False))]
    if ACCEPTED_AMOUNTS in commit.store:
        stored_amounts = commit.store.matching(
            ACCEPTED_AMOUNTS, changes, ATTEMPT_KEY, span="peer"
        )
        amount_dfs.append(
            stored_amounts.withColumn("counted_before", col("awards") > 0)
        )
    amounts = union_all(amount_dfs).groupBy(*keys)
    amounts = materialize(
        amounts.agg(
            F.sum("awards").alias("awards"),
            F.max("counted_before").alias("counted_before"),
        )
    )
    commit.upsert(ACCEPTED_AMOUNTS, amounts.drop("counted_before"), keys, span="peer")
    xp_delta = expr(
        "max(if(awards > 0, xp_amount, 0)) - max(if(counted_before, xp_amount, 0)) AS xp"
    )
    return amounts.groupBy(*ATTEMPT_KEY).agg(xp_delta)


def _unpivot_balances(balances: DataFrame) -> DataFrame:
    stack_expr = (
        "stack(2, checking_peer, points_amount, 0L, checked_peer, 0L, points_amount)"
    )
    return balances.selectExpr(f"{stack_expr} AS (peer, points_earned, points_paid)")


def _sum_by_peer(changes: DataFrame) -> DataFrame:
    metrics = {
        name: col(name) if name in changes.columns else lit(0) for name in FIGURES
    }
    return changes.groupBy("peer").agg(
        *(zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items())
    )
