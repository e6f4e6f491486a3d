"""Incrementally update the school's points, awards, reviews and attendance as events arrive."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyworks.operators.joins import lookup_join, union_all, build_range_filter
from tallyworks.plans import ledger
from tallyworks.plans.awards import route_awards
from tallyworks.school import attendance, experience, points, recording
from tallyworks.school.attendance import PEER_DAY
from tallyworks.school.points import PAIR_KEYS
from tallyworks.school.recording import CALL_ORDER, REVIEW_KEY
from tallyworks.school.records import SOURCES, START, STATUSES, School
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize, materialize_with_metrics
from tallyworks.sources.store import Commit, Store
from tallyworks.streaming.feeds import (
    StreamingQueryChain,
    start_batch_sink,
    read_file_stream,
    start_staging_stream,
)

CALLS = "valid_calls"
INVALID_CALLS = "invalid_calls"
OPENING_BALANCES = "opening_balances"
REVIEWS = "reviews"
SWIPES = "swipes"
PRESENCE = "daily_presence"

_CALL_COLUMNS = (*REVIEW_KEY, *CALL_ORDER, "status")
_PAYING_START_SCHEMA = "log_id long, checking_peer string, checked_peer string"


def stream_point_transfers(
    log: DataFrame,
    school: School,
    store: Store,
    every: str | None = None,
    load_checks: Callable[[], DataFrame] | None = None,
) -> StreamingQueryChain:
    """Credit each review Start in a stream of log rows, so that the stored balances are current after every batch.

    The first query looks up each Start's reviewed peer, scanning only the checks in the batch's ID range. Checks
    come from calling ``load_checks`` for each batch, or from ``school`` by default. The second query aggregates
    the Starts in Spark's state store, which holds their IDs and each pair's balance, seeded with the opening
    balance. Batches therefore never read stored balances and upsert only the pairs that changed.
    """

    def initialize_balances(commit: Commit) -> None:
        commit.replace(
            OPENING_BALANCES,
            ledger.transfer_balance_ownership(commit, school, "point_transfers"),
        )

    def lookup_checked_peers(reviews: DataFrame) -> DataFrame:
        checks = load_checks() if load_checks else school.checks
        starts = points.paying_starts(
            reviews, checks.where(build_range_filter(reviews, "check_id"))
        )
        return ledger.drop_credited_starts(starts, school, store)

    def process_batch(commit: Commit, updated_balances: DataFrame) -> None:
        commit.upsert(ledger.BALANCES, updated_balances, PAIR_KEYS, span="checked_peer")

    store.apply_once(OPENING_BALANCES, initialize_balances)
    opening_balances = read_file_stream(
        store.spark,
        store.read(OPENING_BALANCES).schema,
        *store.folders(OPENING_BALANCES)
    )
    staging_query, starts = start_staging_stream(
        SOURCES["p2p"].select_from(log),
        store,
        "paying_starts",
        lookup_checked_peers,
        _PAYING_START_SCHEMA,
        every,
    )
    transfers = starts.dropDuplicates(["log_id"]).withColumn("points_amount", lit(1))
    balances = points.sum_by_pair(union_all([opening_balances, transfers]))
    return StreamingQueryChain(
        staging_query,
        start_batch_sink(
            balances, store, "point_transfers", process_batch, every, keeps_state=True
        ),
    )


def stream_xp_gate(
    log: DataFrame, school: School, store: Store, every: str | None = None
) -> StreamingQuery:
    """Accept or quarantine each award in a stream of log rows, based on the check outcomes known at startup.

    If checks and verdicts are still arriving too, use ``standing.stream_peer_standing``.
    """
    limits = materialize(experience.award_limits(school))

    def process_batch(commit: Commit, awards: DataFrame) -> None:
        route_awards(commit, awards, limits)

    return start_batch_sink(
        SOURCES["xp"].select_from(log), store, "xp_gate", process_batch, every
    )


def stream_review_matching(
    calls: DataFrame, school: School, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert ``REVIEWS``, one row per Start, from calls that may be late, duplicated or out of order.

    A batch reads stored calls only from the date of its earliest call onward. To allow this, each stored call
    records the immediately preceding Start, if any, and Spark's state store holds the latest call per peer pair
    and task.
    """

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        validated_calls = materialize(
            recording.validate_calls(batch.where("stage IS NOT NULL"), school)
        )
        commit.append_unseen(
            INVALID_CALLS,
            recording.get_invalid_calls(validated_calls),
            ["call_id"],
            span="call_id",
        )
        recent_calls = recording.get_valid_calls(validated_calls, "p2p").select(
            *_CALL_COLUMNS
        )
        earlier_starts = [batch.where("stage IS NULL").select(*_CALL_COLUMNS)]
        if CALLS in store:
            recent_calls, stored_starts = _with_related_stored_calls(
                store, recent_calls
            )
            earlier_starts.append(stored_starts)
        starts = materialize(
            recording.pair_starts_with_next_call(
                union_all([recent_calls, *earlier_starts]).distinct()
            )
        )
        preceding_starts = starts.select(
            "next.call_id", struct(*CALL_ORDER).alias("start_before")
        ).dropna()
        enriched_calls = recent_calls.join(
            preceding_starts, "call_id", "left"
        ).withColumn("called_on", col("called_at").cast("date"))
        run_concurrently(
            store.spark,
            [
                lambda: commit.upsert(
                    REVIEWS, recording.derive_review_status(starts), ["call_id"]
                ),
                lambda: commit.upsert(
                    CALLS, enriched_calls, ["called_on", "call_id"], span="called_on"
                ),
            ],
        )

    calls = calls.where(col("stage") == "p2p")
    combined = union_all([calls, _get_open_starts(calls, school)])
    return start_batch_sink(
        combined, store, "review_matching", process_batch, every, keeps_state=True
    )


def stream_campus_time(
    swipes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert ``PRESENCE``, recomputing each (peer, day) that has a swipe in the batch."""

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        affected_swipes = commit.append(SWIPES, batch, span="track_date")
        if SWIPES in store:
            affected_swipes = union_all(
                [
                    affected_swipes,
                    store.matching(
                        SWIPES, affected_swipes, PEER_DAY, span="track_date"
                    ),
                ]
            )
        commit.upsert(PRESENCE, attendance.daily_presence(affected_swipes), PEER_DAY)

    return start_batch_sink(
        attendance.filter_timed_swipes(swipes),
        store,
        "campus_time",
        process_batch,
        every,
    )


def _get_open_starts(calls: DataFrame, school: School) -> DataFrame:
    """Return the Start that was open before the batch, for each peer pair and task with a valid call in the batch."""
    state_cols = [*CALL_ORDER, "status"]

    def keep_latest_per_review(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        return (
            batch.sort_values(state_cols).drop_duplicates([*REVIEW_KEY], keep="last")
            for batch in batches
        )

    def update_state(
        review_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_calls = [state.get] if state.exists else []
        new_calls = [
            call
            for batch in batches
            for call in zip(*(batch[name].tolist() for name in state_cols), strict=True)
        ]
        state.update(max(previous_calls + new_calls))
        return (
            pd.DataFrame([(*review_key, *call)], columns=_CALL_COLUMNS)
            for call in previous_calls
            if call[-1] == START
        )

    # Cast timestamps to strings, which preserves their order and avoids the year limits of pandas timestamps.
    timed_calls = calls.dropna(subset="called_at").where(col("status").isin(*STATUSES))
    timed_calls = timed_calls.withColumn("called_at", col("called_at").cast("string"))
    validated_calls = recording.with_rejection_reasons(
        timed_calls.mapInPandas(keep_latest_per_review, timed_calls.schema), school
    )
    valid_calls = recording.get_valid_calls(validated_calls, "p2p").select(
        *_CALL_COLUMNS
    )
    starts = valid_calls.groupBy(*REVIEW_KEY).applyInPandasWithState(
        update_state,
        valid_calls.schema,
        valid_calls.select(*state_cols).schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return starts.withColumn("called_at", col("called_at").cast("timestamp_ntz"))


def _with_related_stored_calls(
    store: Store, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Union ``calls`` with each review's stored calls from its earliest incoming call onward.

    Also return the Starts that those stored calls ended.
    """
    earliest_times = calls.groupBy(*REVIEW_KEY).agg(
        F.min("called_at").alias("earliest")
    )
    # Parquet predicate pushdown works on dates, but not on timestamps without a time zone.
    earliest_times, metrics = materialize_with_metrics(
        earliest_times, day=F.min("earliest").cast("date").cast("string")
    )
    stored_calls = store.read(CALLS).where(
        col("called_on") >= lit(metrics["day"]).cast("date")
    )
    related_calls = materialize(
        lookup_join(stored_calls, earliest_times, REVIEW_KEY).where(
            "called_at >= earliest"
        )
    )
    preceding_starts = related_calls.dropna(subset="start_before").select(
        *REVIEW_KEY, "start_before.*", lit(START).alias("status")
    )
    return (
        union_all([calls, related_calls.select(*_CALL_COLUMNS)]).distinct(),
        preceding_starts,
    )
