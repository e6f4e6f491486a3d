"""Entry points that run the streaming jobs on a folder of Parquet tables, reading the growing tables as streams.

Each job keeps its tables and checkpoint in ``store``, which defaults to a new store in the shared folder.
It processes any new files and returns its stored result. If a trigger interval is passed as ``every``,
such as ``"1 minute"``, it polls for new files until it is stopped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.awards import read_validated_awards
from tallyworks.plans.ledger import BALANCES
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.customers import METRIC_COLUMNS
from tallyworks.retail.history import HISTORY_COLUMNS
from tallyworks.retail.settings import DEFAULT_SETTINGS, RetailSettings
from tallyworks.school.records import School
from tallyworks.school.settings import SchoolSettings
from tallyworks.sources.store import Store
from tallyworks.streaming import retail, school, settlement, standing
from tallyworks.streaming.feeds import read_table_stream


def stream_customer_metrics(
    spark: SparkSession,
    folder: str,
    settings: RetailSettings = DEFAULT_SETTINGS,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update customer metrics from receipts that may be late or duplicated."""
    store = store or Store.for_run(spark, "live-customers")
    static = Retail.open(spark, folder)
    receipts = _read_stream(spark, folder, "receipts")
    analysis_time = settings.analysis_time
    retail.stream_customer_metrics(
        receipts, static.cards, analysis_time, store, every, static.hot_cards
    ).awaitTermination()
    return store.read(retail.CUSTOMER_METRICS).select(*METRIC_COLUMNS)


def stream_purchase_history(
    spark: SparkSession,
    folder: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the purchase history from receipts and lines that arrive separately, in any order."""
    store = store or Store.for_run(spark, "live-history")
    static = Retail.open(spark, folder)
    receipts = _read_stream(spark, folder, "receipts")
    lines = _read_stream(spark, folder, "receipt_lines")
    retail.stream_purchase_history(
        receipts, lines, static, store, every
    ).awaitTermination()
    return store.read(retail.PURCHASE_HISTORY).select(*HISTORY_COLUMNS)


def stream_point_transfers(
    spark: SparkSession,
    folder: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the point balance of each pair of peers as reviews start."""
    store = store or Store.for_run(spark, "live-ledger")
    static = School.open(spark, folder)
    log = _read_stream(spark, folder, "check_log")
    load_checks = lambda: School.open(spark, folder).checks
    school.stream_point_transfers(
        log, static, store, every, load_checks
    ).awaitTermination()
    return store.read(BALANCES)


def stream_xp_gate(
    spark: SparkSession,
    folder: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate each XP award on arrival, accepting it or quarantining it with a rejection reason."""
    store = store or Store.for_run(spark, "live-awards")
    static = School.open(spark, folder)
    school.stream_xp_gate(
        _read_stream(spark, folder, "check_log"), static, store, every
    ).awaitTermination()
    return read_validated_awards(store)


def stream_peer_standing(
    spark: SparkSession,
    folder: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each peer's points, awards and validated XP as checks and log rows arrive in any order."""
    store = store or Store.for_run(spark, "live-standings")
    static = School.open(spark, folder)
    checks = _read_stream(spark, folder, "task_checks")
    log = _read_stream(spark, folder, "check_log")
    standing.stream_peer_standing(checks, log, static, store, every).awaitTermination()
    return standing.read_current_standings(store, static)


def stream_award_settlement(
    spark: SparkSession,
    folder: str,
    settings: SchoolSettings = SchoolSettings(),
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each XP award's decision from late checks and verdicts during a hold period, then finalize it."""
    store = store or Store.for_run(spark, "settled-awards")
    static = School.open(spark, folder)
    checks = _read_stream(spark, folder, "task_checks")
    log = _read_stream(spark, folder, "check_log")
    hold_period = timedelta(hours=settings.award_hold_hours)
    settlement.stream_award_settlement(
        checks, log, static, store, hold_period, every
    ).awaitTermination()
    return store.read(settlement.DECISIONS).drop("deadline")


def stream_review_matching(
    spark: SparkSession,
    folder: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track open, finished and abandoned peer reviews, correcting them as late calls arrive."""
    store = store or Store.for_run(spark, "live-reviews")
    static = School.open(spark, folder)
    school.stream_review_matching(
        _read_stream(spark, folder, "review_calls"), static, store, every
    ).awaitTermination()
    return store.read(school.REVIEWS)


def stream_campus_time(
    spark: SparkSession,
    folder: str,
    store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each peer's daily time on campus and whether they are inside, correcting both as late swipes arrive."""
    store = store or Store.for_run(spark, "live-campus")
    school.stream_campus_time(
        _read_stream(spark, folder, "time_tracking"), store, every
    ).awaitTermination()
    return store.read(school.PRESENCE)


def _read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    # Use a glob so that the path can match either a single file or a folder.
    return read_table_stream(spark, table, f"{folder}/{{{table}.parquet}}")
