"""Maintain the persisted points ledger."""

from pyspark.sql import DataFrame

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import get_max_id, with_surrogate_ids
from tallyworks.school import points
from tallyworks.school.points import PAIR_KEYS
from tallyworks.school.records import CREDITED_STARTS, School
from tallyworks.sources.store import Commit, Store
from tallyworks.sources.tables import SCHOOL_SCHEMAS

# One row per ordered pair, with its balance.
BALANCES = "balances"
# The ledger as recorded, one row per link id.
LEDGER = "ledger"

# Identifies the stream, if any, that owns the balances.
_OWNER_MARKER = f"{BALANCES}/keeper"


def initialize_balances(store: Store, school: School) -> None:
    """Initialize the balances from the school's ledger, unless they already exist in the store."""
    if BALANCES not in store:
        with store.commit() as commit:
            commit.replace(
                BALANCES,
                points.opening_balances(school),
                PAIR_KEYS,
                span="checked_peer",
            )


def transfer_balance_ownership(
    commit: Commit, school: School, keeper: str
) -> DataFrame:
    """Make the stream ``keeper`` the owner of the balances, and return the current balances.

    Only the stream tracks which Start events it has credited, so no other job may credit any in this store.
    """
    store = commit.store
    if store.mark(_OWNER_MARKER) or "peer_links" in store:
        raise ValueError(
            f"{keeper} needs a store without a school or another stream's balances, unlike {store.root}"
        )
    commit.set_mark(_OWNER_MARKER, keeper)
    balances = (
        store.read(BALANCES) if BALANCES in store else points.opening_balances(school)
    )
    return commit.replace(BALANCES, balances, PAIR_KEYS, span="checked_peer")


def drop_credited_starts(
    review_log: DataFrame, school: School, store: Store
) -> DataFrame:
    """Filter out Start events already credited by the school's ledger or by a batch job on the store."""
    review_log = school.uncredited(review_log)
    return (
        lookup_join(review_log, store.read(CREDITED_STARTS), ["log_id"], "anti")
        if CREDITED_STARTS in store
        else review_log
    )


def credit_points(
    commit: Commit, transfers: DataFrame, keeper: str | None = None
) -> None:
    """Add points per pair to the balances."""
    if (owner := commit.store.mark(_OWNER_MARKER)) != keeper:
        raise ValueError(
            f"the balances in {commit.store.root} are kept by the stream {owner}"
        )
    commit.accumulate(
        BALANCES, transfers, PAIR_KEYS, points.sum_by_pair, span="checked_peer"
    )


def record_new_starts(commit: Commit, starts: DataFrame) -> DataFrame:
    """Mark the ``starts`` whose ``log_id`` is new to the store as credited, and return their points per pair.

    If the store contains a school, a ledger row for each of those pairs is appended to ``peer_links``, so that
    reports and exports include the points.
    """
    transfers = points.count_points_per_pair(
        commit.append_unseen(CREDITED_STARTS, starts, ["log_id"], span="log_id")
    )
    if "peer_links" in commit.store:
        last_id = get_max_id(commit.store.read("peer_links"), "link_id")
        entries = transfers.toDF("peer1", "peer2", "points_amount")
        links = with_surrogate_ids(
            entries,
            SCHOOL_SCHEMAS["peer_links"],
            ["peer1", "peer2"],
            last_id,
            {"kind": "points"},
        )
        commit.append("peer_links", links)
    return transfers


def apply_point_transfers(store: Store, reviews: DataFrame, checks: DataFrame) -> None:
    """Credit each Start event in the peer-review log exactly once, even if duplicated within or across batches."""
    with store.commit() as commit:
        credit_points(
            commit, record_new_starts(commit, points.paying_starts(reviews, checks))
        )


def insert_missing_pairs(store: Store, school: School) -> None:
    """Append a zero-point ledger row, with the next available id, for each reviewing pair that lacks one."""
    with store.commit() as commit:
        existing = (
            store.read(LEDGER)
            if LEDGER in store
            else commit.append(LEDGER, points.ledger_rows(school))
        )
        missing = lookup_join(
            points.derive_ledger(school).select(*PAIR_KEYS),
            existing.select(*PAIR_KEYS).distinct(),
            PAIR_KEYS,
            "anti",
        )
        used_ids = existing.select("link_id").union(
            school.table("peer_links").select("link_id")
        )
        last_id = get_max_id(used_ids, "link_id")
        commit.append(
            LEDGER,
            with_surrogate_ids(
                missing, existing.schema, PAIR_KEYS, last_id, {"points_amount": 0}
            ),
        )
