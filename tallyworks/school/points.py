"""Review points ledger. Each review transfers one point from the reviewed peer to the reviewer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.school.records import START, School

PAIR_KEYS = ("checking_peer", "checked_peer")


def ledger_rows(school: School) -> DataFrame:
    """Return the raw ledger. A pair may have multiple rows, and amounts may be null."""
    return school.source("points").toDF("link_id", *PAIR_KEYS, "points_amount")


def sum_by_pair(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries into one balance per ordered pair."""
    return entries.groupBy(*PAIR_KEYS).agg(F.sum(_amount()).alias("points_amount"))


def opening_balances(school: School) -> DataFrame:
    """Return each pair's ledger balance, excluding reviews that have not been credited yet."""
    return sum_by_pair(ledger_rows(school))


def paying_starts(reviews: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the ``log_id`` and pair of each peer review Start event in ``reviews`` that transfers a point."""
    start_events = reviews.filter(col("status") == START).dropna(subset="checking_peer")
    return _with_checked_peer(start_events, checks).select("log_id", *PAIR_KEYS)


def count_points_per_pair(reviews: DataFrame) -> DataFrame:
    """Count points per pair, with each row worth one point."""
    return reviews.groupBy(*PAIR_KEYS).agg(count("*").alias("points_amount"))


def derive_ledger(school: School) -> DataFrame:
    """Rebuild the ledger from the review log, with one point per distinct check and reviewer."""
    reviews = (
        school.source("p2p").select("check_id", "checking_peer").dropna().distinct()
    )
    return count_points_per_pair(_with_checked_peer(reviews, school.checks))


def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ledger snapshots, marking each pair in ``after`` as inserted, updated or unchanged."""
    opening_points = coalesce("opening_points", lit(0))
    delta = col("points_amount") - opening_points
    change_kind = (
        when(isnull("opening_points"), "inserted")
        .when(delta == 0, "unchanged")
        .otherwise("updated")
    )
    return after.join(
        before.withColumnRenamed("points_amount", "opening_points"),
        [*PAIR_KEYS],
        "left",
    ).select(
        *PAIR_KEYS,
        opening_points.alias("opening_points"),
        delta.alias("added_points"),
        "points_amount",
        change_kind.alias("change_kind"),
    )


def pair_point_balance(school: School) -> DataFrame:
    """Compute the net balance between each pair of peers, in the direction of their first ledger row."""
    is_forward = col("peer1") < col("peer2")
    net_balances = (
        school.source("points")
        .filter(col("peer1") != col("peer2"))
        .groupBy(
            least("peer1", "peer2").alias("low"),
            greatest("peer1", "peer2").alias("high"),
        )
        .agg(
            min_by(is_forward, "link_id").alias("low_first"),
            F.sum(when(is_forward, _amount()).otherwise(-_amount())).alias(
                "low_earned"
            ),
        )
    )
    low_first, low, high, low_earned = (
        col(name) for name in ("low_first", "low", "high", "low_earned")
    )
    return net_balances.select(
        when(low_first, low).otherwise(high).alias("peer1"),
        when(low_first, high).otherwise(low).alias("peer2"),
        when(low_first, low_earned).otherwise(-low_earned).alias("points_amount"),
    )


def net_points(entries: DataFrame) -> DataFrame:
    """Compute each peer's points earned minus points paid, and the number of ``entries`` referencing them."""
    credit_and_debit = array(
        struct(col("checking_peer").alias("peer"), _amount().alias("change")),
        struct(col("checked_peer").alias("peer"), (-_amount()).alias("change")),
    )
    return (
        entries.select(inline(credit_and_debit))
        .groupBy("peer")
        .agg(F.sum("change").alias("points_change"), count("*").alias("entries"))
    )


def current_balances(school: School) -> DataFrame:
    """Compute ``net_points`` over the ledger plus all logged transfers not yet credited to it."""
    transfers = count_points_per_pair(
        paying_starts(school.uncredited_reviews(), school.checks)
    )
    return net_points(union_all([ledger_rows(school), transfers]))


def points_change(school: School) -> DataFrame:
    """Return every peer's net gain or loss in the ledger."""
    return _join_to_all_peers(school, net_points(ledger_rows(school))).drop("entries")


def points_change_from_pairs(school: School) -> DataFrame:
    """Compute ``points_change`` from the pair balances, adding each peer's partner count."""
    balances = pair_point_balance(school).toDF(*PAIR_KEYS, "points_amount")
    return _join_to_all_peers(school, net_points(balances)).withColumnRenamed(
        "entries", "partners"
    )


def _amount() -> Column:
    return coalesce("points_amount", lit(0))


def _with_checked_peer(reviews: DataFrame, checks: DataFrame) -> DataFrame:
    checked_peers = checks.select("check_id", col("peer").alias("checked_peer"))
    return lookup_join(reviews, checked_peers, ["check_id"])


def _join_to_all_peers(school: School, metrics: DataFrame) -> DataFrame:
    return school.peers.select("peer").join(metrics, "peer", "left").fillna(0)
