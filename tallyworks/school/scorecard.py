"""Per-peer summary of the key metrics from the other reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.operators.ordering import with_rank
from tallyworks.school import attendance, experience, points, progress, social
from tallyworks.school.records import School


def peer_scorecard(school: School) -> DataFrame:
    """Return each peer's progress, XP, XP rank, point balance, friend count and time on campus.

    Each metric is first aggregated to one row per peer, so the joins share the same partitioning.
    """
    campus_time = attendance.time_on_campus(school.swipes)
    metric_dfs = (
        progress.attempts_per_peer(school),
        experience.total_xp(school).select("peer", "xp"),
        points.current_balances(school).select(
            "peer", col("points_change").alias("points_balance")
        ),
        social.friend_counts(school),
        campus_time.groupBy("peer").agg(
            F.sum("campus_seconds").alias("campus_seconds")
        ),
    )
    scorecard = school.peers.select("peer")
    for metric_df in metric_dfs:
        scorecard = scorecard.join(metric_df, "peer", "left")
    return with_rank(
        scorecard.fillna(0), score="xp", unique="peer", name="xp_rank"
    ).select(
        "peer",
        "attempts",
        "tasks_completed",
        "xp",
        "xp_rank",
        "points_balance",
        "friends_count",
        "campus_seconds",
    )
