"""Entry points for the school reports. Each takes a folder that ``School.open`` can read.

Nicknames, titles and statuses are matched exactly, and ties are broken by nickname in ascending order.
Reports use the records as stored, including those flagged by the validation reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.school import (
    attendance,
    experience,
    outcomes,
    points,
    progress,
    quality,
    scorecard,
    social,
)
from tallyworks.school.records import School
from tallyworks.school.settings import DEFAULT_SETTINGS, SchoolSettings
from tallyworks.sources.store import Store


def check_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each check: succeeded, failed or pending."""
    return _load_outcomes(spark, folder).select(*outcomes.OUTCOME_COLUMNS)


def check_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall pass and fail rates of checks."""
    return outcomes.check_success_rates(_load_outcomes(spark, folder))


def birthday_check_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pass and fail rates of checks taken on the peer's birthday."""
    return outcomes.birthday_check_rates(School.open(spark, folder))


def most_checked_task_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most attempted task for each day."""
    return outcomes.most_checked_task_per_day(School.open(spark, folder))


def lucky_days(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the days with a streak of consecutive successful checks."""
    return outcomes.lucky_days(_load_outcomes(spark, folder), settings.lucky_run)


def last_p2p_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duration of the most recently started peer review that has finished."""
    return outcomes.last_review_duration(_load_outcomes(spark, folder))


def review_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the checks whose log entries violate the review procedure."""
    return outcomes.audit_review_log(School.open(spark, folder))


def reviewer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each reviewer passes a check, and how often the automated test then fails it."""
    return outcomes.reviewer_agreement(School.open(spark, folder))


def successful_check_xp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each successful check with the XP awarded for it."""
    school = School.open(spark, folder)
    return experience.successful_check_xp(
        outcomes.check_outcomes(school), school.source("xp")
    )


def total_xp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each peer's total XP, counting their best result per task."""
    return experience.total_xp(School.open(spark, folder))


def top_xp_peer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peer with the most XP."""
    return experience.top_xp_peer(School.open(spark, folder))


def pair_point_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net point balance for each pair of peers."""
    return points.pair_point_balance(School.open(spark, folder))


def points_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each peer's net change in points."""
    return points.points_change(School.open(spark, folder))


def points_change_from_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each peer's net change in points, derived from the pairwise balances."""
    return points.points_change_from_pairs(School.open(spark, folder))


def task_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of direct and transitive prerequisites of each task."""
    return progress.task_depth(School.open(spark, folder))


def block_completion(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the peers who completed every task in a block, with the completion date."""
    return progress.block_completion(
        School.open(spark, folder), settings.completed_block
    )


def block_participation(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the shares of peers who started each of two blocks, both, or neither."""
    return progress.block_participation(
        School.open(spark, folder), *settings.compared_blocks
    )


def passed_two_not_third(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the peers who passed two given tasks but not a third."""
    return progress.passed_two_not_third(
        _load_outcomes(spark, folder), *settings.passed_tasks, settings.unpassed_task
    )


def top_peer_by_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peer who has passed the most tasks."""
    return progress.top_peer_by_tasks(School.open(spark, folder))


def task_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many peers attempt and pass each task, and how long its reviews take."""
    return progress.task_funnel(School.open(spark, folder))


def missing_prerequisites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attempts made before all prerequisite tasks were passed."""
    return progress.missing_prerequisites(School.open(spark, folder))


def unlocked_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tasks each peer can take next, with the unlock date and attempt count."""
    return progress.unlocked_tasks(School.open(spark, folder))


def top_peers_by_friends(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the peers with the most friends (the top ten by default)."""
    return social.top_peers_by_friends(
        School.open(spark, folder), settings.most_befriended
    )


def recommended_reviewer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviewer most often recommended by each peer's friends."""
    return social.recommended_reviewer(School.open(spark, folder))


def friend_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the friendship graph."""
    return social.friend_circles(School.open(spark, folder))


def reviewer_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each peer's reviewer reputation, computed as PageRank over the recommendation graph."""
    return social.reviewer_reputation(School.open(spark, folder))


def peers_stayed_all_day(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each day, return the peers who entered once and stayed on campus until their final exit."""
    return attendance.peers_stayed_all_day(_load_report_swipes(spark, folder, settings))


def early_arrivals(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the peers who repeatedly entered before a given time."""
    swipes = School.open(spark, folder).swipes
    return attendance.early_arrivals(
        swipes, settings.early_before, settings.early_entries
    )


def frequent_leavers(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the peers who left campus repeatedly within the lookback window."""
    swipes = School.open(spark, folder).swipes
    return attendance.frequent_leavers(
        swipes, settings.today, settings.recent_days, settings.allowed_exits
    )


def early_entry_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of entries before noon for each month."""
    school = School.open(spark, folder)
    return attendance.early_entry_rate_by_month(school.swipes, school.peers)


def longest_on_campus(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each day, return the peer who spent the most time on campus."""
    return attendance.longest_on_campus(_load_report_swipes(spark, folder, settings))


def last_arrival(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each day, return the peer who arrived last."""
    return attendance.last_arrival(_load_report_swipes(spark, folder, settings))


def long_absences(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each day, return the peers who re-entered after a long absence (over an hour by default)."""
    return attendance.long_absences(
        _load_report_swipes(spark, folder, settings), settings.long_absence
    )


def campus_peak_occupancy(
    spark: SparkSession, folder: str, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each day, return the peak number of peers on campus at the same time."""
    return attendance.peak_occupancy(_load_report_swipes(spark, folder, settings))


def peer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per peer with progress, XP rank, points, friend count and time on campus."""
    return scorecard.peer_scorecard(School.open(spark, folder))


def peer_validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the records that violate a validation rule, and return one row per invalid value."""
    invalid_records = quality.find_invalid_records(School.open(spark, folder).source)
    with Store.for_run(spark, "school-validation").commit() as commit:
        return quality.explode_violations(
            commit.replace("rule_breakers", invalid_records)
        )


def peer_validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate keys and orphaned foreign keys."""
    return quality.key_problems(School.open(spark, folder).source)


def _load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.check_outcomes(School.open(spark, folder))


def _load_report_swipes(
    spark: SparkSession, folder: str, settings: SchoolSettings
) -> DataFrame:
    swipes = School.open(spark, folder).swipes
    return (
        swipes.filter(col("track_date") == settings.report_day)
        if settings.report_day
        else swipes
    )
