"""The seventeen standard school reports, which are published together."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.school import attendance, experience, outcomes, points, progress, social
from tallyworks.school.records import School
from tallyworks.school.settings import SchoolSettings
from tallyworks.sources.scratch import materialize


def get_standard_report_builders(
    school: School, settings: SchoolSettings
) -> dict[str, Callable[[], DataFrame]]:
    """Map each report name to its builder function. The shared check outcomes are materialized eagerly."""
    outcomes_df = materialize(
        outcomes.check_outcomes(school).select(*outcomes.OUTCOME_COLUMNS)
    )
    return {
        "pair_point_balance": lambda: points.pair_point_balance(school),
        "successful_check_xp": lambda: experience.successful_check_xp(
            outcomes_df, school.source("xp")
        ),
        "peers_stayed_all_day": lambda: attendance.peers_stayed_all_day(school.swipes),
        "points_change": lambda: points.points_change(school),
        "points_change_from_pairs": lambda: points.points_change_from_pairs(school),
        "most_checked_task_per_day": lambda: outcomes.most_checked_task_per_day(school),
        "block_completion": lambda: progress.block_completion(
            school, settings.completed_block
        ),
        "recommended_reviewer": lambda: social.recommended_reviewer(school),
        "block_participation": lambda: progress.block_participation(
            school, *settings.compared_blocks
        ),
        "birthday_check_rates": lambda: outcomes.birthday_check_rates(school),
        "passed_two_not_third": lambda: progress.passed_two_not_third(
            outcomes_df, *settings.passed_tasks, settings.unpassed_task
        ),
        "task_depth": lambda: progress.task_depth(school),
        "lucky_days": lambda: outcomes.lucky_days(outcomes_df, settings.lucky_run),
        "top_xp_peer": lambda: experience.top_xp_peer(school),
        "early_arrivals": lambda: attendance.early_arrivals(
            school.swipes, settings.early_before, settings.early_entries
        ),
        "frequent_leavers": lambda: attendance.frequent_leavers(
            school.swipes, settings.today, settings.recent_days, settings.allowed_exits
        ),
        "early_entry_rate_by_month": lambda: attendance.early_entry_rate_by_month(
            school.swipes, school.peers
        ),
    }
