"""Settings for the school reports."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class SchoolSettings:
    """Report parameters, with defaults for the standard run. No report depends on the system clock.

    Attributes:
        completed_block: Pattern matching the block in the block completion report.
        compared_blocks: Patterns matching the two blocks in the block participation report.
        passed_tasks: The two tasks a peer must have passed to appear in ``passed_two_not_third``.
        unpassed_task: The task a peer must not have passed to appear in ``passed_two_not_third``.
        lucky_run: Minimum number of consecutive successful checks for a lucky day.
        early_before: Cutoff, in seconds since midnight, before which an entry counts as early.
        early_entries: Minimum number of early entries for a peer to appear in ``early_arrivals``.
        today: End date of the lookback window.
        recent_days: Length of the lookback window, in days before ``today``.
        allowed_exits: Number of exits in the lookback window above which a peer is a frequent leaver.
        report_day: Date to filter the daily attendance reports to, or None for all dates.
        long_absence: Threshold, in seconds, above which an absence from campus counts as long.
        most_befriended: Number of peers returned by ``top_peers_by_friends``.
        award_hold_hours: Hours after an award arrives during which its decision may still change.
    """

    completed_block: str = "DO"
    compared_blocks: tuple[str, str] = ("C", "DO")
    passed_tasks: tuple[str, str] = ("C3_harbor_queue", "DO1_tide_relay")
    unpassed_task: str = "C4_maple_watch"
    lucky_run: int = 3
    early_before: int = 21 * 3600
    early_entries: int = 2
    today: date = date(2022, 9, 30)
    recent_days: int = 550
    allowed_exits: int = 1
    report_day: date | None = None
    long_absence: int = 3600
    most_befriended: int = 10
    award_hold_hours: int = 7 * 24


DEFAULT_SETTINGS = SchoolSettings()
