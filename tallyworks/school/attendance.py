"""Campus attendance reports based on gate swipes.

For each peer and day, an entry directly followed by an exit is a visit, and an exit directly
followed by an entry is an absence. Daily reports cover every date in their input.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    element_at,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    month,
    row_number,
    struct,
    when,
)

from tallyworks.functions.exact import percentage
from tallyworks.operators.ordering import with_previous_value
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.school.records import ENTRY, EXIT

PEER_DAY = ("track_date", "peer")
NOON = 12 * 3600
MONTH_NAMES = "January February March April May June July August September October November December".split()


def filter_timed_swipes(swipes: DataFrame) -> DataFrame:
    """Return entries and exits with a non-null ``time_of_day``."""
    return swipes.filter(_is_entry() | _is_exit()).dropna(subset="time_of_day")


def peers_stayed_all_day(swipes: DataFrame) -> DataFrame:
    """Return the peers with exactly one entry and at least one exit, per day."""
    stayed_all_day = (count_if(_is_entry()) == 1) & bool_or(_is_exit())
    return (
        swipes.groupBy(*PEER_DAY)
        .agg(stayed_all_day.alias("stayed"))
        .filter("stayed")
        .select(*PEER_DAY)
    )


def early_arrivals(swipes: DataFrame, cutoff_time: int, min_entries: int) -> DataFrame:
    """Return peers with at least ``min_entries`` entries before ``cutoff_time`` (seconds since midnight)."""
    return (
        swipes.filter(_is_entry() & (col("time_of_day") < cutoff_time))
        .groupBy("peer")
        .agg(count("*").alias("entries"))
        .filter(col("entries") >= min_entries)
    )


def frequent_leavers(
    swipes: DataFrame, today: date, lookback_days: int, exit_threshold: int
) -> DataFrame:
    """Return peers with more than ``exit_threshold`` exits across ``today`` and the preceding ``lookback_days``."""
    return (
        swipes.filter(
            _is_exit()
            & col("track_date").between(today - timedelta(days=lookback_days), today)
        )
        .groupBy("peer")
        .agg(count("*").alias("exits"))
        .filter(col("exits") > exit_threshold)
    )


def early_entry_rate_by_month(swipes: DataFrame, peers: DataFrame) -> DataFrame:
    """Compute the percentage of entries before noon per calendar month, for peers born that month and overall."""
    monthly_counts = (
        swipes.filter(_is_entry())
        .groupBy("peer", month("track_date").alias("month"))
        .agg(
            count("*").alias("entries"),
            count_if(col("time_of_day") < NOON).alias("early"),
        )
    )
    is_birth_month = month("birthday") == col("month")
    birth_month_early, birth_month_total = (
        F.sum(when(is_birth_month, col(name))) for name in ("early", "entries")
    )
    month_name = element_at(lit(MONTH_NAMES), col("month"))
    return (
        monthly_counts.join(peers, "peer", "left")
        .groupBy(month_name.alias("month_name"))
        .agg(
            percentage(birth_month_early, birth_month_total).alias("early_entries"),
            percentage(F.sum("early"), F.sum("entries")).alias("early_entries_all"),
        )
    )


def last_arrival(swipes: DataFrame) -> DataFrame:
    """Return the peer with the latest first entry for each day."""
    arrivals = (
        filter_timed_swipes(swipes)
        .filter(_is_entry())
        .groupBy(*PEER_DAY)
        .agg(F.min("time_of_day").alias("arrival_time"))
    )
    return top_n_per_group(arrivals, ["track_date"], [desc("arrival_time"), "peer"])


def time_on_campus(swipes: DataFrame) -> DataFrame:
    """Sum visit durations for each peer and day with at least one visit."""
    visit_seconds = when(col("is_visit"), col("seconds")).when(
        col("has_instant_visit"), 0
    )
    return (
        _build_swipe_intervals(swipes)
        .groupBy(*PEER_DAY)
        .agg(F.sum(visit_seconds).alias("campus_seconds"))
        .dropna(subset="campus_seconds")
    )


def longest_on_campus(swipes: DataFrame) -> DataFrame:
    """Return the peer who spent the most time on campus for each day."""
    return top_n_per_group(
        time_on_campus(swipes), ["track_date"], [desc("campus_seconds"), "peer"]
    )


def long_absences(swipes: DataFrame, longer_than: int) -> DataFrame:
    """Return the peers with any single absence exceeding ``longer_than`` seconds, per day."""
    return (
        _build_swipe_intervals(swipes)
        .filter(col("is_absence") & (col("seconds") > longer_than))
        .groupBy(*PEER_DAY)
        .agg(F.max("seconds").alias("longest_seconds"))
    )


def peak_occupancy(swipes: DataFrame) -> DataFrame:
    """Compute each day's distinct visitor count, peak occupancy and the time the peak was first reached."""
    is_first_visit = (
        row_number().over(Window.partitionBy(*PEER_DAY).orderBy("time_of_day")) == 1
    )
    occupancy_deltas = array(
        struct(
            col("time_of_day").alias("time"), lit(1).alias("change"), col("new_visitor")
        ),
        struct(
            col("until").alias("time"),
            lit(-1).alias("change"),
            lit(False).alias("new_visitor"),
        ),
    )
    deltas_per_second = (
        _build_swipe_intervals(swipes)
        .filter("is_visit")
        .withColumn("new_visitor", is_first_visit)
        .select("track_date", inline(occupancy_deltas))
        .groupBy("track_date", "time")
        .agg(
            F.sum("change").alias("change"),
            count_if("new_visitor").alias("new_visitors"),
        )
    )
    occupancy = F.sum("change").over(Window.partitionBy("track_date").orderBy("time"))
    return (
        deltas_per_second.withColumn("present", occupancy)
        .groupBy("track_date")
        .agg(
            F.sum("new_visitors").alias("visitors"),
            F.max("present").alias("peak_peers"),
            min_by("time", struct(-col("present"), "time")).alias("peak_time"),
        )
    )


def daily_presence(swipes: DataFrame) -> DataFrame:
    """Summarize each peer's day: visit count, total duration, first entry and whether they are still on campus."""
    time = col("time_of_day")
    order_by = ["time_of_day", "track_id"]
    lagged = with_previous_value(
        filter_timed_swipes(swipes),
        PEER_DAY,
        order_by,
        struct("state", time),
        "previous",
    )
    ends_visit = _is_exit() & (col("previous.state") == ENTRY)
    duration = time.cast("bigint") - col("previous.time_of_day")
    return lagged.groupBy(*PEER_DAY).agg(
        count_if(ends_visit).alias("visits"),
        F.sum(when(ends_visit, duration).otherwise(0)).alias("campus_seconds"),
        F.min(when(_is_entry(), time)).alias("first_entry"),
        max_by(_is_entry(), struct(*order_by)).alias("still_inside"),
    )


def _is_entry() -> Column:
    return col("state") == ENTRY


def _is_exit() -> Column:
    return col("state") == EXIT


def _build_swipe_intervals(swipes: DataFrame) -> DataFrame:
    """Build intervals (``time_of_day`` to ``until``) between consecutive swipe times for each peer and day.

    Swipes are first aggregated per second, which bounds the rows per peer and day even if a gate is
    stuck. A second contains a zero-duration visit if any of its exits follows any of its entries.
    """
    first_entry_id = F.min(when(_is_entry(), col("track_id")))
    last_exit_id = F.max(when(_is_exit(), col("track_id")))
    swipes_by_second = (
        filter_timed_swipes(swipes)
        .groupBy(*PEER_DAY, "time_of_day")
        .agg(
            min_by(_is_entry(), "track_id").alias("opens_with_entry"),
            max_by(_is_entry(), "track_id").alias("closes_with_entry"),
            (first_entry_id < last_exit_id).alias("has_instant_visit"),
        )
    )
    window = Window.partitionBy(*PEER_DAY).orderBy("time_of_day")
    next_time = lead("time_of_day").over(window)
    next_is_entry = lead("opens_with_entry").over(window)
    return swipes_by_second.withColumns(
        {"until": next_time, "entry_follows": next_is_entry}
    ).withColumns(
        {
            "seconds": col("until").cast("bigint") - col("time_of_day"),
            "is_visit": col("closes_with_entry") & ~col("entry_follows"),
            "is_absence": ~col("closes_with_entry") & col("entry_follows"),
        }
    )
