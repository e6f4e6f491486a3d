"""The 27 customer segments: three levels each of spend, visit frequency and churn risk."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    desc,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    try_divide,
    try_mod,
    when,
)

from tallyworks.functions.exact import divide_truncated, to_minor_units
from tallyworks.functions.parsing import AMOUNT_PLACES
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.retail import customers
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.history import MONEY_TYPE, margin, purchase_history
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize

# Cumulative cutoffs: the top 10% of customers by a metric form its top level, and the next 25% the middle one.
TOP_PERCENTS = (10, 35)
# Inclusive upper bounds for low and medium churn rates.
LOW_CHURN, MEDIUM_CHURN = 2, 5
# Levels, best first, mapped to their contribution to the segment number.
CHECK_LEVELS = {"High": 19, "Medium": 10, "Low": 1}
FREQUENCY_LEVELS = {"Often": 6, "Occasionally": 3, "Rarely": 0}
CHURN_LEVELS = {"Low": 0, "Medium": 1, "High": 2}

SEGMENT_COLUMNS = (
    "customer_id",
    "average_check_segment",
    "frequency_segment",
    "churn_rate",
    "churn_segment",
    "segment",
)
_KEY_TYPE = "struct<whole: bigint, fraction: double, customer_id: string>"
_PROFILE_COLUMNS = (
    "average_check",
    "average_check_segment",
    "frequency",
    "frequency_segment",
    "inactive_period",
    "churn_rate",
    "churn_segment",
    "segment",
    "primary_store",
)


def with_average_check_segment(metrics: DataFrame) -> DataFrame:
    """Segment customers by average check, ranked in descending order with nulls first."""
    return _with_rank_levels(metrics, _average_check_ranking())


def with_frequency_segment(metrics: DataFrame) -> DataFrame:
    """Segment customers by days per visit, ranked in ascending order."""
    return _with_rank_levels(metrics, _frequency_ranking())


def with_churn_segment(metrics: DataFrame) -> DataFrame:
    """Add the churn rate (inactive days divided by days per visit) and its level. A null rate counts as High."""
    inactive_hundredths = (col("inactive_period") * 100).cast("bigint")
    churn_rate = try_divide(
        inactive_hundredths * col("purchases"), col("active_days") * 100
    )
    level = (
        when(churn_rate.between(0, LOW_CHURN), "Low")
        .when(churn_rate.between(LOW_CHURN, MEDIUM_CHURN), "Medium")
        .otherwise("High")
    )
    return metrics.withColumns({"churn_rate": churn_rate, "churn_segment": level})


def with_segments(metrics: DataFrame) -> DataFrame:
    """Add the spend, frequency and churn levels, and the combined segment number (1 to 27)."""
    segment_number = (
        _level_value("average_check_segment", CHECK_LEVELS)
        + _level_value("frequency_segment", FREQUENCY_LEVELS)
        + _level_value("churn_segment", CHURN_LEVELS)
    )
    ranked = _with_rank_levels(metrics, _average_check_ranking(), _frequency_ranking())
    return with_churn_segment(ranked).withColumn("segment", segment_number)


def customer_profiles(retail: Retail, analysis_time: datetime) -> DataFrame:
    """Compute every customer's metrics, segments and primary store from one scan of the receipts."""
    purchases = customers.purchases_through(retail, analysis_time.date())
    totals = customers.customer_totals(purchases).join(
        customers.primary_store(purchases), "customer_id"
    )
    return with_segments(customers.with_metrics(totals, analysis_time)).select(
        "customer_id",
        *(col(name).alias(f"customer_{name}") for name in _PROFILE_COLUMNS),
    )


def segment_migration(
    retail: Retail, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Count segment transitions between two analysis times. New customers have ``from_segment`` 0."""
    if start_time > end_time:
        raise ValueError("the earlier analysis time must come first")
    is_early = (col("transaction_date") <= start_time.date()).alias("is_early")
    totals = materialize(
        customers.customer_totals(
            customers.purchases_through(retail, end_time.date()), is_early
        )
    )

    def compute_segments(
        snapshot_totals: DataFrame, analysis_time: datetime, output_column: str
    ) -> DataFrame:
        segmented = with_segments(
            customers.with_metrics(snapshot_totals, analysis_time)
        )
        return segmented.select("customer_id", col("segment").alias(output_column))

    from_segments, to_segments = run_concurrently(
        totals.sparkSession,
        [
            partial(
                compute_segments, totals.filter("is_early"), start_time, "from_segment"
            ),
            partial(
                compute_segments, customers.merge_totals(totals), end_time, "to_segment"
            ),
        ],
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        to_segments.join(from_segments, "customer_id", "left")
        .fillna({"from_segment": 0})
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"))
        .withColumn("from_share", col("customers") / from_segment_total)
    )


def segment_group_margins(retail: Retail, analysis_time: datetime) -> DataFrame:
    """Return revenue and margin per segment and product group, with the group's margin rank in the segment."""
    segmented = with_segments(customers.customer_metrics(retail, analysis_time))
    history = purchase_history(retail).filter(
        col("transaction_date") <= analysis_time.date()
    )
    customer_group_totals = history.groupBy("customer_id", "group_id").agg(
        count("*").alias("purchases"),
        F.sum("group_sum_paid").alias("paid"),
        F.sum(margin()).alias("margin"),
    )
    rank_window = Window.partitionBy("segment").orderBy(
        desc("margin_total"), "group_id"
    )
    return (
        lookup_join(
            customer_group_totals,
            segmented.select("customer_id", "segment"),
            ["customer_id"],
        )
        .groupBy("segment", "group_id")
        .agg(
            count("*").alias("customers"),
            F.sum("purchases").alias("purchases"),
            coalesce(F.sum("paid"), lit(0)).cast(MONEY_TYPE).alias("paid_total"),
            coalesce(F.sum("margin"), lit(0)).alias("margin_total"),
        )
        .withColumn("margin_place", row_number().over(rank_window))
    )


def approx_segment_cutoffs(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the metric cutoffs between levels in a single pass, without sorting.

    A cutoff's rank error is at most ``1 / accuracy`` of the customer count.
    """
    fractions = [percent / 100 for percent in TOP_PERCENTS]
    cutoffs = []
    for metric, sort_sign in (("average_check", -1), ("frequency", 1)):
        quantiles = percentile_approx(col(metric) * sort_sign, fractions, accuracy)
        cutoffs += [
            struct(
                lit(metric).alias("metric"),
                lit(percent).alias("top_percent"),
                count(metric).alias("customers"),
                F.abs(quantiles[index]).alias("cutoff"),
            )
            for index, percent in enumerate(TOP_PERCENTS)
        ]
    return metrics.agg(array(*cutoffs).alias("cutoffs")).select(inline("cutoffs"))


class _Ranking(NamedTuple):
    """An output ``column``, its three ``levels``, and an ascending sort ``key`` that ranks the best customer first."""

    column: str
    levels: Sequence[str]
    key: Column


def _average_check_ranking() -> _Ranking:
    """Build the average-check ranking, comparing quotient and remainder so that equal averages always tie."""
    spend = to_minor_units(col("spend"), AMOUNT_PLACES)
    receipt_count = col("priced_purchases")
    remainder = try_divide(try_mod(spend, receipt_count).cast("double"), receipt_count)
    return _Ranking(
        "average_check_segment",
        list(CHECK_LEVELS),
        _build_sort_key(-divide_truncated(spend, receipt_count), -remainder),
    )


def _frequency_ranking() -> _Ranking:
    return _Ranking(
        "frequency_segment",
        list(FREQUENCY_LEVELS),
        _build_sort_key(lit(0).cast("long"), col("frequency")),
    )


def _build_sort_key(whole: Column, fraction: Column) -> Column:
    return struct(whole.alias("whole"), fraction.alias("fraction"), "customer_id")


def _with_rank_levels(metrics: DataFrame, *rankings: _Ranking) -> DataFrame:
    """Add a level column per ranking. Sort only the keys, for all rankings at once, then label rows by cutoff key."""
    metrics = materialize(metrics)
    sort_keys = metrics.select(
        posexplode(array(*(ranking.key for ranking in rankings))).alias(
            "ranking", "key"
        )
    )
    ranked_keys, key_count = add_row_numbers(sort_keys, ["ranking", "key"], "position")
    customer_count = key_count // len(rankings)
    cutoff_positions = [
        [
            index * customer_count + customer_count * percent // 100
            for percent in TOP_PERCENTS
        ]
        for index in range(len(rankings))
    ]
    cutoff_rows = ranked_keys.filter(
        col("position").isin(sum(cutoff_positions, []))
    ).collect()
    cutoff_keys = {(row.ranking, row.position): row.key for row in cutoff_rows}
    for index, (column, levels, key) in enumerate(rankings):
        level = lit(levels[-1])
        for position, label in reversed(
            list(zip(cutoff_positions[index], levels, strict=False))
        ):
            if cutoff_key := cutoff_keys.get((index, position)):
                level = when(
                    key <= struct(*map(lit, cutoff_key)).cast(_KEY_TYPE), label
                ).otherwise(level)
        metrics = metrics.withColumn(column, level)
    return metrics


def _level_value(column: str, level_values: dict[str, int]) -> Column:
    return create_map(*(lit(item) for pair in level_values.items() for item in pair))[
        col(column)
    ]
