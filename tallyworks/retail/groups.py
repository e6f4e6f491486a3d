"""Metrics per customer and product group: affinity, churn, stability, margin and discounts.

Each metric function takes the purchase history and returns one row per customer and group.
``group_metrics`` computes all metrics in one pass; the others compute individual metrics at lower cost.

Affinity, churn, stability and discount share each use a single division of two integers. Equal
ratios therefore produce identical doubles, so offers can rank them and compare them with thresholds.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    expr,
    lag,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from tallyworks.operators.hot_keys import detect_hot_keys
from tallyworks.operators.joins import union_all
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.operators.sizing import (
    has_small_input,
    repartition_by_size,
    is_single_scan,
    estimate_num_partitions,
)
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.history import (
    CUSTOMER_GROUP,
    DAY_PARTITION_KEYS,
    RECEIPT_GROUP,
    get_partitioned_history,
    repartition_by_customer_day,
    margin,
    purchase_history,
)
from tallyworks.sources.scratch import materialize

GROUP_COLUMNS = (
    *CUSTOMER_GROUP,
    "group_affinity_index",
    "group_churn_rate",
    "group_stability_index",
    "group_margin",
    "group_discount_share",
    "group_minimum_discount",
    "group_average_discount",
)

MAX_MARGIN_AMOUNT = 32_767

# Metric terms that can be summed across days and groups.
_ADDITIVE_TERMS = (
    "purchases",
    "discounted",
    "margin",
    "margins",
    "paid_ratio",
    "paid_ratios",
)


@dataclass(frozen=True)
class MarginWindow:
    """The purchases that make up a group's margin: the last ``amount`` days or receipts."""

    mode: str = "days"
    amount: int = 1000

    def __post_init__(self):
        if self.mode not in ("days", "receipts"):
            raise ValueError(
                f"margin mode must be 'days' or 'receipts', not {self.mode!r}"
            )
        if (
            not isinstance(self.amount, int)
            or not 0 <= self.amount <= MAX_MARGIN_AMOUNT
        ):
            raise ValueError(
                f"margin amount must be a whole number from 0 to {MAX_MARGIN_AMOUNT}"
            )


def prepare_history(retail: Retail, lookback: MarginWindow) -> DataFrame:
    """Build the history for ``group_metrics``, materializing it if a receipt-based margin will read it again."""
    return (
        materialize(purchase_history(retail))
        if lookback.mode == "receipts"
        else get_partitioned_history(retail)
    )


def group_metrics(
    history: DataFrame, analysis_date: date, lookback: MarginWindow = MarginWindow()
) -> DataFrame:
    """Compute all group metrics. Return no rows if the lookback window is empty.

    The output has ``GROUP_COLUMNS`` followed by the exact values that offers need: ``group_purchase``,
    ``min_discount``, and the sum and count of all non-null margins.
    """
    metrics_df = _aggregate_per_group(
        _build_timeline(history),
        _affinity(),
        _churn_rate(analysis_date),
        _stability(),
        _margin_of_last_days(analysis_date, lookback.amount),
        *_discount_metrics(),
        F.sum("purchases").alias("group_purchase"),
        F.min("min_discount").alias("min_discount"),
        F.sum("margin").alias("lifetime_margin"),
        F.sum("margins").alias("known_margins"),
    )
    if lookback.mode == "receipts":
        recent_margins = margin_by_receipts(history, lookback.amount)
        metrics_df = (
            metrics_df.drop("group_margin")
            .join(recent_margins, [*CUSTOMER_GROUP])
            .select(*metrics_df.columns)
        )
    return metrics_df.filter(lit(lookback.amount > 0))


def affinity(history: DataFrame) -> DataFrame:
    """Compute the share of a customer's receipts containing the group, from its first to its last purchase date."""
    return _aggregate_per_group(_build_timeline(history), _affinity())


def churn(history: DataFrame, analysis_date: date) -> DataFrame:
    """Compute the days since the group was last purchased, divided by its average purchase interval."""
    return _aggregate_per_group(_compute_terms(history), _churn_rate(analysis_date))


def stability(history: DataFrame) -> DataFrame:
    """Compute the mean absolute deviation of purchase intervals, relative to the average interval."""
    return _aggregate_per_group(_build_timeline(history), _stability())


def margin_by_days(history: DataFrame, analysis_date: date, num_days: int) -> DataFrame:
    """Sum the margin from ``num_days`` days before ``analysis_date`` through that date, inclusive."""
    return _aggregate_per_group(
        _compute_terms(history), _margin_of_last_days(analysis_date, num_days)
    )


def margin_by_receipts(history: DataFrame, num_receipts: int) -> DataFrame:
    """Sum the margin over the group's latest ``num_receipts`` receipts and count the receipts used."""
    newest_first = [desc("transaction_date"), desc("transaction_id")]
    return _aggregate_per_group(
        top_n_per_group(
            _compute_terms(history), CUSTOMER_GROUP, newest_first, num_receipts
        ),
        expr("int(count(*)) AS receipts_used"),
        expr("coalesce(sum(margin), 0) AS group_margin"),
    )


def discount_use(history: DataFrame) -> DataFrame:
    """Compute the share of discounted receipts, the minimum discount and the mean ratio of paid to list value."""
    return _aggregate_per_group(_compute_terms(history), *_discount_metrics())


def _aggregate_per_group(terms: DataFrame, *metrics: Column) -> DataFrame:
    return terms.groupBy(*CUSTOMER_GROUP).agg(*metrics)


def _affinity() -> Column:
    return expr(
        "sum(purchases) / (max(visits_through) - min(visits_before)) AS group_affinity_index"
    )


def _churn_rate(analysis_date: date) -> Column:
    first_date = F.min("transaction_date")
    last_date = F.max("transaction_date")
    inactive_days = datediff(lit(analysis_date), last_date)
    span_days = datediff(last_date, first_date) + 1
    return (inactive_days * F.sum("purchases") / span_days).alias("group_churn_rate")


def _stability() -> Column:
    """Build the stability index expression.

    With ``n`` purchases in ``span`` days, a gap's relative deviation is ``|gap * n - span| / span``.
    When a timeline row aggregates several purchases, all but the first have a gap of zero.
    """
    deviation_sum = expr(
        "sum(coalesce(abs(gap * group_purchases - span), 0) + (purchases - 1) * span)"
    )
    mean_deviation = try_divide(deviation_sum, F.max("span") * (F.sum("purchases") - 1))
    return coalesce(mean_deviation, lit(0.0)).alias("group_stability_index")


def _margin_of_last_days(analysis_date: date, num_days: int) -> Column:
    in_window = col("transaction_date").between(
        analysis_date - timedelta(days=num_days), analysis_date
    )
    return coalesce(F.sum(when(in_window, col("margin"))), lit(0)).alias("group_margin")


def _discount_metrics() -> list[Column]:
    return [
        expr("sum(discounted) / sum(purchases) AS group_discount_share"),
        expr("coalesce(double(min(min_discount)), 0) AS group_minimum_discount"),
        expr("try_divide(sum(paid_ratio), sum(paid_ratios)) AS group_average_discount"),
    ]


def _compute_terms(history: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute each history row's contribution to the metrics. ``margins`` and ``paid_ratios`` count non-null values."""
    paid_ratio = expr("try_divide(double(group_sum_paid), double(group_summ))")
    return history.withColumns(
        {"margin": margin(), "paid_ratio": paid_ratio}
    ).selectExpr(
        *RECEIPT_GROUP,
        *passthrough_columns,
        "1 AS purchases",
        "int(discounted IS TRUE) AS discounted",
        "min_discount",
        "margin",
        "int(group_sum_paid IS NOT NULL AND group_cost IS NOT NULL) AS margins",
        "paid_ratio",
        "int(paid_ratio IS NOT NULL) AS paid_ratios",
    )


def _aggregate_daily_terms(history: DataFrame) -> DataFrame:
    """Pre-aggregate the history to one row per customer, day, salt and group.

    This bounds a customer's row count by the number of days, salts and groups, regardless of how
    many receipts they have. ``visits`` counts each receipt under only one of its groups.
    """
    receipt_window = Window.partitionBy("transaction_id", *DAY_PARTITION_KEYS).orderBy(
        "group_id"
    )
    return (
        _compute_terms(
            (
                history
                if "salt" in history.columns
                else repartition_by_customer_day(history)
            ),
            "salt",
        )
        .withColumn("visits", (row_number().over(receipt_window) == 1).cast("int"))
        .groupBy(*DAY_PARTITION_KEYS, "group_id")
        .agg(
            *(F.sum(term).alias(term) for term in (*_ADDITIVE_TERMS, "visits")),
            F.min("min_discount").alias("min_discount"),
        )
    )


def _partition_terms_by_customer(history: DataFrame) -> DataFrame:
    """Return the metric terms, including ``day`` and ``visits``, partitioned by customer.

    Unless the history is already partitioned by customer and day, pre-aggregation costs a shuffle that only
    pays off for hot keys. Detecting them takes another scan, so it is done only for a materialized history.
    """
    day = unix_date("transaction_date")
    if (
        "salt" in history.columns
        or has_small_input(history)
        or not is_single_scan(history)
    ):
        return repartition_by_size(
            _aggregate_daily_terms(history), "customer_id"
        ).withColumn("day", day)
    hot_customers = detect_hot_keys(
        history, "customer_id", estimate_num_partitions(history)
    )
    is_hot_key = col("customer_id").isin([*hot_customers]).eqNullSafe(True)
    terms = union_all(
        [
            _compute_terms(history.filter(~is_hot_key)),
            _aggregate_daily_terms(history.filter(is_hot_key)),
        ]
    )
    receipt_window = Window.partitionBy("customer_id", "day", "transaction_id").orderBy(
        "group_id"
    )
    visits = coalesce("visits", (row_number().over(receipt_window) == 1).cast("long"))
    return (
        repartition_by_size(terms, "customer_id")
        .withColumn("day", day)
        .withColumn("visits", visits)
    )


def _build_timeline(history: DataFrame) -> DataFrame:
    """Return the metric terms with cumulative customer visits and each group's gaps, date span and purchase count."""
    cumulative_window = Window.partitionBy("customer_id").orderBy("day")
    prior_days_window = cumulative_window.rangeBetween(Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*CUSTOMER_GROUP).orderBy("day")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "visits_through": F.sum("visits").over(cumulative_window),
        "visits_before": coalesce(F.sum("visits").over(prior_days_window), lit(0)),
        "gap": col("day") - lag("day").over(group_window),
        "span": F.max("day").over(full_group_window)
        - F.min("day").over(full_group_window)
        + 1,
        "group_purchases": F.sum("purchases").over(full_group_window),
    }
    return _partition_terms_by_customer(history).withColumns(window_columns)
