"""Customer metrics: spend, visit frequency, retention and store preference."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    isnotnull,
    months_between,
    trunc,
    try_divide,
    when,
)

from tallyworks.functions.exact import from_hundredths, divide_half_up, to_minor_units
from tallyworks.functions.parsing import AMOUNT_PLACES
from tallyworks.functions.times import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    seconds_between,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.retail.cleaning import Retail

METRIC_COLUMNS = (
    "customer_id",
    "purchases",
    "average_check",
    "frequency",
    "inactive_period",
)

# A store becomes a customer's primary store once this many of their latest purchases were all made there.
RECENT_PURCHASES = 3


def purchases_through(retail: Retail, end_date: date) -> DataFrame:
    """Return the purchases made on or before ``end_date``."""
    return retail.purchases.filter(col("transaction_date") <= end_date)


def latest_first() -> list[Column]:
    """Return the sort expressions that order purchases from newest to oldest."""
    return [desc("transaction_datetime"), desc("transaction_id")]


def customer_totals(purchases: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate counts, spend and first and last visits per customer. Combine partial results with ``merge_totals``."""
    return purchases.groupBy("customer_id", *extra_keys).agg(
        count("*").alias("purchases"),
        count("transaction_summ").alias("priced_purchases"),
        F.sum("transaction_summ").alias("spend"),
        F.min("transaction_datetime").alias("first_visit"),
        F.max("transaction_datetime").alias("last_visit"),
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial ``customer_totals`` computed from disjoint sets of purchases."""
    return totals.groupBy("customer_id").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("priced_purchases").alias("priced_purchases"),
        F.sum("spend").cast("decimal(28,4)").alias("spend"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
    )


def with_metrics(totals: DataFrame, analysis_time: datetime) -> DataFrame:
    """Add the average check, the days per visit and the days since the last visit."""
    # Use integer-valued operands so that equal averages produce identical doubles.
    spend_units = to_minor_units(col("spend"), AMOUNT_PLACES).cast("double")
    active_days = datediff("last_visit", "first_visit")
    inactive_seconds = seconds_between(
        col("last_visit"), timestamp_ntz_literal(analysis_time)
    )
    inactive_day_hundredths = divide_half_up(inactive_seconds * 100, SECONDS_PER_DAY)
    return totals.withColumns(
        {
            "active_days": active_days,
            "average_check": try_divide(
                spend_units, col("priced_purchases") * 10**AMOUNT_PLACES
            ),
            "frequency": active_days / col("purchases"),
            "inactive_period": from_hundredths(inactive_day_hundredths, precision=12),
        }
    )


def customer_metrics(retail: Retail, analysis_time: datetime) -> DataFrame:
    """Compute totals and metrics for each customer from purchases on or before the analysis date."""
    return with_metrics(
        customer_totals(purchases_through(retail, analysis_time.date())), analysis_time
    )


def retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, with cohorts defined by the month of first purchase."""
    active_months = purchases.select(
        "customer_id", trunc("transaction_date", "month").alias("month")
    ).distinct()
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("customers"))
        .withColumn("retained_share", col("customers") / cohort_size)
    )


def store_share(purchases: DataFrame) -> DataFrame:
    """Compute each customer's visit count and visit share per store, ignoring null stores.

    A shared store card is used in every store, so totals are joined back to avoid a skewed window partition.
    """
    visits = _count_store_visits(purchases.filter(isnotnull("store_id")))
    totals = visits.groupBy("customer_id").agg(F.sum("visits").alias("all_visits"))
    return lookup_join(visits, totals, ["customer_id"]).selectExpr(
        "customer_id",
        "store_id",
        "visits",
        "visits / all_visits AS visit_share",
        "last_visit",
    )


def primary_store(purchases: DataFrame) -> DataFrame:
    """Return the store common to each customer's latest purchases, falling back to their most visited store.

    Purchases with a null store sort last instead of being filtered out. This retains customers who
    have only such purchases and lets both rankings reuse the same shuffle.
    """
    nulls_last = col("store_id").isNull()
    recent_stores = (
        top_n_per_group(
            purchases, ["customer_id"], [nulls_last, *latest_first()], RECENT_PURCHASES
        )
        .groupBy("customer_id")
        .agg(
            when(F.min("store_id") == F.max("store_id"), F.min("store_id")).alias(
                "recent_store"
            )
        )
    )
    most_visited = top_n_per_group(
        _count_store_visits(purchases),
        ["customer_id"],
        [nulls_last, desc("visits"), desc("last_visit"), "store_id"],
    )
    basis = when(isnotnull("recent_store"), "recent").when(
        isnotnull("store_id"), "share"
    )
    return recent_stores.join(most_visited, "customer_id").select(
        "customer_id",
        coalesce("recent_store", "store_id").alias("primary_store"),
        basis.alias("basis"),
    )


def _count_store_visits(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id", "store_id").agg(
        count("*").alias("visits"), F.max("transaction_datetime").alias("last_visit")
    )
