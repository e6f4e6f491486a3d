"""Retail report queries, each run on a folder that ``Retail.open`` can read.

A *purchase* is a well-formed, dated receipt whose card belongs to a customer; resent receipts are
deduplicated. Customer reports include purchases through the analysis date. The purchase history, and
the group reports built on it, also include later ones. Ids are strings, so tie-breaking by id uses
lexicographic order.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyworks.retail import (
    baskets,
    customers,
    groups,
    history,
    offers,
    outreach,
    quality,
    segments,
)
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.history import CUSTOMER_GROUP
from tallyworks.retail.settings import DEFAULT_SETTINGS, RetailSettings
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Store
from tallyworks.sources.tables import parquet_tables


def customer_metrics(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's average check, days per visit and days since the last visit."""
    return _load_customer_metrics(spark, folder, settings).select(
        *customers.METRIC_COLUMNS
    )


def average_check_segment(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment customers by average check: the top 10% are High, the next 25% Medium and the rest Low."""
    segmented = segments.with_average_check_segment(
        _load_customer_metrics(spark, folder, settings)
    )
    return segmented.select("customer_id", "average_check", "average_check_segment")


def frequency_segment(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment customers by days per visit: the most frequent 10% are Often, the next 25% Occasionally, the rest Rarely."""
    segmented = segments.with_frequency_segment(
        _load_customer_metrics(spark, folder, settings)
    )
    return segmented.select("customer_id", "frequency", "frequency_segment")


def churn_segment(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment customers by churn risk: up to two missed visits is Low, up to five Medium, anything else High."""
    segmented = segments.with_churn_segment(
        _load_customer_metrics(spark, folder, settings)
    )
    return segmented.select("customer_id", "churn_rate", "churn_segment")


def customer_segments(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's spend, frequency and churn risk levels, and the combined segment (1 to 27)."""
    return segments.with_segments(
        _load_customer_metrics(spark, folder, settings)
    ).select(*segments.SEGMENT_COLUMNS)


def store_share(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's share of visits per store."""
    return customers.store_share(
        customers.purchases_through(Retail.open(spark, folder), settings.analysis_day)
    )


def primary_store(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's primary store: the one shared by their last three visits, or else the most visited."""
    return customers.primary_store(
        customers.purchases_through(Retail.open(spark, folder), settings.analysis_day)
    )


def customers_view(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full profile of every customer: metrics, segments and primary store."""
    return segments.customer_profiles(
        Retail.open(spark, folder), settings.analysis_time
    )


def customer_retention(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly retention for each monthly cohort of new customers."""
    return customers.retention(
        customers.purchases_through(Retail.open(spark, folder), settings.analysis_day)
    )


def segment_migration(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count customer transitions between segments since the earlier analysis."""
    retail = Retail.open(spark, folder)
    return segments.segment_migration(
        retail, settings.earlier_analysis_time, settings.analysis_time
    )


def segment_group_margins(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank product groups by margin within each segment, highest first."""
    return segments.segment_group_margins(
        Retail.open(spark, folder), settings.analysis_time
    )


def approx_segment_cutoffs(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the spend and frequency cutoffs between segments without a global sort."""
    return segments.approx_segment_cutoffs(
        _load_customer_metrics(spark, folder, settings)
    )


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost, list value and amount paid per receipt and product group."""
    return _load_history(spark, folder).select(*history.HISTORY_COLUMNS)


def purchase_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchase period, frequency and minimum discount per customer and product group."""
    return history.purchase_periods(_load_history(spark, folder)).drop("min_discount")


def approx_group_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product group's distinct customer count per month, per year and overall."""
    return history.approx_group_reach(_load_history(spark, folder))


def groups_view(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return affinity, churn, stability, margin and discount usage per customer and product group."""
    return _compute_group_metrics(Retail.open(spark, folder), settings).select(
        *groups.GROUP_COLUMNS
    )


def groups_view_by_receipts(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the group metrics, with the margin computed over the customer's latest receipts for each group."""
    margin_window = groups.MarginWindow("receipts", settings.margin_receipts)
    return groups_view(spark, folder, replace(settings, margin=margin_window))


def group_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of a customer's receipts that contain a group, within their purchase period for it."""
    return groups.affinity(history.get_partitioned_history(Retail.open(spark, folder)))


def group_churn(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return how many expected purchases of a group each customer has missed since their last one."""
    return groups.churn(_load_history(spark, folder), settings.analysis_day)


def group_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the variability of purchase intervals per customer and group; 0 for a single purchase."""
    return groups.stability(history.get_partitioned_history(Retail.open(spark, folder)))


def group_margin_by_days(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the margin per customer and group over the last ``margin_days`` days before the analysis."""
    return groups.margin_by_days(
        _load_history(spark, folder), settings.analysis_day, settings.margin_days
    )


def group_margin_by_transactions(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the margin on each customer's latest receipts for each group."""
    return groups.margin_by_receipts(
        _load_history(spark, folder), settings.margin_receipts
    )


def group_discount_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of a customer's purchases of a group that had a discounted line."""
    return groups.discount_use(_load_history(spark, folder)).select(
        *CUSTOMER_GROUP, "group_discount_share"
    )


def group_minimum_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum discount used per customer and group, as a fraction; 0 if there was none."""
    return groups.discount_use(_load_history(spark, folder)).select(
        *CUSTOMER_GROUP, "group_minimum_discount"
    )


def group_average_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean fraction of the list value paid per customer and group; 1 is full price."""
    return groups.discount_use(_load_history(spark, folder)).select(
        *CUSTOMER_GROUP, "group_average_discount"
    )


def offer_average_check_by_period(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build group discount offers for exceeding the average check of the baseline period."""
    retail = Retail.open(spark, folder)
    return settings.campaign.by_period_offers(
        retail, _compute_group_metrics(retail, settings)
    )


def offer_average_check_by_count(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build group discount offers for exceeding the average of each card's latest receipts."""
    retail = Retail.open(spark, folder)
    return settings.campaign.by_count_offers(
        retail, _compute_group_metrics(retail, settings)
    )


def offer_visit_frequency(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build group discount offers for visiting more often during the campaign."""
    retail = Retail.open(spark, folder)
    terms = settings.campaign.visits
    return offers.visit_frequency(
        retail, _compute_group_metrics(retail, settings), settings.analysis_time, terms
    )


def offer_cross_sell(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build offers on the highest-markup products in each customer's top groups at their primary store."""
    retail = history.with_materialized_lines(Retail.open(spark, folder))
    terms = settings.campaign.cross_sell
    return offers.cross_sell(
        retail, _compute_group_metrics(retail, settings), settings.analysis_time, terms
    )


def offer_budget(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each offer list's discount cost per product group before it is sent."""
    retail = history.with_materialized_lines(Retail.open(spark, folder))
    return outreach.offer_budget(
        retail, outreach.build_campaign_offers(retail, settings)
    )


def offer_backtest(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the offers as of an earlier date, with their discount cost on purchases that happened anyway."""
    retail = history.with_materialized_lines(Retail.open(spark, folder))
    return outreach.backtest(
        retail, settings, settings.replay_time, settings.analysis_day
    )


def offer_fulfilment(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which customers reached their receipt target after the baseline period, and when."""
    return offers.offer_fulfilment(
        Retail.open(spark, folder),
        materialize(offer_average_check_by_period(spark, folder, settings)),
        since=settings.campaign.last_measured_day + timedelta(days=1),
    )


def sku_basket_pairs(
    spark: SparkSession, folder: str, settings: RetailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return pairs of products bought together, with their lift, as candidates for cross-selling."""
    return baskets.basket_pairs(Retail.open(spark, folder), settings.min_shared_baskets)


def receipt_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find receipts whose total (used by customer metrics) does not match their lines (used by group metrics)."""
    return quality.reconcile_receipts(Retail.open(spark, folder))


def retail_validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw Parquet tables, store the invalid rows and count each invalid value."""
    with Store.for_run(spark, "retail-validation").commit() as commit:
        invalid_rows = commit.replace(
            "rule_breakers", quality.find_rule_violations(parquet_tables(spark, folder))
        )
    return quality.count_invalid_values(invalid_rows)


def retail_validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys, duplicate prices and orphaned foreign keys in the raw Parquet tables."""
    return quality.find_key_problems(parquet_tables(spark, folder))


def _load_customer_metrics(
    spark: SparkSession, folder: str, settings: RetailSettings
) -> DataFrame:
    return customers.customer_metrics(
        Retail.open(spark, folder), settings.analysis_time
    )


def _load_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.purchase_history(Retail.open(spark, folder))


def _compute_group_metrics(retail: Retail, settings: RetailSettings) -> DataFrame:
    return groups.group_metrics(
        groups.prepare_history(retail, settings.margin),
        settings.analysis_day,
        settings.margin,
    )
