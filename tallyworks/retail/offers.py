"""Personalized offers: a discount on a preferred group or product, in return for buying more.

Every offer takes the result of ``groups.group_metrics``, computed or read from a stored mart.
The three offer types intentionally differ in how they round the discount and how strict their thresholds are.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    greatest,
    lit,
    when,
)

from tallyworks.functions.exact import (
    Number,
    as_decimal,
    from_hundredths,
    divide_half_up,
    compare_product,
    to_minor_units,
)
from tallyworks.functions.parsing import AMOUNT_PLACES
from tallyworks.functions.times import timestamp_ntz_literal
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.retail import customers
from tallyworks.retail.catalog import build_assortment, with_group_name
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.history import CUSTOMER_GROUP, MARGIN_PLACES, with_sku_receipts

# Discounts are offered in steps of this many percent.
DISCOUNT_STEP = 5


@dataclass(frozen=True)
class AverageCheckTerms:
    """Terms of the offers for increasing the average check.

    The target is ``factor`` times the current average. A group is eligible as the reward if its churn
    rate and its fraction of discounted receipts are below the thresholds, and ``margin_share`` times
    its margin exceeds the discount in percent.
    """

    factor: Number
    max_churn: Number
    max_discount_share: Number
    margin_share: Number

    def __post_init__(self):
        _validate_non_negative(factor=self.factor, margin_share=self.margin_share)


@dataclass(frozen=True)
class VisitTerms:
    """Terms of the offer for ``added_visits`` more visits than usual from ``start`` to ``end``.

    A group is eligible as the reward if its churn rate is at most ``max_churn``, under
    ``max_discount_percent`` of its receipts were discounted, and ``margin_percent`` of its mean
    margin per receipt exceeds the discount in percent.
    """

    start: datetime
    end: datetime
    added_visits: int
    max_churn: Number
    max_discount_percent: Number
    margin_percent: Number

    def __post_init__(self):
        _validate_non_negative(
            added_visits=self.added_visits, margin_percent=self.margin_percent
        )
        if self.start > self.end:
            raise ValueError("the campaign must not end before it starts")


@dataclass(frozen=True)
class CrossSellTerms:
    """Terms of the offer on the highest-markup products in a customer's top ``groups`` groups by affinity.

    ``margin_percent`` of a product's relative markup must cover the discount, and the product may
    appear in at most the fraction ``max_sku_share`` of the customer's receipts for its group.
    """

    groups: int = 1000
    max_churn: Number = 0.5
    max_stability: Number = 0.5
    margin_percent: Number = 500
    max_sku_share: Number = 1

    def __post_init__(self):
        _validate_non_negative(groups=self.groups, margin_percent=self.margin_percent)


def average_check_by_period(
    retail: Retail,
    groups: DataFrame,
    start_date: date,
    end_date: date,
    terms: AverageCheckTerms,
) -> DataFrame:
    """Build average-check offers, using the receipts in an inclusive date range as the baseline."""
    in_range = col("transaction_date").between(start_date, end_date)
    return _average_check_offers(
        retail, groups, retail.purchases.filter(in_range), terms
    )


def average_check_by_count(
    retail: Retail, groups: DataFrame, receipt_count: int, terms: AverageCheckTerms
) -> DataFrame:
    """Build average-check offers, using each card's latest ``receipt_count`` receipts as the baseline."""
    latest_purchases = top_n_per_group(
        retail.purchases, ["customer_card_id"], customers.latest_first(), receipt_count
    )
    return _average_check_offers(retail, groups, latest_purchases, terms)


def visit_frequency(
    retail: Retail, groups: DataFrame, analysis_time: datetime, terms: VisitTerms
) -> DataFrame:
    """Build visit-frequency offers, one for each eligible group tied for the customer's highest affinity."""
    discount_depth = round_discount_up()
    margin_share = as_decimal(terms.margin_percent) / 100
    eligible_groups = groups.filter(
        (col("group_churn_rate") <= float(terms.max_churn))
        & (
            col("group_discount_share")
            < float(as_decimal(terms.max_discount_percent) / 100)
        )
        & _margin_exceeds(
            margin_share, "lifetime_margin", discount_depth * col("known_margins")
        )
    )
    rewards = top_n_per_group(
        eligible_groups, ["customer_id"], [desc("group_affinity_index")], keep_ties=True
    )
    campaign_days = (terms.end.date() - terms.start.date()).days
    baseline_visits = divide_half_up(
        col("purchases") * campaign_days, col("active_days")
    )
    offers = rewards.join(
        customers.customer_metrics(retail, analysis_time), "customer_id"
    )
    return with_group_name(offers, retail).select(
        "customer_id",
        timestamp_ntz_literal(terms.start).alias("start_date"),
        timestamp_ntz_literal(terms.end).alias("end_date"),
        (baseline_visits + terms.added_visits).alias("required_transactions_count"),
        "group_id",
        "group_name",
        discount_depth.cast("bigint").alias("offer_discount_depth"),
    )


def cross_sell(
    retail: Retail, groups: DataFrame, analysis_time: datetime, terms: CrossSellTerms
) -> DataFrame:
    """Build offers on previously purchased products with the highest markup in the customer's primary store.

    Requires the SKU-level data that ``groups`` was aggregated from; see ``history.with_sku_receipts``.
    """
    primary_stores = customers.primary_store(
        customers.purchases_through(retail, analysis_time.date())
    )
    candidates = _cross_sell_candidates(
        groups, primary_stores, build_assortment(retail), terms
    )
    offers = (
        with_sku_receipts(retail, candidates)
        .filter(
            col("sku_receipts") / col("group_purchase") <= float(terms.max_sku_share)
        )
        .drop("group_id")
        .distinct()
    )
    return lookup_join(offers, retail.products, ["sku_id"]).select(
        "customer_id", "sku_id", "sku_name", "offer_discount_depth"
    )


def offer_fulfilment(retail: Retail, offers: DataFrame, since: date) -> DataFrame:
    """Count the receipts on or after ``since`` that reached each average-check offer's target."""
    targets = offers.select("customer_id", "group_id", "required_check_measure")
    later_purchases = retail.purchases.filter(col("transaction_date") >= since)
    meets_target = col("transaction_summ") >= col("required_check_measure")
    progress = (
        lookup_join(later_purchases, targets, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("later_receipts"),
            count_if(meets_target).alias("qualifying_receipts"),
            F.min(when(meets_target, col("transaction_datetime"))).alias(
                "first_qualified_at"
            ),
        )
    )
    return targets.join(progress, "customer_id", "left").fillna(
        0, ["later_receipts", "qualifying_receipts"]
    )


def round_discount_to_nearest() -> Column:
    """Round the minimum discount to the nearest step; 0 for a group never bought at a discount."""
    return coalesce(F.round(_discount_steps()), lit(0)) * DISCOUNT_STEP


def round_discount_up() -> Column:
    """Round the minimum discount up to a whole step; null (and so ineligible) if there is none."""
    return ceil(_discount_steps()) * DISCOUNT_STEP


def get_highest_markup_products(assortment: DataFrame) -> DataFrame:
    """Return the highest-markup products per store and group, including ties."""
    return top_n_per_group(
        assortment,
        ["store_id", "group_id"],
        [expr("retail_price - purchase_price").desc()],
        keep_ties=True,
    )


def _average_check_offers(
    retail: Retail,
    groups: DataFrame,
    baseline_purchases: DataFrame,
    terms: AverageCheckTerms,
) -> DataFrame:
    discount_depth = round_discount_to_nearest()
    eligible_groups = groups.filter(
        (col("group_churn_rate") < float(terms.max_churn))
        & (col("group_discount_share") < float(terms.max_discount_share))
        & _margin_exceeds(terms.margin_share, "group_margin", discount_depth)
    )
    rewards = top_n_per_group(eligible_groups, ["customer_id"], _order_by_affinity())
    mean_hundredths = divide_half_up(
        to_minor_units(col("spend"), AMOUNT_PLACES),
        col("priced_purchases") * 10 ** (AMOUNT_PLACES - 2),
    )
    target = from_hundredths(mean_hundredths, precision=16) * lit(
        as_decimal(terms.factor)
    )
    offers = rewards.join(customers.customer_totals(baseline_purchases), "customer_id")
    return with_group_name(offers, retail).select(
        "customer_id",
        target.cast("decimal(20,4)").alias("required_check_measure"),
        "group_id",
        "group_name",
        discount_depth.cast("bigint").alias("offer_discount_depth"),
    )


def _cross_sell_candidates(
    groups: DataFrame,
    primary_stores: DataFrame,
    assortment: DataFrame,
    terms: CrossSellTerms,
) -> DataFrame:
    """Return the primary store's highest-markup products in each top group, if the markup covers the discount."""
    eligible_groups = groups.filter(
        col("min_discount").isNotNull()
        & (col("group_churn_rate") <= float(terms.max_churn))
        & (col("group_stability_index") < float(terms.max_stability))
    ).join(
        primary_stores.select("customer_id", col("primary_store").alias("store_id")),
        "customer_id",
    )

    markup = col("retail_price") - col("purchase_price")
    # A customer has at most one row per SKU here.
    group_rank = dense_rank().over(
        Window.partitionBy("customer_id").orderBy(*_order_by_affinity())
    )

    discount_depth = round_discount_up()
    margin_comparison = compare_product(
        terms.margin_percent,
        markup,
        discount_depth * col("retail_price"),
        AMOUNT_PLACES,
    )
    return (
        lookup_join(
            eligible_groups,
            get_highest_markup_products(assortment),
            ["store_id", "group_id"],
        )
        .withColumn("group_place", group_rank)
        .filter(
            (col("group_place") <= terms.groups)
            & (col("retail_price") > 0)
            & (margin_comparison >= 0)
        )
        .select(
            *CUSTOMER_GROUP,
            "sku_id",
            "group_purchase",
            discount_depth.cast("bigint").alias("offer_discount_depth"),
        )
    )


def _validate_non_negative(**terms: Number) -> None:
    for name, value in terms.items():
        if value < 0:
            raise ValueError(f"{name} must not be negative")


def _order_by_affinity() -> list[Column]:
    return [desc("group_affinity_index"), asc("group_id")]


def _discount_steps() -> Column:
    return col("min_discount") * (100 // DISCOUNT_STEP)


def _margin_exceeds(share: Number, margin_column: str, threshold: Column) -> Column:
    """Check whether ``share`` of the margin exceeds ``threshold``. Negative margins count as 0 and never qualify."""
    return (
        compare_product(
            share, greatest(col(margin_column), lit(0)), threshold, MARGIN_PLACES
        )
        > 0
    )
