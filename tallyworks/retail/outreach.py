"""Prepare offer lists for delivery: cost estimates, conflict resolution and customer contact details."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyworks.functions.parsing import matches_pattern
from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.retail.catalog import with_group_name
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.groups import group_metrics, prepare_history
from tallyworks.retail.history import CUSTOMER_GROUP, get_eligible_lines
from tallyworks.retail.quality import EMAIL_PATTERN, PHONE_PATTERN
from tallyworks.retail.settings import RetailSettings
from tallyworks.sources.scratch import materialize

READY = "ready"

_CONTACT_COLUMNS = (
    "customer_name",
    "customer_surname",
    "customer_primary_email",
    "customer_primary_phone",
)
_REWARD_KEYS = ["customer_id", "is_product", "reward_id"]


def build_campaign_offers(retail: Retail, settings: RetailSettings) -> DataFrame:
    """Build and union the campaign's four offer lists, computing the group metrics only once."""
    history = prepare_history(retail, settings.margin)
    groups = materialize(group_metrics(history, settings.analysis_day, settings.margin))
    return union_offer_lists(
        settings.campaign.offer_lists(retail, groups, settings.analysis_time)
    )


def union_offer_lists(offer_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four named offer lists into a common schema: reward (group or product), target and discount."""
    offers = union_all(
        df.withColumn("offer", lit(name)) for name, df in offer_lists.items()
    )
    target = coalesce("required_check_measure", "required_transactions_count")
    return offers.select(
        "offer",
        "customer_id",
        isnotnull("sku_id").alias("is_product"),
        coalesce("group_id", "sku_id").alias("reward_id"),
        coalesce("group_name", "sku_name").alias("reward_name"),
        target.cast("decimal(24,4)").alias("target_value"),
        "offer_discount_depth",
    )


def with_contact_details(offers: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Add the cardholder's name, valid contacts and a ``status`` to each offer, without dropping or duplicating rows.

    An offer is not marked ready if the customer has no cardholder record, conflicting records, or a record
    with neither a valid email address nor a valid phone number.
    """
    min_record = F.min(struct(*_CONTACT_COLUMNS))
    max_record = F.max(struct(*_CONTACT_COLUMNS))
    records = cardholders.groupBy("customer_id").agg(
        (min_record == max_record).alias("agree"), min_record.alias("record")
    )
    email, phone = (f"record.{column}" for column in _CONTACT_COLUMNS[2:])
    contacts = records.withColumn(
        "record", when(col("agree"), col("record"))
    ).selectExpr(
        "customer_id",
        "agree",
        "record.customer_name",
        "record.customer_surname",
        f"if({matches_pattern(email, EMAIL_PATTERN)}, {email}, NULL) AS email",
        f"if({matches_pattern(phone, PHONE_PATTERN)}, {phone}, NULL) AS phone",
    )
    status = (
        when(isnull("agree"), "no_holder")
        .when(~col("agree"), "conflicting_holder")
        .when(isnull("email") & isnull("phone"), "no_contact")
        .otherwise(READY)
    )
    offers_with_contacts = lookup_join(offers, contacts, ["customer_id"], "left")
    return offers_with_contacts.select(
        *offers.columns, *contacts.columns[2:], status.alias("status")
    )


def offer_budget(retail: Retail, offers: DataFrame) -> DataFrame:
    """Estimate each list's cost per product group, assuming every offer is redeemed once at its average value.

    The average value is the reward's mean list value across the customer's receipts that contain it.
    """
    offers = materialize(offers)
    average_values = (
        _get_reward_lines(get_eligible_lines(retail), offers)
        .groupBy(*_REWARD_KEYS, "group_id", "transaction_id")
        .agg(F.sum("sku_summ").alias("value"))
        .groupBy(*_REWARD_KEYS, "group_id")
        .agg(expr("coalesce(try_divide(double(sum(value)), count(value)), 0) AS value"))
    )
    budget = (
        offers.join(average_values, _REWARD_KEYS)
        .groupBy("offer", "group_id")
        .agg(
            count("*").alias("offers"),
            count_distinct("customer_id").alias("customers"),
            F.sum("value").alias("list_value"),
            expr("sum(value * offer_discount_depth / 100) AS discount_cost"),
        )
    )
    return with_group_name(budget, retail).select(
        "offer", "group_id", "group_name", *budget.columns[2:]
    )


def backtest(
    retail: Retail, settings: RetailSettings, replay_time: datetime, end_date: date
) -> DataFrame:
    """Build the campaign's offers as of ``replay_time`` and measure purchases of their rewards through ``end_date``.

    The offers use no receipts after the replay date. Since they were never sent, ``discount_cost`` is what they
    would have cost on purchases that happened anyway. Each offer list is evaluated independently.
    """
    if end_date < replay_time.date():
        raise ValueError("the last measured day must not be before the replay")
    transaction_date = col("transaction_date")
    lines = get_eligible_lines(retail)
    in_snapshot = transaction_date <= replay_time.date()
    snapshot = retail.using(
        purchases=retail.purchases.filter(in_snapshot),
        counted_lines=lines.filter(in_snapshot),
    )
    offers = materialize(
        build_campaign_offers(snapshot, replace(settings, analysis_time=replay_time))
    )
    reward_sales = (
        _get_reward_lines(
            lines.filter(~in_snapshot & (transaction_date <= end_date)), offers
        )
        .groupBy(*_REWARD_KEYS, "transaction_id")
        .agg(
            expr("count_if(sku_discount > 0) = 0 AS at_full_price"),
            expr("sum(sku_summ_paid - purchase_price * sku_amount) AS margin"),
            expr("sum(sku_summ) AS value"),
        )
        .groupBy(*_REWARD_KEYS)
        .agg(
            expr("count(*) AS receipts"),
            expr("count_if(at_full_price) AS at_full_price"),
            expr("sum(margin) AS margin"),
            expr("sum(value) AS value"),
        )
    )
    return offers.join(reward_sales, _REWARD_KEYS, "left").selectExpr(
        *offers.drop("is_product", "reward_name").columns,
        "coalesce(receipts, 0) AS later_receipts",
        "coalesce(at_full_price, 0) AS full_price_receipts",
        "coalesce(margin, 0) AS later_margin",
        "coalesce(double(value) * offer_discount_depth / 100, 0) AS discount_cost",
    )


def resolve_conflicts(retail: Retail, offers: DataFrame) -> DataFrame:
    """Add each offer's ``group_id``, the ``chosen_offer`` for its customer and group, and an ``is_withdrawn`` flag.

    When a customer is offered different discounts on one group, the list with the largest is chosen, with ties
    broken by list name. Identical discounts do not conflict. Each window partition has at most one group's products.
    """
    product_groups = retail.products.selectExpr(
        "true AS is_product", "sku_id AS reward_id", "group_id"
    )
    offers_with_groups = lookup_join(
        offers, product_groups, ["is_product", "reward_id"], "left"
    )
    discount_depth = col("offer_discount_depth")
    window = Window.partitionBy(*CUSTOMER_GROUP)
    return (
        offers_with_groups.withColumn("group_id", coalesce("group_id", "reward_id"))
        .withColumn(
            "is_contested",
            F.min(discount_depth).over(window) < F.max(discount_depth).over(window),
        )
        .withColumn(
            "chosen_offer",
            F.min(struct(-discount_depth, "offer")).over(window)["offer"],
        )
        .withColumn("is_withdrawn", expr("is_contested AND offer != chosen_offer"))
    )


def summarize_conflicts(retail: Retail, resolved_offers: DataFrame) -> DataFrame:
    """Return one summary row per customer and group where ``resolve_conflicts`` found a conflict."""
    summary = (
        resolved_offers.filter("is_contested")
        .groupBy(*CUSTOMER_GROUP)
        .agg(
            expr("count(DISTINCT offer) AS lists"),
            expr("min(offer_discount_depth) AS lowest_depth"),
            expr("max(offer_discount_depth) AS chosen_depth"),
            expr("min(chosen_offer) AS chosen_offer"),
            expr("count_if(NOT is_withdrawn) AS kept_rows"),
            expr("count_if(is_withdrawn) AS withdrawn_rows"),
        )
    )
    return with_group_name(summary, retail).select(
        *CUSTOMER_GROUP, "group_name", *summary.columns[2:]
    )


def _get_reward_lines(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the lines whose group or product is offered to their customer. A line matching both appears twice."""
    rewards = expr("stack(2, false, group_id, true, sku_id) AS (is_product, reward_id)")
    return lookup_join(
        lines.select("*", rewards),
        offers.select(*_REWARD_KEYS).distinct(),
        _REWARD_KEYS,
        "semi",
    )
