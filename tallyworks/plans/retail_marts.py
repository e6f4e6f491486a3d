"""Build and update the purchase history, purchase periods and group metrics marts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyworks.operators.joins import build_range_filter
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.groups import MarginWindow, group_metrics
from tallyworks.retail.history import (
    CUSTOMER_GROUP,
    MONEY_TYPE,
    PURCHASE_COLUMNS,
    SKUS,
    merge_periods,
    purchase_history,
    purchase_periods,
    summarize_purchases,
)
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Commit, Store

HISTORY = "purchase_history"
PERIODS = "purchase_periods"
GROUPS = "groups"


def write_marts(
    commit: Commit,
    retail: Retail,
    analysis_date: date,
    window: MarginWindow = MarginWindow(),
    itemized: bool = False,
) -> None:
    """Write the history mart, then derive the periods and groups marts from the written table.

    An ``itemized`` history also supports cross-selling; see ``history.with_sku_receipts``.
    """
    history = commit.replace(
        HISTORY, purchase_history(retail, itemized), span="transaction_date"
    )
    commit.replace(PERIODS, purchase_periods(history), keys=CUSTOMER_GROUP)
    commit.replace(GROUPS, group_metrics(history, analysis_date, window))


def refresh_marts(
    store: Store,
    retail: Retail,
    analysis_date: date,
    window: MarginWindow = MarginWindow(),
) -> None:
    """Rebuild all three marts. The previous versions stay readable until the commit completes."""
    with store.commit() as commit:
        write_marts(commit, retail, analysis_date, window)


def merge_delivery(store: Store, delivery: Retail) -> DataFrame:
    """Merge new and late-arriving receipts into the history and periods marts.

    Each receipt must arrive with all its line items. Receipts already in the history are skipped, so the merge
    is idempotent. Only new history rows and the affected periods are written, and those periods are returned.
    """
    new_history = (
        _build_incremental_history(store.read(HISTORY), delivery)
        if HISTORY in store
        else purchase_history(delivery)
    )
    with store.commit() as commit:
        appended_df = commit.append(HISTORY, new_history, span="transaction_date")
        return commit.accumulate(
            PERIODS, purchase_periods(appended_df), CUSTOMER_GROUP, merge_periods
        )


def refresh_groups(
    store: Store, analysis_date: date, window: MarginWindow = MarginWindow()
) -> None:
    """Rebuild the groups mart from the stored history after the deliveries have been merged.

    Every customer's churn and margin depend on the analysis date, so this mart always needs a full refresh.
    """
    with store.commit() as commit:
        commit.replace(
            GROUPS, group_metrics(store.read(HISTORY), analysis_date, window)
        )


def compute_control_totals(store: Store) -> DataFrame:
    """Return totals per product group from each of the three marts for reconciliation."""
    history_totals = (
        store.read(HISTORY)
        .groupBy("group_id")
        .agg(count("*").alias("history_rows"), _paid_total())
    )
    period_totals = (
        store.read(PERIODS)
        .groupBy("group_id")
        .agg(
            count("*").alias("customers"),
            F.sum("group_purchase").alias("purchases"),
            F.min("first_group_purchase_date").alias("first_date"),
            F.max("last_group_purchase_date").alias("last_date"),
        )
    )
    margin_totals = (
        store.read(GROUPS)
        .groupBy("group_id")
        .agg(F.sum("group_margin").alias("margin_total"))
    )
    return history_totals.join(period_totals, "group_id", "full").join(
        margin_totals, "group_id", "full"
    )


def get_periods_with_revenue(store: Store) -> DataFrame:
    """Return the stored periods with the total paid per customer and group in the stored history."""
    revenue = store.read(HISTORY).groupBy(*CUSTOMER_GROUP).agg(_paid_total())
    return (
        store.read(PERIODS)
        .drop("min_discount")
        .join(revenue, [*CUSTOMER_GROUP], "left")
    )


def _build_incremental_history(
    existing_history: DataFrame, delivery: Retail
) -> DataFrame:
    """Build history rows for a delivery's new receipts. Existing receipts are filtered out before pricing."""
    purchases = materialize(delivery.purchases.select(*PURCHASE_COLUMNS))
    existing_ids = (
        existing_history.filter(build_range_filter(purchases, "transaction_date"))
        .select("transaction_id")
        .distinct()
    )
    filtered_delivery = delivery.storing(
        "purchases", purchases.join(existing_ids, "transaction_id", "anti")
    )
    return summarize_purchases(
        filtered_delivery, itemized=SKUS in existing_history.columns
    )


def _paid_total() -> Column:
    return F.sum("group_sum_paid").cast(MONEY_TYPE).alias("paid_total")
