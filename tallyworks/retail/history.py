"""Purchase history: cost and revenue per receipt and product group."""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    pmod,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from tallyworks.operators.hot_keys import clustered_join, detect_hot_keys
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sizing import (
    has_small_input,
    repartition_by_size,
    estimate_num_partitions,
)
from tallyworks.retail.catalog import build_assortment
from tallyworks.retail.cleaning import Retail

MONEY_TYPE = "decimal(28,4)"
MARGIN_PLACES = 8

CUSTOMER_GROUP = ("customer_id", "group_id")
RECEIPT_GROUP = ("customer_id", "transaction_id", "transaction_date", "group_id")
DAY_PARTITION_KEYS = ("customer_id", "transaction_date", "salt")
HISTORY_COLUMNS = (*RECEIPT_GROUP, "group_cost", "group_summ", "group_sum_paid")
# Purchase columns that are joined onto each receipt line.
PURCHASE_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "store_id")
# The column that holds each row's distinct SKUs in an itemized history.
SKUS = "sku_ids"


def price_lines(lines: DataFrame, purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Join receipt lines to ``purchases``, then to ``prices`` on store and SKU, dropping unmatched lines."""
    receipts = purchases.select(*PURCHASE_COLUMNS)
    return lookup_join(
        lookup_join(lines, receipts, ["transaction_id"]), prices, ["store_id", "sku_id"]
    )


def get_eligible_lines(retail: Retail) -> DataFrame:
    """Return the receipt lines eligible for the history, enriched with their purchase, price and group."""
    if "counted_lines" in retail.stored:
        return retail.stored["counted_lines"]
    return price_lines(
        retail.lines, retail.purchases, build_assortment(retail).drop("retail_price")
    )


def with_materialized_lines(retail: Retail) -> Retail:
    """Return a copy of ``retail`` with purchases and eligible lines materialized, for jobs that reuse them."""
    retail = retail.storing("purchases", retail.purchases)
    return retail.storing("counted_lines", get_eligible_lines(retail))


def repartition_by_customer_day(df: DataFrame) -> DataFrame:
    """Repartition by customer, day and a ``salt`` that is the same for all rows of a receipt.

    More salts spread a skewed day across more tasks but leave more rows for the next step; the square
    root of the shuffle partition count balances the two.
    """
    num_salts = isqrt(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return repartition_by_size(
        df.withColumn("salt", pmod(xxhash64("transaction_id"), num_salts)),
        *DAY_PARTITION_KEYS,
    )


def summarize_lines(
    lines: DataFrame, *extra_keys: str, itemized: bool = False
) -> DataFrame:
    """Aggregate priced ``lines`` into one history row per receipt and group.

    Besides the three sums, each row has a discount flag and the minimum discount rate, so group
    metrics never rescan the lines. The rate is a decimal with scale 20, which is enough to round
    any discount to a multiple of five percent exactly. ``itemized`` adds the ``SKUS`` column.
    """
    discount = col("sku_discount")
    list_value = col("sku_summ")
    return lines.groupBy(*RECEIPT_GROUP, *extra_keys).agg(
        F.sum(col("purchase_price") * col("sku_amount")).alias("group_cost"),
        F.sum(list_value).alias("group_summ"),
        F.sum("sku_summ_paid").alias("group_sum_paid"),
        bool_or(discount > 0).alias("discounted"),
        F.min(when(discount > 0, try_divide(discount, list_value))).alias(
            "min_discount"
        ),
        *([sort_array(collect_set("sku_id")).alias(SKUS)] if itemized else []),
    )


def summarize_sales(
    sales: DataFrame,
    prices: DataFrame,
    receipt_stores: DataFrame,
    itemized: bool = False,
) -> DataFrame:
    """Price and aggregate lines that already have ``PURCHASE_COLUMNS``.

    ``receipt_stores`` has the form of ``Retail.receipt_stores``. The price join is partitioned by store, with
    hot stores salted by receipt. This co-locates each receipt's lines, so they are aggregated without another
    shuffle. The optimization does not apply if a transaction ID appears in more than one store.
    """
    join_keys = ["store_id", "sku_id"]
    prices = prices.select(*join_keys, "group_id", "purchase_price")
    if has_small_input(sales) or _has_cross_store_duplicate_ids(receipt_stores):
        return summarize_lines(lookup_join(sales, prices, join_keys), itemized=itemized)
    hot_stores = detect_hot_keys(
        receipt_stores, "store_id", estimate_num_partitions(sales)
    )
    priced_lines = clustered_join(
        sales,
        prices,
        join_keys,
        hot_stores,
        spread_by="transaction_id",
        part="store_part",
    )
    return summarize_lines(
        priced_lines, "store_id", "store_part", itemized=itemized
    ).drop("store_id", "store_part")


def merge_history(parts: DataFrame) -> DataFrame:
    """Merge partial history rows computed from different lines of the same receipt."""
    return parts.groupBy(*RECEIPT_GROUP).agg(
        F.sum("group_cost").alias("group_cost"),
        F.sum("group_summ").cast(MONEY_TYPE).alias("group_summ"),
        F.sum("group_sum_paid").cast(MONEY_TYPE).alias("group_sum_paid"),
        bool_or("discounted").alias("discounted"),
        F.min("min_discount").alias("min_discount"),
    )


def purchase_history(retail: Retail, itemized: bool = False) -> DataFrame:
    """Build the history of all purchases, with no analysis date cutoff."""
    if "counted_lines" in retail.stored:
        return summarize_lines(get_eligible_lines(retail), itemized=itemized)
    return summarize_purchases(retail, itemized)


def summarize_purchases(retail: Retail, itemized: bool = False) -> DataFrame:
    """Build the history for ``retail.purchases`` only, ignoring any materialized eligible lines."""
    sales = retail.lines.join(
        retail.purchases.select(*PURCHASE_COLUMNS), "transaction_id"
    )
    sales = sales.select(
        *PURCHASE_COLUMNS, *retail.lines.drop("transaction_id").columns
    )
    return summarize_sales(
        sales, build_assortment(retail), retail.receipt_stores, itemized
    )


def with_sku_receipts(retail: Retail, products: DataFrame) -> DataFrame:
    """Add ``sku_receipts``, the receipt count per customer, group and SKU, to the distinct rows of ``products``.

    Rows with no matching purchase are dropped. A stored itemized ``history``, if any, avoids rescanning the lines.
    """
    join_keys = [*CUSTOMER_GROUP, "sku_id"]
    history = retail.stored.get("history")
    if history is None or SKUS not in history.columns:
        grouped = lookup_join(get_eligible_lines(retail), products, join_keys).groupBy(
            *products.columns
        )
        return grouped.agg(count_distinct("transaction_id").alias("sku_receipts"))
    grouped = history.select(*CUSTOMER_GROUP, explode(SKUS).alias("sku_id")).groupBy(
        *join_keys
    )
    return products.join(
        grouped.agg(count("*").alias("sku_receipts")), join_keys
    ).distinct()


def get_partitioned_history(retail: Retail) -> DataFrame:
    """Build the history partitioned with ``repartition_by_customer_day``, saving a shuffle in the group metrics."""
    return summarize_lines(
        repartition_by_customer_day(get_eligible_lines(retail)), "salt"
    )


def margin() -> Column:
    """Return a history row's margin. Reducing the cost's precision preserves its scale in the subtraction."""
    return col("group_sum_paid") - col("group_cost").cast(
        f"decimal(37,{MARGIN_PLACES})"
    )


def purchase_periods(history: DataFrame) -> DataFrame:
    """Compute the purchase date range, frequency and minimum discount, if any, per customer and group."""
    return merge_periods(
        history.select(
            *CUSTOMER_GROUP,
            col("transaction_date").alias("first_group_purchase_date"),
            col("transaction_date").alias("last_group_purchase_date"),
            lit(1).alias("group_purchase"),
            "min_discount",
        )
    )


def merge_periods(parts: DataFrame) -> DataFrame:
    """Merge partial purchase periods computed from disjoint sets of receipts."""
    first_date = F.min("first_group_purchase_date")
    last_date = F.max("last_group_purchase_date")
    purchase_count = F.sum("group_purchase")
    min_discount = F.min("min_discount")
    return parts.groupBy(*CUSTOMER_GROUP).agg(
        first_date.alias("first_group_purchase_date"),
        last_date.alias("last_group_purchase_date"),
        purchase_count.alias("group_purchase"),
        ((datediff(last_date, first_date) + 1) / purchase_count).alias(
            "group_frequency"
        ),
        coalesce(min_discount.cast("double"), lit(0.0)).alias("group_min_discount"),
        min_discount.alias("min_discount"),
    )


def approx_group_reach(history: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate each group's distinct customer count per month, per year and overall.

    Monthly HyperLogLog sketches are merged into the longer periods, so the history is read once.
    The standard error is about ``1.04 / sqrt(2 ** sketch_bits)``.
    """
    month = col("transaction_date").cast("string").substr(1, 7)
    monthly_sketches = history.groupBy("group_id", month.alias("month")).agg(
        count("*").alias("purchases"),
        hll_sketch_agg(xxhash64("customer_id"), sketch_bits).alias("customers"),
    )
    periods = array("month", col("month").substr(1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("group_id", "period")
        .agg(
            F.sum("purchases").alias("purchases"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )


def _has_cross_store_duplicate_ids(receipts: DataFrame) -> bool:
    receipt_stores = repartition_by_size(
        receipts.select("transaction_id", "store_id").dropna(), "transaction_id"
    )
    previous_store = lag("store_id").over(
        Window.partitionBy("transaction_id").orderBy("store_id")
    )
    return (
        receipt_stores.withColumn("previous", previous_store)
        .filter("previous != store_id")
        .count()
        > 0
    )
