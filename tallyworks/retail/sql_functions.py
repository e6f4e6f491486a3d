"""Parameterized Spark SQL table functions for the group metrics and the four offers.

Everything independent of the arguments is precomputed by ``build_offer_marts``. The functions only filter and rank
those marts, and Spark inlines each call with its arguments as constants, so a call is planned like any other query.
Arguments may be passed by position or by name. Shares and factors are exact to six decimal places.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, greatest, lit

from tallyworks.functions.exact import to_minor_units
from tallyworks.functions.parsing import AMOUNT_PLACES
from tallyworks.operators.joins import lookup_join
from tallyworks.retail import customers, offers
from tallyworks.retail.catalog import build_assortment, with_group_name
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.groups import MAX_MARGIN_AMOUNT
from tallyworks.retail.history import (
    CUSTOMER_GROUP,
    MARGIN_PLACES,
    RECEIPT_GROUP,
    margin,
    with_sku_receipts,
)
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import TableReader

MARTS = ("offer_purchases", "offer_margins", "offer_groups", "offer_products")

_GROUP_METRICS = f"""(margin_mode STRING DEFAULT 'days', margin_amount INT DEFAULT 1000)
RETURNS TABLE RETURN
WITH counted AS (
    SELECT customer_id, group_id, margin
    FROM {{offer_margins}}
    WHERE margin_mode = 'days' AND days_ago BETWEEN 0 AND margin_amount
    UNION ALL
    SELECT customer_id, group_id, margin
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, group_id ORDER BY transaction_date DESC, transaction_id DESC
        ) AS recency
        FROM {{offer_margins}}
    )
    WHERE margin_mode = 'receipts' AND recency <= margin_amount
), margins AS (
    SELECT customer_id, group_id, sum(margin) AS margin FROM counted GROUP BY customer_id, group_id
)
SELECT customer_id, group_id, group_affinity_index, group_churn_rate, group_stability_index,
    coalesce(margin, 0) AS group_margin, group_discount_share, group_minimum_discount, group_average_discount
FROM {{offer_groups}} LEFT JOIN margins USING (customer_id, group_id)
WHERE if(
    margin_mode IN ('days', 'receipts') AND margin_amount BETWEEN 0 AND {MAX_MARGIN_AMOUNT},
    margin_amount > 0,
    raise_error('a margin covers 0 to {MAX_MARGIN_AMOUNT} days or receipts')
)"""

# Parameters and query fragment shared by both average-check offers. The fragment follows the ``measured`` CTE.
_AVERAGE_CHECK_TERMS = "factor DECIMAL(18, 6), max_churn DOUBLE, max_discount_share DOUBLE, margin_share DECIMAL(18, 6)"
_AVERAGE_CHECK_OFFERS = """means AS (
    SELECT customer_id,
        (sum(amount_units) + 50 * count(amount_units)) div nullifzero(100 * count(amount_units)) AS hundredths
    FROM measured
    GROUP BY customer_id
), rewards AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC, group_id) AS place
    FROM {offer_groups}
    WHERE group_churn_rate < max_churn
        AND group_discount_share < max_discount_share
        AND margin_units * bigint(margin_share * 1000000) > nearest_depth * 1E14BD
)
SELECT customer_id,
    CAST(CAST(hundredths * 0.01 AS DECIMAL(16, 2)) * factor AS DECIMAL(20, 4)) AS required_check_measure,
    group_id, group_name, nearest_depth AS offer_discount_depth
FROM rewards JOIN means USING (customer_id)
WHERE place = 1"""

_AVERAGE_CHECK_BY_PERIOD = f"""(first_day DATE, last_day DATE, {_AVERAGE_CHECK_TERMS})
RETURNS TABLE RETURN
WITH measured AS (
    SELECT * FROM {{offer_purchases}} WHERE transaction_date BETWEEN first_day AND last_day
), {_AVERAGE_CHECK_OFFERS}"""

_AVERAGE_CHECK_BY_COUNT = f"""(receipts_per_card INT, {_AVERAGE_CHECK_TERMS})
RETURNS TABLE RETURN
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_card_id ORDER BY transaction_datetime DESC, transaction_id DESC
    ) AS recency
    FROM {{offer_purchases}}
), measured AS (
    SELECT * FROM numbered WHERE recency <= receipts_per_card
), {_AVERAGE_CHECK_OFFERS}"""

_VISIT_FREQUENCY = """(
    starts_at TIMESTAMP_NTZ, ends_at TIMESTAMP_NTZ, added_visits INT,
    max_churn DOUBLE, max_discount_percent DECIMAL(18, 6), margin_percent DECIMAL(18, 6)
)
RETURNS TABLE RETURN
WITH rewards AS (
    SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC) AS place
    FROM {offer_groups}
    WHERE visits > 0
        AND group_churn_rate <= max_churn
        AND group_discount_share < double(max_discount_percent / 100)
        AND lifetime_margin_units * bigint(margin_percent * 1000000) > rounded_up_depth * 1E16BD * known_margins
)
SELECT customer_id, starts_at AS start_date, ends_at AS end_date,
    (2 * visits * datediff(date(ends_at), date(starts_at)) + active_days) div nullifzero(2 * active_days)
        + added_visits AS required_transactions_count,
    group_id, group_name, rounded_up_depth AS offer_discount_depth
FROM rewards
WHERE place = 1"""

_CROSS_SELL = """(
    max_groups INT DEFAULT 1000, max_churn DOUBLE DEFAULT 0.5, max_stability DOUBLE DEFAULT 0.5,
    margin_percent DECIMAL(18, 6) DEFAULT 500, max_sku_share DOUBLE DEFAULT 1
)
RETURNS TABLE RETURN
WITH favourites AS (
    SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC, group_id) AS place
    FROM {offer_products}
    WHERE group_churn_rate <= max_churn AND group_stability_index < max_stability
)
SELECT customer_id, sku_id, sku_name, rounded_up_depth AS offer_discount_depth
FROM favourites
WHERE place <= max_groups
    AND sku_share <= max_sku_share
    AND price_units > 0
    AND markup_units * bigint(margin_percent * 1000000) >= rounded_up_depth * price_units * 1000000"""

FUNCTIONS = {
    "group_metrics": _GROUP_METRICS,
    "offer_average_check_by_period": _AVERAGE_CHECK_BY_PERIOD,
    "offer_average_check_by_count": _AVERAGE_CHECK_BY_COUNT,
    "offer_visit_frequency": _VISIT_FREQUENCY,
    "offer_cross_sell": _CROSS_SELL,
}


def build_offer_marts(
    retail: Retail, history: DataFrame, groups: DataFrame, analysis_time: datetime
) -> dict[str, DataFrame]:
    """Build the ``MARTS``. Amounts are stored as integer minor units so that the functions compare them exactly."""
    purchases = retail.purchases.withColumn(
        "amount_units", to_minor_units(col("transaction_summ"), AMOUNT_PLACES)
    )
    days_ago = datediff(lit(analysis_time.date()), "transaction_date")
    margins = history.select(
        *RECEIPT_GROUP, days_ago.alias("days_ago"), margin().alias("margin")
    )
    visits = customers.customer_metrics(retail, analysis_time)
    visits = visits.selectExpr("customer_id", "purchases AS visits", "active_days")
    offer_groups = groups.withColumns(
        {
            "nearest_depth": offers.round_discount_to_nearest().cast("long"),
            "rounded_up_depth": offers.round_discount_up().cast("long"),
            "margin_units": to_minor_units(
                greatest("group_margin", lit(0)), MARGIN_PLACES
            ),
            "lifetime_margin_units": to_minor_units(
                greatest("lifetime_margin", lit(0)), MARGIN_PLACES
            ),
        }
    )
    enriched_groups = with_group_name(
        lookup_join(offer_groups, visits, ["customer_id"], "left"), retail
    )
    products = _products(retail.using(history=history), offer_groups, analysis_time)
    marts = (
        purchases.drop("transaction_summ", "store_id"),
        margins,
        enriched_groups,
        products,
    )
    return dict(zip(MARTS, marts, strict=True))


def register_functions(
    spark: SparkSession, read_mart: TableReader, prefix: str = ""
) -> None:
    """Register the ``FUNCTIONS`` and mart views in the session. All calls see the marts as of registration."""
    views = {mart: prefix + mart for mart in MARTS}
    for mart, view in views.items():
        read_mart(mart).createOrReplaceTempView(view)
    for name, definition in FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}{definition.format(**views)}"
        )


@contextmanager
def private_functions(spark: SparkSession, read_mart: TableReader) -> Iterator[str]:
    """Register the functions and views under a unique prefix, yield the prefix, and drop them on exit."""
    prefix = f"job_{uuid4().hex}_"
    try:
        register_functions(spark, read_mart, prefix)
        yield prefix
    finally:
        for name in FUNCTIONS:
            spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {prefix}{name}")
        for mart in MARTS:
            spark.catalog.dropTempView(prefix + mart)


def _products(
    retail: Retail, offer_groups: DataFrame, analysis_time: datetime
) -> DataFrame:
    """Return the highest-markup products at each customer's primary store, per group they bought at a discount."""
    primary_stores = customers.primary_store(
        customers.purchases_through(retail, analysis_time.date())
    )
    metric_columns = [
        "group_affinity_index",
        "group_churn_rate",
        "group_stability_index",
        "rounded_up_depth",
    ]
    discounted = offer_groups.dropna(subset="min_discount").select(
        *CUSTOMER_GROUP, *metric_columns, "group_purchase"
    )
    store_groups = discounted.join(
        primary_stores.selectExpr("customer_id", "primary_store AS store_id"),
        "customer_id",
    )
    products = materialize(
        lookup_join(
            store_groups,
            offers.get_highest_markup_products(build_assortment(retail)),
            ["store_id", "group_id"],
        )
    )
    join_keys = [*CUSTOMER_GROUP, "sku_id"]
    receipts = with_sku_receipts(retail, products.select(*join_keys))
    enriched_products = lookup_join(
        products.join(receipts, join_keys, "left"),
        retail.products.select("sku_id", "sku_name"),
        ["sku_id"],
    )
    return enriched_products.select(
        *CUSTOMER_GROUP,
        *metric_columns,
        "sku_id",
        "sku_name",
        (col("sku_receipts") / col("group_purchase")).alias("sku_share"),
        to_minor_units(col("retail_price"), AMOUNT_PLACES).alias("price_units"),
        to_minor_units(
            col("retail_price") - col("purchase_price"), AMOUNT_PLACES
        ).alias("markup_units"),
    )
