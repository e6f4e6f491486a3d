"""Product catalogue lookups: store assortments, prices and group names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyworks.operators.joins import lookup_join
from tallyworks.retail.cleaning import Retail


def get_effective_prices(retail: Retail) -> DataFrame:
    """Deduplicate prices per store and SKU, keeping the highest purchase price, then the highest retail price."""
    price_columns = ["sku_purchase_price", "sku_retail_price"]
    return (
        retail.prices.dropna(subset=price_columns)
        .groupBy(col("transaction_store_id").alias("store_id"), "sku_id")
        .agg(
            F.max("sku_purchase_price").alias("purchase_price"),
            F.max(struct(*price_columns))["sku_retail_price"].alias("retail_price"),
        )
    )


def build_assortment(retail: Retail) -> DataFrame:
    """Return the ``group_id`` and effective prices per store and SKU, excluding SKUs without a group."""
    return lookup_join(
        get_effective_prices(retail),
        retail.products.select("sku_id", "group_id").dropna(),
        ["sku_id"],
    )


def with_group_name(df: DataFrame, retail: Retail) -> DataFrame:
    """Add ``group_name``. If a group's products have conflicting spellings, use the one that sorts first."""
    group_names = retail.products.groupBy("group_id").agg(
        F.min("group_name").alias("group_name")
    )
    return lookup_join(df, group_names, ["group_id"], "left")
