"""Market basket analysis: products that are bought together.

A basket is the set of catalogued SKUs on one receipt, so its size is bounded by the catalogue and
not by the number of lines. Baskets of all sizes are included, without a self-join on receipt lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    when,
)

from tallyworks.operators.joins import lookup_join
from tallyworks.retail.cleaning import Retail
from tallyworks.sources.scratch import materialize, materialize_with_metrics

# Pair generation is distributed across tasks in chunks of this many ``sku_a`` values per basket.
_CHUNK_SIZE = 256
# Membership in the largest baskets is tracked in a bitmask that must fit in one long.
_MAX_BITS = 63


def basket_pairs(retail: Retail, min_baskets: int) -> DataFrame:
    """Return the SKU pairs that co-occur on at least ``min_baskets`` receipts, with their lift.

    SKUs below that threshold are pruned first. A qualifying pair must also appear in a basket other
    than the ``min_baskets - 1`` largest, so those baskets need not be exploded into pairs. Instead,
    a bitmask per SKU records which of them contain it.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    baskets, metrics = materialize_with_metrics(
        _distinct_baskets(retail, min_baskets), receipts=F.sum("copies")
    )
    baskets = baskets.withColumn(
        "bit", _largest_basket_bitmask(baskets, min(min_baskets - 1, _MAX_BITS))
    )
    sku_stats = (
        baskets.select(explode("skus").alias("sku"), "copies", "bit")
        .groupBy("sku")
        .sum("copies", "bit")
    )

    pairs = _count_co_occurrences(baskets.filter(col("bit") == 0))
    for side in "ab":
        pairs = lookup_join(
            pairs,
            sku_stats.toDF(f"sku_{side}", f"baskets_{side}", f"bits_{side}"),
            [f"sku_{side}"],
        )
    lift = (
        expr("double(together)")
        * lit(metrics["receipts"])
        / expr("double(baskets_a) * baskets_b")
    )
    return (
        pairs.withColumn("together", expr("together + bit_count(bits_a & bits_b)"))
        .filter(col("together") >= min_baskets)
        .select(
            "sku_a", "sku_b", "together", "baskets_a", "baskets_b", lift.alias("lift")
        )
    )


def _distinct_baskets(retail: Retail, min_baskets: int) -> DataFrame:
    """Return one row per distinct basket: an ID, its sorted frequent ``skus`` and its receipt count (``copies``)."""
    lines = retail.lines.select("transaction_id", "sku_id").dropna()
    items = materialize(
        lookup_join(lines, retail.products, ["sku_id"], "semi").distinct()
    )
    frequency_flags = items.groupBy("sku_id").agg(
        (count("*") >= min_baskets).alias("is_frequent")
    )
    return (
        lookup_join(items, materialize(frequency_flags), ["sku_id"])
        .groupBy("transaction_id")
        .agg(
            sort_array(collect_list(when(col("is_frequent"), col("sku_id")))).alias(
                "skus"
            )
        )
        .groupBy("skus")
        .agg(count("*").alias("copies"))
        .withColumn("basket", monotonically_increasing_id())
    )


def _largest_basket_bitmask(baskets: DataFrame, num_baskets: int) -> Column:
    """Assign a unique bit to each of the ``num_baskets`` largest baskets that occur once, and 0 to the rest."""
    largest = (
        baskets.filter(col("copies") == 1)
        .orderBy(F.size("skus").desc())
        .select("basket")
        .take(num_baskets)
    )
    bitmask = lit(0)
    for position, row in enumerate(largest):
        bitmask = when(col("basket") == row.basket, 1 << position).otherwise(bitmask)
    return bitmask


def _count_co_occurrences(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each SKU pair.

    Only large baskets are repartitioned, to spread their chunks across tasks. Pairs are aggregated
    map-side, so each task shuffles at most one count per SKU pair.
    """
    size = F.size("skus")
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        baskets.filter(size > _CHUNK_SIZE)
        .withColumn("start", explode(sequence(lit(1), size - 1, lit(_CHUNK_SIZE))))
        .select(F.slice("skus", col("start"), size).alias("skus"), "copies")
        .repartition(num_partitions, "skus")
    )
    return (
        baskets.filter(size.between(2, _CHUNK_SIZE))
        .select("skus", "copies")
        .union(chunks)
        .select(
            "*", posexplode(F.slice("skus", 1, _CHUNK_SIZE)).alias("index", "sku_a")
        )
        .select(
            "sku_a",
            explode(F.slice("skus", col("index") + 2, size)).alias("sku_b"),
            "copies",
        )
        .groupBy("sku_a", "sku_b")
        .agg(F.sum("copies").alias("together"))
    )
