"""Top-N rows and medians per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, pmod, row_number, xxhash64

_RANK = "_place"
_SALT = "_salt"
_NUM_SALTS = 1024


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked by ``order_by`` and optionally including ties.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit map-side, before the shuffle.
    Above it, groups are salted and the limit is first applied within each salt bucket.
    """
    map_side_limit = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    rank = F.rank() if keep_ties else row_number()

    def limit_per_group(
        input_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        ranked = input_df.withColumn(
            _RANK, rank.over(Window.partitionBy(*partition_keys).orderBy(*order_by))
        )
        return ranked.filter(col(_RANK) <= count).drop(_RANK)

    if count > map_side_limit:
        salted = df.withColumn(_SALT, pmod(xxhash64(*df.columns), _NUM_SALTS))
        df = limit_per_group(salted, [*keys, _SALT]).drop(_SALT)
    return limit_per_group(df, keys)


def exact_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Compute the exact median per key of a column with bounded cardinality, such as seconds of a day.

    Rows are pre-aggregated into counts per key and value, so a key's task processes each value once.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(key, value_col)
        .agg(F.count("*").alias("rows"))
    )
    window = Window.partitionBy(key)
    window_counts = {
        "last": F.sum("rows").over(window.orderBy(value_col)),
        "total": F.sum("rows").over(window),
    }
    median_rows = counts.withColumns(window_counts).filter(
        "2 * (last - rows) <= total AND total <= 2 * last"
    )
    return median_rows.groupBy(key).agg(avg(value_col).alias(output_col))
