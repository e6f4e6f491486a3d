"""Estimate each customer's minimum effective discount.

A customer may have used their smallest discount by chance, so the model looks for discount depths
at which they buy significantly more than expected:

1. Other customers' purchases in the same product group and store estimate how often each depth is
   offered, which gives the customer's expected line count at that depth.
2. The observed-to-expected ratio, shrunk by a gamma prior fitted on all customers, gives a rate per
   depth. The customer's preference is the rate at that depth divided by the rate at full price.
3. Other customers also respond to discounts, so the least responsive ones define the baseline. ``lift``
   is preference divided by baseline, and a depth is effective if its lift is significantly above 1.

The estimates are based on observational data, not a controlled experiment.
"""

from collections.abc import Mapping
from datetime import date
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    log,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tallyworks.models.parameters import create_parameter_table
from tallyworks.operators.joins import lookup_join
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize, materialize_with_metrics
from tallyworks.sources.store import Store

MODEL_TABLE = "discount_response_model"
QUALITY_TABLE = "discount_response_quality"
RESPONSES_TABLE = "discount_responses"

# Inclusive upper bounds of the discount buckets, in percent.
DISCOUNT_DEPTHS = (0, 5, 10, 15, 20, 30, 50, 100)
# Minimum fraction of customers assumed not to respond at each discount depth.
NON_RESPONDER_FRACTION = 0.25

# Weight, in lines, of the chain-wide depth distribution when smoothing each (store, product group) pair.
_CHAIN_LINES = 20
_MIN_PRIOR_VARIANCE = 1e-4
_COUNT_COLUMNS = (
    "observed",
    "expected",
    "observed_at_full_price",
    "expected_at_full_price",
)


class FittedPrior(NamedTuple):
    """Prior strength (in lines) and baseline non-responder preference, keyed by discount depth."""

    strength: Mapping[int, float]
    baseline: Mapping[int, float]


def train(
    store: Store, lines: DataFrame, test_after: date, confidence: float = 0.95
) -> DataFrame:
    """Save and return each customer's ``effective_discount``, which is null if no depth is effective.

    The result uses all priced ``lines``. For the saved quality report, the model is refitted
    with the lines after ``test_after`` held out, then evaluated on that holdout set.
    """
    line_counts = materialize(_compute_line_counts(lines, test_after))
    total_counts = line_counts.groupBy("customer_id", "depth").agg(
        *_sums(*_COUNT_COLUMNS)
    )
    train_counts = line_counts.filter("NOT held_out")
    test_counts = line_counts.filter("held_out")
    prior, train_prior = run_concurrently(
        store.spark,
        [lambda: _fit_prior(total_counts), lambda: _fit_prior(train_counts)],
    )
    model_params = [
        {"depth": d, "strength": prior.strength[d], "baseline": prior.baseline[d]}
        for d in sorted(prior.strength)
    ]
    with store.commit() as commit:
        commit.replace_all(
            {
                MODEL_TABLE: create_parameter_table(
                    store.spark,
                    model_params,
                    "depth int, strength double, baseline double",
                ),
                RESPONSES_TABLE: _estimate_responses(total_counts, prior, confidence),
                QUALITY_TABLE: _evaluate_lift(
                    _estimate_responses(train_counts, train_prior, confidence),
                    test_counts,
                ),
            }
        )
    return store.read(RESPONSES_TABLE)


def _sums(*columns: str) -> list[Column]:
    return [expr(f"sum({column}) AS {column}") for column in columns]


def _compute_line_counts(lines: DataFrame, test_after: date) -> DataFrame:
    """Compute ``observed`` and peer-based ``expected`` line counts per customer, period and depth."""
    buckets = {
        f"at_{high}": f"percent > {low} AND percent <= {high}"
        for low, high in pairwise((-1, *DISCOUNT_DEPTHS))
    }
    counts, chain_shares = materialize_with_metrics(
        lines.filter("sku_discount IS NOT NULL AND sku_summ > 0")
        .withColumn(
            "percent", expr("least(round(100 * double(sku_discount) / sku_summ), 100)")
        )
        .withColumn("held_out", col("transaction_date") > test_after)
        .groupBy("customer_id", "store_id", "group_id", "held_out")
        .agg(
            count("*").alias("lines"),
            *(
                expr(f"count_if({predicate}) AS {bucket}")
                for bucket, predicate in buckets.items()
            ),
        ),
        **{
            bucket: expr(f"coalesce(sum({bucket}) / sum(lines), 0)")
            for bucket in buckets
        },
    )

    def build_expected_sql(bucket: str) -> str:
        smoothed_peer_count = (
            f"shelf.{bucket} - {bucket} + double({_CHAIN_LINES * chain_shares[bucket]})"
        )
        return f"sum(lines * ({smoothed_peer_count}) / (shelf.lines - lines + {_CHAIN_LINES}))"

    depth_structs = [
        expr(
            f"""struct({depth} AS depth, sum({bucket}) AS observed, {build_expected_sql(bucket)} AS expected,
            sum(at_0) AS observed_at_full_price, {build_expected_sql("at_0")} AS expected_at_full_price)"""
        )
        for depth, bucket in zip(DISCOUNT_DEPTHS, buckets, strict=True)
    ]
    join_keys = ["store_id", "group_id", "held_out"]
    store_group_totals = counts.groupBy(*join_keys).agg(
        struct(*_sums("lines", *buckets)).alias("shelf")
    )
    return (
        lookup_join(counts, store_group_totals, join_keys)
        .groupBy("customer_id", "held_out")
        .agg(array(*depth_structs).alias("depths"))
        .select("customer_id", "held_out", inline("depths"))
    )


def _fit_prior(line_counts: DataFrame) -> FittedPrior:
    """Fit the prior per depth. Its strength is the inverse of the variance in excess of sampling noise.

    The weights saturate so that high-volume customers count no more than other regular customers.
    """
    variance = try_divide(
        expr("sum((pow(observed - expected, 2) - observed) / pow(expected + 1, 2))"),
        expr("sum(pow(expected / (expected + 1), 2))"),
    )
    strength = dict(
        line_counts.groupBy("depth")
        .agg(1 / greatest(variance, lit(_MIN_PRIOR_VARIANCE)))
        .collect()
    )
    baseline = percentile_approx("preference", NON_RESPONDER_FRACTION)
    return FittedPrior(
        strength,
        dict(
            _with_preference(line_counts, strength)
            .groupBy("depth")
            .agg(baseline)
            .collect()
        ),
    )


def _lookup_by_depth(values: Mapping[int, float]) -> Column:
    depth_map = map_from_arrays(
        lit(list(DISCOUNT_DEPTHS)),
        lit([values.get(depth, 1.0) for depth in DISCOUNT_DEPTHS]),
    )
    return depth_map[col("depth")]


def _with_preference(
    line_counts: DataFrame, strength: Mapping[int, float]
) -> DataFrame:
    """Add the ``preference`` for each depth relative to full price, and the standard error of its logarithm."""
    return line_counts.withColumns(
        {"prior": _lookup_by_depth(strength), "full_prior": lit(strength.get(0, 1.0))}
    ).selectExpr(
        "*",
        "(observed_at_full_price + full_prior) / (expected_at_full_price + full_prior) AS full_price_rate",
        "(observed + prior) / (expected + prior) / full_price_rate AS preference",
        "sqrt(1 / (observed + prior) + 1 / (observed_at_full_price + full_prior)) AS log_error",
    )


def _estimate_responses(
    line_counts: DataFrame, prior: FittedPrior, confidence: float
) -> DataFrame:
    depth = col("depth")
    used_discount = (depth > 0) & (col("observed") > 0)
    is_significant = log("lift") > NormalDist().inv_cdf(confidence) * col("log_error")
    effective_depth = when(used_discount & is_significant, depth)
    return (
        _with_preference(line_counts, prior.strength)
        .withColumn("lift", col("preference") / _lookup_by_depth(prior.baseline))
        .groupBy("customer_id")
        .agg(
            F.sum("observed").alias("lines"),
            F.min(when(used_discount, depth)).alias("smallest_discount_taken"),
            F.min(effective_depth).alias("effective_discount"),
            min_by("lift", effective_depth).alias("lift"),
        )
    )


def _evaluate_lift(responses: DataFrame, test_counts: DataFrame) -> DataFrame:
    """Compute the holdout observed-to-expected ratio at the depths selected by each rule."""
    selected_depths = responses.unpivot(
        "customer_id",
        ["effective_discount", "smallest_discount_taken"],
        "rule",
        "depth",
    )
    return (
        selected_depths.dropna()
        .join(test_counts, ["customer_id", "depth"])
        .groupBy("rule")
        .agg(
            count("*").alias("customers"),
            try_divide(F.sum("observed"), F.sum("expected")).alias("later_lift"),
        )
    )
