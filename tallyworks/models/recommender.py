"""Cross-sell recommendations for product groups that a customer has not purchased yet.

K-means clusters customers into a few segments (the ``taste`` column) by purchase history. A group's
score is the fraction of the customer's segment that buys it. Feature hashing keeps the centres at a
fixed size, and scores are stored with one row per segment and group, so the model supports any
number of groups.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log1p,
    map_from_arrays,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform_values,
)

from tallyworks.models.parameters import create_parameter_table
from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.sources.scratch import materialize, materialize_with_metrics
from tallyworks.sources.store import Store

MODEL = "recommender_model"
SEGMENTS_TABLE = "recommender_tastes"
QUALITY_TABLE = "recommender_quality"
RECOMMENDATIONS_TABLE = "recommendations"

_DIMENSIONS = 256
# Sentinel segment id for popularity scores across all customers.
_GLOBAL_SEGMENT_ID = -1
# Prior weight, in customers, used to smooth segment scores towards global popularity.
_PRIOR_CUSTOMERS = 20


def train(
    store: Store,
    history: DataFrame,
    cutoff: date,
    top_k: int = 3,
    num_segments: int = 16,
) -> DataFrame:
    """Train on the history through ``cutoff``, and return the ``top_k`` new groups per customer.

    The saved quality report counts hits on purchases after the cutoff, both for the model and
    for a global popularity baseline.
    """
    purchase_counts = materialize(_count_purchases_per_group(history, cutoff))
    purchased_groups = purchase_counts.filter("purchases > 0")
    profiles, stats = materialize_with_metrics(
        _build_customer_profiles(purchased_groups), customers=count("*")
    )
    centres = (
        _fit_centres(profiles, num_segments)
        if stats["customers"]
        else [[0.0] * _DIMENSIONS]
    )
    customers = materialize(
        profiles.select("customer_id", _find_nearest_centre(centres).alias("taste"))
    )
    with store.commit() as commit:
        records = [
            {"taste": segment_id, "centre": centre}
            for segment_id, centre in enumerate(centres)
        ]
        commit.replace(
            SEGMENTS_TABLE,
            create_parameter_table(
                store.spark, records, "taste int, centre array<double>"
            ),
        )
        model = commit.replace(
            MODEL, _rank_groups(purchased_groups, customers, len(centres))
        )
        recommendations = commit.replace(
            RECOMMENDATIONS_TABLE,
            _select_top_new_groups(purchased_groups, customers, model, top_k),
        )
        baseline = _select_top_new_groups(
            purchased_groups,
            customers.withColumn("taste", lit(_GLOBAL_SEGMENT_ID)),
            model,
            top_k,
        )
        holdout = lookup_join(
            purchase_counts.filter("purchases = 0"), customers, ["customer_id"], "semi"
        )
        commit.replace(
            QUALITY_TABLE, _evaluate_hits(holdout, model, recommendations, baseline)
        )
    return recommendations


def recommend(
    store: Store, history: DataFrame, as_of_date: date, top_k: int = 3
) -> DataFrame:
    """Generate recommendations from the saved model using the history through ``as_of_date``."""
    purchased_groups = materialize(
        _count_purchases_per_group(history, as_of_date).filter("purchases > 0")
    )
    centres = [centre for _, centre in sorted(store.read(SEGMENTS_TABLE).collect())]
    customers = _build_customer_profiles(purchased_groups).select(
        "customer_id", _find_nearest_centre(centres).alias("taste")
    )
    return _select_top_new_groups(purchased_groups, customers, store.read(MODEL), top_k)


def _count_purchases_per_group(history: DataFrame, cutoff: date) -> DataFrame:
    """Count purchases per customer and group through the cutoff. Groups first purchased later get 0."""
    is_within_cutoff = col("transaction_date") <= cutoff
    return history.groupBy("customer_id", "group_id").agg(
        count_if(is_within_cutoff).alias("purchases")
    )


def _build_customer_profiles(purchased_groups: DataFrame) -> DataFrame:
    """Build each customer's ``likings``: an L2-normalised sparse vector, as a map from dimension to value."""
    l2_norm = sqrt(F.sum(col("liking") ** 2)).alias("length")
    return (
        purchased_groups.groupBy(
            "customer_id", pmod(F.hash("group_id"), _DIMENSIONS).alias("dimension")
        )
        .agg(log1p(F.sum("purchases")).alias("liking"))
        .groupBy("customer_id")
        .agg(
            map_from_entries(
                sort_array(collect_list(struct("dimension", "liking")))
            ).alias("raw"),
            l2_norm,
        )
        .select(
            "customer_id",
            transform_values("raw", lambda _, affinity: affinity / col("length")).alias(
                "likings"
            ),
        )
    )


def _fit_centres(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    dense_features = expr(
        f"transform(sequence(0, {_DIMENSIONS - 1}), dimension -> coalesce(likings[dimension], 0))"
    )
    vectors = materialize(
        profiles.select(array_to_vector(dense_features).alias("features"))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=0, tol=0.005, solver="row").fit(vectors)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _find_nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centre nearest to the ``likings`` vector."""
    distances = (f"""aggregate(
            map_entries(likings),
            {sum(value * value for value in centre)}D,
            (total, entry) -> total - 2 * entry.value * array({", ".join(f"{value}D" for value in centre)})[entry.key]
        )""" for centre in centres)
    candidates = (
        f"struct({distance} AS distance, {segment_id} AS taste)"
        for segment_id, distance in enumerate(distances)
    )
    return expr(f"array_min(array({', '.join(candidates)})).taste")


def _rank_groups(
    purchased_groups: DataFrame, customers: DataFrame, num_segments: int
) -> DataFrame:
    """Compute each group's ``score`` and 1-based ``rank``, per segment and globally."""
    segment_sizes = dict.fromkeys(range(_GLOBAL_SEGMENT_ID, num_segments), 0) | dict(
        customers.groupBy("taste").count().collect()
    )
    segment_size_map = map_from_arrays(
        lit([*segment_sizes]), lit([*segment_sizes.values()])
    )
    buyers_by_segment = map_from_entries(collect_list(struct("taste", "count"))).alias(
        "buyers"
    )
    prior = _PRIOR_CUSTOMERS * col("all_buyers") / max(sum(segment_sizes.values()), 1)
    score = (expr("coalesce(buyers[taste], 0)") + prior) / (
        col("customers") + _PRIOR_CUSTOMERS
    )
    scores = (
        lookup_join(purchased_groups, customers, ["customer_id"])
        .groupBy("group_id", "taste")
        .count()
        .groupBy("group_id")
        .agg(buyers_by_segment, F.sum("count").alias("all_buyers"))
        .select("*", explode(segment_size_map).alias("taste", "customers"))
        .select("taste", "group_id", score.alias("score"))
    )
    numbered_df, row_count = add_row_numbers(
        scores, ["taste", desc("score"), "group_id"], "rank", after=-1
    )
    return numbered_df.withColumn(
        "rank", col("rank") % max(row_count // len(segment_sizes), 1) + 1
    )


def _select_top_new_groups(
    purchased_groups: DataFrame, customers: DataFrame, model: DataFrame, top_k: int
) -> DataFrame:
    """Select the ``top_k`` groups in each customer's segment, excluding those they already purchased."""
    ranked_purchases = lookup_join(
        lookup_join(purchased_groups, customers, ["customer_id"]),
        model,
        ["taste", "group_id"],
        "left",
    )
    purchased_ranks = collect_list("rank")
    unpurchased_ranks = F.slice(
        array_except(sequence(lit(1), count("rank") + top_k), purchased_ranks), 1, top_k
    )
    candidates = ranked_purchases.groupBy("customer_id", "taste").agg(
        posexplode(unpurchased_ranks).alias("index", "rank")
    )
    return lookup_join(candidates, model, ["taste", "rank"]).selectExpr(
        "customer_id", "index + 1 AS place", "group_id", "score"
    )


def _evaluate_hits(
    holdout: DataFrame,
    model: DataFrame,
    recommendations: DataFrame,
    baseline: DataFrame,
) -> DataFrame:
    """Count customers with a first purchase of a known group in the holdout, and those with a model or baseline hit."""
    matches_by_metric = {
        "test_customers": lookup_join(
            holdout,
            model.filter(col("taste") == _GLOBAL_SEGMENT_ID),
            ["group_id"],
            "semi",
        ),
        "model_hits": holdout.join(
            recommendations, ["customer_id", "group_id"], "semi"
        ),
        "most_bought_hits": holdout.join(baseline, ["customer_id", "group_id"], "semi"),
    }
    tagged_df = union_all(
        df.select("customer_id", lit(name).alias("finding"))
        for name, df in matches_by_metric.items()
    )
    return tagged_df.distinct().agg(
        *(count_if(col("finding") == name).alias(name) for name in matches_by_metric)
    )
