"""Customer segmentation using k-means on spend, frequency and inactivity."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from tallyworks.models.parameters import create_parameter_table
from tallyworks.operators.joins import lookup_join
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize_with_metrics
from tallyworks.sources.store import Store

SCALING_TABLE = "cluster_scaling"
CENTRES_TABLE = "cluster_centres"

METRICS = ("average_check", "frequency", "inactive_period")


def train(
    store: Store, metrics: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> DataFrame:
    """Save the scaling parameters and the best k-means run's centres, and return each customer's cluster.

    Features are the log-transformed, standardised metrics. ``distance`` is the Euclidean distance from
    a customer's features to their cluster mean. Customers with null spend are excluded.
    """
    stat_exprs = {
        name: struct(avg(name).alias("mean"), stddev_pop(name).alias("deviation"))
        for name in METRICS
    }
    log_metrics, stats = materialize_with_metrics(
        _log_transform(metrics), customers=count("*"), **stat_exprs
    )
    scaling = [{"metric": name, **stats[name].asDict()} for name in METRICS]
    features = _standardize(log_metrics, scaling)

    fitted_centres = (
        _fit_best_centres(features, num_clusters, num_runs)
        if stats["customers"]
        else {}
    )
    assignments = features.withColumn(
        "cluster_id", _find_nearest_centre(fitted_centres)["cluster_id"]
    )
    centre = array(*map(avg, METRICS)).alias("centre")
    cluster_means = assignments.groupBy("cluster_id").agg(
        centre, count("*").alias("customers")
    )
    with store.commit() as commit:
        scaling_table = create_parameter_table(
            store.spark, scaling, "metric string, mean double, deviation double"
        )
        commit.replace_all({SCALING_TABLE: scaling_table, CENTRES_TABLE: cluster_means})
    return lookup_join(assignments, store.read(CENTRES_TABLE), ["cluster_id"]).select(
        "customer_id",
        "cluster_id",
        _euclidean_distance(col("centre")).alias("distance"),
    )


def assign_clusters(store: Store, metrics: DataFrame) -> DataFrame:
    """Assign each customer to the nearest saved cluster centre."""
    features = _standardize(
        _log_transform(metrics), store.read(SCALING_TABLE).collect()
    )
    centres = dict(store.read(CENTRES_TABLE).select("cluster_id", "centre").collect())
    assignments = features.withColumn("nearest", _find_nearest_centre(centres))
    return assignments.select("customer_id", "nearest.cluster_id", "nearest.distance")


def _log_transform(metrics: DataFrame) -> DataFrame:
    log_cols = (
        log1p(greatest(col(name).cast("double"), lit(0.0))).alias(name)
        for name in METRICS
    )
    return metrics.dropna(subset="average_check").select("customer_id", *log_cols)


def _standardize(log_metrics: DataFrame, scaling: Sequence[Mapping]) -> DataFrame:
    def z_score(stats: Mapping) -> Column:
        return (
            (col(stats["metric"]) - stats["mean"]) / stats["deviation"]
            if stats["deviation"]
            else lit(0.0)
        )

    return log_metrics.withColumns(
        {stats["metric"]: z_score(stats) for stats in scaling}
    )


def _fit_best_centres(
    features: DataFrame, num_clusters: int, num_runs: int
) -> dict[int, list[float]]:
    vectors = features.select(array_to_vector(array(*METRICS)).alias("features"))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return dict(
        enumerate(sorted(centre.tolist() for centre in best_model.clusterCenters()))
    )


def _euclidean_distance(centre: Column | Sequence[float]) -> Column:
    return sqrt(
        sum((col(name) - centre[index]) ** 2 for index, name in enumerate(METRICS))
    )


def _find_nearest_centre(centres: Mapping[int, Sequence[float]]) -> Column:
    candidates = array(
        *(
            struct(_euclidean_distance(centre), lit(cluster_id))
            for cluster_id, centre in centres.items()
        )
    )
    return array_min(
        candidates.cast("array<struct<distance: double, cluster_id: int>>")
    )
