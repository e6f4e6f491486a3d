import numpy as np
import pytest

from tallyworks.definitions import get_definition_sql
from tallyworks.models import clusters, queries
from tallyworks.retail.queries import customer_metrics
from tallyworks.sources.store import Store
from tests.support import collect_sorted_rows, run_sql


def standardized_points(folder):
    rows = sorted(
        row
        for row in run_sql(get_definition_sql("customer_metrics"), folder)[1]
        if row[2] is not None
    )
    log_features = np.log1p(np.array([row[2:] for row in rows], dtype=float).clip(0))
    return [row[0] for row in rows], (
        log_features - log_features.mean(axis=0)
    ) / log_features.std(axis=0)


def distances(points, centroids):
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def converged_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 6, replace=False
    )
    for _ in range(100):
        labels = distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return (distances(points, centroids).min(axis=1) ** 2).sum()


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_clustering_cost_is_close_to_best_of_ten_kmeans_runs(
    spark, tmp_path, request, tables
):
    folder = request.getfixturevalue(tables)
    store = Store(spark, str(tmp_path))
    expected_ids, points = standardized_points(folder)
    actual_ids, labels, reported_distances = map(
        np.array,
        zip(
            *collect_sorted_rows(queries.customer_clusters(spark, folder, store=store))
        ),
    )
    centroid_distances = distances(
        points,
        np.array([points[labels == cluster].mean(axis=0) for cluster in range(6)]),
    )

    assert list(actual_ids) == expected_ids
    assert reported_distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (reported_distances**2).sum() <= 1.1 * min(
        converged_cost(points, seed) for seed in range(10)
    )
    predictions = collect_sorted_rows(
        clusters.assign_clusters(store, customer_metrics(spark, folder))
    )
    assert [cluster for _, cluster, _ in predictions] == list(
        centroid_distances.argmin(axis=1)
    )


@pytest.mark.parametrize(
    ("tables", "customers"), [("example_tables", 2), ("empty_tables", 0)]
)
def test_fewer_customers_than_clusters(spark, request, tables, customers):
    rows = queries.customer_clusters(spark, request.getfixturevalue(tables)).collect()
    assert [row.distance for row in rows] == [0] * customers
