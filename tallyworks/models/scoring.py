"""Batch scoring of customers with a saved model, without retraining."""

from pyspark.sql import DataFrame

from tallyworks.models import churn, clusters, recommender
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.customers import customer_metrics
from tallyworks.retail.history import purchase_history
from tallyworks.retail.settings import RetailSettings
from tallyworks.sources.store import Store


def score_customers(
    store: Store, retail: Retail, settings: RetailSettings
) -> DataFrame:
    """Return churn probabilities, clusters or recommendations as of the analysis time, depending on the saved model."""
    if churn.MODEL_TABLE in store:
        return churn.score(store, retail.purchases, settings.analysis_day)
    if clusters.CENTRES_TABLE in store:
        return clusters.assign_clusters(
            store, customer_metrics(retail, settings.analysis_time)
        )
    if recommender.MODEL in store:
        return recommender.recommend(
            store,
            purchase_history(retail),
            settings.analysis_day,
            settings.recommendations,
        )
    raise ValueError(f"{store.root} holds no churn, cluster or recommender model")
