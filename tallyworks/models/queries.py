"""Entry points for training models on a folder of retail tables.

Each saves its fitted model and quality report to ``store``, which defaults to a new store in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.models import churn, clusters, discount_response, recommender
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.customers import customer_metrics
from tallyworks.retail.history import get_eligible_lines, purchase_history
from tallyworks.retail.settings import DEFAULT_SETTINGS, RetailSettings
from tallyworks.sources.store import Store


def customer_churn_model(
    spark: SparkSession,
    folder: str,
    settings: RetailSettings = DEFAULT_SETTINGS,
    store: Store | None = None,
) -> DataFrame:
    """Return each customer's out-of-fold probability of making no purchase within the horizon."""
    purchases = Retail.open(spark, folder).purchases
    store = store or Store.for_run(spark, "churn")
    return churn.train(
        store, purchases, settings.training_cutoff, settings.horizon_days
    )


def customer_clusters(
    spark: SparkSession,
    folder: str,
    settings: RetailSettings = DEFAULT_SETTINGS,
    store: Store | None = None,
) -> DataFrame:
    """Cluster customers by spend, frequency and inactivity, as an alternative to the 27 fixed segments."""
    metrics = customer_metrics(Retail.open(spark, folder), settings.analysis_time)
    return clusters.train(
        store or Store.for_run(spark, "clusters"), metrics, settings.clusters
    )


def cross_sell_recommender(
    spark: SparkSession,
    folder: str,
    settings: RetailSettings = DEFAULT_SETTINGS,
    store: Store | None = None,
) -> DataFrame:
    """Recommend the product groups that each customer is most likely to buy for the first time."""
    history = purchase_history(Retail.open(spark, folder))
    store = store or Store.for_run(spark, "recommender")
    return recommender.train(
        store, history, settings.training_cutoff, settings.recommendations
    )


def discount_response_model(
    spark: SparkSession,
    folder: str,
    settings: RetailSettings = DEFAULT_SETTINGS,
    store: Store | None = None,
) -> DataFrame:
    """Estimate the smallest discount at which each customer buys significantly more than expected."""
    lines = get_eligible_lines(Retail.open(spark, folder))
    store = store or Store.for_run(spark, "discount-response")
    return discount_response.train(store, lines, test_after=settings.training_cutoff)
