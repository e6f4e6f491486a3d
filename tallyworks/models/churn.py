"""Customer churn prediction using logistic regression on purchase history."""

from datetime import date
from functools import partial
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tallyworks.models.parameters import create_parameter_table
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Store

MODEL_TABLE = "churn_model"
QUALITY_TABLE = "churn_model_quality"

NUM_FOLDS = 3
# Lookback windows for the purchase count features, in days before the cutoff.
RECENT_DAYS = (90, 365)
_L2_PENALTY = 0.001
# Probabilities are rounded to this many decimal places when computing ROC AUC.
_SCORE_PLACES = 4


def build_customer_features(
    purchases: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Return ``idle_days``, ``features`` and the ``churned`` label for each customer known at the cutoff.

    Only the label uses data after the cutoff.
    """
    age_days = datediff(lit(cutoff), "transaction_date")
    historical_age_days = when(age_days >= 0, age_days)
    recency = F.min(historical_age_days)
    tenure = F.max(historical_age_days)
    purchase_count = count(historical_age_days)
    feature_cols = [
        recency,
        tenure,
        purchase_count,
        recency * purchase_count / (tenure + 1),
        coalesce(
            avg(when(age_days >= 0, col("transaction_summ").cast("double"))), lit(0)
        ),
        *(count_if(historical_age_days < days) for days in RECENT_DAYS),
    ]
    return (
        purchases.groupBy("customer_id")
        .agg(
            recency.alias("idle_days"),
            (~bool_or(age_days.between(-horizon_days, -1))).alias("churned"),
            array(*map(log1p, feature_cols)).alias("features"),
        )
        .dropna(subset="idle_days")
    )


def train(
    store: Store, purchases: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Train and save the model with its validation metrics, and return each customer's ``churn_probability``.

    Customers are assigned to folds by a hash of their id, and all predictions are out-of-fold.
    """
    fold = pmod(xxhash64("customer_id"), NUM_FOLDS).cast("int")
    examples = materialize(
        build_customer_features(purchases, cutoff, horizon_days).withColumn(
            "fold", fold
        )
    )
    fold_models = run_concurrently(
        store.spark,
        [
            partial(_fit_logistic_regression, examples.filter(col("fold") != i))
            for i in range(NUM_FOLDS)
        ],
    )
    out_of_fold_probability = array(*map(_predict_probability, fold_models))[
        col("fold")
    ]
    predictions = examples.select(
        "customer_id",
        "idle_days",
        "churned",
        out_of_fold_probability.alias("churn_probability"),
    )
    with store.commit() as commit:
        model = create_parameter_table(
            store.spark, fold_models, "intercept double, weights array<double>"
        )
        commit.replace_all(
            {MODEL_TABLE: model, QUALITY_TABLE: _evaluate_auc(predictions)}
        )
    return predictions


def score(store: Store, purchases: DataFrame, as_of_date: date) -> DataFrame:
    """Score the customers known at ``as_of_date`` by averaging the saved fold models' predictions."""
    fold_models = store.read(MODEL_TABLE).collect()
    probability = sum(map(_predict_probability, fold_models)) / len(fold_models)
    return build_customer_features(purchases, as_of_date).select(
        "customer_id", probability.alias("churn_probability")
    )


def _fit_logistic_regression(examples: DataFrame) -> dict:
    """Fit the intercept and weights, falling back to the smoothed base rate if either class is missing."""
    class_counts = dict(examples.groupBy("churned").count().collect())
    if len(class_counts) < 2:
        return {
            "intercept": log(
                (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
            ),
            "weights": [],
        }
    training_df = examples.select(
        array_to_vector("features"), col("churned").cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=_L2_PENALTY, maxIter=30, tol=1e-3).fit(
        training_df
    )
    return {
        "intercept": model.intercept,
        "weights": model.coefficients.toArray().tolist(),
    }


def _predict_probability(fit: dict | Row) -> Column:
    terms = (
        col("features")[index] * weight for index, weight in enumerate(fit["weights"])
    )
    return 1 / (1 + exp(-sum(terms, lit(fit["intercept"]))))


def _evaluate_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and for a baseline that ranks by ``idle_days`` alone.

    Both scores have bounded cardinality, so AUC is computed from a small histogram.
    """
    scores = {
        "model": F.round("churn_probability", _SCORE_PLACES),
        "idle_days": col("idle_days"),
    }
    histogram = (
        predictions.withColumns(scores)
        .unpivot("churned", list(scores), "predictor", "score")
        .groupBy("predictor", "score")
        .agg(
            count_if("churned").alias("left"), count_if(~col("churned")).alias("stayed")
        )
    )
    positives = col("left")
    negatives = col("stayed")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("predictor").orderBy("score"))
        - negatives / 2
    )
    customer_count = F.sum(positives + negatives)
    return (
        histogram.withColumn("pairs_in_order", positives * negatives_below)
        .groupBy("predictor")
        .agg(
            customer_count.alias("customers"),
            (F.sum(positives) / customer_count).alias("churned_share"),
            (F.sum(col("score") * (positives + negatives)) / customer_count).alias(
                "mean_score"
            ),
            try_divide(
                F.sum("pairs_in_order"),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("roc_area"),
        )
    )
