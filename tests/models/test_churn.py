from datetime import date, timedelta

import numpy as np
import pytest

from tallyworks.definitions import prepend_dependencies
from tallyworks.models import churn, queries
from tallyworks.retail.cleaning import Retail
from tallyworks.sources.store import Store
from tests.support import assert_matches_sql, make_df

LABELS_SQL = prepend_dependencies("""
-- uses: purchases
SELECT
    customer_id,
    (DATE '2022-03-24' - max(day) FILTER (day <= DATE '2022-03-24'))::INT AS idle_days,
    NOT bool_or(day BETWEEN DATE '2022-03-25' AND DATE '2022-09-20') AS churned
FROM purchases
GROUP BY customer_id
HAVING idle_days IS NOT NULL
""")


def roc_area(scores, labels):
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_holdout_scores_are_calibrated_and_no_worse_than_idle_days_baseline(
    spark, tmp_path, large_tables
):
    store = Store(spark, str(tmp_path))
    scored_df = queries.customer_churn_model(spark, large_tables, store=store)
    _, idle_days, churned, probability = map(
        np.array, zip(*scored_df.collect(), strict=True)
    )
    auc = {
        "model": roc_area(probability, churned),
        "idle_days": roc_area(idle_days, churned),
    }
    assert auc["model"] >= auc["idle_days"] > 0.5
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.02)
    assert dict(
        store.read(churn.QUALITY_TABLE).select("predictor", "roc_area").collect()
    ) == pytest.approx(auc, abs=1e-3)

    later_predictions = churn.score(
        store, Retail.open(spark, large_tables).purchases, date(2022, 9, 20)
    ).collect()
    assert len(later_predictions) > len(churned)
    assert all(0 <= row.churn_probability <= 1 for row in later_predictions)


@pytest.mark.parametrize("tables", ["awkward_tables", "example_tables", "empty_tables"])
def test_every_known_customer_gets_a_label_and_a_probability(spark, request, tables):
    folder = request.getfixturevalue(tables)
    scored_df = queries.customer_churn_model(spark, folder)
    assert_matches_sql(scored_df.drop("churn_probability"), LABELS_SQL, folder)
    assert all(0 <= row.churn_probability <= 1 for row in scored_df.collect())


def test_own_post_cutoff_purchases_do_not_leak_into_customer_score(spark, tmp_path):
    cutoff = date(2022, 1, 1)
    history = [(str(i), cutoff - timedelta(days=3 * i), 10) for i in range(60)]
    history += [(str(i), cutoff + timedelta(days=5), 10) for i in range(1, 50, 2)]

    def score_customer_zero(rows):
        purchases_df = make_df(
            spark,
            "customer_id string, transaction_date date, transaction_summ long",
            rows,
        )
        return (
            churn.train(Store(spark, str(tmp_path)), purchases_df, cutoff)
            .filter("customer_id = '0'")
            .first()
        )

    churned_row = score_customer_zero(history)
    retained_row = score_customer_zero(
        [*history, ("0", cutoff + timedelta(days=1), 999)]
    )
    assert (churned_row.churned, retained_row.churned) == (True, False)
    assert churned_row.churn_probability == pytest.approx(
        retained_row.churn_probability
    )
