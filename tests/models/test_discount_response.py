from collections import Counter
from datetime import date
from random import Random

import pytest

from tallyworks.models import discount_response, queries
from tallyworks.sources.store import Store
from tests.support import make_df

LINE_COLUMNS = "customer_id string, store_id string, group_id string, transaction_date date, sku_summ long, sku_discount long"
THRESHOLDS = [10, 30, None]


def simulate_purchases(rng, customer_id, threshold):
    """Yield purchase lines under random discounts, with 4x purchase probability at or above the threshold."""
    for _ in range(600):
        discount = rng.choice([0, 0, 5, 10, 20, 30])
        if rng.random() < (0.8 if threshold and discount >= threshold else 0.2):
            yield str(customer_id), rng.choice("AB"), rng.choice("12"), date(
                2022, rng.randint(1, 12), 1
            ), 100, discount


def test_recovers_simulated_thresholds_and_generalizes_to_holdout(spark, tmp_path):
    rng = Random(0)
    lines = [
        line
        for customer_id in range(150)
        for line in simulate_purchases(rng, customer_id, THRESHOLDS[customer_id % 3])
    ]
    lines += [
        ("0", "A", "1", date(2022, 1, 1), *amounts)
        for amounts in ((0, 5), (None, 5), (100, None))
    ]
    store = Store(spark, str(tmp_path))
    rows = discount_response.train(
        store, make_df(spark, LINE_COLUMNS, lines), test_after=date(2022, 9, 1)
    ).collect()

    correct_counts = Counter(
        row.effective_discount
        for row in rows
        if row.effective_discount == THRESHOLDS[int(row[0]) % 3]
    )
    assert all(
        correct_counts[threshold] >= 35 for threshold in THRESHOLDS
    ), correct_counts
    assert {row.smallest_discount_taken for row in rows} == {5}
    holdout_lift = dict(
        store.read(discount_response.QUALITY_TABLE)
        .select("rule", "later_lift")
        .collect()
    )
    assert (
        holdout_lift["effective_discount"]
        > 1.2 * holdout_lift["smallest_discount_taken"]
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_effective_discount_is_at_least_smallest_discount_taken(spark, request, tables):
    rows = queries.discount_response_model(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert len({row.customer_id for row in rows}) == len(rows)
    responders = [row for row in rows if row.effective_discount]
    assert all(
        row.effective_discount >= row.smallest_discount_taken and row.lift > 1
        for row in responders
    )
