from collections import Counter, defaultdict
from math import isfinite

import pytest

from tallyworks.definitions import get_definition_sql
from tallyworks.models import queries, recommender
from tallyworks.retail.queries import purchase_history
from tallyworks.retail.settings import DEFAULT_SETTINGS
from tallyworks.sources.store import Store
from tests.support import assert_same_frames, collect_sorted_rows, run_sql


def get_purchased_groups(folder):
    """Return each customer's purchased groups, split into training (through the cutoff) and holdout (after it)."""
    train_groups = defaultdict(set)
    holdout_groups = defaultdict(set)
    for customer, _, day, group, *_ in run_sql(
        get_definition_sql("purchase_history"), folder
    )[1]:
        (train_groups if day <= DEFAULT_SETTINGS.training_cutoff else holdout_groups)[
            customer
        ].add(group)
    return train_groups, holdout_groups


def group_by_customer(recommendations_df):
    recommendations = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(recommendations_df):
        recommendations[customer].append(recommendation)
    return recommendations


def test_holdout_hits_are_no_worse_than_popularity_baseline(
    spark, tmp_path, large_tables
):
    store = Store(spark, str(tmp_path))
    recommendations = group_by_customer(
        queries.cross_sell_recommender(spark, large_tables, store=store)
    )
    train_groups, holdout_groups = get_purchased_groups(large_tables)
    buyer_counts = Counter(
        group for groups in train_groups.values() for group in groups
    )
    popular_groups = sorted(
        buyer_counts, key=lambda group: (-buyer_counts[group], group)
    )
    eval_customers = [
        customer
        for customer in train_groups
        if (holdout_groups[customer] - train_groups[customer]) & set(popular_groups)
    ]

    model_hits = sum(
        any(group in holdout_groups[c] for _, group, _ in recommendations[c])
        for c in eval_customers
    )
    baseline_hits = sum(
        bool(
            holdout_groups[c].intersection(
                [g for g in popular_groups if g not in train_groups[c]][:3]
            )
        )
        for c in eval_customers
    )
    assert len(eval_customers) >= 1000
    assert model_hits >= baseline_hits
    assert collect_sorted_rows(store.read(recommender.QUALITY_TABLE)) == [
        (len(eval_customers), model_hits, baseline_hits)
    ]


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_recommends_top_unpurchased_groups_and_saved_model_matches(
    spark, tmp_path, request, tables
):
    folder = request.getfixturevalue(tables)
    store = Store(spark, str(tmp_path))
    recommendations_df = queries.cross_sell_recommender(spark, folder, store=store)
    recommendations, (train_groups, _) = group_by_customer(
        recommendations_df
    ), get_purchased_groups(folder)
    assert recommendations.keys() <= train_groups.keys()
    for customer, purchased in train_groups.items():
        unpurchased = set().union(*train_groups.values()) - purchased
        scores = [score for _, _, score in recommendations[customer]]
        assert [rank for rank, _, _ in recommendations[customer]] == [1, 2, 3][
            : len(unpurchased)
        ]
        assert len(
            {group for _, group, _ in recommendations[customer]} & unpurchased
        ) == len(scores)
        assert scores == sorted(filter(isfinite, scores), reverse=True)
    assert_same_frames(
        recommender.recommend(
            store, purchase_history(spark, folder), DEFAULT_SETTINGS.training_cutoff
        ),
        recommendations_df,
    )


def test_handles_large_number_of_groups(spark, tmp_path):
    history_df = spark.range(40_000).selectExpr(
        "string(id % 1999) AS customer_id",
        "string(id % 10000) AS group_id",
        "date '2022-01-01' AS transaction_date",
    )
    recommendations_df = recommender.train(
        Store(spark, str(tmp_path)), history_df, DEFAULT_SETTINGS.training_cutoff
    )
    assert collect_sorted_rows(recommendations_df.groupBy("place").count()) == [
        (1, 1999),
        (2, 1999),
        (3, 1999),
    ]
    assert recommendations_df.join(history_df, ["customer_id", "group_id"]).count() == 0
