from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyworks.retail import offers
from tallyworks.retail.campaign import Campaign
from tallyworks.retail.groups import group_metrics
from tallyworks.retail.history import purchase_history
from tallyworks.retail.offers import AverageCheckTerms, CrossSellTerms, VisitTerms
from tallyworks.sources.scratch import materialize
from tests.examples import ANALYSIS_TIME, RETAIL_DATA
from tests.support import collect_sorted_rows, make_retail

CHECK_TERMS = AverageCheckTerms(
    factor=1.2, max_churn=25, max_discount_share=16, margin_share=0.6
)
VISIT_TERMS = VisitTerms(
    start=datetime(2022, 2, 1),
    end=datetime(2022, 2, 21),
    added_visits=1,
    max_churn=5,
    max_discount_percent=101,
    margin_percent=200,
)
CROSS_SELL_TERMS = CrossSellTerms(
    groups=2, max_churn=5, max_stability=1, margin_percent=50
)


def with_group_metrics(retail):
    return retail, materialize(
        group_metrics(purchase_history(retail), ANALYSIS_TIME.date())
    )


@pytest.fixture(scope="module")
def example(spark):
    return with_group_metrics(make_retail(spark, **RETAIL_DATA))


def test_average_check_target_by_period_and_fulfilment(example):
    offers_df = offers.average_check_by_period(
        *example, date(2022, 1, 1), date(2022, 1, 11), CHECK_TERMS
    )
    assert collect_sorted_rows(offers_df) == [("1", Decimal("22.56"), "1", "Dairy", 5)]
    fulfilment_df = offers.offer_fulfilment(
        example[0], offers_df, since=date(2022, 1, 12)
    )
    assert collect_sorted_rows(fulfilment_df) == [
        ("1", "1", Decimal("22.56"), 1, 0, None)
    ]


def test_average_check_target_uses_latest_receipts_per_card(example):
    assert collect_sorted_rows(
        offers.average_check_by_count(*example, 3, CHECK_TERMS)
    ) == [
        ("1", Decimal("16.644"), "1", "Dairy", 5),
        ("2", 12, "1", "Dairy", 0),
    ]
    strict_offers_df = offers.average_check_by_count(
        *example, 1, replace(CHECK_TERMS, max_churn=16)
    )
    assert collect_sorted_rows(strict_offers_df) == [
        ("1", Decimal("13.56"), "1", "Dairy", 5)
    ]


def test_visit_offer(example):
    offers_df = offers.visit_frequency(*example, ANALYSIS_TIME, VISIT_TERMS)
    assert collect_sorted_rows(offers_df) == [
        ("1", VISIT_TERMS.start, VISIT_TERMS.end, 4, "1", "Dairy", 10)
    ]


@pytest.mark.parametrize(
    ("margin_percent", "rewards"), [(501, [("Bread", 20)]), (500, [])]
)
def test_visit_offer_falls_back_to_group_with_margin_above_discount(
    example, margin_percent, rewards
):
    terms = replace(VISIT_TERMS, max_churn=1, margin_percent=margin_percent)
    offers_df = offers.visit_frequency(*example, ANALYSIS_TIME, terms)
    assert (
        collect_sorted_rows(offers_df, "group_name", "offer_discount_depth") == rewards
    )


@pytest.mark.parametrize(
    ("changes", "products"),
    [
        ({}, [("Cheese", 10), ("Loaf", 20)]),
        ({"groups": 1}, [("Cheese", 10)]),
        ({"max_sku_share": 0.5}, [("Cheese", 10)]),
        ({"margin_percent": 20}, [("Cheese", 10)]),
    ],
    ids=str,
)
def test_cross_sell_offers(example, changes, products):
    offers_df = offers.cross_sell(
        *example, ANALYSIS_TIME, replace(CROSS_SELL_TERMS, **changes)
    )
    assert (
        collect_sorted_rows(offers_df, "sku_name", "offer_discount_depth") == products
    )


def test_discount_depth_is_rounded_without_floating_point_error(spark):
    discounts = {"a": "55", "b": "55.0001", "c": "57.4999", "d": "57.5"}
    table_overrides = {
        "loyalty_cards": [(name, name) for name in discounts],
        "receipts": [
            (name, name, "1", "31.01.2022 9:00:00", "A") for name in discounts
        ],
        "receipt_lines": [
            (name, "1", "1", "100", "9000", discount)
            for name, discount in discounts.items()
        ],
    }
    inputs = with_group_metrics(make_retail(spark, **RETAIL_DATA | table_overrides))
    rounded_up_df = offers.visit_frequency(*inputs, ANALYSIS_TIME, VISIT_TERMS)
    rounded_nearest_df = offers.average_check_by_count(*inputs, 1, CHECK_TERMS)
    assert dict(
        collect_sorted_rows(rounded_up_df, "customer_id", "offer_discount_depth")
    ) == {"a": 55, "b": 60, "c": 60, "d": 60}
    assert dict(
        collect_sorted_rows(rounded_nearest_df, "customer_id", "offer_discount_depth")
    ) == {"a": 55, "b": 55, "c": 55, "d": 60}


@pytest.mark.parametrize(
    ("terms", "changes"),
    [
        (CHECK_TERMS, {"margin_share": -1}),
        (VISIT_TERMS, {"end": datetime(2000, 1, 1)}),
        (CROSS_SELL_TERMS, {"groups": -1}),
        (Campaign(), {"last_measured_day": date(2000, 1, 1)}),
        (Campaign(), {"receipts_per_card": 0}),
    ],
)
def test_invalid_terms_are_rejected(terms, changes):
    with pytest.raises(ValueError, match="must"):
        replace(terms, **changes)
