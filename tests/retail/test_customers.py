from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tallyworks.retail import customers, segments
from tests.examples import ANALYSIS_TIME, RETAIL_DATA
from tests.support import assert_same_rows, collect_sorted_rows, make_retail


def make_single_card_retail(spark, receipts):
    """Build retail data with one card per customer from ``(customer, total, datetime, store)`` receipts, numbered from 1."""
    cards = [
        (customer_id, customer_id)
        for customer_id in {receipt[0] for receipt in receipts}
    ]
    receipt_rows = [
        (str(receipt_id), *receipt)
        for receipt_id, receipt in enumerate(receipts, start=1)
    ]
    return make_retail(spark, loyalty_cards=cards, receipts=receipt_rows)


def test_customer_profiles_on_example_data(spark):
    assert_same_rows(
        segments.customer_profiles(
            make_retail(spark, **RETAIL_DATA), ANALYSIS_TIME
        ).collect(),
        [
            ("1", 41.6 / 3, "Low", 20 / 3, "Rarely", 10, 1.5, "Low", 1, "A"),
            ("2", 10.0, "Low", 0.0, "Rarely", 16, None, "High", 3, "B"),
        ],
    )


def test_metrics_include_full_analysis_day_and_exclude_later_days(spark):
    retail = make_single_card_retail(
        spark, [("a", None, "31.01.2022 10:07:12"), ("b", "5", "01.02.2022 0:00:00")]
    )
    metrics_df = customers.customer_metrics(retail, ANALYSIS_TIME)
    assert collect_sorted_rows(metrics_df, *customers.METRIC_COLUMNS) == [
        ("a", 1, None, 0.0, Decimal("-0.01"))
    ]


def test_segment_ties_break_by_lexicographic_customer_id(scattered):
    retail = make_single_card_retail(
        scattered, [(str(i), "5", "01.01.2022 10:00:00") for i in range(1, 21)]
    )
    rows = segments.with_segments(
        customers.customer_metrics(retail, ANALYSIS_TIME)
    ).collect()
    assert Counter(row.segment for row in rows) == {27: 2, 15: 5, 3: 13}
    assert {row.customer_id for row in rows if row.segment == 27} == {"1", "10"}


def test_churn_segment_upper_bounds_are_inclusive(spark):
    last_visits = {
        "2": "29.01.2022 10:00:00",
        "2.01": "29.01.2022 9:45:00",
        "5": "26.01.2022 10:00:00",
    }
    last_visits |= {"5.01": "26.01.2022 9:45:00", "-0.5": "31.01.2022 22:00:00"}
    receipts = [(rate, "1", last_visit) for rate, last_visit in last_visits.items()]
    receipts += [
        (rate, "1", f"{int(last_visit[:2]) - 2}{last_visit[2:]}")
        for rate, last_visit in last_visits.items()
    ]
    segmented_df = segments.with_churn_segment(
        customers.customer_metrics(
            make_single_card_retail(spark, receipts), ANALYSIS_TIME
        )
    )
    expected = [
        (-0.5, "High"),
        (2.0, "Low"),
        (2.01, "Medium"),
        (5.0, "Medium"),
        (5.01, "High"),
    ]
    assert collect_sorted_rows(segmented_df, "churn_rate", "churn_segment") == expected


def test_primary_store_switches_after_three_consecutive_visits(spark):
    visits = {
        "moved": "AAAABBB",
        "moving": "AAAABB",
        "tied": "BABA",
        "nowhere": [None],
        "gap": ["A", "A", None],
    }
    receipts = [
        (customer_id, "1", f"{day:02}.01.2022 10:00:00", store)
        for customer_id, stores in visits.items()
        for day, store in enumerate(stores, start=1)
    ]
    assert collect_sorted_rows(
        customers.primary_store(make_single_card_retail(spark, receipts).purchases)
    ) == [
        ("gap", "A", "recent"),
        ("moved", "B", "recent"),
        ("moving", "A", "share"),
        ("nowhere", None, None),
        ("tied", "A", "share"),
    ]


def test_new_customers_migrate_from_segment_zero(spark):
    migration_df = segments.segment_migration(
        make_retail(spark, **RETAIL_DATA), datetime(2022, 1, 2), ANALYSIS_TIME
    )
    assert collect_sorted_rows(migration_df) == [(0, 3, 1, 1.0), (3, 1, 1, 1.0)]


def test_migration_rejects_reversed_time_range(spark):
    with pytest.raises(ValueError, match="earlier"):
        segments.segment_migration(
            make_retail(spark), ANALYSIS_TIME, datetime(2020, 1, 1)
        )
