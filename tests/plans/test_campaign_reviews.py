from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from tallyworks.operators.joins import union_all
from tallyworks.plans import campaign_reviews
from tallyworks.retail import outreach
from tallyworks.retail.campaign import OFFER_LISTS, Campaign
from tallyworks.retail.offers import AverageCheckTerms
from tallyworks.retail.settings import RetailSettings
from tallyworks.sources.store import Store
from tests.examples import ANALYSIS_TIME, RETAIL_DATA
from tests.support import make_df, collect_sorted_rows, make_retail

BY_PERIOD, BY_COUNT, VISITS, CROSS_SELL = OFFER_LISTS
LENIENT_CAMPAIGN = Campaign(
    average_check=AverageCheckTerms(
        factor=2, max_churn=25, max_discount_share=2, margin_share=10
    )
)


def test_offer_conflicts_resolve_to_list_with_largest_discount(spark, tmp_path):
    retained_offers = [
        (CROSS_SELL, "a", True, "1", 10),
        (CROSS_SELL, "a", True, "2", 10),
        (BY_COUNT, "a", False, "2", 0),
    ]
    retained_offers += [(BY_COUNT, "b", False, "1", 5), (VISITS, "b", False, "1", 5)]
    withdrawn_offers = [(BY_PERIOD, "a", False, "1", 0), (VISITS, "a", False, "1", 10)]
    schema = "offer string, customer_id string, is_product boolean, reward_id string, offer_discount_depth long"
    store = Store(spark, str(tmp_path))
    offers_df = make_df(spark, schema, retained_offers + withdrawn_offers)
    conflicts_df = campaign_reviews.write_resolved_lists(
        store, make_retail(spark, **RETAIL_DATA), offers_df
    )
    assert collect_sorted_rows(conflicts_df) == [
        ("a", "1", "Dairy", 3, 0, 10, CROSS_SELL, 2, 2)
    ]
    resolved_df = union_all(store.read(f"settled_{name}") for name in OFFER_LISTS)
    assert collect_sorted_rows(resolved_df) == sorted(
        row[:2] + row[3:] for row in retained_offers
    )
    assert collect_sorted_rows(store.read(campaign_reviews.WITHDRAWN), "offer") == [
        (BY_PERIOD,),
        (VISITS,),
    ]


def test_campaign_comparison_reports_offer_changes_and_cleans_up_session(
    spark, tmp_path
):
    store = Store(spark.newSession(), str(tmp_path))
    campaign_reviews.refresh_offer_marts(
        store, make_retail(store.spark, **RETAIL_DATA), ANALYSIS_TIME
    )
    trial_terms = replace(
        LENIENT_CAMPAIGN.average_check, max_discount_share=0.6, factor=3
    )
    comparison_df = campaign_reviews.compare_campaigns(
        store,
        LENIENT_CAMPAIGN,
        replace(LENIENT_CAMPAIGN, average_check=trial_terms),
        20,
    )
    assert collect_sorted_rows(
        comparison_df.filter(f"offer = '{BY_COUNT}'").drop("offer")
    ) == [
        ("1", "1", 5, Decimal("27.74"), None, "dropped", Decimal("8.6")),
        ("1", "2", 20, None, Decimal("41.61"), "added", 2),
        ("2", "1", 0, 20, 30, "retargeted", 4),
    ]
    assert (
        store.spark.sql("SHOW VIEWS").count()
        == store.spark.sql("SHOW USER FUNCTIONS").count()
        == 0
    )


def test_backtest_excludes_evaluation_receipts_from_offer_generation(spark):
    backtest_df = outreach.backtest(
        make_retail(spark, **RETAIL_DATA),
        RetailSettings(campaign=LENIENT_CAMPAIGN),
        datetime(2022, 1, 5),
        date(2022, 1, 11),
    )
    expected = ("1", "1", 38, 10, 1, 0, Decimal("8.6"), 2.0)
    assert collect_sorted_rows(backtest_df) == [
        (BY_COUNT, *expected),
        (BY_PERIOD, *expected),
    ]
