"""Check that the SQL table functions return the same results as their Python equivalents."""

import re
from datetime import date, datetime

import pytest

from tallyworks.plans.campaign_reviews import refresh_offer_marts
from tallyworks.plans.retail_marts import GROUPS, HISTORY
from tallyworks.registry import register_views
from tallyworks.retail import offers
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.groups import GROUP_COLUMNS, MarginWindow, group_metrics
from tallyworks.retail.history import with_materialized_lines
from tallyworks.retail.offers import AverageCheckTerms, CrossSellTerms, VisitTerms
from tallyworks.sources.store import Store
from tests.support import assert_same_frames, physical_plan, make_retail

NOW = datetime(2022, 6, 15, 8)


@pytest.fixture(scope="module")
def retail(spark, medium_tables):
    return with_materialized_lines(Retail.open(spark.newSession(), medium_tables))


@pytest.fixture(scope="module")
def marts(retail, tmp_path_factory):
    store = Store(retail.cards.sparkSession, str(tmp_path_factory.mktemp("marts")))
    refresh_offer_marts(store, retail, NOW)
    register_views(store.spark, store.root)
    return store


def assert_call_results(marts, expected_by_call):
    """Run all table function calls in one query and compare each result with its expected DataFrame."""
    selects = (
        f"SELECT *, {index} AS call FROM {call}"
        for index, call in enumerate(expected_by_call)
    )
    actual_df = marts.spark.sql(" UNION ALL ".join(selects))
    assert (
        re.findall(
            r"NestedLoop|CartesianProduct|SinglePartition", physical_plan(actual_df)
        )
        == []
    )
    for index, expected_df in enumerate(expected_by_call.values()):
        assert_same_frames(
            actual_df.filter(f"call = {index}").drop("call"), expected_df
        )
    assert actual_df.select("call").distinct().count() == len(expected_by_call)


def test_group_metrics(marts):
    def compute_metrics(*window_args):
        return group_metrics(
            marts.read(HISTORY), NOW.date(), MarginWindow(*window_args)
        ).select(*GROUP_COLUMNS)

    expected = {
        "": compute_metrics(),
        "margin_amount => 30": compute_metrics("days", 30),
        "'receipts', 2": compute_metrics("receipts", 2),
    }
    assert_call_results(
        marts, {f"group_metrics({sql_args})": df for sql_args, df in expected.items()}
    )
    assert marts.spark.sql("FROM group_metrics('days', 0)").count() == 0
    with pytest.raises(Exception, match="days or receipts"):
        marts.spark.sql("FROM group_metrics('weeks')").collect()


def test_average_check_offers(marts, retail):
    groups_df = marts.read(GROUPS)
    period = (date(2021, 3, 1), date(2022, 2, 28))
    expected = {}
    for args in ((1.15, 3, 0.7, 0.3), (2, 25, 16, 0.000125)):
        sql_args = ", ".join(map(str, args))
        terms = AverageCheckTerms(*args)
        by_period_df = offers.average_check_by_period(retail, groups_df, *period, terms)
        expected[
            f"offer_average_check_by_period('{period[0]}', DATE'{period[1]}', {sql_args})"
        ] = by_period_df
        expected[f"offer_average_check_by_count(2, {sql_args})"] = (
            offers.average_check_by_count(retail, groups_df, 2, terms)
        )
    assert_call_results(marts, expected)


def test_visit_frequency_offers(marts, retail):
    # The start time falls in a daylight saving gap, so it does not exist in the session time zone.
    start = datetime(2022, 3, 13, 2, 30)
    end = datetime(2022, 11, 6, 1)
    expected = {}
    for args in ((2, 3, 70, 30), (0, 0.5, 33.5, 12.5)):
        call = f"offer_visit_frequency('{start}', '{end}', {', '.join(map(str, args))})"
        expected[call] = offers.visit_frequency(
            retail, marts.read(GROUPS), NOW, VisitTerms(start, end, *args)
        )
    assert_call_results(marts, expected)


def test_cross_sell_with_default_named_and_positional_arguments(marts, retail):
    terms_by_args = {
        "": CrossSellTerms(),
        "max_churn => 3, max_groups => 2": CrossSellTerms(groups=2, max_churn=3),
        "5, 3, 1, 40.5, 0.5": CrossSellTerms(5, 3, 1, 40.5, 0.5),
    }
    expected = {
        sql_args: offers.cross_sell(retail, marts.read(GROUPS), NOW, terms)
        for sql_args, terms in terms_by_args.items()
    }
    assert_call_results(
        marts,
        {f"offer_cross_sell({sql_args})": df for sql_args, df in expected.items()},
    )


def test_functions_read_mart_snapshot_from_registration_time(marts):
    count_before = marts.spark.sql("FROM group_metrics()").count()
    refresh_offer_marts(Store(marts.spark, marts.root), make_retail(marts.spark), NOW)
    assert marts.spark.sql("FROM group_metrics()").count() == count_before > 0
