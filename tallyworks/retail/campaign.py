"""Campaign configuration and generation of the four offer lists."""

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyworks.retail import offers
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.offers import AverageCheckTerms, CrossSellTerms, VisitTerms

OFFER_LISTS = (
    "offer_average_check_by_period",
    "offer_average_check_by_count",
    "offer_visit_frequency",
    "offer_cross_sell",
)


@dataclass(frozen=True)
class Campaign:
    """Settings for all four offer lists. The defaults define the standard campaign."""

    first_measured_day: date = date(2018, 1, 8)
    last_measured_day: date = date(2022, 9, 9)
    receipts_per_card: int = 3
    average_check: AverageCheckTerms = AverageCheckTerms(
        factor=1.2, max_churn=25, max_discount_share=16, margin_share=0.6
    )
    visits: VisitTerms = VisitTerms(
        start=datetime(2021, 2, 15),
        end=datetime(2022, 6, 1),
        added_visits=1,
        max_churn=0.5,
        max_discount_percent=35,
        margin_percent=30,
    )
    cross_sell: CrossSellTerms = CrossSellTerms(groups=100, max_stability=1)

    def __post_init__(self):
        if self.first_measured_day > self.last_measured_day:
            raise ValueError("the measured period must not end before it starts")
        if self.receipts_per_card < 1:
            raise ValueError("receipts_per_card must be at least 1")

    def by_period_offers(self, retail: Retail, groups: DataFrame) -> DataFrame:
        """Build average-check offers with targets based on the measurement period."""
        date_range = (self.first_measured_day, self.last_measured_day)
        return offers.average_check_by_period(
            retail, groups, *date_range, self.average_check
        )

    def by_count_offers(self, retail: Retail, groups: DataFrame) -> DataFrame:
        """Build average-check offers with targets based on each card's latest receipts."""
        return offers.average_check_by_count(
            retail, groups, self.receipts_per_card, self.average_check
        )

    def offer_lists(
        self, retail: Retail, groups: DataFrame, analysis_time: datetime
    ) -> dict[str, DataFrame]:
        """Build all four offer lists, keyed by the names in ``OFFER_LISTS``."""
        offer_dfs = (
            self.by_period_offers(retail, groups),
            self.by_count_offers(retail, groups),
            offers.visit_frequency(retail, groups, analysis_time, self.visits),
            offers.cross_sell(retail, groups, analysis_time, self.cross_sell),
        )
        return dict(zip(OFFER_LISTS, offer_dfs, strict=True))


# Alternative settings to compare against the standard campaign.
TRIAL_CAMPAIGN = Campaign(
    first_measured_day=date(2021, 1, 1),
    receipts_per_card=10,
    average_check=replace(Campaign.average_check, max_churn=3, max_discount_share=0.7),
    visits=replace(Campaign.visits, max_churn=3, max_discount_percent=70),
    cross_sell=CrossSellTerms(),
)
