"""Settings for the retail reports, jobs and models."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from tallyworks.retail.campaign import TRIAL_CAMPAIGN, Campaign
from tallyworks.retail.groups import MarginWindow


@dataclass(frozen=True)
class RetailSettings:
    """Retail configuration, with defaults for the standard run. No job reads the system clock.

    Attributes:
        analysis_time: The reference time for measuring inactivity and churn.
        earlier_analysis_time: The baseline time for segment migration.
        margin: The window of purchases used for a group's margin in the group metrics and the offers.
        margin_days: The lookback period for the margin-by-days report.
        margin_receipts: The number of latest receipts in the margin-by-receipts report.
        min_shared_baskets: The minimum number of baskets that must contain a product pair for it to be reported.
        campaign: The terms of the four offer lists.
        trial_campaign: The alternative terms that the scenario report compares with ``campaign``.
        recent_margin_days: The margin lookback period for the scenario report.
        replay_time: The as-of time for generating backtest offers, which are evaluated through the analysis date.
        horizon_days: The length of the holdout period. Models are trained on earlier data and tested on this period.
        clusters: The number of customer clusters to fit.
        recommendations: The number of product groups recommended to each customer.
    """

    analysis_time: datetime = datetime(2022, 9, 20, 12)
    earlier_analysis_time: datetime = datetime(2021, 9, 20, 12)
    margin: MarginWindow = MarginWindow()
    margin_days: int = 1000
    margin_receipts: int = 5
    min_shared_baskets: int = 3
    campaign: Campaign = Campaign()
    trial_campaign: Campaign = TRIAL_CAMPAIGN
    recent_margin_days: int = 90
    replay_time: datetime = datetime(2022, 3, 24, 12)
    horizon_days: int = 180
    clusters: int = 6
    recommendations: int = 3

    @property
    def analysis_day(self) -> date:
        return self.analysis_time.date()

    @property
    def training_cutoff(self) -> date:
        """The last date whose purchases may be used as model input."""
        return self.analysis_day - timedelta(days=self.horizon_days)


DEFAULT_SETTINGS = RetailSettings()
