"""Review a campaign before it is sent: compare it with alternative settings and resolve conflicting offers."""

from dataclasses import astuple
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.functions.exact import as_decimal
from tallyworks.plans.retail_marts import GROUPS, HISTORY, write_marts
from tallyworks.retail import outreach, sql_functions
from tallyworks.retail.campaign import OFFER_LISTS, Campaign
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.groups import MarginWindow
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Store

CONFLICTS = "offer_conflicts"
WITHDRAWN = "withdrawn_offers"

# The reward and target columns of each offer list.
_REWARD_AND_TARGET_COLUMNS = (
    ("group_id", "required_check_measure"),
    ("group_id", "required_check_measure"),
    ("group_id", "required_transactions_count"),
    ("sku_id", "NULL"),
)
_OFFER_LIST_SQL = """
    SELECT '{offer}' AS offer, {is_trial} AS is_trial, customer_id, {reward} AS reward_id, offer_discount_depth,
        CAST({target} AS DECIMAL(24, 4)) AS target
    FROM {prefix}{offer}({arguments})
"""
_COMPARISON_SQL = """
WITH listed AS ({lists}), compared AS (
    SELECT offer, customer_id, reward_id, offer_discount_depth,
        max(target) FILTER (WHERE NOT is_trial) AS base_target,
        max(target) FILTER (WHERE is_trial) AS trial_target,
        bool_and(is_trial) AS is_added,
        NOT bool_or(is_trial) AS is_dropped
    FROM listed
    GROUP BY offer, customer_id, reward_id, offer_discount_depth
), grouped AS (
    SELECT compared.*, coalesce(product.group_id, reward_id) AS group_id
    FROM compared
    LEFT JOIN (SELECT DISTINCT sku_id, group_id FROM {prefix}offer_products) product
        ON offer = 'offer_cross_sell' AND sku_id = reward_id
)
SELECT offer, customer_id, reward_id, offer_discount_depth, base_target, trial_target,
    CASE
        WHEN is_added THEN 'added'
        WHEN is_dropped THEN 'dropped'
        WHEN base_target <=> trial_target THEN 'unchanged'
        ELSE 'retargeted'
    END AS change_kind,
    group_margin AS recent_margin
FROM grouped LEFT JOIN {prefix}group_metrics('days', :recent_days) USING (customer_id, group_id)
"""


def refresh_offer_marts(
    store: Store,
    retail: Retail,
    analysis_time: datetime,
    window: MarginWindow = MarginWindow(),
) -> None:
    """Rebuild the three retail marts and the SQL functions' marts from one snapshot, in a single commit."""
    retail = retail.storing("purchases", retail.purchases)
    with store.commit() as commit:
        write_marts(commit, retail, analysis_time.date(), window, itemized=True)
        commit.replace_all(
            sql_functions.build_offer_marts(
                retail, commit.read(HISTORY), commit.read(GROUPS), analysis_time
            )
        )


def compare_campaigns(
    store: Store, base: Campaign, trial: Campaign, recent_days: int
) -> DataFrame:
    """Return every offer in either campaign, with both targets and the kind of change. Does not modify the store.

    ``recent_margin`` is the rewarded group's margin for the customer over the last ``recent_days``. The comparison
    is a single SQL statement that calls each offer function with both sets of arguments.
    """
    with sql_functions.private_functions(store.spark, store.read) as prefix:
        queries, params = [], {"recent_days": recent_days}
        for is_trial, campaign in ((False, base), (True, trial)):
            for offer, (reward, target), args in zip(
                OFFER_LISTS,
                _REWARD_AND_TARGET_COLUMNS,
                _get_function_args(campaign),
                strict=True,
            ):
                offer_params = {
                    f"term_{len(queries)}_{index}": _to_sql_parameter(value)
                    for index, value in enumerate(args)
                }
                template_args = {
                    "offer": offer,
                    "is_trial": is_trial,
                    "reward": reward,
                    "target": target,
                    "prefix": prefix,
                }
                queries.append(
                    _OFFER_LIST_SQL.format(
                        **template_args,
                        arguments=", ".join(f":{name}" for name in offer_params),
                    )
                )
                params |= offer_params
        return store.spark.sql(
            _COMPARISON_SQL.format(lists="UNION ALL".join(queries), prefix=prefix),
            params,
        )


def write_resolved_lists(store: Store, retail: Retail, offers: DataFrame) -> DataFrame:
    """Overwrite each ``settled_<list>`` table, ``WITHDRAWN`` and ``CONFLICTS``, and return the conflicts."""
    resolved = materialize(outreach.resolve_conflicts(retail, offers))
    active, withdrawn = (
        resolved.filter(col("is_withdrawn") == flag) for flag in (False, True)
    )
    columns = offers.drop("is_product").columns
    offer_lists = {
        f"settled_{name}": active.filter(col("offer") == name).select(*columns)
        for name in OFFER_LISTS
    }
    reports = {
        WITHDRAWN: withdrawn.select(*columns, "chosen_offer"),
        CONFLICTS: outreach.summarize_conflicts(retail, resolved),
    }
    with store.commit() as commit:
        commit.replace_all(offer_lists | reports)
    return store.read(CONFLICTS)


def _get_function_args(campaign: Campaign) -> list[tuple]:
    """Return the arguments of the four offer functions, in ``OFFER_LISTS`` order."""
    return [
        (
            campaign.first_measured_day,
            campaign.last_measured_day,
            *astuple(campaign.average_check),
        ),
        (campaign.receipts_per_card, *astuple(campaign.average_check)),
        astuple(campaign.visits),
        astuple(campaign.cross_sell),
    ]


def _to_sql_parameter(value: object) -> object:
    """Convert a number to an exact decimal, or a date or datetime to an ISO string to avoid time zone shifts."""
    return value.isoformat() if isinstance(value, date) else as_decimal(value)
