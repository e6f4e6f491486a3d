"""End-to-end loyalty job: load the raw files, build the marts and write four offer lists."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.operators.joins import union_all
from tallyworks.plans.retail_load import (
    read_analysis_time,
    read_raw_tables,
    split_valid_and_quarantined,
)
from tallyworks.plans.retail_marts import GROUPS, HISTORY, write_marts
from tallyworks.plans.retail_split_load import has_split_layout, write_split_tables
from tallyworks.retail import outreach
from tallyworks.retail.campaign import OFFER_LISTS, Campaign
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.groups import MarginWindow
from tallyworks.sources.delimited import TSV, FileLayout
from tallyworks.sources.files import compute_folder_fingerprint
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Commit, Store

HELD_BACK = "held_back_offers"


def run_loyalty_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    campaign: Campaign = Campaign(),
    margin: MarginWindow = MarginWindow(),
    layout: FileLayout = TSV,
) -> Store:
    """Load the files in either layout, build the marts and write each offer list to its own folder.

    Each stage is committed with a fingerprint of its inputs. A restarted run resumes at the
    first incomplete stage, a new campaign on the same files only rewrites the offers, and changed
    files trigger a full rerun.
    """
    store = Store(spark, output_folder)
    analysis_time = read_analysis_time(spark, input_folder, layout)

    @cache
    def get_retail() -> Retail:
        retail = Retail.from_store(store)
        return retail.storing("purchases", retail.purchases)

    def run_load_stage(commit: Commit) -> None:
        if has_split_layout(spark, input_folder, layout):
            write_split_tables(commit, input_folder, layout)
        else:
            commit.replace_all(
                split_valid_and_quarantined(
                    read_raw_tables(spark, input_folder, layout)
                )
            )

    def run_marts_stage(commit: Commit) -> None:
        write_marts(commit, get_retail(), analysis_time.date(), margin, itemized=True)

    def run_offers_stage(commit: Commit) -> None:
        retail = get_retail().using(history=store.read(HISTORY))
        commit.replace_all(
            campaign.offer_lists(retail, store.read(GROUPS), analysis_time)
        )

    input_fingerprint = f"{compute_folder_fingerprint(spark, input_folder)} {layout}"
    store.apply_once("load", run_load_stage, made_from=input_fingerprint)
    store.apply_once(
        "marts", run_marts_stage, made_from=f"{input_fingerprint} {margin}"
    )
    store.apply_once(
        "offers", run_offers_stage, made_from=f"{input_fingerprint} {margin} {campaign}"
    )
    return store


def read_all_offers(store: Store) -> DataFrame:
    """Return the union of the four stored offer lists, with each offer's reward, target and discount."""
    return outreach.union_offer_lists(
        {name: store.read(name) for name in OFFER_LISTS}
    ).drop("is_product", "reward_name")


def write_send_lists(
    store: Store, offers: DataFrame, card_holders: DataFrame
) -> DataFrame:
    """Overwrite the ``send_<list>`` tables of ready offers and the ``HELD_BACK`` table, and return their union."""
    offers_with_contacts = materialize(
        outreach.with_contact_details(offers.drop("is_product"), card_holders)
    )
    is_ready = col("status") == outreach.READY
    send_lists = {
        f"send_{name}": offers_with_contacts.filter(is_ready & (col("offer") == name))
        for name in OFFER_LISTS
    }
    with store.commit() as commit:
        commit.replace_all(
            send_lists | {HELD_BACK: offers_with_contacts.filter(~is_ready)}
        )
    return union_all(map(store.read, [*send_lists, HELD_BACK]))
