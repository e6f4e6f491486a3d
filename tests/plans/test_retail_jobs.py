"""Tests for the retail jobs. The names, contact details and corrupt rows in the input files are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyworks.definitions import get_definition_sql
from tallyworks.plans import retail_load, retail_marts, retail_offers, retail_split_load
from tallyworks.retail.campaign import Campaign
from tallyworks.retail.cleaning import Retail
from tallyworks.retail.history import HISTORY_COLUMNS
from tallyworks.retail.offers import CrossSellTerms, VisitTerms
from tallyworks.retail.queries import offer_budget
from tallyworks.retail.settings import RetailSettings
from tallyworks.sources.delimited import TSV
from tallyworks.sources.store import Store
from tests import awkward
from tests.examples import ANALYSIS_TIME, RETAIL_FILES, RETAIL_DATA
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    make_retail,
    stopped_before_commit,
    table,
    write_files,
)

CAMPAIGN = Campaign(
    first_measured_day=date(2022, 1, 1),
    last_measured_day=date(2022, 1, 11),
    visits=VisitTerms(datetime(2022, 2, 1), datetime(2022, 2, 21), 1, 5, 101, 200),
    cross_sell=CrossSellTerms(
        groups=2, max_churn=5, max_stability=1, margin_percent=50
    ),
)
OFFERS = [
    ("offer_average_check_by_count", "1", "1", Decimal("16.644"), 5),
    ("offer_average_check_by_count", "2", "1", 12, 0),
    ("offer_average_check_by_period", "1", "1", Decimal("22.56"), 5),
    ("offer_cross_sell", "1", "2", None, 10),
    ("offer_cross_sell", "1", "3", None, 20),
    ("offer_visit_frequency", "1", "1", 4, 10),
]


def test_load_accounts_for_every_row_and_overwrites_previous_load(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    retail_load.load_files(store, write_files(tmp_path / "first", RETAIL_FILES))
    receipts_tsv = '1\t11\t2.5\t\t""\n' * 2 + "2\t11\t12,5\tsoon\tA\n" * 2 + "3\t11\n"
    input_dir = write_files(
        tmp_path / "second",
        RETAIL_FILES | {"receipts.tsv": receipts_tsv, "store_prices.tsv": ""},
    )
    report = {
        name: metrics
        for name, *metrics in retail_load.load_files(store, input_dir).collect()
    }

    assert report["receipts"] == [5, 5, 39, 3, 1, 1, Decimal("2.5")]
    assert report["store_prices"] == [0, 0, 0, 0, 0, 0, None]
    assert collect_sorted_rows(store.read("receipts")) == [
        ("1", "11", Decimal("2.5"), None, "")
    ]
    violated_rules = collect_sorted_rows(
        store.read(retail_load.QUARANTINE), "violations.rule"
    )
    assert violated_rules == [
        (["amount", "datetime"],),
        (["amount", "datetime"],),
        (["field_count"],),
    ]
    assert ("receipts", "transaction_summ", "12,5", 2) in collect_sorted_rows(
        store.read(retail_load.BAD_VALUES)
    )
    assert ("receipt_lines", "unknown_receipt", "4", "", 1) in collect_sorted_rows(
        store.read(retail_load.KEY_PROBLEMS)
    )


def test_split_load_enforces_key_constraints_and_accounts_for_every_row(
    spark, tmp_path
):
    valid_holder = "1\tAnna\tLee\t\t+70000000001\n"
    cardless_holder = "5\tX\t\t\t\n"
    conflicting_holders = "2\tIvan\t\t\t\n" * 2 + "2\tOleg\t\t\t\n"
    files = RETAIL_FILES | {
        "card_holders.tsv": valid_holder * 2
        + conflicting_holders
        + "\t\t\t\t\n"
        + cardless_holder
        + "3\tOnly\n",
        "issued.tsv": "11\t1\n12\t1\n21\t2\n31\t\n",
        "product_grid.tsv": "1\tMilk\t1\n3\tLoaf\tG2\n",
        "sku_groups.tsv": "1\tdairy\n1\tDairy\nG7\t12\n",
        "receipts.tsv": "1\t11\t2.5\t\tA\n" * 2 + "2\t11\t2,5\t\tA\n",
        "store_prices.tsv": "A\t1\t6\t10\n" * 2,
        "receipt_lines.tsv": "",
    }
    layout = replace(TSV, names={"loyalty_cards": "issued"})
    output_dir = f"{tmp_path}/store"
    for _ in range(2):
        report_df = retail_split_load.load_split_files(
            spark, write_files(tmp_path / "files", files), output_dir, layout
        )
    assert collect_sorted_rows(report_df) == [
        ("analysis_time", 1, 0, 0, 1, 0, 19, 0, 0, 0),
        ("card_holders", 8, 5, 1, 2, 22, 62, 2, 1, 0),
        ("loyalty_cards", 4, 0, 0, 4, 1, 11, 0, 0, 1),
        ("product_grid", 2, 0, 0, 2, 0, 13, 0, 1, 1),
        ("receipt_lines", 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("receipts", 3, 1, 1, 1, 3, 21, 1, 1, 0),
        ("sku_groups", 3, 0, 0, 3, 0, 16, 0, 1, 0),
        ("store_prices", 2, 0, 0, 2, 0, 10, 0, 0, 0),
    ]
    store = Store(spark, output_dir)
    retail = Retail.open(spark, output_dir)
    assert collect_sorted_rows(store.read("card_holders"), "customer_id") == [
        ("1",),
        ("5",),
    ]
    assert collect_sorted_rows(store.read("analysis_time")) == [(ANALYSIS_TIME,)]
    duplicate_keys = [
        ("card_holders", "1", 2, 1),
        ("card_holders", "2", 3, 2),
        ("receipts", "1", 2, 1),
    ]
    assert (
        collect_sorted_rows(store.read(retail_split_load.REPEATED_KEYS))
        == duplicate_keys
    )
    violated_rules = [
        rules
        for (rules,) in collect_sorted_rows(
            store.read(retail_split_load.QUARANTINE), "violations.rule"
        )
    ]
    assert violated_rules == [
        ["amount"],
        ["conflicting_key"],
        ["conflicting_key"],
        ["field_count"],
        ["not_null"],
    ]
    assert collect_sorted_rows(
        retail.cards, "customer_card_id", "customer_surname"
    ) == [("11", "Lee"), ("12", "Lee")]
    assert collect_sorted_rows(retail.products, "sku_id", "group_name") == [
        ("1", "Dairy"),
        ("3", None),
    ]


def test_send_lists_require_unambiguous_holder_with_valid_contact(spark, tmp_path):
    holders = [
        *(
            (record_id, "ready", "A", None, "a@example.org", "12")
            for record_id in (1, 2)
        ),
        (3, "no_contact", "Bo", "Ng", "b@example", "+7000000000"),
        (4, "conflicting_holder", "Cy", "Ng", None, "+70000000001"),
        (5, "conflicting_holder", "Cy", None, None, "+70000000001"),
    ]
    customer_ids = ["conflicting_holder", "no_contact", "no_holder", "ready"]
    offers_df = make_df(
        spark,
        "offer string, customer_id string",
        [("offer_cross_sell", customer_id) for customer_id in customer_ids],
    )
    for _ in range(2):
        store = Store(spark, str(tmp_path))
        recipients_df = retail_offers.write_send_lists(
            store, offers_df, table(spark, "card_holders", holders)
        )
    assert collect_sorted_rows(recipients_df.drop("offer")) == [
        ("conflicting_holder", None, None, None, None, "conflicting_holder"),
        ("no_contact", "Bo", "Ng", None, None, "no_contact"),
        ("no_holder", None, None, None, None, "no_holder"),
        ("ready", "A", None, "a@example.org", None, "ready"),
    ]
    assert [
        store.read(name).count()
        for name in ("send_offer_cross_sell", retail_offers.HELD_BACK)
    ] == [1, 3]


def test_budget_assumes_one_redemption_per_offer_at_typical_value(
    spark, example_tables
):
    budget_df = offer_budget(
        spark,
        example_tables,
        RetailSettings(analysis_time=ANALYSIS_TIME, campaign=CAMPAIGN),
    )
    assert collect_sorted_rows(budget_df) == [
        ("offer_average_check_by_count", "1", "Dairy", 2, 2, 15 + 10, 0.75),
        ("offer_average_check_by_period", "1", "Dairy", 1, 1, 15, 0.75),
        ("offer_cross_sell", "1", "Dairy", 1, 1, 20, 2),
        ("offer_cross_sell", "2", "Bread", 1, 1, (10 + 5) / 2, 1.5),
        ("offer_visit_frequency", "1", "Dairy", 1, 1, 15, 1.5),
    ]


def test_rejects_missing_files_and_ambiguous_analysis_time(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"analysis_time.tsv": RETAIL_FILES["analysis_time.tsv"] * 2}
    )
    with pytest.raises(FileNotFoundError, match="loyalty_cards"):
        retail_load.read_raw_tables(spark, input_dir)
    with pytest.raises(ValueError, match="exactly one line"):
        retail_load.read_analysis_time(spark, input_dir)


def test_loyalty_job_resumes_from_interrupted_stage(spark, tmp_path):
    input_dir = write_files(tmp_path / "files", RETAIL_FILES)
    output_dir = f"{tmp_path}/store"

    def count_writes(table_name):
        return len(list(Path(output_dir, table_name).iterdir()))

    with stopped_before_commit(2):
        retail_offers.run_loyalty_job(spark, input_dir, output_dir, CAMPAIGN)
    assert retail_marts.GROUPS not in Store(spark, output_dir)
    for _ in range(2):
        store = retail_offers.run_loyalty_job(spark, input_dir, output_dir, CAMPAIGN)
        assert collect_sorted_rows(retail_offers.read_all_offers(store)) == OFFERS
    assert [
        count_writes(table_name)
        for table_name in ("receipts", retail_marts.GROUPS, "offer_cross_sell")
    ] == [1, 2, 1]

    single_group_campaign = replace(
        CAMPAIGN, cross_sell=replace(CAMPAIGN.cross_sell, groups=1)
    )
    assert (
        retail_offers.run_loyalty_job(
            spark, input_dir, output_dir, single_group_campaign
        )
        .read("offer_cross_sell")
        .count()
        == 1
    )
    assert [
        count_writes(table_name)
        for table_name in ("receipts", retail_marts.GROUPS, "offer_cross_sell")
    ] == [1, 2, 2]

    write_files(input_dir, {"receipts.tsv": ""})
    assert (
        retail_offers.read_all_offers(
            retail_offers.run_loyalty_job(
                spark, input_dir, output_dir, single_group_campaign
            )
        ).count()
        == 0
    )


def test_interrupted_refresh_preserves_existing_marts(spark, tmp_path):
    retail_marts.refresh_marts(
        Store(spark, str(tmp_path)),
        make_retail(spark, **RETAIL_DATA),
        ANALYSIS_TIME.date(),
    )
    with stopped_before_commit():
        retail_marts.refresh_marts(
            Store(spark, str(tmp_path)), make_retail(spark), ANALYSIS_TIME.date()
        )
    assert collect_sorted_rows(
        retail_marts.compute_control_totals(Store(spark, str(tmp_path)))
    ) == [
        (
            "1",
            3,
            Decimal("37.6"),
            2,
            3,
            date(2022, 1, 1),
            date(2022, 1, 15),
            Decimal("15.6"),
        ),
        ("2", 2, 14, 1, 2, date(2022, 1, 1), date(2022, 1, 21), 8),
    ]


def test_overlapping_interrupted_and_duplicate_deliveries_match_full_refresh(
    spark, tmp_path, awkward_tables
):
    rows_by_table = awkward.tables()

    def merge_receipts(start, end):
        delivery = make_retail(
            spark, **rows_by_table | {"receipts": rows_by_table["receipts"][start:end]}
        )
        return retail_marts.merge_delivery(Store(spark, str(tmp_path)), delivery)

    merge_receipts(250, None)
    with stopped_before_commit():
        merge_receipts(0, 120)
    merge_receipts(0, 120)
    merge_receipts(100, 270)
    assert merge_receipts(0, 120).count() == 0
    store = Store(spark, str(tmp_path))
    history_df = store.read(retail_marts.HISTORY)
    periods_df = store.read(retail_marts.PERIODS)
    assert_matches_sql(
        history_df.select(*HISTORY_COLUMNS),
        get_definition_sql("purchase_history"),
        awkward_tables,
    )
    assert_matches_sql(
        periods_df.drop("min_discount"),
        get_definition_sql("purchase_periods"),
        awkward_tables,
    )
