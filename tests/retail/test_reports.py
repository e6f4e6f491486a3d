"""Check retail reports against hand-calculated results. Contact details and corrupted values are synthetic."""

from datetime import datetime
from decimal import Decimal

from tallyworks.retail import queries
from tallyworks.retail.settings import RetailSettings
from tests.examples import ANALYSIS_TIME
from tests.support import collect_sorted_rows, write_tables

SETTINGS = RetailSettings(analysis_time=ANALYSIS_TIME)


def test_store_shares(spark, example_tables):
    assert collect_sorted_rows(
        queries.store_share(spark, example_tables, SETTINGS)
    ) == [
        ("1", "A", 2, 2 / 3, datetime(2022, 1, 11, 10)),
        ("1", "B", 1, 1 / 3, datetime(2022, 1, 21, 10)),
        ("2", "B", 1, 1, datetime(2022, 1, 15, 10)),
    ]


def test_margins_per_segment(spark, example_tables):
    # With only two customers, neither reaches a top tier. Customer 1 has a churn rate of 1.5; customer 2's is null.
    assert collect_sorted_rows(
        queries.segment_group_margins(spark, example_tables, SETTINGS)
    ) == [
        (1, "1", 1, 2, Decimal("27.6"), Decimal("11.6"), 1),
        (1, "2", 1, 2, 14, 8, 2),
        (3, "1", 1, 1, 10, 4, 1),
    ]


def test_reconciliation_tolerates_one_cent_difference(spark, tmp_path):
    totals = {
        "close": "10.01",
        "far": "10.0101",
        "bare": "1",
        "unpriced": None,
        "malformed": "1,5",
    }
    receipts = [(receipt_id, None, total) for receipt_id, total in totals.items()] * 2
    lines = [
        (receipt_id, None, None, None, "5")
        for receipt_id in ("close", "far", "unpriced", "malformed", None)
    ] * 2
    folder = write_tables(tmp_path, receipts=receipts, receipt_lines=lines)
    assert collect_sorted_rows(queries.receipt_reconciliation(spark, folder)) == [
        ("bare", 1, 0, 0, "no_lines"),
        ("far", Decimal("10.0101"), 2, 10, "mismatch"),
        ("malformed", None, 2, 10, "no_receipt"),
        ("unpriced", None, 2, 10, "no_total"),
    ]


def test_validates_names_emails_and_phone_numbers(spark, tmp_path):
    valid_contacts = [
        ("Al", "жук", "a.b-c_d@mail.example.org", "+70123456789"),
        (None, None, "a@[192.0.2.1]", None),
    ]
    invalid_contacts = [
        ("A", "Ёж", "a+b@example.org", "80123456789"),
        ("Anna ", "Lee\n", "a@example.museum", "+7012345678"),
    ]
    cards = [
        (str(card_id), "1", *contact)
        for card_id, contact in enumerate(valid_contacts + invalid_contacts)
    ]
    columns = [
        "customer_name",
        "customer_surname",
        "customer_primary_email",
        "customer_primary_phone",
    ]
    expected = sorted(
        ("loyalty_cards", *field, 1)
        for contact in invalid_contacts
        for field in zip(columns, contact, strict=True)
    )
    assert (
        collect_sorted_rows(
            queries.retail_validate_rows(
                spark, write_tables(tmp_path, loyalty_cards=cards)
            )
        )
        == expected
    )
