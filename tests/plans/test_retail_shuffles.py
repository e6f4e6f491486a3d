"""Tests for the shuffles that the retail jobs perform when no table is small enough to broadcast."""

from tallyworks.plans import campaign_reviews, retail_marts, retail_offers
from tallyworks.retail import history
from tallyworks.sources.store import Store
from tallyworks.streaming.queries import stream_purchase_history
from tests.examples import ANALYSIS_TIME, RETAIL_FILES, RETAIL_DATA
from tests.support import (
    assert_same_frames,
    noting_shuffles,
    collect_sorted_rows,
    make_retail,
    write_files,
)


def count_shuffles_with_columns(shuffles, *columns):
    return sum(shuffled_columns >= set(columns) for shuffled_columns in shuffles)


def test_loyalty_job_shuffles_history_once(scattered, tmp_path):
    with noting_shuffles() as shuffles:
        store = retail_offers.run_loyalty_job(
            scattered, write_files(tmp_path / "in", RETAIL_FILES), f"{tmp_path}/out"
        )
    assert (
        count_shuffles_with_columns(
            [columns for columns in shuffles if "salt" not in columns],
            *history.RECEIPT_GROUP,
        )
        == 1
    )
    assert (
        retail_marts.merge_delivery(
            store, make_retail(scattered, **RETAIL_DATA)
        ).count()
        == 0
    )


def test_transaction_id_shared_by_two_stores_has_one_row_per_group(spark, scattered):
    rows_by_table = RETAIL_DATA | {
        "receipts": [
            (*receipt[:4], store_id)
            for receipt in RETAIL_DATA["receipts"]
            for store_id in "AB"
        ]
    }
    history_df = history.purchase_history(make_retail(scattered, **rows_by_table))
    assert_same_frames(
        history_df,
        history.summarize_lines(
            history.get_eligible_lines(make_retail(spark, **rows_by_table))
        ),
    )
    assert set(
        collect_sorted_rows(
            history_df.groupBy("transaction_id", "group_id").count(), "count"
        )
    ) == {(1,)}


def test_offer_marts_shuffle_lines_only_for_receipt_and_price_joins(
    scattered, tmp_path
):
    with noting_shuffles() as shuffles:
        campaign_reviews.refresh_offer_marts(
            Store(scattered, str(tmp_path)),
            make_retail(scattered, **RETAIL_DATA),
            ANALYSIS_TIME,
        )
    assert count_shuffles_with_columns(shuffles, "transaction_id", "sku_id") == 2


def test_merge_delivery_does_not_shuffle_history_rows(scattered, tmp_path):
    store = Store(scattered, str(tmp_path))
    retail_marts.merge_delivery(
        store,
        make_retail(
            scattered, **RETAIL_DATA | {"receipts": RETAIL_DATA["receipts"][:2]}
        ),
    )
    with noting_shuffles() as shuffles:
        retail_marts.merge_delivery(store, make_retail(scattered, **RETAIL_DATA))
    assert count_shuffles_with_columns(shuffles, "transaction_id", "group_id") == 0
    assert_same_frames(
        store.read(retail_marts.HISTORY),
        history.purchase_history(make_retail(scattered, **RETAIL_DATA)),
    )


def test_micro_batch_joins_lines_to_receipts_once(scattered, tmp_path, example_tables):
    with noting_shuffles() as shuffles:
        stream_purchase_history(
            scattered, example_tables, Store(scattered, str(tmp_path))
        )
    assert count_shuffles_with_columns(shuffles, "transaction_id", "sku_id") == 2
    assert count_shuffles_with_columns(shuffles, "transaction_id", "group_id") == 0
