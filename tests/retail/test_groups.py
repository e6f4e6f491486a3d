import re
from datetime import date
from decimal import Decimal

import pytest

from tallyworks.definitions import get_definition_sql, prepend_dependencies
from tallyworks.operators import sizing
from tallyworks.retail import groups, history, queries
from tallyworks.retail.groups import MarginWindow
from tallyworks.retail.settings import RetailSettings
from tallyworks.sources.scratch import materialize
from tests.examples import ANALYSIS_TIME, RETAIL_DATA
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    noting_shuffles,
    physical_plan,
    collect_sorted_rows,
    make_retail,
    shuffled_columns,
)

DAY = ANALYSIS_TIME.date()


@pytest.fixture(scope="module")
def example_history(spark):
    return materialize(history.purchase_history(make_retail(spark, **RETAIL_DATA)))


def test_line_cost_uses_its_own_product_price(example_history):
    expected = [
        ("1", "1", 6),
        ("1", "2", 4),
        ("2", "1", 10),
        ("3", "2", 2),
        ("4", "1", 6),
    ]
    assert (
        collect_sorted_rows(example_history, "transaction_id", "group_id", "group_cost")
        == expected
    )


def test_history_deduplicates_receipts_and_prices_but_not_lines(spark):
    duplicated_tables = {
        name: RETAIL_DATA[name] * 2
        for name in ("receipts", "store_prices", "receipt_lines")
    }
    duplicated_tables["store_prices"] += [("B", "1", "5", "99"), ("B", "1", "7", None)]
    history_df = history.purchase_history(
        make_retail(spark, **RETAIL_DATA | duplicated_tables)
    ).filter("transaction_id = '4'")
    assert collect_sorted_rows(
        history_df, "group_cost", "group_summ", "group_sum_paid"
    ) == [(12, 20, 20)]


def test_purchase_periods_on_example_data(example_history):
    assert collect_sorted_rows(
        history.purchase_periods(example_history).drop("min_discount")
    ) == [
        ("1", "1", date(2022, 1, 1), date(2022, 1, 11), 2, 5.5, 0.07),
        ("1", "2", date(2022, 1, 1), date(2022, 1, 21), 2, 10.5, 0.2),
        ("2", "1", date(2022, 1, 15), date(2022, 1, 15), 1, 1.0, 0.0),
    ]


def test_group_metrics_on_example_data(example_history):
    assert_same_rows(
        groups.group_metrics(example_history, DAY)
        .select(*groups.GROUP_COLUMNS)
        .collect(),
        [
            ("1", "1", 1.0, 20 / 5.5, 4.5 / 5.5, Decimal("11.6"), 1.0, 0.07, 0.915),
            ("1", "2", 2 / 3, 10 / 10.5, 9.5 / 10.5, 8, 0.5, 0.2, 0.9),
            ("2", "1", 1.0, 16.0, 0.0, 4, 0.0, 0.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("window", "margins"),
    [
        (MarginWindow("days", 16), [0, 2, 4]),
        (MarginWindow("days", 15), [0, 2, 0]),
        (MarginWindow("receipts", 1), [Decimal("8.6"), 2, 4]),
        (MarginWindow("receipts", 32_767), [Decimal("11.6"), 8, 4]),
        (MarginWindow("days", 0), []),
        (MarginWindow("receipts", 0), []),
    ],
    ids=str,
)
def test_margin_windows(example_history, window, margins):
    rows = collect_sorted_rows(
        groups.group_metrics(example_history, DAY, window),
        "customer_id",
        "group_id",
        "group_margin",
    )
    assert [margin for _, _, margin in rows] == margins


def test_view_by_receipts_differs_only_in_margin(scattered, awkward_tables):
    expected_sql = prepend_dependencies(
        "-- uses: groups_view, group_margin_by_transactions\n"
        "SELECT g.* REPLACE (latest.group_margin AS group_margin) "
        "FROM groups_view g JOIN group_margin_by_transactions latest USING (customer_id, group_id)"
    )
    view_df = queries.groups_view(
        scattered, awkward_tables, RetailSettings(margin=MarginWindow("receipts", 5))
    )
    assert_matches_sql(view_df, expected_sql, awkward_tables)


@pytest.mark.parametrize(
    ("mode", "amount"),
    [("weeks", 1), ("days", -1), ("days", 32_768), ("receipts", 1.5)],
)
def test_invalid_margin_windows_are_rejected(mode, amount):
    with pytest.raises(ValueError, match="margin"):
        MarginWindow(mode, amount)


def test_affinity_partition_count_scales_with_input_size(
    spark, medium_tables, monkeypatch
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 1
    input_bytes = sizing.estimate_input_bytes(
        queries.group_affinity(spark, medium_tables)
    )
    monkeypatch.setattr(
        sizing, "INPUT_BYTES_PER_TASK", input_bytes // num_partitions + 1
    )
    affinity_df = queries.group_affinity(spark, medium_tables)
    assert (
        re.findall(
            r"hashpartitioning\(customer_id.*, (\d+)\)", physical_plan(affinity_df)
        )
        == [str(num_partitions)] * 2
    )
    assert_matches_sql(affinity_df, get_definition_sql("group_affinity"), medium_tables)
    assert affinity_df.rdd.getNumPartitions() == num_partitions


def test_view_by_receipts_prices_lines_once(scattered, example_tables):
    with noting_shuffles() as shuffles:
        shuffles += shuffled_columns(
            queries.groups_view_by_receipts(scattered, example_tables)
        )
    assert sum("sku_amount" in columns for columns in shuffles) == 2
