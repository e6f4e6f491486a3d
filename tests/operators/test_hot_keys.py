import pytest
from pyspark.sql.functions import spark_partition_id

from tallyworks.operators.hot_keys import clustered_join, detect_hot_keys, salted_join
from tallyworks.retail.cleaning import Retail, attribute_receipts
from tests.support import assert_same_frames, make_df, collect_sorted_rows, session_with

NUM_RECEIPTS = 90_000


@pytest.fixture(scope="module")
def unsplit(spark):
    """Return a session with auto-broadcast and AQE disabled, as in a stateful stream over very large tables."""
    return session_with(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )


def make_retail_with_hot_card(session):
    """Build retail data with a third of the receipts on card 0, all with the same timestamp and store."""
    tables = {
        "loyalty_cards": session.range(20_000).selectExpr(
            "string(id) AS customer_card_id",
            "string(id) AS customer_id",
            *(
                f"'' AS customer_{field}"
                for field in ("name", "surname", "primary_email", "primary_phone")
            ),
        ),
        "receipts": session.range(NUM_RECEIPTS).selectExpr(
            "string(id) AS transaction_id",
            "string(if(id % 3 = 0, 0, id % 20000)) AS customer_card_id",
            "'5' AS transaction_summ",
            "'01.01.2022 10:00:00' AS transaction_datetime",
            "'A' AS transaction_store_id",
        ),
    }
    return Retail.from_raw(tables.get)


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_detects_hot_keys_that_fill_half_a_partition(spark):
    key_expr = "CASE WHEN id % 10 < 3 THEN -1 WHEN id % 10 = 3 THEN -2 WHEN id % 10 < 6 THEN NULL ELSE id % 50000 END"
    df = spark.range(400_000, numPartitions=7).selectExpr(f"{key_expr} AS key")
    assert detect_hot_keys(df, "key") == pytest.approx({-1: 3 / 8, -2: 1 / 8}, abs=0.01)
    assert (
        detect_hot_keys(df.filter("key >= 0"), "key")
        == detect_hot_keys(df.limit(0), "key")
        == {}
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_even_with_incorrect_hot_keys(scattered, how):
    fact_df = make_df(
        scattered,
        "key string, id int",
        [(key, n) for key in ("x", "y", "z", None) for n in range(20)],
    )
    lookup_df = make_df(
        scattered, "key string, value int", [("x", 1), ("x", 2), ("y", 3), (None, 4)]
    )
    joined_df = salted_join(
        fact_df, lookup_df, "key", {"x": 0.5, "z": 0.1, "absent": 0.001}, "id", how
    )
    assert_same_frames(joined_df, fact_df.join(lookup_df, "key", how))


def test_clustered_join_matches_plain_join(scattered):
    fact_rows = [
        (key, item, n)
        for key in ("x", "y", "z", None)
        for item in (1, 2, None)
        for n in range(9)
    ]
    fact_df = make_df(scattered, "key string, item int, id int", fact_rows)
    lookup_rows = [
        ("x", 1, 1),
        ("x", 1, 1),
        ("x", 2, None),
        ("y", 2, 3),
        ("y", None, 4),
        (None, 1, 5),
        ("w", 1, 6),
    ]
    lookup_df = make_df(scattered, "key string, item int, value int", lookup_rows)
    joined_df = clustered_join(
        fact_df, lookup_df, ["key", "item"], {"x": 0.5}, "id", "part"
    )
    assert_same_frames(joined_df.drop("part"), fact_df.join(lookup_df, ["key", "item"]))
    assert len(set(collect_sorted_rows(joined_df.filter("key = 'x'"), "part"))) > 1


def test_salting_limits_partition_skew_from_hot_card(unsplit):
    retail = make_retail_with_hot_card(unsplit)
    partition_sizes = count_rows_per_partition(retail.purchases)
    assert (
        sum(partition_sizes) == NUM_RECEIPTS and max(partition_sizes) < NUM_RECEIPTS / 5
    )
    assert (
        max(
            count_rows_per_partition(
                attribute_receipts(retail.receipts, retail.cards, {})
            )
        )
        > NUM_RECEIPTS / 3
    )


def test_skips_hot_key_detection_when_cards_can_be_broadcast(spark, small_tables):
    assert Retail.open(spark, small_tables).hot_cards == {}
