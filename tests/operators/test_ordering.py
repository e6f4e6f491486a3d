from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, last, rank, spark_partition_id

from tallyworks.operators.ordering import (
    get_max_id,
    add_row_numbers,
    with_surrogate_ids,
    with_previous_value,
    with_rank,
)
from tests.support import assert_same_frames, make_df, collect_sorted_rows, session_with


@pytest.fixture(scope="module")
def events(spark):
    """Return events with one hot key and values sparse enough that some of the 16 shuffle partitions have none."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    rng = Random(0)
    rows = [
        (
            i,
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            rng.randrange(5),
            i if rng.random() < 0.02 else None,
        )
        for i in rng.sample(range(800), 800)
    ]
    return make_df(
        session_with(spark, spark_conf),
        "id long, key string, score int, value long",
        rows,
    )


def test_row_numbers_are_consecutive_across_partitions(events):
    numbered_df, count = add_row_numbers(events, [desc("id")], "number", after=2**40)
    assert count == 800
    assert collect_sorted_rows(numbered_df, "id", "number") == [
        (i, 2**40 + 800 - i) for i in range(800)
    ]


def test_row_numbering_handles_empty_input(events):
    empty_df = events.filter("id < 0")
    numbered_df, count = add_row_numbers(empty_df, ["id"], "number")
    assert (numbered_df.collect(), count, get_max_id(empty_df, "id")) == ([], 0, 0)


def test_new_rows_get_surrogate_ids_defaults_and_nulls(spark):
    schema = make_df(spark, "id long, name string, points long, note string", []).schema
    result_df = with_surrogate_ids(
        make_df(spark, "name string", [("b",), ("a",)]),
        schema,
        ["name"],
        41,
        {"points": 0},
    )
    assert collect_sorted_rows(result_df) == [(42, "a", 0, None), (43, "b", 0, None)]


def test_ties_share_a_rank(events):
    expected_df = events.withColumn("rank", rank().over(Window.orderBy(desc("score"))))
    assert collect_sorted_rows(
        with_rank(events, "score", "id", "rank"), "id", "rank"
    ) == collect_sorted_rows(expected_df, "id", "rank")


@pytest.mark.parametrize("value", ["id", "value"])
def test_previous_value_matches_window_function(events, value):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.withColumn(
        "previous", last(value, ignorenulls=True).over(preceding_window)
    )
    assert_same_frames(
        with_previous_value(events, ["key"], ["id"], col(value), "previous"),
        expected_df,
    )


def test_previous_value_distributes_hot_key_across_partitions(events):
    result_df = with_previous_value(events, ["key"], ["id"], col("id"), "previous")
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == "hot"}) >= 4
