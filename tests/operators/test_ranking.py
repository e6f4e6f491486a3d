import pytest
from pyspark.sql.functions import col, desc

from tallyworks.operators.ranking import top_n_per_group
from tests.support import make_df, physical_plan, collect_sorted_rows


def test_ties_are_kept_on_request(spark):
    df = make_df(
        spark,
        "key string, score int, name string",
        [("k", 2, "b"), ("k", 2, "a"), ("k", 1, "c"), (None, 0)],
    )
    assert collect_sorted_rows(
        top_n_per_group(df, ["key"], [desc("score"), "name"]), "name"
    ) == [("a",), (None,)]
    assert collect_sorted_rows(
        top_n_per_group(df, ["key"], [desc("score")], keep_ties=True), "name"
    ) == [("a",), ("b",), (None,)]


@pytest.mark.parametrize("count", [0, 3, 1500])
def test_returns_exactly_n_rows_per_group(spark, count):
    df = spark.range(4000).withColumn("key", col("id") % 2)
    assert collect_sorted_rows(top_n_per_group(df, ["key"], ["id"], count), "id") == [
        (i,) for i in range(2 * count)
    ]


def test_group_limit_is_applied_before_shuffle(spark):
    plan = physical_plan(
        top_n_per_group(
            spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]
