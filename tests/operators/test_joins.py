import pytest
from pyspark.sql.functions import count

from tallyworks.operators.joins import lookup_join, union_all, build_range_filter
from tests.support import (
    TINY_SKEW_LIMITS,
    assert_same_frames,
    executed_plan,
    make_df,
    make_skewed_df,
    collect_sorted_rows,
    session_with,
)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(scattered, how):
    fact_df = make_df(
        scattered,
        "key string, a int",
        [("x", 1), ("x", 2), ("X", 3), ("", 4), (None, 5)],
    )
    lookup_df = make_df(
        scattered, "key string, b int", [("x", 10), ("", 20), (None, 30), ("y", 40)]
    )
    assert_same_frames(
        lookup_join(fact_df, lookup_df, ["key"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="differ in type"):
        lookup_join(
            make_df(spark, "key int", []), make_df(spark, "key long", []), ["key"]
        )


def test_lookup_join_to_aggregate_enables_skew_optimization_unlike_plain_join(spark):
    skewed_df = make_skewed_df(session_with(spark, TINY_SKEW_LIMITS))
    totals_df = skewed_df.groupBy("key").agg(count("*").alias("total"))
    assert "skew=true" in executed_plan(lookup_join(skewed_df, totals_df, ["key"]))
    assert "skew=true" not in executed_plan(skewed_df.join(totals_df, "key"))


@pytest.mark.parametrize(
    "value",
    [
        "id * id - 500",
        "if(id % 9 = 0, NULL, repeat('é', id % 3) || id)",
        "timestamp_ntz'2022-03-13 02:30:00.5' + make_dt_interval(int(id))",
        "date'1999-12-31' + int(id * 100)",
    ],
)
def test_range_filter_keeps_all_non_null_probe_values(spark, value):
    probe_df = spark.range(200).selectExpr(f"{value} AS value")
    assert_same_frames(
        probe_df.filter(build_range_filter(probe_df, "value")), probe_df.dropna()
    )


def test_union_all_matches_columns_by_name(spark):
    dfs = [make_df(spark, "a int, b int", [(1, 2)]), make_df(spark, "b int", [(3,)])]
    assert collect_sorted_rows(union_all(dfs)) == [(1, 2), (None, 3)]
