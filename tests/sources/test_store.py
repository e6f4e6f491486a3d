from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyworks.sources import store as store_module
from tallyworks.sources.store import Store
from tests.support import make_df, collect_sorted_rows, stopped_before_commit


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def reopen_store(store):
    return Store(store.spark, store.root)


def make_key_value_df(store, *rows):
    return make_df(store.spark, "key string, value long", rows).coalesce(1)


def test_commits_tables_and_marks_atomically(store):
    with store.commit() as commit:
        commit.replace("a", make_key_value_df(store, ("old", 1)))
    with stopped_before_commit(), store.commit() as commit:
        commit.replace_all(
            {"a": make_key_value_df(store, ("new", 2)), "b": make_key_value_df(store)}
        )
        commit.set_mark("batch", 1)
    for reader in (store, reopen_store(store)):
        assert (
            reader.tables(),
            reader.mark("batch"),
            collect_sorted_rows(reader.read("a")),
        ) == (["a"], None, [("old", 1)])


def test_reader_keeps_snapshot_when_table_is_replaced(store):
    with store.commit() as commit:
        commit.replace("a", make_key_value_df(store, ("old", 1)))
    snapshot_df = store.read("a")
    old_folders = store.folders("a")
    with store.commit() as commit:
        commit.replace("a", make_key_value_df(store, ("new", 2)))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(store.read("a"))) == (
        [("old", 1)],
        [("new", 2)],
    )
    assert store.superseded_folders("a") == old_folders


def test_rejects_conflicting_commit_from_second_writer(store):
    second_writer = reopen_store(store)
    with store.commit() as commit:
        commit.set_mark("winner", "first")
    with pytest.raises(FileExistsError), second_writer.commit() as commit:
        commit.set_mark("winner", "second")
    assert reopen_store(store).mark("winner") == "first"


def test_append_rejects_schema_mismatch(store):
    with store.commit() as commit:
        commit.append("a", make_key_value_df(store))
        with pytest.raises(ValueError, match="has columns"):
            commit.append("a", make_df(store.spark, "key string, value string", []))


def test_compaction_reduces_folder_count_and_preserves_results(store, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACTION_FAN_IN", 2)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    for batch_id in range(5):
        batch_df = make_key_value_df(
            store, ("always", 1), (f"only {batch_id}", batch_id)
        )
        with store.commit() as commit:
            commit.accumulate("sums", batch_df, ["key"], sum_by_key)
            commit.append_unseen("firsts", batch_df, ["key"], span="value")
    unique_key_rows = [(f"only {batch_id}", batch_id) for batch_id in range(5)]
    assert collect_sorted_rows(reopen_store(store).read("sums")) == [
        ("always", 5),
        *unique_key_rows,
    ]
    assert collect_sorted_rows(reopen_store(store).read("firsts")) == [
        ("always", 1),
        *unique_key_rows,
    ]
    assert len(store.folders("sums")) == len(store.folders("firsts")) == 2


def test_matching_skips_most_rows_despite_outlier_date_in_probe(store):
    df = store.spark.range(1_000_000, numPartitions=1).selectExpr(
        "id", "date'2020-01-01' + int(id % 1000) AS day"
    )
    with store.commit() as commit:
        commit.append("rows", df, span="day")
    matched_df = store.matching(
        "rows", df.filter("id IN (0, 998, 999)"), ["id"], span="day"
    )
    assert collect_sorted_rows(matched_df) == [
        (0, date(2020, 1, 1)),
        (998, date(2022, 9, 25)),
        (999, date(2022, 9, 26)),
    ]
    assert count_scanned_rows(matched_df) < 100_000
    assert store.matching("rows", df.limit(0), ["id"], span="day").count() == 0


def count_scanned_rows(df):
    """Return the number of rows read by the Parquet scan of an already executed DataFrame."""
    plan = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()
