"""Test that row counts and IDs remain correct after task failures and shuffle output loss."""

from pyspark import TaskContext
from pyspark.sql.functions import count, desc

from tallyworks.operators.ordering import add_row_numbers
from tallyworks.sources.scratch import materialize_with_metrics
from tests.support import collect_sorted_rows


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def remove_all_shuffle_output(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    df, metrics = materialize_with_metrics(
        fail_first_task_attempt(spark.range(1000, numPartitions=2)), rows=count("*")
    )
    assert df.count() == metrics["rows"] == 1000


def test_row_numbers_are_stable_after_retries_and_shuffle_output_loss(scattered):
    numbered_df, row_count = add_row_numbers(
        fail_first_task_attempt(scattered.range(5000, numPartitions=2)),
        [desc("id")],
        "number",
    )
    remove_all_shuffle_output(scattered)
    assert collect_sorted_rows(numbered_df) == [(i, row_count - i) for i in range(5000)]
