"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyworks.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet compression codec for scratch tables and stored tables.
COMPRESSION = "zstd"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions may leave it unset; they use a temp folder deleted on exit."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file://{_create_local_temp_dir().name}"


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for a job whose caller does not specify one."""
    return f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context when it exits, rather than at application exit.

    Long-running applications, such as streaming jobs, wrap each unit of work in this.
    """
    with Folder(spark, shared_folder(spark)).temporary_child("scratch") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    This truncates the lineage and survives executor loss. Parquet also gives downstream steps
    column pruning and accurate size statistics, which Spark uses to plan broadcast joins.
    """
    spark = reader or rows.sparkSession
    folder = _scope_folder.get() or Folder(
        spark, shared_folder(spark)
    ).child_until_exit("scratch")
    path = f"{folder}/{uuid4().hex}"
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyworks-", ignore_cleanup_errors=True)
