from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    shared_folder,
)


def first_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert first_file(materialize(spark.range(3))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("size", "expected"),
    [(4, {"rows": 4, "highest": 3}), (0, {"rows": 0, "highest": None})],
)
def test_collects_metrics_during_write(spark, size, expected):
    df, metrics = materialize_with_metrics(
        spark.range(size), rows=count("*"), highest=F.max("id")
    )
    assert (df.count(), metrics) == (size, expected)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, [lambda: materialize(spark.range(3))]),
        ]
        assert all(first_file(df).exists() for df in scoped_dfs)
    assert not any(first_file(df).exists() for df in scoped_dfs)
    assert outer_df.count() == 3
