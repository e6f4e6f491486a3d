"""Test helpers for building small tables, comparing results and injecting job failures."""

import math
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.retail.cleaning import Retail
from tallyworks.school.records import School
from tallyworks.session import run_concurrently
from tallyworks.sources.files import Folder
from tallyworks.sources.tables import SCHEMAS

# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
TINY_SKEW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in column order. Omitted trailing columns are null."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, ddl_schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = spark.createDataFrame([], ddl_schema).schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_skewed_df(spark):
    """Create a DataFrame in which 90% of the rows share the same ``key``."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) AS key"
    )


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, SCHEMAS[name], rows)


def tables(spark, **rows):
    """Return a table reader backed by the given rows. Unspecified tables are empty."""
    return lambda name: table(spark, name, rows.get(name, []))


def make_retail(spark, **rows):
    return Retail.from_raw(tables(spark, **rows))


def school(spark, **rows):
    return School(tables(spark, **rows))


def write_tables(folder, **rows):
    """Append the given rows to each table in ``folder`` as a new Parquet file and return the folder path."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(folder, f"{name}.parquet")
        if name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_index = len(list(table_dir.iterdir()))
            pq.write_table(
                make_arrow_table(schema, rows.get(name, [])),
                table_dir / f"part-{part_index}.parquet",
            )
    return str(folder)


def write_files(folder, files):
    """Write text files from a mapping of relative path to content and return the folder path."""
    for relative_path, text in files.items():
        path = Path(folder, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected, label=""):
    """Assert that two collections of rows are equal, ignoring order and floating-point rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row), label
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{label} {actual_row} != {expected_row}"
    assert len(actual) == len(expected), label


def assert_same_frames(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect())


def run_sql(statement, folder):
    """Run DuckDB SQL over the tables in ``folder`` and return Spark-style dtypes and the result rows."""
    with duckdb.connect() as connection:
        for path in (Path(folder, f"{name}.parquet") for name in SCHEMAS):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        result = connection.sql(statement)
        spark_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def assert_matches_sql(df, statement, folder):
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    expected_dtypes, expected_rows = run_sql(statement, folder)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows, label=folder)
    return len(expected_rows)


def assert_query_matches_sql(query, statement, cases):
    """Check a query against DuckDB for all ``(session, folder)`` cases concurrently and return the row counts."""

    def check_case(session, folder):
        return assert_matches_sql(query(session, folder), statement, folder)

    return run_concurrently(cases[0][0], [partial(check_case, *case) for case in cases])


def session_with(spark, conf_overrides):
    """Create a separate Spark session with the given config overrides."""
    session = spark.newSession()
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    return session


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by AQE."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def shuffled_columns(df):
    """Return the set of column names for each shuffle in the physical plan."""

    def iter_shuffle_columns(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        for child_index in range(node.children().size()):
            yield from iter_shuffle_columns(node.children().apply(child_index))

    return list(iter_shuffle_columns(df._jdf.queryExecution().executedPlan()))


@contextmanager
def noting_shuffles():
    """Record the ``shuffled_columns`` of every DataFrame written to Parquet inside the block."""
    original_write = DataFrameWriter.parquet
    shuffles = []

    def record_and_write(writer, *args, **kwargs):
        shuffles.extend(shuffled_columns(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield shuffles


@contextmanager
def stopped_before_commit(number=1):
    """Inject and expect a failure after the data is written, just before the ``number``-th commit is published."""
    original_publish = Folder.publish_text
    attempts = []

    def publish_or_fail(folder, name, text):
        attempts.append(name)
        if len(attempts) == number:
            raise RuntimeError("stopped for the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


def _sort_rows(rows):
    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
