"""Helpers for persisting fitted model parameters."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def create_parameter_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters, coalesced so that it is written as a single file."""
    columns = spark.createDataFrame([], schema).columns
    arrow_table = pa.table(
        {column: [record[column] for record in records] for column in columns}
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
