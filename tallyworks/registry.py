"""Registry of reports, jobs, streams and models by name, for use from the command line and SQL."""

import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.configuration import Configuration
from tallyworks.models import queries as model_queries
from tallyworks.plans import queries as job_queries
from tallyworks.retail import queries as retail_queries
from tallyworks.retail import sql_functions
from tallyworks.retail.settings import RetailSettings
from tallyworks.school import queries as school_queries
from tallyworks.sources.files import Folder
from tallyworks.sources.store import Store
from tallyworks.sources.tables import SCHEMAS, parquet_tables
from tallyworks.streaming import queries as stream_queries

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        retail_queries,
        school_queries,
        job_queries,
        stream_queries,
        model_queries,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    name: str,
    spark: SparkSession,
    folder: str,
    config: Configuration = Configuration(),
    **options,
) -> DataFrame:
    """Run a query from ``QUERIES``, passing the retail or school settings if it has a ``settings`` parameter."""
    query = QUERIES[name]
    if settings_param := inspect.signature(query).parameters.get("settings"):
        options["settings"] = (
            config.retail
            if settings_param.annotation is RetailSettings
            else config.school
        )
    return query(spark, folder, **options)


def register_views(
    spark: SparkSession,
    folder: str,
    reports: Iterable[str] = (),
    config: Configuration = Configuration(),
) -> None:
    """Register a temporary view for each table in a folder or store, and for each of the named ``reports``.

    If the store has the required marts, also register the group metrics and offers as table-valued functions.
    """
    store = Store(spark, folder)
    read_input = parquet_tables(spark, folder)
    file_names = Folder(spark, folder).names()
    views = {
        table: read_input(table)
        for table in SCHEMAS
        if f"{table}.parquet" in file_names
    }
    views |= {table: store.read(table) for table in store.tables()}
    views |= {name: run_query(name, spark, folder, config) for name in reports}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    if all(mart in store for mart in sql_functions.MARTS):
        sql_functions.register_functions(spark, store.read)
