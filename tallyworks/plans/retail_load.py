"""Load the shops' tab-separated files into typed tables and reconcile the row counts."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyworks.operators.joins import union_all
from tallyworks.operators.quality import passes_rules
from tallyworks.retail import quality
from tallyworks.retail.cleaning import clean_table
from tallyworks.retail.history import MONEY_TYPE
from tallyworks.session import run_concurrently
from tallyworks.sources.delimited import (
    FIELD_COUNT_RULE,
    TSV,
    FileLayout,
    read_delimited,
)
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Commit, Store
from tallyworks.sources.tables import RETAIL_SCHEMAS

QUARANTINE = "quarantine"
LOAD_REPORT = "load_report"
BAD_VALUES = "bad_values"
KEY_PROBLEMS = "key_problems"

ANALYSIS_TIME_FILE = "analysis_time"

# The column of each table whose sum serves as its control total.
_CONTROL_AMOUNTS = {
    "receipts": "transaction_summ",
    "receipt_lines": "sku_summ_paid",
    "store_prices": "sku_retail_price",
}


def load_files(store: Store, folder: str, layout: FileLayout = TSV) -> DataFrame:
    """Overwrite the stored tables with those in ``folder``, and return the load report.

    Each table is read from ``<table>.tsv`` or the files in the subfolder ``<table>``. The data quality reports
    ``BAD_VALUES`` and ``KEY_PROBLEMS`` are also written, and list what the shops should correct.
    """
    raw_tables = read_raw_tables(store.spark, folder, layout)
    with store.commit() as commit:
        commit.replace_all(
            split_valid_and_quarantined(raw_tables)
            | {KEY_PROBLEMS: quality.find_key_problems(raw_tables.get)}
        )
        invalid_rows = union_all(
            [commit.read(QUARANTINE), quality.find_content_violations(raw_tables)]
        )
        commit.replace_all(
            {
                BAD_VALUES: quality.count_invalid_values(invalid_rows),
                LOAD_REPORT: _build_load_report(raw_tables, commit),
            }
        )
    return store.read(LOAD_REPORT)


def read_raw_tables(
    spark: SparkSession, folder: str, layout: FileLayout = TSV
) -> dict[str, DataFrame]:
    """Read the five tables with string columns. Each is parsed once into a scratch table that later steps scan."""

    def stage_table(table: str) -> DataFrame:
        path = layout.require(spark, folder, table)
        return materialize(
            read_delimited(spark, path, RETAIL_SCHEMAS[table].names, layout)
        )

    staged = run_concurrently(
        spark, [partial(stage_table, table) for table in RETAIL_SCHEMAS]
    )
    return dict(zip(RETAIL_SCHEMAS, staged, strict=True))


def read_analysis_time(
    spark: SparkSession, folder: str, layout: FileLayout = TSV
) -> datetime:
    """Read the analysis time from its single-line file in ``folder``."""
    path = layout.require(spark, folder, ANALYSIS_TIME_FILE)
    lines = read_delimited(spark, path, ["analysis_time"], layout).take(2)
    if len(lines) != 1:
        raise ValueError(f"{path} must hold exactly one line")
    return datetime.strptime(lines[0].analysis_time, "%d.%m.%Y %H:%M:%S")


def split_valid_and_quarantined(
    raw_tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Return the five typed tables and a ``QUARANTINE`` table of malformed rows with their raw text and violations."""
    typed_tables = {
        table: clean_table(table, df.filter(passes_rules([FIELD_COUNT_RULE])))
        for table, df in raw_tables.items()
    }
    return typed_tables | {
        QUARANTINE: quality.find_malformed_rows(raw_tables, FIELD_COUNT_RULE)
    }


def _build_load_report(
    raw_tables: Mapping[str, DataFrame], commit: Commit
) -> DataFrame:
    """Reconcile each table's input row count with its quarantined and loaded row counts."""
    row_metrics = [commit.read(QUARANTINE).selectExpr("table_name", "1 AS quarantined")]
    for table, schema in RETAIL_SCHEMAS.items():
        name_expr = f"'{table}' AS table_name"
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in schema.names
        )
        length_expr = " + ".join(
            f"coalesce(length({column}), 0L)" for column in schema.names
        )
        row_metrics += [
            raw_tables[table].selectExpr(
                name_expr,
                "1 AS was_read",
                f"{null_count_expr} AS nulls",
                f"{length_expr} AS length",
            ),
            commit.read(table).selectExpr(
                name_expr,
                "1 AS loaded",
                f"{_CONTROL_AMOUNTS.get(table, 'NULL')} AS amount",
            ),
        ]
    table_names = commit.store.spark.tvf.explode(lit(list(RETAIL_SCHEMAS))).toDF(
        "table_name"
    )
    return (
        union_all([table_names, *row_metrics])
        .groupBy("table_name")
        .agg(
            expr("count(was_read) AS rows_read"),
            expr("coalesce(sum(nulls), 0) AS null_fields"),
            expr("coalesce(sum(length), 0) AS text_length"),
            expr("count(quarantined) AS rows_quarantined"),
            expr(
                "count(was_read) - count(quarantined) - count(loaded) AS rows_repeated"
            ),
            expr("count(loaded) AS rows_loaded"),
            F.sum("amount").cast(MONEY_TYPE).alias("amount_total"),
        )
    )
