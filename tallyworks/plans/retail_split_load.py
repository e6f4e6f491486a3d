"""Load the eight-file layout, in which card holders and group names are separate dimension tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    to_json,
    when,
)

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.quality import Rule, not_null, passes_rules, violations
from tallyworks.retail.cleaning import format_rules_for, cast_columns
from tallyworks.retail.quality import CONTENT_RULES
from tallyworks.session import run_concurrently
from tallyworks.sources.delimited import (
    FIELD_COUNT_RULE,
    TSV,
    UNSPLIT_RECORD,
    FileLayout,
    read_delimited,
)
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Commit, Store
from tallyworks.sources.tables import REGISTER_SCHEMAS, RETAIL_SCHEMAS

QUARANTINE = "quarantine"
LOAD_REPORT = "load_report"
BAD_VALUES = "bad_values"
REPEATED_KEYS = "repeated_keys"
UNMATCHED_IDS = "unmatched_ids"

# The columns of each file, in order.
FILES = {
    **{name: schema.names[1:] for name, schema in REGISTER_SCHEMAS.items()},
    **{name: schema.names for name, schema in RETAIL_SCHEMAS.items()},
    "loyalty_cards": ["customer_card_id", "customer_id"],
    "product_grid": ["sku_id", "sku_name", "group_id"],
    "analysis_time": ["analysis_time"],
}
# Files whose first column is the primary key.
KEYED_FILES = ("card_holders", "loyalty_cards", "product_grid", "receipts")
# Each child table's last column is a foreign key to its parent table's first column.
_PARENT_TABLES = {"loyalty_cards": "card_holders", "product_grid": "sku_groups"}
_REPORT_COUNT_COLUMNS = (
    """rows_read rows_quarantined rows_repeated rows_loaded null_fields text_length
    repeated_keys rows_flagged rows_unmatched""".split()
)


def has_split_layout(
    spark: SparkSession, folder: str, layout: FileLayout = TSV
) -> bool:
    """Return whether a folder uses the eight-file layout rather than the five-table layout."""
    return any(layout.locate(spark, folder, table) for table in REGISTER_SCHEMAS)


def load_split_files(
    spark: SparkSession, input_folder: str, output_folder: str, layout: FileLayout = TSV
) -> DataFrame:
    """Overwrite the eight tables in ``output_folder`` and return a load report that accounts for every row.

    A row is quarantined if a value is malformed, or if its key is null or shared with a different row.
    Exact duplicates in keyed files are deduplicated. Invalid names and contact details are loaded and listed
    in ``BAD_VALUES``; orphaned foreign keys are loaded and listed in ``UNMATCHED_IDS``.
    ``REPEATED_KEYS`` lists all duplicate keys.
    """
    store = Store(spark, output_folder)
    with store.commit() as commit:
        write_split_tables(commit, input_folder, layout)
    return store.read(LOAD_REPORT)


def write_split_tables(commit: Commit, folder: str, layout: FileLayout = TSV) -> None:
    """Write the tables and data quality reports within an existing commit; see ``load_split_files``."""
    spark = commit.store.spark
    staged_dfs = run_concurrently(
        spark, [partial(_stage_file, spark, folder, name, layout) for name in FILES]
    )
    raw_tables = dict(zip(FILES, staged_dfs, strict=True))
    typed_tables = {
        name: cast_columns(df.filter(passes_rules(_blocking_rules(name))), FILES[name])
        for name, df in raw_tables.items()
    }
    quality_tables = {
        QUARANTINE: union_all(
            _get_quarantined_rows(name, df) for name, df in raw_tables.items()
        ),
        BAD_VALUES: _count_invalid_values(raw_tables),
        REPEATED_KEYS: union_all(
            _find_duplicate_keys(name, raw_tables[name]) for name in KEYED_FILES
        ),
    }
    commit.replace_all(typed_tables | quality_tables)
    commit.replace(
        UNMATCHED_IDS,
        union_all(_find_unmatched_ids(commit, name) for name in _PARENT_TABLES),
    )
    commit.replace(LOAD_REPORT, _build_load_report(raw_tables, commit))


def _stage_file(
    spark: SparkSession, folder: str, name: str, layout: FileLayout
) -> DataFrame:
    """Read a file as string columns, collapsing exact duplicates if it has a primary key.

    ``copies`` counts the input rows that each row represents. In keyed files, ``versions`` counts
    the distinct rows that share a key, and is null if the key has no conflicts.
    """
    df = read_delimited(spark, layout.require(spark, folder, name), FILES[name], layout)
    if name in KEYED_FILES:
        key = FILES[name][0]
        deduplicated_df = materialize(
            df.groupBy(*df.columns).agg(count("*").alias("copies"))
        )
        conflicting_keys = (
            deduplicated_df.groupBy(key)
            .agg(count("*").alias("versions"))
            .filter("versions > 1")
        )
        df = lookup_join(deduplicated_df, materialize(conflicting_keys), [key], "left")
    else:
        df = materialize(df).withColumn("copies", lit(1).cast("long"))
    return df.withColumn("file_name", lit(name))


def _blocking_rules(name: str) -> list[Rule]:
    key = FILES[name][0]
    key_rules = (
        [not_null(key), Rule(key, "conflicting_key", "versions IS NULL")]
        if name in KEYED_FILES
        else []
    )
    return [FIELD_COUNT_RULE, *format_rules_for(FILES[name]), *key_rules]


def _value_rules(name: str) -> list[Rule]:
    """Return the format and content rules for a file. The id column of ``sku_groups`` is exempt."""
    validated_columns = FILES[name][1:] if name == "sku_groups" else FILES[name]
    return [
        *format_rules_for(validated_columns),
        *(rule for rule in CONTENT_RULES if rule.column in validated_columns),
    ]


def _get_quarantined_rows(name: str, df: DataFrame) -> DataFrame:
    rules = _blocking_rules(name)
    record_json = to_json(struct(*FILES[name], UNSPLIT_RECORD))
    return df.filter(~passes_rules(rules)).select(
        "file_name", record_json.alias("record"), violations(rules), "copies"
    )


def _count_invalid_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    invalid_df = union_all(
        df.filter(~passes_rules(rules)).select("file_name", "copies", violations(rules))
        for name, df in raw_tables.items()
        if (rules := _value_rules(name))
    )
    violations_df = invalid_df.select("file_name", "copies", inline("violations"))
    return violations_df.groupBy("file_name", "column_name", "rule", "bad_value").agg(
        F.sum("copies").alias("row_count")
    )


def _find_duplicate_keys(name: str, df: DataFrame) -> DataFrame:
    duplicates_by_key = df.filter("copies > 1 OR versions > 1").groupBy(
        "file_name", col(FILES[name][0]).alias("key_value")
    )
    return duplicates_by_key.agg(
        F.sum("copies").alias("row_count"), count("*").alias("versions")
    ).dropna()


def _find_unmatched_ids(commit: Commit, name: str) -> DataFrame:
    foreign_key = FILES[name][-1]
    key_counts = (
        commit.read(name)
        .groupBy(foreign_key)
        .agg(count("*").alias("row_count"))
        .dropna()
    )
    unmatched_df = key_counts.join(
        commit.read(_PARENT_TABLES[name]).select(foreign_key).distinct(),
        foreign_key,
        "anti",
    )
    return unmatched_df.select(
        lit(name).alias("file_name"), col(foreign_key).alias("id_value"), "row_count"
    )


def _build_load_report(
    raw_tables: Mapping[str, DataFrame], commit: Commit
) -> DataFrame:
    """Aggregate read, quarantined and loaded row counts and data quality metrics per file."""
    metric_dfs = [
        commit.store.spark.tvf.explode(lit(list(FILES))).toDF("file_name"),
        commit.read(QUARANTINE).selectExpr("file_name", "copies AS rows_quarantined"),
        commit.read(REPEATED_KEYS).selectExpr("file_name", "1 AS repeated_keys"),
        commit.read(UNMATCHED_IDS).selectExpr(
            "file_name", "row_count AS rows_unmatched"
        ),
    ]
    copies = col("copies")
    for name, columns in FILES.items():
        input_metrics = {
            "rows_read": copies,
            "rows_repeated": when(passes_rules(_blocking_rules(name)), copies - 1),
            "null_fields": copies
            * sum(isnull(column).cast("int") for column in columns),
            "text_length": copies * length(concat_ws("", *columns)),
            "rows_flagged": when(~passes_rules(_value_rules(name)), copies),
        }
        metric_dfs.append(
            raw_tables[name]
            .withColumns(input_metrics)
            .select("file_name", *input_metrics)
        )
        metric_dfs.append(
            commit.read(name).selectExpr(f"'{name}' AS file_name", "1 AS rows_loaded")
        )
    totals = (
        coalesce(F.sum(metric), lit(0)).alias(metric)
        for metric in _REPORT_COUNT_COLUMNS
    )
    return union_all(metric_dfs).groupBy("file_name").agg(*totals)
