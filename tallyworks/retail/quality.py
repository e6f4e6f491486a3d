"""Data quality checks that report issues for the stores to correct."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, isnull, lit, when

from tallyworks.functions.exact import Number, as_decimal
from tallyworks.functions.parsing import matches_pattern
from tallyworks.operators.joins import union_all
from tallyworks.operators.quality import (
    KeyConstraint,
    Rule,
    get_invalid_rows,
    find_key_violations,
)
from tallyworks.retail.cleaning import Retail, format_rules
from tallyworks.sources.tables import RETAIL_SCHEMAS, TableReader

# Patterns for a valid person name, email address, phone number and group id, and the pattern
# that a product or group name must not match.
PERSON_NAME_PATTERN = r"[A-Za-zА-я]{2,}"
EMAIL_PATTERN = r"[A-Za-z0-9_.-]+@(\[([0-9]{1,3}\.){3}|([A-Za-z0-9-]+\.)++)([A-Za-z]{2,4}|[0-9]{1,3})\]?"
PHONE_PATTERN = r"\+7[0-9]{10}"
GROUP_ID_PATTERN = r"[0-9]+"
WORDLESS_PATTERN = r"[0-9+_@.-]+"

# Violations of these rules are reported, but do not exclude a row from the analytics.
CONTENT_RULES = [
    Rule(
        "customer_name",
        "person_name",
        matches_pattern("customer_name", PERSON_NAME_PATTERN),
    ),
    Rule(
        "customer_surname",
        "person_name",
        matches_pattern("customer_surname", PERSON_NAME_PATTERN),
    ),
    Rule(
        "customer_primary_email",
        "email",
        matches_pattern("customer_primary_email", EMAIL_PATTERN),
    ),
    Rule(
        "customer_primary_phone",
        "phone",
        matches_pattern("customer_primary_phone", PHONE_PATTERN),
    ),
    Rule(
        "sku_name",
        "product_name",
        f"NOT {matches_pattern('sku_name', WORDLESS_PATTERN)}",
    ),
    Rule(
        "group_name",
        "product_name",
        f"NOT {matches_pattern('group_name', WORDLESS_PATTERN)}",
    ),
    Rule("group_id", "digits", matches_pattern("group_id", GROUP_ID_PATTERN)),
]

# Key constraints, indexed by the problem label reported for their orphaned foreign keys.
KEYS = {
    "unknown_card": KeyConstraint(
        "loyalty_cards", "customer_card_id", [("receipts", "customer_card_id")]
    ),
    "unknown_receipt": KeyConstraint(
        "receipts", "transaction_id", [("receipt_lines", "transaction_id")]
    ),
    "unknown_sku": KeyConstraint(
        "product_grid",
        "sku_id",
        [("receipt_lines", "sku_id"), ("store_prices", "sku_id")],
    ),
    "unknown_store": KeyConstraint(
        "store_prices",
        "transaction_store_id",
        [("receipts", "transaction_store_id")],
        unique=False,
    ),
}


def find_malformed_rows(
    raw_tables: Mapping[str, DataFrame], *extra_rules: Rule
) -> DataFrame:
    """Return rows that have an unparseable amount or datetime or fail ``extra_rules``, with their violations."""
    return _union_invalid_rows(
        raw_tables, lambda table: [*extra_rules, *format_rules(table)]
    )


def find_content_violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows that violate any of the ``CONTENT_RULES``. Their tables have no amounts or datetimes."""
    return _union_invalid_rows(
        raw_tables,
        lambda table: [
            rule for rule in CONTENT_RULES if rule.column in RETAIL_SCHEMAS[table].names
        ],
    )


def find_rule_violations(read_raw: TableReader) -> DataFrame:
    """Return every raw row that violates a rule, with all of its violations."""
    raw_tables = {table: read_raw(table) for table in RETAIL_SCHEMAS}
    return union_all(
        [find_malformed_rows(raw_tables), find_content_violations(raw_tables)]
    )


def count_invalid_values(invalid_rows: DataFrame) -> DataFrame:
    """Count the violations from ``find_rule_violations`` per table, column and invalid value."""
    return (
        invalid_rows.select("table_name", inline("violations"))
        .groupBy("table_name", "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def find_key_problems(read_raw: TableReader) -> DataFrame:
    """Find duplicate keys, duplicate prices and orphaned foreign keys across all raw rows."""
    key_violations = [
        find_key_violations(read_raw, constraint).replace(
            "orphan", orphan_label, "problem"
        )
        for orphan_label, constraint in KEYS.items()
    ]
    duplicate_prices = (
        read_raw("store_prices")
        .groupBy(
            col("transaction_store_id").alias("key_value"),
            col("sku_id").alias("second_value"),
        )
        .agg(count("*").alias("row_count"))
        .dropna()
        .filter(col("row_count") > 1)
        .withColumns(
            {"table_name": lit("store_prices"), "problem": lit("repeated_price")}
        )
    )
    return (
        union_all([*key_violations, duplicate_prices])
        .fillna({"second_value": ""})
        .select("table_name", "problem", "key_value", "second_value", "row_count")
    )


def reconcile_receipts(retail: Retail, tolerance: Number = 0.01) -> DataFrame:
    """Find receipts whose total differs from the sum of their lines, or whose header, total or lines are missing."""
    receipt_totals = retail.receipts.select(
        "transaction_id",
        col("transaction_summ").alias("receipt_total"),
        lit(True).alias("delivered"),
    )
    line_totals = (
        retail.lines.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(count("*").alias("line_count"), F.sum("sku_summ_paid").alias("lines_paid"))
    )
    lines_paid = coalesce("lines_paid", lit(0))
    problem = (
        when(isnull("delivered"), "no_receipt")
        .when(isnull("line_count"), "no_lines")
        .when(isnull("receipt_total"), "no_total")
        .when(
            F.abs(col("receipt_total") - lines_paid) > lit(as_decimal(tolerance)),
            "mismatch",
        )
    )
    return (
        receipt_totals.join(line_totals, "transaction_id", "full")
        .select(
            "transaction_id",
            "receipt_total",
            coalesce("line_count", lit(0)).alias("line_count"),
            lines_paid.alias("lines_paid"),
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )


def _union_invalid_rows(
    raw_tables: Mapping[str, DataFrame], get_rules: Callable[[str], list[Rule]]
) -> DataFrame:
    return union_all(
        get_invalid_rows(df, get_rules(table), lit(table).alias("table_name"))
        for table, df in raw_tables.items()
        if get_rules(table)
    )
