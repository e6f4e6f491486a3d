"""Declarative data quality checks on column values and table keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyworks.operators.joins import union_all
from tallyworks.sources.tables import TableReader


@dataclass(frozen=True)
class Rule:
    """A named SQL condition on one column. As in a CHECK constraint, false is a violation but null is not."""

    column: str
    name: str
    condition: str


def not_null(column: str) -> Rule:
    """Build a rule that requires a column to be non-null."""
    return Rule(column, "not_null", f"{column} IS NOT NULL")


def one_of(column: str, name: str, values: Sequence[str | int]) -> Rule:
    """Build a rule that requires a column to be null or one of ``values``."""
    return Rule(column, name, f"{column} IN ({', '.join(map(repr, values))})")


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true for rows that pass all the rules."""
    return expr(
        " AND ".join(f"({rule.condition}) IS NOT FALSE" for rule in rules) or "true"
    )


def violations(rules: Sequence[Rule], quoting: str | None = None) -> Column:
    """Return an array column with a ``(column_name, rule, bad_value)`` entry for each rule that a row violates.

    ``quoting`` names a struct column to read the invalid values from, such as the row's raw text.
    """
    prefix = f"{quoting}." if quoting else ""
    entries = (f"""CASE WHEN NOT ({rule.condition}) THEN struct(
            '{rule.column}' AS column_name, '{rule.name}' AS rule, string({prefix}{rule.column}) AS bad_value
        ) END""" for rule in rules)
    return expr(f"array_compact(array({', '.join(entries)})) AS violations")


def get_invalid_rows(
    df: DataFrame, rules: Sequence[Rule], *labels: Column
) -> DataFrame:
    """Return the rows that violate a rule, using the same output schema for every table.

    The columns are ``labels``, then ``record`` (the whole row as JSON) and ``violations``.
    """
    record = expr("to_json(struct(*)) AS record")
    return df.filter(~passes_rules(rules)).select(*labels, record, violations(rules))


@dataclass(frozen=True)
class KeyConstraint:
    """A key column and the ``(table, column)`` foreign keys that reference it."""

    table: str
    column: str
    used_by: Sequence[tuple[str, str]] = ()
    unique: bool = True


def find_key_violations(
    read: TableReader, key: KeyConstraint, read_references: TableReader | None = None
) -> DataFrame:
    """Find duplicate key values and orphaned foreign key values.

    Returns ``table_name, column_name, problem, key_value, row_count``, where ``problem`` is
    ``repeated_key`` or ``orphan``. Nulls are ignored. A single aggregation counts every value across
    all the columns, so there is no join and hot keys are partially aggregated before the shuffle.

    With ``read_references``, only the referencing rows that it returns are checked, such as newly added rows.
    """
    key_columns = dict(enumerate([(key.table, key.column), *key.used_by]))
    values = union_all(
        (read_references if index and read_references else read)(table).selectExpr(
            f"{column} AS value", f"{index} AS place"
        )
        for index, (table, column) in key_columns.items()
    )
    counts = (
        expr(f"count_if(place = {index}) AS rows_{index}") for index in key_columns
    )
    stack_args = (
        f"'{table}', '{column}', '{'orphan' if index else 'repeated_key'}', rows_{index}"
        for index, (table, column) in key_columns.items()
    )
    return (
        values.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(*counts)
        .filter("rows_0 != 1" if key.unique else "rows_0 = 0")
        .selectExpr(
            "rows_0 AS definitions",
            "string(value) AS key_value",
            f"stack({len(key_columns)}, {', '.join(stack_args)}) AS (table_name, column_name, problem, row_count)",
        )
        .filter("row_count > 0 AND (problem = 'repeated_key' OR definitions = 0)")
        .select("table_name", "column_name", "problem", "key_value", "row_count")
    )
