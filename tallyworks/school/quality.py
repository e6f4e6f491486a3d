"""Data quality checks for school records: row-level rules, key uniqueness and referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, inline, lit

from tallyworks.operators.joins import union_all
from tallyworks.operators.quality import (
    KeyConstraint,
    Rule,
    get_invalid_rows,
    find_key_violations,
    not_null,
    one_of,
)
from tallyworks.school.records import ENTRY, EXIT, SOURCES, STATUSES
from tallyworks.sources.tables import TableReader

_STATUS_RULE = one_of("status", "status", STATUSES)
_LINK_RULES = [not_null("link_id"), not_null("peer1"), not_null("peer2")]

RULES = {
    "peers": [not_null("nickname"), not_null("birthday")],
    "tasks": [not_null("title")],
    "checks": [
        not_null("check_id"),
        not_null("peer"),
        not_null("task"),
        not_null("check_date"),
    ],
    "p2p": [
        not_null("log_id"),
        not_null("check_id"),
        not_null("checking_peer"),
        _STATUS_RULE,
    ],
    "auto": [not_null("log_id"), _STATUS_RULE],
    "xp": [not_null("log_id"), Rule("xp_amount", "not_negative", "xp_amount >= 0")],
    "friend": _LINK_RULES,
    "recommend": _LINK_RULES,
    "points": _LINK_RULES,
    "tracking": [
        not_null("track_id"),
        not_null("peer"),
        not_null("track_date"),
        not_null("state"),
        one_of("state", "entry_or_exit", (ENTRY, EXIT)),
    ],
}

_LINK_FOREIGN_KEYS = [
    (table, column)
    for table in ("friend", "recommend", "points")
    for column in ("peer1", "peer2")
]
REFERENCED_KEYS = [
    KeyConstraint(
        "peers",
        "nickname",
        [
            ("checks", "peer"),
            ("tracking", "peer"),
            ("p2p", "checking_peer"),
            *_LINK_FOREIGN_KEYS,
        ],
    ),
    KeyConstraint("tasks", "title", [("checks", "task"), ("tasks", "parent_task")]),
    KeyConstraint(
        "checks",
        "check_id",
        [("p2p", "check_id"), ("auto", "check_id"), ("xp", "check_id")],
    ),
]
_UNREFERENCED_KEYS = [
    KeyConstraint(name, source.key)
    for name, source in SOURCES.items()
    if name not in {key.table for key in REFERENCED_KEYS}
]


def find_invalid_records(read_source: TableReader) -> DataFrame:
    """Return every record that fails validation, with all of its rule violations."""
    return union_all(
        get_invalid_rows(
            read_source(name),
            RULES[name],
            lit(name).alias("source"),
            col(source.key).cast("string").alias("record_key"),
        )
        for name, source in SOURCES.items()
    )


def explode_violations(invalid_records: DataFrame) -> DataFrame:
    """Explode the output of ``find_invalid_records`` into one row per record and failing column."""
    return invalid_records.select("source", "record_key", inline("violations")).drop(
        "rule"
    )


def key_problems(read_source: TableReader) -> DataFrame:
    """Find duplicate keys and orphaned foreign keys (nicknames, task titles and check IDs)."""
    return _validate_keys(read_source, REFERENCED_KEYS + _UNREFERENCED_KEYS)


def update_orphan_keys(
    read_source: TableReader,
    read_added: TableReader,
    previous_orphans: DataFrame | None,
) -> DataFrame:
    """Incrementally update the orphaned foreign keys after records are added to the sources.

    Only the added records are validated. Rows in ``previous_orphans`` are kept unless an added key matches them.
    """
    orphans = [
        _validate_keys(read_source, REFERENCED_KEYS, read_added).filter(
            col("problem") == "orphan"
        )
    ]
    if previous_orphans is None:
        return orphans[0]
    for key in REFERENCED_KEYS:
        references_key = concat_ws(".", "source", "column_name").isin(
            [".".join(ref) for ref in key.used_by]
        )
        added_keys = (
            read_added(key.table)
            .selectExpr(f"string({key.column}) AS key_value")
            .distinct()
        )
        orphans.append(
            previous_orphans.filter(references_key).join(
                added_keys, "key_value", "anti"
            )
        )
    return (
        union_all(orphans)
        .groupBy(*previous_orphans.columns[:-1])
        .agg(F.sum("row_count").alias("row_count"))
    )


def _validate_keys(
    read_source: TableReader,
    keys: list[KeyConstraint],
    read_referencing: TableReader | None = None,
) -> DataFrame:
    violations = union_all(
        find_key_violations(read_source, key, read_referencing) for key in keys
    )
    return violations.withColumnRenamed("table_name", "source")
