"""Merge deliveries of CSV files into the school's live tables.

Review calls and the upstream file producer assign check ids independently, so their ids can collide.
Delivered checks therefore get surrogate ids, and a stored id mapping links delivered log records to them.
"""

from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from tallyworks.operators.joins import lookup_join, union_all, build_range_filter
from tallyworks.operators.ordering import get_max_id, add_row_numbers
from tallyworks.operators.quality import Rule, passes_rules, violations
from tallyworks.plans import ledger
from tallyworks.plans.deliveries import ORPHANS, Delivery, read_new_records
from tallyworks.plans.review_batches import CHECK_IDS, DECISIONS
from tallyworks.school import points, quality
from tallyworks.school.outcomes import check_outcomes
from tallyworks.school.recording import OPENED
from tallyworks.school.records import SOURCES, School, Source
from tallyworks.session import run_concurrently
from tallyworks.sources.delimited import CSV, FileLayout
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Commit, Store
from tallyworks.sources.tables import SCHOOL_SCHEMAS, create_empty_df


class _MergeResult(NamedTuple):
    """Result of a merge step: the appended rows by table name, and the rejected records."""

    added: dict[str, DataFrame]
    refused: list[DataFrame]


def merge_delivery(
    store: Store,
    folder: str,
    with_ids: Collection[str] = ("checks",),
    layout: FileLayout = CSV,
    delivery: str = "",
    corrected: bool = False,
) -> None:
    """Merge new records from ``folder`` into the school tables, creating the tables if needed.

    See ``deliveries.read_new_records`` for how new records are identified.

    Checks in the initial delivery keep their ids. Later checks are assigned ids after the maximum stored id,
    ordered by delivered id. Log, link and tracking records are assigned ids in file order. Log records are
    remapped to their check's stored id, even across deliveries. A delivered Start does not transfer a point.

    Records are quarantined if they fail validation, reference a check that was not delivered, or have a
    duplicate nickname, title or check id. Each delivery is committed atomically.
    """
    if (
        incoming := read_new_records(
            store, folder, with_ids, layout, delivery, corrected
        )
    ) is None:
        return
    school = School(
        lambda table: (
            store.read(table)
            if table in store
            else create_empty_df(store.spark, SCHOOL_SCHEMAS[table])
        )
    )
    with store.commit() as commit:
        if "task_checks" in store and not any(incoming.counts.values()):
            incoming.note(commit)
            return
        merge_tasks = [
            partial(_merge_checks_and_log, commit, school, incoming),
            *(
                partial(_merge_by_natural_key, commit, school, incoming, SOURCES[name])
                for name in ("peers", "tasks")
            ),
            *(
                partial(_merge_with_surrogate_ids, commit, school, incoming, table)
                for table in ("peer_links", "time_tracking")
            ),
        ]
        merge_results = run_concurrently(store.spark, merge_tasks)
        appended = School(
            {
                table: df
                for result in merge_results
                for table, df in result.added.items()
            }.get
        )
        incoming.note(
            commit,
            *(
                rejected_df
                for result in merge_results
                for rejected_df in result.refused
            ),
        )
        existing_orphans = store.read(ORPHANS) if ORPHANS in store else None
        commit.replace(
            ORPHANS,
            quality.update_orphan_keys(
                School(commit.read).source, appended.source, existing_orphans
            ),
        )
        if ledger.BALANCES in store and incoming.counts["points"]:
            ledger.credit_points(commit, points.opening_balances(appended))


def build_check_report(store: Store) -> DataFrame:
    """Return each stored check with its ``delivered_id``, log row counts per stage, outcome and peer's net points."""
    school = School(store.read)
    checks = check_outcomes(school).join(
        _get_check_id_mapping(store, school), "check_id", "left"
    )
    return lookup_join(
        checks, points.net_points(points.ledger_rows(school)), ["peer"], "left"
    ).selectExpr(
        "check_id",
        "delivered_id",
        *SOURCES["checks"].fields,
        "p2p_rows",
        "auto_rows",
        "awards AS xp_rows",
        "outcome",
        "zeroifnull(points_change) AS peer_points",
    )


def _get_check_id_mapping(store: Store, school: School) -> DataFrame:
    """Return the ``delivered_id`` to ``check_id`` mapping. Checks from the initial load map to their own ids."""
    if CHECK_IDS in store:
        return store.read(CHECK_IDS)
    checks = school.checks
    if DECISIONS in store:
        checks = checks.join(
            store.read(DECISIONS).filter(col("result") == OPENED), "check_id", "anti"
        )
    return checks.selectExpr("check_id AS delivered_id", "check_id")


def _merge_by_natural_key(
    commit: Commit, school: School, delivery: Delivery, source: Source
) -> _MergeResult:
    existing_keys = school.source(source.name).select(source.key)
    deduplicated_df, duplicates_df = _deduplicate_by_key(
        source, delivery.accepted[source.name], existing_keys
    )
    return _MergeResult(
        {source.table: commit.append(source.table, deduplicated_df)}, [duplicates_df]
    )


def _merge_with_surrogate_ids(
    commit: Commit, school: School, delivery: Delivery, table: str
) -> _MergeResult:
    """Append the sources that share ``table`` in order, assigning sequential ids after its current maximum."""
    schema, source_dfs = SCHOOL_SCHEMAS[table], {}
    max_id = get_max_id(school.table(table), schema.names[0])
    for name, source in SOURCES.items():
        if source.table == table:
            source_dfs[name] = delivery.accepted[name].withColumn(
                source.key, col("turn") + max_id
            )
            max_id += delivery.counts[name]
    return _MergeResult(
        {table: commit.append(table, School.from_sources(source_dfs.get).table(table))},
        [],
    )


def _merge_checks_and_log(
    commit: Commit, school: School, delivery: Delivery
) -> _MergeResult:
    existing_mapping = _get_check_id_mapping(commit.store, school)
    incoming_checks = delivery.accepted["checks"]
    if "check_id" not in incoming_checks.columns:
        incoming_checks = incoming_checks.withColumn(
            "check_id", col("turn") + get_max_id(existing_mapping, "delivered_id")
        )
    checks, duplicates_df = _deduplicate_by_key(
        SOURCES["checks"],
        incoming_checks,
        existing_mapping.selectExpr("delivered_id AS check_id"),
    )
    checks = checks.withColumn("delivered_id", col("check_id"))
    if CHECK_IDS in commit.store or not school.checks.isEmpty():
        checks = add_row_numbers(
            checks, ["delivered_id"], "check_id", get_max_id(school.checks, "check_id")
        ).rows
    if CHECK_IDS not in commit.store:
        commit.append(CHECK_IDS, existing_mapping, span="delivered_id")
    commit.append(
        CHECK_IDS, checks.select(*existing_mapping.columns), span="delivered_id"
    )

    log_sources = {
        name: source for name, source in SOURCES.items() if source.table == "check_log"
    }
    log = union_all(
        delivery.accepted[name].withColumn("stage", lit(name)) for name in log_sources
    )
    id_mapping = (
        commit.read(CHECK_IDS)
        .toDF("check_id", "live_id")
        .filter(build_range_filter(log, "check_id"))
    )
    log = materialize(lookup_join(log, id_mapping, ["check_id"], "left"))
    rules = [
        Rule("check_id", "undelivered_check", "check_id IS NULL OR live_id IS NOT NULL")
    ]
    entries = (
        log.filter(passes_rules(rules))
        .withColumn("check_id", col("live_id"))
        .drop("file")
    )
    rejected_counts = dict.fromkeys(log_sources, 0) | dict(
        log.filter(~passes_rules(rules)).groupBy("stage").count().collect()
    )
    entries = _with_log_ids(
        entries, delivery, rejected_counts, get_max_id(school.log, "log_id")
    )
    tables = {
        "task_checks": checks.select(*SOURCES["checks"].columns),
        "check_log": entries,
    }
    unmatched_dfs = [
        _get_rejected_records(source, log.filter(col("stage") == name), rules)
        for name, source in log_sources.items()
    ]
    return _MergeResult(
        {table: commit.append(table, df) for table, df in tables.items()},
        [duplicates_df, *unmatched_dfs],
    )


def _with_log_ids(
    entries: DataFrame,
    delivery: Delivery,
    rejected_counts: Mapping[str, int],
    max_id: int,
) -> DataFrame:
    """Assign sequential log ids after ``max_id``, ordered by ``stage`` and ``turn``.

    A stage is sorted and renumbered only if rejected records left gaps in its ``turn`` sequence.
    """
    stage_dfs = []
    for stage in sorted(rejected_counts):
        stage_df = entries.filter(col("stage") == stage)
        if rejected_counts[stage]:
            stage_df = add_row_numbers(stage_df, ["turn"], "turn").rows
        stage_dfs.append(stage_df.withColumn("log_id", col("turn") + max_id))
        max_id += delivery.counts[stage] - rejected_counts[stage]
    return union_all(stage_dfs).select(*SCHOOL_SCHEMAS["check_log"].names)


def _deduplicate_by_key(
    source: Source, df: DataFrame, existing_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the first record for each key not in ``existing_keys`` and the rejected duplicates."""
    keys_in_range = existing_keys.filter(build_range_filter(df, source.key)).withColumn(
        "turn", lit(0)
    )
    first_occurrences = (
        union_all([keys_in_range, df])
        .groupBy(source.key)
        .agg(F.min("turn").alias("first_turn"))
    )
    joined_df = materialize(lookup_join(df, first_occurrences, [source.key]))
    rules = [Rule(source.key, "repeated_key", "turn = first_turn")]
    return joined_df.filter(passes_rules(rules)).select(
        *source.columns
    ), _get_rejected_records(source, joined_df, rules)


def _get_rejected_records(
    source: Source, df: DataFrame, rules: list[Rule]
) -> DataFrame:
    record_json = to_json(
        struct(*(column for column in source.columns if column in df.columns))
    )
    invalid_df = df.filter(~passes_rules(rules))
    return invalid_df.select(
        lit(source.name).alias("source"),
        "file",
        record_json.alias("record"),
        violations(rules),
    )
