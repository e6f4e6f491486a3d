"""End-to-end school job: import the files, apply the review calls, then write the reports and CSV export."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyworks.plans import (
    review_batches,
    school_export,
    school_import,
    school_merge,
    school_reports,
)
from tallyworks.school import points
from tallyworks.school.records import School
from tallyworks.school.settings import DEFAULT_SETTINGS, SchoolSettings
from tallyworks.session import run_concurrently
from tallyworks.sources.delimited import CSV, FileLayout
from tallyworks.sources.store import Store


class SchoolRun(NamedTuple):
    """Output paths of the job: the stores for imported tables, live tables and reports, and the CSV export."""

    imported: str
    live: str
    reports: str
    export: str


def run_school_job(
    spark: SparkSession,
    input_folder: str,
    calls: DataFrame,
    output_folder: str,
    settings: SchoolSettings = DEFAULT_SETTINGS,
    with_ids: Collection[str] = ("checks",),
    layout: FileLayout = CSV,
) -> SchoolRun:
    """Incrementally update ``output_folder`` from the input files and ``calls``.

    Already processed files and calls are skipped, so the job can be restarted after an interruption or
    rerun with new input. The first run's files form the initial state. Later records are merged into the
    live tables, and their checks are assigned ids after those already opened by calls.
    """
    paths = SchoolRun(*(f"{output_folder}/{name}" for name in SchoolRun._fields))
    import_store = Store(spark, paths.imported)
    live_store = Store(spark, paths.live)
    if not live_store.tables():
        school_import.import_csv(import_store, input_folder, with_ids, layout)
        review_batches.initialize_store(live_store, paths.imported)
    else:
        school_merge.merge_delivery(live_store, input_folder, with_ids, layout)
    review_batches.close_review_batch(live_store, calls)

    school = School.open(spark, paths.live)
    run_concurrently(
        spark,
        [
            lambda: school_reports.run_reports(
                Store(spark, paths.reports), school, settings
            ),
            lambda: school_export.export_csv(spark, school, paths.export),
        ],
    )
    return paths


def reconcile(spark: SparkSession, paths: SchoolRun) -> DataFrame:
    """Return per-peer metrics from the initial state, the reports and the export for reconciliation."""
    report_store = Store(spark, paths.reports)
    exported_dfs = school_export.read_export(spark, paths.export, ["checks", "points"])
    ledger = exported_dfs["points"].selectExpr(
        "peer1 AS checking_peer", "peer2 AS checked_peer", "bigint(points_amount)"
    )
    metric_dfs = (
        report_store.read("points_change"),
        report_store.read("points_change_from_pairs").select("peer", "partners"),
        report_store.read("successful_check_xp")
        .groupBy("peer")
        .agg(F.sum("xp").alias("listed_xp")),
        exported_dfs["checks"].groupBy("peer").agg(count("*").alias("exported_checks")),
        points.net_points(ledger).selectExpr(
            "peer", "points_change AS exported_change"
        ),
    )
    summary = points.points_change(School.open(spark, paths.imported)).toDF(
        "peer", "opening_change"
    )
    for metric_df in metric_dfs:
        summary = summary.join(metric_df, "peer", "left")
    return summary.fillna(0)
