"""Build and publish the school's standard reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyworks.operators.joins import union_all
from tallyworks.school.records import TABLES, School
from tallyworks.school.reports import get_standard_report_builders
from tallyworks.school.settings import DEFAULT_SETTINGS, SchoolSettings
from tallyworks.session import run_concurrently
from tallyworks.sources.store import Store


def run_reports(
    store: Store, school: School, settings: SchoolSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each report to its own folder and return the row count per report.

    The input files are listed once, up front, and the reports are committed atomically. Readers see
    either the previous run or a complete new one built from a single snapshot of the school tables.
    """
    snapshot = school.with_tables({table: school.table(table) for table in TABLES})
    report_builders = get_standard_report_builders(snapshot, settings)
    with store.commit() as commit:

        def write_report(name: str, build_report: Callable[[], DataFrame]) -> None:
            commit.replace(name, build_report())

        run_concurrently(
            store.spark,
            [partial(write_report, *report) for report in report_builders.items()],
        )
    return union_all(
        store.read(name).agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name in report_builders
    )
