"""Export the school's ten sources as CSV files that round-trip without data loss."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.functions.times import format_clock
from tallyworks.operators.joins import union_all
from tallyworks.school.records import SOURCES, School, Source
from tallyworks.session import run_concurrently
from tallyworks.sources.delimited import CSV, FileLayout, read_written, write_delimited
from tallyworks.sources.files import Folder
from tallyworks.sources.publishing import publish_parts

# Marker file that records whether the folder contains a complete export.
STATE_FILE = "_export_state"
_COMPLETE = "complete\n"
_REPLACING = "replacing\n"


def format_as_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to strings in the export format: ISO dates, plain integers and ``HH:MM:SS`` times."""
    if "time_of_day" in df.columns:
        df = df.withColumn("time_of_day", format_clock(col("time_of_day")))
    return df.selectExpr(*(f"string({column}) AS {column}" for column in df.columns))


def export_csv(
    spark: SparkSession,
    school: School,
    folder: str,
    with_ids: Collection[str] = tuple(SOURCES),
    layout: FileLayout = CSV,
) -> str:
    """Write each source as numbered CSV part files in ``<folder>/<source>`` and return the folder.

    All files are staged before Spark tasks replace those of the previous export. During replacement,
    ``STATE_FILE`` marks the export as incomplete, so ``read_export`` and imports reject the folder.
    Stale part files are truncated to their header, and unrelated files are not modified.

    Sources not listed in ``with_ids`` are sorted by id and written without the id column, so that
    an import assigns ids in the same order.
    """
    root = Folder(spark, folder)
    columns = {
        name: source.columns if name in with_ids else source.fields
        for name, source in SOURCES.items()
    }
    headers = {
        layout.name_of(name): layout.header_line(fields)
        for name, fields in columns.items()
    }
    with root.temporary_child("_staging") as staging_path:

        def stage_source(source: Source) -> None:
            df = school.source(source.name)
            if source.name not in with_ids:
                df = df.orderBy(source.key)
            formatted_df = format_as_strings(df.select(*columns[source.name]))
            write_delimited(
                formatted_df, f"{staging_path}/{layout.name_of(source.name)}", layout
            )

        run_concurrently(
            spark, [partial(stage_source, source) for source in SOURCES.values()]
        )
        root.write_text(STATE_FILE, _REPLACING)
        publish_parts(
            spark, folder, staging_path.rpartition("/")[2], headers, layout.suffix
        )
        root.write_text(STATE_FILE, _COMPLETE)
    return folder


def ensure_export_complete(spark: SparkSession, folder: str) -> None:
    """Raise ``FileNotFoundError`` if an export is replacing the folder's files or was interrupted while doing so."""
    if (
        Folder(spark, f"{folder}/{STATE_FILE}").exists()
        and Folder(spark, folder).read_text(STATE_FILE) != _COMPLETE
    ):
        raise FileNotFoundError(f"{folder} holds no complete export")


def read_export(
    spark: SparkSession, folder: str, names: Collection[str] = tuple(SOURCES)
) -> dict[str, DataFrame]:
    """Read the named sources as string columns. The export must be complete and include all id columns."""
    root = Folder(spark, folder)
    if STATE_FILE not in root.names() or root.read_text(STATE_FILE) != _COMPLETE:
        raise FileNotFoundError(f"{folder} holds no complete export")
    read_tasks = [
        partial(read_written, spark, f"{folder}/{name}", SOURCES[name].columns, CSV)
        for name in names
    ]
    return dict(zip(names, run_concurrently(spark, read_tasks), strict=True))


def union_source_records(source_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union string-typed sources into one DataFrame of ``source``, ``record_key`` and ``field1`` to ``field4``."""
    return union_all(
        df.select(
            lit(name).alias("source"),
            col(SOURCES[name].key).alias("record_key"),
            *(
                col(field).alias(f"field{position}")
                for position, field in enumerate(SOURCES[name].fields, 1)
            ),
        )
        for name, df in source_dfs.items()
    )
