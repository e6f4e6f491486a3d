"""Publish staged files from the executors, overwriting previous output.

On an object store a rename is a copy, so the files of a large export must not be moved from a single machine.
"""

import logging
import re
from collections.abc import Iterator, Mapping
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    desc,
    format_string,
    lit,
    regexp_extract,
    when,
)

from tallyworks.session import run_concurrently
from tallyworks.sources.files import Folder, list_files

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BLANK = "_blank"

_log = logging.getLogger(__name__)


def publish_parts(
    spark: SparkSession,
    root: str,
    staging_dir: str,
    empty_contents: Mapping[str, str],
    suffix: str,
) -> None:
    """Move the files in ``<root>/<staging_dir>/<table>`` to numbered part files in ``<root>/<table>``, in order.

    ``empty_contents`` maps each table to the contents of a file with no records. No published path is deleted:
    stale part files are overwritten with those contents, and files with other names are left untouched.
    """
    folder = Folder(spark, root)
    for table, text in empty_contents.items():
        folder.write_text(f"{staging_dir}/{table}/{_BLANK}", text)
    plan_df = _plan_file_moves(spark, root, staging_dir, list(empty_contents), suffix)
    if arrow_uri := _resolve_arrow_uri(folder.uri(), staging_dir):
        partitioned_df = plan_df.repartition(
            spark.sparkContext.defaultParallelism, "target"
        )
        partitioned_df.mapInArrow(
            partial(_move_staged_files, arrow_uri), "placed long"
        ).write.format("noop").mode("append").save()
    else:
        _log.warning(
            "tasks cannot reach %s without Hadoop, so its files are moved from here",
            root,
        )
        rows = plan_df.collect()
        moves = [
            partial(folder.move, row.staged, row.target)
            for row in rows
            if not row.is_blank
        ]
        writes = [
            partial(folder.write_text, row.target, empty_contents[row.table])
            for row in rows
            if row.is_blank
        ]
        run_concurrently(spark, moves + writes)


def _plan_file_moves(
    spark: SparkSession, root: str, staging_dir: str, tables: list[str], suffix: str
) -> DataFrame:
    """Map each ``target`` part file to its ``staged`` source file. Both paths are relative to ``root``."""
    existing_tables = [
        table for table in tables if Folder(spark, f"{root}/{table}").exists()
    ]
    files_df = list_files(
        spark, root, [*(f"{staging_dir}/{table}" for table in tables), *existing_tables]
    )
    is_staged = col("name").startswith(f"{staging_dir}/")
    parts_df = files_df.select(
        "name",
        is_staged.alias("is_staged"),
        regexp_extract("name", rf"(?s)\A(?:{re.escape(staging_dir)}/)?(.*)/", 1).alias(
            "table"
        ),
        regexp_extract("name", rf"/part-(\d{{6,}}){re.escape(suffix)}\z", 1)
        .try_cast("long")
        .alias("old_number"),
    ).filter(col("table").isin(tables))
    table_window = Window.partitionBy("table").orderBy(desc("is_staged"), "name")
    numbered_df = parts_df.withColumn(
        "staged_so_far", count_if("is_staged").over(table_window)
    )
    target_path = format_string(
        "%s/part-%06d%s", "table", col("staged_so_far") - 1, lit(suffix)
    )
    blank_path = concat_ws("/", lit(staging_dir), "table", lit(_BLANK))
    return numbered_df.filter("is_staged OR old_number >= staged_so_far").select(
        when(is_staged, col("name")).otherwise(blank_path).alias("staged"),
        when(is_staged, target_path).otherwise(col("name")).alias("target"),
        (~is_staged).alias("is_blank"),
        "table",
    )


def _resolve_arrow_uri(uri: str, subfolder: str) -> str | None:
    """Convert a Hadoop URI to an Arrow URI, or return None if Arrow cannot find ``subfolder`` under it."""
    scheme, _, location = uri.partition(":")
    arrow_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    try:
        fs, root = FileSystem.from_uri(arrow_uri)
        return (
            arrow_uri
            if fs.get_file_info(f"{root}/{subfolder}").type == FileType.Directory
            else None
        )
    except (pa.ArrowException, OSError):
        return None


def _move_staged_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Execute the planned moves idempotently: a retried task skips files that were already moved."""
    fs, root = FileSystem.from_uri(address)

    def file_exists(path: str) -> bool:
        return fs.get_file_info(path).type == FileType.File

    for batch in batches:
        for move in batch.to_pylist():
            paths = [f"{root}/{move[column]}" for column in ("staged", "target")]
            # On local disk, Hadoop stores each file's checksum in a hidden sidecar file.
            checksum_paths = [
                "{0}/.{2}.crc".format(*path.rpartition("/")) for path in paths
            ]
            fs.create_dir(f"{root}/{move['table']}")
            for staged_path, target_path in (paths, checksum_paths):
                if file_exists(staged_path):
                    (fs.copy_file if move["is_blank"] else fs.move)(
                        staged_path, target_path
                    )
            if not file_exists(paths[1]):
                raise FileNotFoundError(paths[0])
        yield pa.record_batch({"placed": [len(batch)]})
