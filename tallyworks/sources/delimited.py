"""Read and write CSV and TSV files so that all text values round-trip losslessly.

Quoting follows RFC 4180. An unquoted empty field is null and a quoted one is the empty string.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, lit, size, when, xxhash64

from tallyworks.operators.joins import union_all
from tallyworks.operators.quality import Rule
from tallyworks.sources.files import Folder
from tallyworks.sources.records import QuoteScan, DelimitedSyntax, scan_quotes
from tallyworks.sources.tables import text_schema

UNSPLIT_RECORD = "unsplit_record"
FIELD_COUNT_RULE = Rule(UNSPLIT_RECORD, "field_count", f"{UNSPLIT_RECORD} IS NULL")
MAX_RECORDS_PER_FILE = 2_000_000

# With the default nullValue (the empty string), Spark would also read a quoted empty field as null.
_EMPTY_FIELDS = {"nullValue": uuid4().hex, "emptyValue": ""}


@dataclass(frozen=True)
class FileLayout:
    """The naming convention and format options for a folder of delimited files.

    Each table is a single file or a subfolder of files, named after the table unless overridden in ``names``.
    ``line_ending`` applies to writes; on read, line endings may differ between files.
    """

    separator: str
    header: bool
    suffix: str
    line_ending: str = "\n"
    names: Mapping[str, str] = field(default_factory=dict)

    def name_of(self, table: str) -> str:
        """Return the name of the table's file or subfolder, without the suffix."""
        return self.names.get(table, table)

    def locate(self, spark: SparkSession, folder: str, table: str) -> str | None:
        """Return the path of the table's subfolder or file, or None if neither exists."""
        base_path = f"{folder}/{self.name_of(table)}"
        return next(
            (
                path
                for path in (base_path, base_path + self.suffix)
                if Folder(spark, path).exists()
            ),
            None,
        )

    def require(self, spark: SparkSession, folder: str, table: str) -> str:
        """Like ``locate``, but raise ``FileNotFoundError`` if the table is missing."""
        if path := self.locate(spark, folder, table):
            return path
        raise FileNotFoundError(f"{folder} has no file or folder for {table}")

    def header_line(self, columns: Sequence[str]) -> str:
        """Return the header line, or an empty string if the layout has none. Column names must not need quoting."""
        return self.separator.join(columns) + self.line_ending if self.header else ""

    def options(self) -> dict[str, str | bool]:
        """Return the options shared by Spark's CSV reader and writer."""
        return {
            "sep": self.separator.replace("\\", "\\\\"),
            "header": self.header,
            "lineSep": self.line_ending,
            "encoding": "UTF-8",
            "escape": '"',
            # Defaults to NUL, which would cause NUL characters next to a quote to be dropped.
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


CSV = FileLayout(separator=",", header=True, suffix=".csv")
TSV = FileLayout(separator="\t", header=False, suffix=".tsv")


class TableFiles(NamedTuple):
    """A table's file or root ``path``, its ``columns``, and a file filter on ``_metadata`` (``is_wanted``)."""

    path: str
    columns: Sequence[str]
    is_wanted: Column


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], layout: FileLayout
) -> DataFrame:
    """Read ``columns`` by position as strings from a file, or recursively from a folder.

    Files can be split across tasks regardless of field contents. Malformed records (wrong field count
    or an unclosed quote) also have their raw text in ``UNSPLIT_RECORD``.
    """
    return read_with_lineage(spark, path, columns, layout, lit(True)).select(
        *columns, UNSPLIT_RECORD
    )


def read_with_lineage(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    layout: FileLayout,
    file_filter: Column,
) -> DataFrame:
    """Like ``read_delimited``, but filter files on ``_metadata`` and add ``file``, ``stretch`` and ``record_hash``.

    Each chunk (``stretch``) is read by a single task in file order, and a file's chunk ids increase in that order too.
    """
    return read_tables_with_lineage(
        spark, [TableFiles(path, columns, file_filter)], layout
    )[0]


def read_tables_with_lineage(
    spark: SparkSession, tables: Sequence[TableFiles], layout: FileLayout
) -> list[DataFrame]:
    """Read multiple tables as in ``read_with_lineage``, using a single job to scan for quoted line breaks."""
    scans = scan_quotes(
        spark,
        [(table.path, table.is_wanted) for table in tables],
        DelimitedSyntax(layout.separator),
    )
    return [
        _read_scanned(spark, table, scan, layout)
        for table, scan in zip(tables, scans, strict=True)
    ]


def _read_scanned(
    spark: SparkSession, table: TableFiles, scan: QuoteScan, layout: FileLayout
) -> DataFrame:
    path, columns, file_filter = table
    syntax = DelimitedSyntax(layout.separator)
    options = layout.options() | _EMPTY_FIELDS
    del options["lineSep"]
    csv_df = (
        spark.read.options(
            **options, columnNameOfCorruptRecord=UNSPLIT_RECORD, columnPruning=False
        )
        .csv(path, text_schema(*columns, UNSPLIT_RECORD), recursiveFileLookup=True)
        .filter(file_filter)
        .selectExpr(
            "*",
            "_metadata.file_path AS file",
            "2 * _metadata.file_block_start AS stretch",
        )
    )
    parsed_dfs = [csv_df.filter(scan.is_plain())]
    if not scan.all_plain:
        records = scan.other_records(layout.header).withColumn(
            "fields", syntax.fields(col("record"))
        )
        values = (
            syntax.value(get("fields", index)).alias(name)
            for index, name in enumerate(columns)
        )
        corrupt_record = when(
            (size("fields") != len(columns)) | col("is_unfinished"), col("record")
        )
        parsed_dfs.append(
            records.select(
                *values, corrupt_record.alias(UNSPLIT_RECORD), "file", "stretch"
            )
        )
    values_hash = xxhash64(
        *(expr for name in columns for expr in (isnull(name), col(name)))
    )
    record_hash = when(isnull(UNSPLIT_RECORD), values_hash).otherwise(
        xxhash64(UNSPLIT_RECORD)
    )
    return union_all(parsed_dfs).withColumn("record_hash", record_hash)


def write_delimited(
    df: DataFrame, path: str, layout: FileLayout, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new folder, keeping each file small enough for a single task to read back.

    Each task commits its own files, so the write is not atomic. Use the output only if this call succeeds.
    """
    (
        df.write.partitionBy(*partition_by)
        .options(**layout.options())
        .options(nullValue="", emptyValue='""', maxRecordsPerFile=MAX_RECORDS_PER_FILE)
        .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        .csv(path)
    )


def read_written(
    spark: SparkSession, path: str, columns: Sequence[str], layout: FileLayout
) -> DataFrame:
    """Read the output of ``write_delimited``. File sizes are bounded, so each is read by one task in a single scan."""
    reader = spark.read.schema(text_schema(*columns)).options(
        **layout.options(), **_EMPTY_FIELDS
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST")
