"""The school tables and the ten record types they contain."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.sources.store import Store
from tallyworks.sources.tables import SCHOOL_SCHEMAS, TableReader, parquet_tables

# Review stage statuses and campus gate swipe states.
START = "Start"
SUCCESS = "Success"
FAILURE = "Failure"
STATUSES = (START, SUCCESS, FAILURE)
ENTRY, EXIT = 1, 2
# Name of the table that tracks review Starts whose points have already been transferred.
CREDITED_STARTS = "credited_starts"


@dataclass(frozen=True)
class Source:
    """A record type. When several types share a table, ``tag`` names the discriminator column."""

    name: str
    table: str
    key: str
    fields: tuple[str, ...]
    tag: str | None = None

    @property
    def has_id(self) -> bool:
        """Whether records use a surrogate key rather than a natural key from ``fields``."""
        return self.key not in self.fields

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names: the surrogate key, if any, followed by the fields."""
        return (self.key, *self.fields) if self.has_id else self.fields

    @property
    def schema(self) -> StructType:
        return StructType(
            [SCHOOL_SCHEMAS[self.table][column] for column in self.columns]
        )

    def select_from(self, df: DataFrame) -> DataFrame:
        """Select the records of this type from their table, or from a feed of its rows."""
        return (df.filter(col(self.tag) == self.name) if self.tag else df).select(
            *self.columns
        )


SOURCES = {
    source.name: source
    for source in (
        Source("peers", "peers", "nickname", ("nickname", "birthday")),
        Source("tasks", "study_tasks", "title", ("title", "parent_task", "max_xp")),
        Source("checks", "task_checks", "check_id", ("peer", "task", "check_date")),
        Source(
            "p2p",
            "check_log",
            "log_id",
            ("check_id", "checking_peer", "status", "time_of_day"),
            "stage",
        ),
        Source(
            "auto",
            "check_log",
            "log_id",
            ("check_id", "status", "time_of_day"),
            "stage",
        ),
        Source("xp", "check_log", "log_id", ("check_id", "xp_amount"), "stage"),
        Source("friend", "peer_links", "link_id", ("peer1", "peer2"), "kind"),
        Source("recommend", "peer_links", "link_id", ("peer1", "peer2"), "kind"),
        Source(
            "points",
            "peer_links",
            "link_id",
            ("peer1", "peer2", "points_amount"),
            "kind",
        ),
        Source(
            "tracking",
            "time_tracking",
            "track_id",
            ("peer", "track_date", "time_of_day", "state"),
        ),
    )
}
TABLES = tuple(dict.fromkeys(source.table for source in SOURCES.values()))


class School:
    """A snapshot of the school tables. ``credited`` holds the ``log_id`` of each Start already in the points ledger."""

    def __init__(self, read_table: TableReader, credited: DataFrame | None = None):
        self.table = cache(read_table)
        self._credited = credited

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "School":
        """Load the school from a folder of Parquet tables, or from a store of recorded reviews or CSV imports."""
        store = Store(spark, folder)
        if "task_checks" in store:
            return cls(
                store.read,
                store.read(CREDITED_STARTS) if CREDITED_STARTS in store else None,
            )
        if "checks" in store:
            return cls.from_sources(store.read)
        return cls(parquet_tables(spark, folder))

    @classmethod
    def from_sources(cls, read_source: TableReader) -> "School":
        """Build the school tables by unioning per-source tables, such as those from a CSV import."""

        def read_tagged_source(source: Source) -> DataFrame:
            records = read_source(source.name)
            return (
                records.withColumn(source.tag, lit(source.name))
                if source.tag
                else records
            )

        def read_table(table: str) -> DataFrame:
            source_dfs = (
                read_tagged_source(source)
                for source in SOURCES.values()
                if source.table == table
            )
            return union_all(source_dfs).select(*SCHOOL_SCHEMAS[table].names)

        return cls(read_table)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "School":
        """Return a copy of this snapshot with the given tables replaced."""
        return School(
            lambda name: tables[name] if name in tables else self.table(name),
            self._credited,
        )

    def source(self, name: str) -> DataFrame:
        """Return the records of the named source in ``SOURCES``."""
        return SOURCES[name].select_from(self.table(SOURCES[name].table))

    def uncredited(self, log: DataFrame) -> DataFrame:
        """Filter out the Starts in ``log`` whose points are already in the ledger."""
        return (
            log
            if self._credited is None
            else lookup_join(log, self._credited, ["log_id"], "anti")
        )

    def uncredited_reviews(self) -> DataFrame:
        """Return the peer-review log rows, excluding Starts that are already credited."""
        return self.uncredited(self.source("p2p"))

    @property
    def peers(self) -> DataFrame:
        return self.table("peers").withColumnRenamed("nickname", "peer")

    @property
    def tasks(self) -> DataFrame:
        return self.table("study_tasks").withColumnRenamed("title", "task")

    @property
    def checks(self) -> DataFrame:
        return self.table("task_checks")

    @property
    def log(self) -> DataFrame:
        return self.table("check_log")

    @property
    def swipes(self) -> DataFrame:
        return self.table("time_tracking")
