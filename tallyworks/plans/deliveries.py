"""Incrementally read a delivery of the school's CSV files, identifying and validating its new records.

Each file is parsed once into a scratch table, where the valid records of each file chunk (``stretch``) have
consecutive positions. A single offset per chunk then numbers the records in file order, without sorting
or shuffling them.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    substring_index,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField

from tallyworks.functions.parsing import parse_clock, parse_date, parse_integer
from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.quality import Rule, passes_rules, violations
from tallyworks.plans.school_export import ensure_export_complete
from tallyworks.school import quality
from tallyworks.school.records import SOURCES, Source
from tallyworks.session import run_concurrently
from tallyworks.sources import corrections, versions
from tallyworks.sources.delimited import (
    FIELD_COUNT_RULE,
    UNSPLIT_RECORD,
    FileLayout,
    TableFiles,
    read_tables_with_lineage,
)
from tallyworks.sources.files import Folder, decode_path, list_files
from tallyworks.sources.scratch import materialize, materialize_with_metrics
from tallyworks.sources.store import Commit, Store
from tallyworks.sources.tables import create_empty_df
from tallyworks.sources.versions import CHUNK_KEY

QUARANTINE = "rejected_records"
ORPHANS = "orphans"
# One row per imported file version, with its state and its number of new records.
IMPORTED_FILES = "imported_files"
# A hash of every delivered record, valid or not, for comparison with later corrections.
FINGERPRINTS = "record_fingerprints"

_log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """The new records and import metadata that a folder adds to a store.

    Attributes:
        name: The delivery name, which defaults to the folder's URI.
        files: The rows to append to ``IMPORTED_FILES``.
        accepted: The new valid records per source, with their ``file`` and 1-based sequence number ``turn``.
        counts: The number of accepted records per source.
        rejected: The new records that violate a rule, as ``source, file, record, violations``.
        fingerprints: The rows to append to ``FINGERPRINTS``.
    """

    name: str
    files: DataFrame
    accepted: dict[str, DataFrame]
    counts: dict[str, int]
    rejected: DataFrame
    fingerprints: DataFrame

    def note(self, commit: Commit, *extra_rejected: DataFrame) -> None:
        """Record the imported files and fingerprints, and quarantine the rejected records and ``extra_rejected``."""
        rejected = union_all([self.rejected, *extra_rejected])
        file_name = substring_index(decode_path("file"), "/", -1).alias("file")
        quarantined = rejected.select(
            "source",
            file_name,
            "record",
            "violations",
            lit(self.name).alias("delivery"),
        )
        commit.append_all(
            {
                QUARANTINE: quarantined,
                IMPORTED_FILES: self.files,
                FINGERPRINTS: self.fingerprints,
            }
        )


def read_new_records(
    store: Store,
    folder: str,
    sources_with_ids: Collection[str],
    layout: FileLayout,
    name: str = "",
    corrected: bool = False,
) -> Delivery | None:
    """Return the records in ``folder`` that have not been imported yet, or None if no file is new or modified.

    Within a delivery, a touched or re-uploaded file adds nothing, an appended file adds only the appended
    records, and a rewritten file adds all its records. Identical records in another delivery count as new.
    However, a folder with no ``name`` and the same content as an earlier one is treated as a redelivery.
    Every file must end on a record boundary whenever this runs.

    If the delivery is ``corrected``, each source in the folder is a full, possibly edited snapshot of one imported
    earlier. Only additional occurrences of a record are added, even if other records moved between its files.
    Stored records that are missing from the correction are retained, and their count is logged.
    """
    spark = store.spark
    delivery_name = name or Folder(store.spark, folder).uri()
    ensure_export_complete(spark, folder)
    paths = {
        source: path
        for source in SOURCES
        if (path := layout.locate(spark, folder, source))
    }
    if not paths:
        raise FileNotFoundError(
            f"{folder} holds none of the sources {', '.join(SOURCES)}"
        )
    ledger = (
        store.read(IMPORTED_FILES)
        if IMPORTED_FILES in store
        else create_empty_df(spark, versions.LEDGER_SCHEMA)
    )
    if corrected and (
        FINGERPRINTS not in store
        or ledger.filter(col("delivery") == delivery_name).isEmpty()
    ):
        raise ValueError(f"{store.root} has no delivery {delivery_name} to correct")
    if (
        corrected
        and not ledger.filter(
            (col("delivery") == delivery_name) & (col("state") == versions.RESENT)
        ).isEmpty()
    ):
        raise ValueError(
            f"{delivery_name} repeated an earlier delivery; name that one to correct it"
        )
    listing = union_all(
        list_files(spark, path).withColumn("source", lit(source))
        for source, path in paths.items()
    )
    candidate_files = (
        listing if corrected else versions.find_new_or_modified_files(listing, ledger)
    )
    files, min_modified = materialize_with_metrics(
        candidate_files, **_aggregate_per_source(F.min, "modified")
    )
    if not (
        changed_sources := [
            source for source in SOURCES if min_modified[source] is not None
        ]
    ):
        return None

    def get_recent_files(source: Source) -> TableFiles:
        columns = source.columns if source.name in sources_with_ids else source.fields
        is_recent = (
            unix_millis("_metadata.file_modification_time") >= min_modified[source.name]
        )
        return TableFiles(paths[source.name], columns, is_recent)

    raw_tables = read_tables_with_lineage(
        spark, [get_recent_files(SOURCES[source]) for source in changed_sources], layout
    )
    staging_jobs = [
        partial(_stage_records, SOURCES[source], text)
        for source, text in zip(changed_sources, raw_tables, strict=True)
    ]
    staged = dict(
        zip(changed_sources, run_concurrently(spark, staging_jobs), strict=True)
    )
    positions = _union_record_positions(staged)
    record_offsets = versions.compute_record_offsets(positions)
    numbered = lookup_join(positions, record_offsets, CHUNK_KEY).withColumn(
        "number", expr("place + shift")
    )
    imported_files, metrics = materialize_with_metrics(
        versions.compare_with_ledger(
            files,
            numbered,
            ledger,
            delivery_name,
            may_be_resent=not (name or corrected),
        ),
        files=F.count("*"),
        resent=count_if(col("state") == versions.RESENT),
    )
    if metrics["resent"]:
        _log.warning(
            "%s repeats an earlier delivery and adds nothing; name the delivery to load it anew",
            folder,
        )

    # A file's imported record count minus a chunk's `shift` gives the last imported `place` in that chunk.
    known_count = 0 if corrected else "known_records"
    high_water_marks = record_offsets.join(
        imported_files, ["source", "file"]
    ).selectExpr(*CHUNK_KEY, f"{known_count} - shift AS last_known")
    if corrected:
        imported_files, staged = _drop_imported_records(
            store, delivery_name, imported_files, staged
        )
    # Materialize the high-water marks so that Spark knows the table is small and avoids shuffling the records.
    new_records = lookup_join(
        _union_record_positions(staged), materialize(high_water_marks), CHUNK_KEY
    ).filter("place > last_known")
    offsets, counts = materialize_with_metrics(
        _compute_offsets(new_records), **_aggregate_per_source(F.sum, "accepted")
    )
    counts = {source: count or 0 for source, count in counts.items()}
    _log.info(
        "read %d files of %s, with %d new good records",
        metrics["files"],
        folder,
        sum(counts.values()),
    )
    return Delivery(
        name=delivery_name,
        files=imported_files,
        accepted={
            source: _get_accepted_records(SOURCES[source], staged.get(source), offsets)
            for source in SOURCES
        },
        counts=counts,
        rejected=new_records.filter("fault.record IS NOT NULL").select(
            "source", "file", "fault.*"
        ),
        fingerprints=new_records.select(
            lit(delivery_name).alias("delivery"),
            "source",
            "record_hash",
            isnotnull("position").alias("is_good"),
        ),
    )


def _union_record_positions(staged: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(*CHUNK_KEY, "place", "record_hash", "position", "fault")
        for df in staged.values()
    )


def _drop_imported_records(
    store: Store, delivery_name: str, files: DataFrame, staged: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the ledger rows for corrected ``files`` and only their new records, renumbered consecutively."""
    fingerprints = store.read(FINGERPRINTS).filter(
        (col("delivery") == delivery_name) & col("source").isin(*staged)
    )
    matches, metrics = materialize_with_metrics(
        corrections.match_fingerprints(_union_record_positions(staged), fingerprints),
        missing=F.sum("missing"),
    )
    if metrics["missing"]:
        _log.warning(
            "%d good records of %s are not in its correction, but stay stored",
            metrics["missing"],
            delivery_name,
        )
    running_valid_count = F.count("position").over(
        Window.partitionBy(*CHUNK_KEY).orderBy("place")
    )

    def restage(records: DataFrame) -> DataFrame:
        new_records = corrections.filter_new_records(records, matches)
        return materialize(
            new_records.withColumn(
                "position", when(isnotnull("position"), running_valid_count)
            )
        )

    restaged = run_concurrently(
        store.spark, [partial(restage, records) for records in staged.values()]
    )
    return corrections.with_known_records(files, matches), dict(
        zip(staged, restaged, strict=True)
    )


def _aggregate_per_source(
    aggregate: Callable[[Column], Column], column: str
) -> dict[str, Column]:
    return {
        source: aggregate(when(col("source") == source, col(column)))
        for source in SOURCES
    }


def _stage_records(source: Source, text: DataFrame) -> DataFrame:
    """Parse and stage the records, adding ``place`` to all, ``position`` to valid ones and ``fault`` to invalid ones.

    A record is valid if it has the expected field count, every field parses, and it passes the source's rules.
    """
    fields = [field for field in source.schema if field.name in text.columns]
    names = [field.name for field in fields]
    typed = text.selectExpr(
        f"'{source.name}' AS source",
        "file",
        "stretch",
        "record_hash",
        f"struct({', '.join(names)}, {UNSPLIT_RECORD}) AS text",
        UNSPLIT_RECORD,
        *(f"{_build_parse_expr(field)} AS {field.name}" for field in fields),
    )
    rules = [
        FIELD_COUNT_RULE,
        *(
            Rule(name, "unreadable", f"text.{name} IS NULL OR {name} IS NOT NULL")
            for name in names
        ),
        *(rule for rule in quality.RULES[source.name] if rule.column in names),
    ]
    error_details = struct(
        to_json("text").alias("record"), violations(rules, quoting="text")
    )
    validated = typed.select(
        *CHUNK_KEY,
        *names,
        "record_hash",
        monotonically_increasing_id().alias("place"),
        # The id only increments on rows that take this branch, so valid records get consecutive positions.
        when(passes_rules(rules), monotonically_increasing_id()).alias("position"),
        when(~passes_rules(rules), error_details).alias("fault"),
    )
    return materialize(validated)


def _build_parse_expr(field: StructField) -> str:
    if field.name == "time_of_day":
        return parse_clock(field.name)
    if field.dataType == DateType():
        return parse_date(field.name)
    if field.dataType == StringType():
        return field.name
    return parse_integer(field.name, field.dataType.simpleString())


def _compute_offsets(new_records: DataFrame) -> DataFrame:
    """Compute each chunk's ``offset`` from a new valid record's position to its sequence number within its source."""
    chunks = new_records.groupBy(*CHUNK_KEY, "last_known").agg(
        F.count("position").alias("accepted"), F.max("position").alias("last_position")
    )
    last_sequence_number = F.sum("accepted").over(
        Window.partitionBy("source").orderBy(decode_path("file"), "stretch")
    )
    return chunks.withColumn("offset", last_sequence_number - col("last_position"))


def _get_accepted_records(
    source: Source, staged: DataFrame | None, offsets: DataFrame
) -> DataFrame:
    if staged is None:
        return create_empty_df(
            offsets.sparkSession,
            source.schema.add("file", "string").add("turn", "long"),
        )
    new_records = lookup_join(
        staged.filter("position IS NOT NULL"), offsets, CHUNK_KEY
    ).filter("place > last_known")
    return new_records.selectExpr(
        *(c for c in source.columns if c in staged.columns),
        "file",
        "position + offset AS turn",
    )
