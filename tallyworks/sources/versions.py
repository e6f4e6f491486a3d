"""Track which files and records have already been ingested, by content rather than by timestamp.

The *ledger* has one row per ingested file version, identified by its delivery, source, name and an
order-sensitive digest of its records. All comparisons are joins, so the ledger can scale to any size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.ordering import get_max_id
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.sources.scratch import materialize

NEW = "new"
GROWN = "grown"
REWRITTEN = "rewritten"
UNCHANGED = "unchanged"
RESENT = "resent"
# ``known_records`` counts the records ingested before this version. ``folder_digests`` holds one digest for
# the files ingested in the same run and one for all files in the delivery at that time.
LEDGER_SCHEMA = """delivery string, source string, name string, state string, records long, known_records long,
    digest long, file string, size long, modified long, reading long, folder_digests array<long>"""
CHUNK_KEY = ("source", "file", "stretch")

_FILE = ["source", "file"]
_NAME = ["source", "name"]
_CONTENT_KEY = [*_NAME, "records", "digest"]
# Digests are aggregated in blocks of this many records. A block is split wherever a previous version ended.
_BLOCK_RECORDS = 1 << 16


def find_new_or_modified_files(
    listing_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return the listed files that have no ledger entry with the same source, URI, size and modification time."""
    return listing_df.join(ledger_df, [*_FILE, "size", "modified"], "anti")


def compute_record_offsets(records_df: DataFrame) -> DataFrame:
    """Compute each chunk's offset (``shift``) from its consecutive ``place`` values to record numbers in the file."""
    chunks_df = records_df.groupBy(*CHUNK_KEY).agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_record_number = F.sum("size").over(
        Window.partitionBy(*_FILE).orderBy("stretch")
    )
    return materialize(
        chunks_df.select(
            *CHUNK_KEY, (last_record_number - col("last_place")).alias("shift")
        )
    )


def compare_with_ledger(
    files: DataFrame,
    records_df: DataFrame,
    ledger_df: DataFrame,
    delivery: str,
    may_be_resent: bool,
) -> DataFrame:
    """Build ledger entries for ``files`` from the ``number`` and ``record_hash`` of all their records.

    A file is unchanged if it matches any previous version, and has grown if a previous version is a prefix of it.
    Otherwise all its records count as new. If ``may_be_resent`` is set and the files together exactly match
    a previous ingestion run or a complete delivery, regardless of location, none of their records count as new.
    """
    versions_df = ledger_df.filter(col("delivery") == delivery)
    latest_df = top_n_per_group(versions_df, _NAME, [desc("reading")])
    previous_versions_df = (
        files.select(*_NAME, "file")
        .join(versions_df.select(*_CONTENT_KEY).distinct(), _NAME)
        .drop("name")
    )
    incoming_df = materialize(
        files.join(_compute_digests(records_df, previous_versions_df), _FILE, "left")
        .join(latest_df.selectExpr(*_NAME, "records AS last_records"), _NAME, "left")
        .fillna(0, ["records", "digest", "known_records"])
    )

    delivery_files_df = union_all(
        [
            incoming_df.withColumn("is_read", lit(True)),
            latest_df.join(incoming_df, _NAME, "anti"),
        ]
    )
    content_hash = when(col("records") > 0, xxhash64(*_CONTENT_KEY))
    digest_exprs = (
        zeroifnull(bit_xor(hash_col))
        for hash_col in (when(col("is_read"), content_hash), content_hash)
    )
    folder_digests = list(delivery_files_df.agg(*digest_exprs).first())
    is_resent = (
        may_be_resent
        and not ledger_df.filter(
            array_contains("folder_digests", folder_digests[0])
        ).isEmpty()
    )
    state = (
        when(expr("last_records IS NOT NULL AND known_records = records"), UNCHANGED)
        .when(lit(is_resent), RESENT)
        .when(isnull("last_records"), NEW)
        .when(expr("known_records > 0 OR last_records = 0"), GROWN)
        .otherwise(REWRITTEN)
    )
    return incoming_df.withColumns(
        {
            "delivery": lit(delivery),
            "state": state,
            "known_records": col("records" if is_resent else "known_records"),
            "reading": lit(get_max_id(ledger_df, "reading") + 1).cast("long"),
            "folder_digests": lit(folder_digests).cast("array<long>"),
        }
    ).select(*ledger_df.columns)


def _compute_digests(
    records_df: DataFrame, previous_versions_df: DataFrame
) -> DataFrame:
    """Compute each file's record count, digest and longest prefix matching a previous version (``known_records``)."""
    block_keys = [*_FILE, "block"]
    boundaries = previous_versions_df.withColumn(
        "block", expr(f"records div {_BLOCK_RECORDS}")
    ).groupBy(*block_keys)
    # Materialize to get size statistics, so a small boundary table is broadcast and the records are not shuffled.
    boundaries = materialize(boundaries.agg(collect_set("records").alias("cuts")))
    records_df = records_df.withColumn("block", expr(f"number div {_BLOCK_RECORDS}"))
    segment_keys = block_keys
    if not boundaries.isEmpty():
        records_df = lookup_join(records_df, boundaries, block_keys, "left")
        segment_keys = [*block_keys, expr("size(filter(cuts, cut -> cut < number))")]
    segments_df = records_df.groupBy(*segment_keys).agg(
        F.max("number").alias("records"),
        bit_xor(xxhash64("number", "record_hash")).alias("piece"),
    )
    prefixes_df = segments_df.withColumn(
        "digest", bit_xor("piece").over(Window.partitionBy(*_FILE).orderBy("records"))
    )
    return (
        prefixes_df.join(
            previous_versions_df.withColumn("known", col("records")),
            [*_FILE, "records", "digest"],
            "left",
        )
        .groupBy(*_FILE)
        .agg(
            F.max("records").alias("records"),
            max_by("digest", "records").alias("digest"),
            F.max("known").alias("known_records"),
        )
    )
