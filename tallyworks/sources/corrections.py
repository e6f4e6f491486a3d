"""Detect new records in a corrected delivery, regardless of where records were fixed, inserted or moved.

Each ingested record has a *fingerprint*: its delivery, its source, a hash of its fields, and an ``is_good``
validity flag. A source's files are treated as a multiset of records. If a record was previously read ``n`` times,
its first ``n`` occurrences are known and any further ones are new.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lead, row_number, zeroifnull

from tallyworks.operators.joins import lookup_join
from tallyworks.sources.files import decode_path
from tallyworks.sources.versions import CHUNK_KEY

_RECORD_KEY = ["source", "record_hash"]
_CHUNK_RECORD_KEY = [*CHUNK_KEY, "record_hash"]


def match_fingerprints(records: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Count each record's occurrences per chunk (``copies``) and how many match ``fingerprints`` (``known``).

    ``missing`` counts previously read valid records with no matching occurrence; a fully removed one has a null chunk.
    Occurrences are pre-aggregated, so even a record repeated throughout a source yields only one row per chunk.
    """
    current_counts = records.groupBy(*_CHUNK_RECORD_KEY).agg(count("*").alias("copies"))
    previous_counts = fingerprints.groupBy(*_RECORD_KEY).agg(
        count("*").alias("earlier"), F.max("is_good").alias("is_good")
    )
    window = Window.partitionBy(*_RECORD_KEY).orderBy(decode_path("file"), "stretch")
    window_columns = {
        "through": F.sum("copies").over(window),
        "is_last": lead("copies").over(window).isNull(),
    }
    return (
        current_counts.join(previous_counts, _RECORD_KEY, "full")
        .fillna(0, ["copies", "earlier"])
        .withColumns(window_columns)
        .selectExpr(
            *_CHUNK_RECORD_KEY,
            "copies",
            "least(copies, greatest(earlier - (through - copies), 0)) AS known",
            "if(is_last AND is_good, greatest(earlier - through, 0), 0) AS missing",
        )
    )


def filter_new_records(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``records`` after the known occurrences from ``match_fingerprints``, by ``place`` within each chunk."""
    new_record_keys = matches.filter("copies > known").select(
        *_CHUNK_RECORD_KEY, "known"
    )
    occurrence = row_number().over(
        Window.partitionBy(*_CHUNK_RECORD_KEY).orderBy("place")
    )
    return (
        lookup_join(records, new_record_keys, _CHUNK_RECORD_KEY)
        .withColumn("copy", occurrence)
        .filter("copy > known")
        .select(*records.columns)
    )


def with_known_records(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Set ``known_records`` on each file ledger row to its total known occurrences from ``match_fingerprints``."""
    known_counts = matches.groupBy("source", "file").agg(F.sum("known").alias("known"))
    updated_files = files.join(known_counts, ["source", "file"], "left").withColumn(
        "known_records", zeroifnull("known")
    )
    return updated_files.select(*files.columns)
