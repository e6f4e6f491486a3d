"""Append a delivery of the school's CSV files to ten typed tables, one per source."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.operators.ordering import get_max_id
from tallyworks.plans.deliveries import ORPHANS, Delivery, read_new_records
from tallyworks.school import quality
from tallyworks.school.records import SOURCES, Source
from tallyworks.session import run_concurrently
from tallyworks.sources.delimited import CSV, FileLayout
from tallyworks.sources.store import Commit, Store


def import_csv(
    store: Store,
    folder: str,
    with_ids: Collection[str] = ("checks",),
    layout: FileLayout = CSV,
    delivery: str = "",
    corrected: bool = False,
) -> None:
    """Incrementally import new records from ``folder``; see ``deliveries.read_new_records``.

    All sources are optional. Files for sources in ``with_ids`` start with the id column. Other sources
    are assigned ids in file path and line order, continuing from the source's current maximum id.
    To reload a folder identical to an earlier one, pass a ``delivery`` name. To load only the corrected
    or inserted records of a previously processed delivery, set ``corrected``.

    Records that fail validation go to ``deliveries.QUARANTINE`` and are not assigned an id. Records with
    orphaned foreign keys are loaded, and ``ORPHANS`` lists the keys still unmatched after the delivery.
    """
    if (
        incoming := read_new_records(
            store, folder, with_ids, layout, delivery, corrected
        )
    ) is None:
        return
    with store.commit() as commit:
        append_tasks = [
            partial(_append_source, commit, source, incoming)
            for source in SOURCES.values()
        ]
        *appended_dfs, _ = run_concurrently(
            store.spark, [*append_tasks, partial(incoming.note, commit)]
        )
        appended_by_source = dict(zip(SOURCES, appended_dfs, strict=True))
        existing_orphans = store.read(ORPHANS) if ORPHANS in store else None
        commit.replace(
            ORPHANS,
            quality.update_orphan_keys(
                commit.read, appended_by_source.get, existing_orphans
            ),
        )


def _append_source(commit: Commit, source: Source, delivery: Delivery) -> DataFrame:
    """Append one source's valid records and update its id high-water mark for the next delivery."""
    valid_df = delivery.accepted[source.name]
    mark_name = f"highest_id/{source.name}"
    max_id = commit.store.mark(mark_name) or 0
    needs_ids = source.key not in valid_df.columns
    if needs_ids:
        valid_df = valid_df.withColumn(source.key, col("turn") + max_id)
        commit.set_mark(mark_name, max_id + delivery.counts[source.name])
    appended_df = commit.append(source.name, valid_df.select(*source.columns))
    if source.has_id and not needs_ids and delivery.counts[source.name]:
        commit.set_mark(mark_name, max(max_id, get_max_id(appended_df, source.key)))
    return appended_df
