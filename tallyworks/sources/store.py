"""A store of Parquet tables with atomic multi-table commits.

Data is always written to new folders. A job then publishes a small manifest that lists each
table's folders and the batches applied so far. Readers use the latest manifest, so they never
see partial writes from a failed run, and a restarted run can skip completed work.

A store supports a single writer at a time. Nothing is deleted; ``Store.superseded_folders`` lists
the folders that a retention policy can remove once readers of older versions have finished.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyworks.operators.joins import lookup_join, union_all, build_range_filter
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.session import run_concurrently
from tallyworks.sources.files import Folder
from tallyworks.sources.scratch import COMPRESSION, materialize, new_run_folder

# Frequent batches create many small folders. This many folders of one generation are compacted into one
# of the next generation, which keeps the folder count low without rewriting the table for every batch.
COMPACTION_FAN_IN = 8

_log = logging.getLogger(__name__)


class Store:
    """The committed state of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._manifests = Folder(spark, f"{root}/_manifests")
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self._state = {"version": 0, "tables": {}, "marks": {}}
        if manifest_names:
            self._state = json.loads(self._manifests.read_text(manifest_names[-1]))

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Store":
        """Create an empty store in the cluster's shared folder."""
        return cls(spark, new_run_folder(spark, job))

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def tables(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._state["tables"])

    def mark(self, name: str) -> str | int | None:
        """Return the progress marker committed under ``name``, or None if there is none."""
        return self._state["marks"].get(name)

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, oldest first."""
        return [self._path(part) for part in self._state["tables"][table]["parts"]]

    def superseded_folders(self, table: str) -> list[str]:
        """Return the table's folders that were replaced or never committed. Call only while no job is writing."""
        table_path = f"{self.root}/{table}"
        all_folders = {
            f"{table_path}/{name}" for name in Folder(self.spark, table_path).names()
        }
        return sorted(all_folders - set(self.folders(table)))

    def read(self, table: str) -> DataFrame:
        """Read the table's committed rows, keeping only the latest row per key for upserted tables."""
        if table not in self:
            raise KeyError(f"{self.root} has no table {table}")
        return self._scan(self._state["tables"][table])

    def matching(
        self,
        table: str,
        probe_df: DataFrame,
        join_keys: Sequence[str],
        span: str | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``probe_df`` on ``join_keys`` (a semi join).

        ``span`` names a date, time or ID column that is also known to be equal in matching rows. The scan
        is then filtered to that column's ranges in ``probe_df``, so Parquet can skip the rest of the table.
        An upsert must never change a row's ``join_keys`` or ``span`` columns.
        """
        range_filter = build_range_filter(probe_df, span) if span else lit(True)
        keys_df = probe_df.select(*join_keys).distinct()
        return self._scan(
            self._state["tables"][table],
            lambda rows: lookup_join(
                rows.filter(range_filter), keys_df, join_keys, "semi"
            ),
        )

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage writes and commit them atomically if the context exits without an error."""
        state = deepcopy(self._state)
        state["version"] += 1
        yield Commit(self, state)
        self._manifests.publish_text(f"{state['version']:012d}.json", json.dumps(state))
        changed_tables = [
            name
            for name, metadata in state["tables"].items()
            if metadata != self._state["tables"].get(name)
        ]
        _log.info(
            "published version %d of %s, with changes to %s",
            state["version"],
            self.root,
            sorted(changed_tables),
        )
        self._state = state

    def apply_once(
        self, step: str, write_fn: Callable[["Commit"], object], made_from: str = "done"
    ) -> None:
        """Run ``write_fn`` and commit, unless ``step`` was already committed with the same ``made_from``.

        This makes job restarts and batch replays idempotent.
        """
        if self.mark(step) == made_from:
            _log.info("skipping %s, which %s has already", step, self.root)
            return
        with self.commit() as commit:
            write_fn(commit)
            commit.set_mark(step, made_from)

    def _path(self, part: dict) -> str:
        return part.get("linked") or f"{self.root}/{part['folder']}"

    def _scan(
        self,
        metadata: dict,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        paths = [self._path(part) for part in metadata["parts"]]
        if not metadata["keys"] or len(paths) == 1:
            return filter_fn(reader.parquet(*paths))
        versions_df = union_all(
            reader.parquet(path).withColumn("_age", lit(age))
            for age, path in enumerate(reversed(paths))
        )
        return top_n_per_group(filter_fn(versions_df), metadata["keys"], ["_age"]).drop(
            "_age"
        )


class Commit:
    """Pending writes to a store. Different tables may be written from different threads.

    Each write returns a scan of the newly written rows for downstream steps to reuse. If given
    the ``span`` column that ``Store.matching`` will filter on, it sorts each file by that column.
    """

    def __init__(self, store: Store, state: dict):
        self.store = store
        self._tables = state["tables"]
        self._marks = state["marks"]

    def read(self, table: str) -> DataFrame:
        """Read the table, including this commit's pending writes."""
        return self.store._scan(self._tables[table])

    def set_mark(self, name: str, value: str | int) -> None:
        """Set a progress marker, such as for an applied batch, to be committed atomically with the data."""
        self._marks[name] = value

    def link(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as a table. The files are not copied, so they must not change."""
        part = {"linked": Folder(self.store.spark, path).uri()}
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "keys": [],
            "parts": [part],
        }

    def replace(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str] = (),
        span: str | None = None,
    ) -> DataFrame:
        """Overwrite the table. If ``keys`` are given, later writes must be upserts rather than appends."""
        self._tables.pop(table, None)
        return self._add(table, rows, list(keys), span)

    def append(self, table: str, rows: DataFrame, span: str | None = None) -> DataFrame:
        """Append rows to a table without keys, creating it if it does not exist."""
        return self._add(table, rows, [], span)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.store.spark,
            [partial(self.replace, *table) for table in tables.items()],
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.store.spark, [partial(self.append, *table) for table in tables.items()]
        )

    def append_unseen(
        self, table: str, rows: DataFrame, keys: Sequence[str], span: str | None = None
    ) -> DataFrame:
        """Append the rows whose ``keys`` are not stored yet. See ``Store.matching`` for ``span``."""
        if table in self.store:
            rows = materialize(rows)
            rows = lookup_join(
                rows, self.store.matching(table, rows, keys, span), keys, "anti"
            )
        return self.append(table, rows, span)

    def upsert(
        self, table: str, rows: DataFrame, keys: Sequence[str], span: str | None = None
    ) -> DataFrame:
        """Insert or replace rows by key. The input must have one row per key."""
        return self._add(table, rows, list(keys), span)

    def accumulate(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        span: str | None = None,
    ) -> DataFrame:
        """Upsert partial aggregates, using ``merge_fn`` to merge the stored and new row for each key."""
        if table in self.store:
            rows = materialize(rows)
            rows = merge_fn(
                rows.unionByName(self.store.matching(table, rows, keys, span))
            )
        return self.upsert(table, rows, keys, span)

    def _add(
        self, name: str, rows: DataFrame, keys: list[str], span: str | None
    ) -> DataFrame:
        initial_metadata = {
            "schema": rows.schema.jsonValue(),
            "keys": keys,
            "parts": [],
        }
        metadata = self._tables.setdefault(name, initial_metadata)
        stored_dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(metadata["schema"])
        }
        if dict(rows.dtypes) != stored_dtypes or keys != metadata["keys"]:
            raise ValueError(
                f"{name} has columns {stored_dtypes} and keys {metadata['keys']}"
            )
        part = self._write(
            name, rows.sortWithinPartitions(span) if span else rows, generation=0
        )
        metadata["parts"].append(part)
        self._compact(name, metadata, span)
        return self.store.spark.read.schema(rows.schema).parquet(self.store._path(part))

    def _write(self, name: str, rows: DataFrame, generation: int) -> dict:
        part = {"folder": f"{name}/{uuid4().hex}", "generation": generation}
        rows.write.parquet(self.store._path(part), compression=COMPRESSION)
        return part

    def _compact(self, name: str, metadata: dict, span: str | None) -> None:
        latest_parts = metadata["parts"][-COMPACTION_FAN_IN:]
        generation = latest_parts[-1]["generation"]
        if [part.get("generation") for part in latest_parts] == [
            generation
        ] * COMPACTION_FAN_IN:
            df = self.store._scan({**metadata, "parts": latest_parts})
            df = df.orderBy(span, F.hash(*df.columns)) if span else df.hint("rebalance")
            metadata["parts"][-COMPACTION_FAN_IN:] = [
                self._write(name, df, generation + 1)
            ]
            self._compact(name, metadata, span)
