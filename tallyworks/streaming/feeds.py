"""Read tables as Parquet file streams and write streams to a store with exactly-once semantics.

Late rows are never dropped, so there are no watermarks. A job keeps small per-key values, such as
a balance, in Spark's state store, and rows that it may need to reprocess in stored tables. A batch
writes only the rows that it changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyworks.sources.files import Folder
from tallyworks.sources.scratch import materialize, scratch_scope
from tallyworks.sources.store import Commit, Store
from tallyworks.sources.tables import SCHEMAS

# Cap the batch size when processing a backlog, so an interruption loses little work.
MAX_BATCH_BYTES = 256 * 2**30
# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class StreamingQueryChain:
    """A chain of streaming queries, each feeding the next, that is controlled like a single query."""

    def __init__(self, *streams: StreamingQuery):
        self.streams = streams

    def awaitTermination(self) -> None:
        """Block until the last query terminates or any query fails, then stop them all."""
        try:
            while not self.streams[-1].awaitTermination(1):
                for error in filter(
                    None, (query.exception() for query in self.streams)
                ):
                    raise error
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until every query has processed all available rows."""
        for query in self.streams:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop every query."""
        for query in self.streams:
            query.stop()


def read_table_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files in a folder, or matching a glob, using the table's schema."""
    return read_file_stream(spark, SCHEMAS[table], path, files_per_batch)


def read_file_stream(
    spark: SparkSession,
    schema: StructType | str,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files like ``read_table_stream``, but with an explicit schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **rate_limit)
        .parquet(path)
    )


def start_staging_stream(
    stream: DataFrame,
    store: Store,
    job: str,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    every: str | None,
) -> tuple[StreamingQuery, DataFrame]:
    """Start staging the output of ``transform`` for each batch, and return the query and a stream of the staged rows.

    Unlike a step inside a stateful query, ``transform`` can prune a scan based on the batch's contents, and Spark
    splits its skewed keys. Delivery is at-least-once: a batch may be staged twice after a restart. Without
    ``every``, all available input is processed before returning.
    """
    staging_path = f"{store.root}/_relayed/{job}"
    Folder(store.spark, staging_path).create()
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: transform(batch).write.parquet(staging_path, mode="append")
    )
    query = _start_query(writer, store, job, every)
    if not every:
        query.awaitTermination()
    return query, read_file_stream(store.spark, schema, staging_path)


def start_batch_sink(
    stream: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[Commit, DataFrame], None],
    every: str | None = None,
    keeps_state: bool = False,
) -> StreamingQuery:
    """Start processing the stream at the trigger interval ``every`` (e.g. ``"1 minute"``), or until it is drained.

    The batch ID is committed together with the batch's writes, so a batch that Spark replays after a
    restart is detected and skipped. The query's checkpoint lives in the store, alongside those IDs. If it
    is lost, batch IDs reset, and the job fails rather than skip or duplicate rows.

    With ``keeps_state``, each batch contains the keys that changed. It is computed exactly once, even if it
    is then skipped, because computing it is what advances the state.
    """
    query_id_key = f"stream/{job}/id"
    batch_id_key = f"stream/{job}/batch"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.mark(query_id_key) not in (None, query_id):
            raise RuntimeError(
                f"the checkpoint of {job} in {store.root} was lost; start again with a new store"
            )
        last_batch_id = store.mark(batch_id_key)
        with scratch_scope(store.spark):
            if keeps_state:
                # The streaming query's own session has adaptive query execution disabled.
                batch = materialize(batch, reader=store.spark)
            if last_batch_id is None or batch_id > last_batch_id:
                with store.commit() as commit:
                    process_batch(commit, batch)
                    commit.set_mark(query_id_key, query_id)
                    commit.set_mark(batch_id_key, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch_once).outputMode(
        "update" if keeps_state else "append"
    )
    return _start_query(writer, store, job, every)


def _start_query(
    writer: DataStreamWriter, store: Store, job: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{store.root}/_checkpoints/{job}")
        .trigger(**trigger)
        .start()
    )
