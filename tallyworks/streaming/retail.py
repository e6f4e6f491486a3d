"""Incrementally update customer metrics and the purchase history as receipts arrive."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.joins import lookup_join, union_all, build_range_filter
from tallyworks.retail import customers, history, quality
from tallyworks.retail.catalog import build_assortment
from tallyworks.retail.cleaning import (
    Retail,
    attribute_receipts,
    clean_table,
    parse_valid_rows,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.scratch import materialize, materialize_with_metrics
from tallyworks.sources.store import Commit, Store
from tallyworks.sources.tables import RETAIL_SCHEMAS, create_empty_df
from tallyworks.streaming.feeds import start_batch_sink

CUSTOMER_METRICS = "customer_metrics"
PURCHASE_HISTORY = "purchase_history"
# Quarantine tables for the metrics job and the history job, respectively.
MALFORMED_RECEIPTS = "malformed_receipts"
QUARANTINE = "malformed_rows"
# State tables that the history job persists between batches.
KNOWN_PURCHASES = "known_purchases"
EARLY_LINES = "early_lines"

_RECEIPT_KEY = ("transaction_id",)


def stream_customer_metrics(
    receipts: DataFrame,
    cards: DataFrame,
    analysis_time: datetime,
    store: Store,
    every: str | None = None,
    hot_cards: Mapping[str, float] | None = None,
) -> StreamingQuery:
    """Upsert ``CUSTOMER_METRICS`` from a stream of raw receipts, so that the table is current after every batch.

    Spark's state store holds the IDs seen so far and each customer's totals, so batches read no stored tables.
    The totals are cut off at the analysis date, so restarting with a different analysis time reprocesses the
    stream from its first file. ``hot_cards`` has the same format as ``Retail.hot_cards``.
    """
    run_count_key = f"{CUSTOMER_METRICS}/runs"

    def build_outputs(raw: DataFrame) -> dict[str, DataFrame]:
        purchases = attribute_receipts(
            parse_valid_rows("receipts", raw).dropDuplicates([*_RECEIPT_KEY]),
            cards,
            hot_cards or {},
        )
        totals = customers.customer_totals(
            purchases.filter(col("transaction_date") <= analysis_time.date())
        )
        metrics = customers.with_metrics(totals, analysis_time)
        return {
            CUSTOMER_METRICS: metrics,
            MALFORMED_RECEIPTS: quality.find_malformed_rows({"receipts": raw}),
        }

    def reset_outputs(commit: Commit) -> None:
        empty_outputs = build_outputs(create_empty_df(store.spark, receipts.schema))
        commit.replace(
            CUSTOMER_METRICS, empty_outputs[CUSTOMER_METRICS], ["customer_id"]
        )
        commit.replace(MALFORMED_RECEIPTS, empty_outputs[MALFORMED_RECEIPTS])
        commit.set_mark(run_count_key, (store.mark(run_count_key) or 0) + 1)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        metrics, malformed = (
            batch.dropna(subset=table).select(f"{table}.*") for table in batch.columns
        )
        commit.upsert(CUSTOMER_METRICS, metrics, ["customer_id"])
        commit.append(MALFORMED_RECEIPTS, malformed)

    store.apply_once(
        f"{CUSTOMER_METRICS}/analysis_time",
        reset_outputs,
        made_from=analysis_time.isoformat(),
    )
    combined = union_all(
        df.select(struct("*").alias(table))
        for table, df in build_outputs(receipts).items()
    )
    return start_batch_sink(
        combined,
        store,
        f"{CUSTOMER_METRICS}_{store.mark(run_count_key)}",
        process_batch,
        every,
        keeps_state=True,
    )


def stream_purchase_history(
    receipts: DataFrame,
    lines: DataFrame,
    static: Retail,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert ``PURCHASE_HISTORY`` from separate streams of raw receipts and lines.

    ``static`` supplies the cards, products and prices, and identifies the hot card keys. A line is processed
    on arrival if its receipt is already known. Otherwise it is buffered in ``EARLY_LINES`` and processed
    once, in the batch where that receipt first appears.
    """
    streams = {"receipts": receipts, "receipt_lines": lines}
    assortment = materialize(build_assortment(static).drop("retail_price"))

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        raw = {
            table: batch.filter(col("feed") == table).select(
                *RETAIL_SCHEMAS[table].names
            )
            for table in streams
        }
        new_purchases = _ingest_purchases(commit, raw, static)
        new_lines = clean_table("receipt_lines", raw["receipt_lines"]).dropna(
            subset=_RECEIPT_KEY
        )
        purchases, pending_lines, released_count = new_purchases, new_lines, 0
        if KNOWN_PURCHASES in store:
            purchases = purchases.unionByName(
                _lookup_stored_purchases(store, raw["receipt_lines"], new_purchases)
            )
            buffered_lines = store.matching(
                EARLY_LINES, new_purchases, _RECEIPT_KEY, span="transaction_id"
            )
            buffered_lines, metrics = materialize_with_metrics(
                buffered_lines, lines=count("*")
            )
            pending_lines, released_count = (
                pending_lines.unionByName(buffered_lines),
                metrics["lines"],
            )
        joined = materialize(
            purchases.select(*history.PURCHASE_COLUMNS).join(
                pending_lines, [*_RECEIPT_KEY], "right"
            )
        )
        history_deltas = history.summarize_sales(
            joined.dropna(subset="customer_id"), assortment, purchases
        )
        early_lines = joined.filter(isnull("customer_id")).select(*new_lines.columns)
        run_concurrently(
            store.spark,
            [
                lambda: _buffer_early_lines(commit, early_lines, released_count),
                lambda: commit.accumulate(
                    PURCHASE_HISTORY,
                    history_deltas,
                    history.RECEIPT_GROUP,
                    history.merge_history,
                    span="transaction_id",
                ),
            ],
        )

    combined = union_all(
        stream.withColumn("feed", lit(table)) for table, stream in streams.items()
    )
    return start_batch_sink(combined, store, "purchase_history", process_batch, every)


def _ingest_purchases(
    commit: Commit, raw: dict[str, DataFrame], static: Retail
) -> DataFrame:
    """Quarantine a batch's malformed rows, and store and return its new purchases."""
    purchases = attribute_receipts(
        clean_table("receipts", raw["receipts"]), static.cards, static.hot_cards
    )
    new_purchases, _ = run_concurrently(
        commit.store.spark,
        [
            lambda: commit.append_unseen(
                KNOWN_PURCHASES, purchases, _RECEIPT_KEY, span="transaction_id"
            ),
            lambda: commit.append(QUARANTINE, quality.find_malformed_rows(raw)),
        ],
    )
    return new_purchases


def _buffer_early_lines(
    commit: Commit, early_lines: DataFrame, released_count: int
) -> None:
    """Append to ``EARLY_LINES``. Once over half of its rows are processed, compact the table to remove them."""
    stored_key = f"{EARLY_LINES}/stored"
    processed_key = f"{EARLY_LINES}/counted"
    stored_count = (commit.store.mark(stored_key) or 0) + commit.append(
        EARLY_LINES, early_lines, span="transaction_id"
    ).count()
    processed_count = (commit.store.mark(processed_key) or 0) + released_count
    if 2 * processed_count > stored_count:
        lines = commit.read(EARLY_LINES)
        known_purchases = commit.read(KNOWN_PURCHASES).filter(
            build_range_filter(lines, "transaction_id")
        )
        commit.replace(
            EARLY_LINES,
            lookup_join(lines, known_purchases, _RECEIPT_KEY, "anti"),
            span="transaction_id",
        )
        stored_count = stored_count - processed_count
        processed_count = 0
    commit.set_mark(stored_key, stored_count)
    commit.set_mark(processed_key, processed_count)


def _lookup_stored_purchases(
    store: Store, lines: DataFrame, new_purchases: DataFrame
) -> DataFrame:
    """Return the stored purchases for late-arriving ``lines``, using a single lookup for the whole batch."""
    late_keys = lookup_join(
        lines.select(*_RECEIPT_KEY).distinct(), new_purchases, _RECEIPT_KEY, "anti"
    )
    return materialize(
        store.matching(
            KNOWN_PURCHASES, materialize(late_keys), _RECEIPT_KEY, span="transaction_id"
        )
    )
