"""Smoothed variable-order character-level Markov models for short texts.

A character is predicted from every context up to a maximum order, each interpolated with the next shorter one
(Witten and Bell, 1991). The order varies because context-character pairs below a minimum relative frequency
are pruned (Ron, Singer and Tishby, 1996); those characters back off to the shorter context.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyworks.llm.tasks import iter_text_chunks, sanitize_text
from tallyworks.llm.words import (
    to_code_points,
    lag_within_text,
    positions_within_runs,
    mix_hash64,
)
from tallyworks.sources.scratch import materialize_with_metrics

# The alphabet is all code points plus an end-of-text symbol. Start-of-text padding appears only in contexts.
END_SYMBOL = sys.maxunicode + 1
NUM_SYMBOLS = _BEFORE_START = END_SYMBOL + 1
_EMPTY_CONTEXT = 0


@dataclass(frozen=True)
class MarkovSettings:
    """Maximum context length (``max_order``) and minimum relative n-gram frequency (``min_share``).

    A model has at most ``(max_order + 1) / min_share`` entries, regardless of corpus size.
    """

    max_order: int = 4
    min_share: float = 1e-5

    def __post_init__(self):
        if self.max_order < 0 or not 0 < self.min_share <= 1:
            raise ValueError(
                "the order must not be negative, and the share must be above 0 and at most 1"
            )


class EncodedTexts(NamedTuple):
    """A batch of texts as concatenated ``symbols``, symbol counts per text, and context hashes per order."""

    symbols: np.ndarray
    per_text: np.ndarray
    contexts: list[np.ndarray]


def encode_texts(texts: pa.Array, max_order: int) -> EncodedTexts:
    """Encode non-null texts as symbols and context hashes, appending ``END_SYMBOL`` to each text."""
    codes, lengths = to_code_points(texts)
    symbols = np.insert(codes, np.cumsum(lengths), END_SYMBOL).astype(np.uint64)
    positions = positions_within_runs(lengths + 1)
    contexts = [np.full(len(symbols), _EMPTY_CONTEXT, np.uint64)]
    for lag in range(1, max_order + 1):
        contexts.append(
            mix_hash64(
                contexts[-1] + lag_within_text(symbols, positions, lag, _BEFORE_START)
            )
        )
    return EncodedTexts(symbols, lengths + 1, contexts)


class CharacterModel:
    """A Markov model built from ``context, symbol, weight`` entries, whose weights exclude backoff probability."""

    def __init__(self, entries: pa.Table):
        contexts, symbols = (
            entries[name].to_numpy().view(np.uint64) for name in ("context", "symbol")
        )
        weights = entries["weight"].to_numpy()
        self.is_empty = not len(entries)
        self._own = _WeightLookup(contexts + symbols, weights)
        self._given_away = _WeightLookup(contexts, weights)

    def mean_log_likelihood(self, encoded: EncodedTexts) -> np.ndarray:
        """Return the mean log-likelihood (natural log) per symbol for each text."""
        probs = np.full(len(encoded.symbols), 1 / NUM_SYMBOLS)
        for contexts in encoded.contexts:
            probs = (
                self._own.at(contexts + encoded.symbols)
                + (1 - self._given_away.at(contexts)) * probs
            )
        return (
            np.add.reduceat(
                np.log(probs), np.cumsum(encoded.per_text) - encoded.per_text
            )
            / encoded.per_text
        )


def fit_class_models(
    examples: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> dict[bool, CharacterModel]:
    """Fit one model per ``label`` value, using the full ``text`` of every example with that label."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for label in pc.unique(chunk["label"]):
                symbols, _, contexts_by_order = encode_texts(
                    chunk["text"].filter(pc.equal(chunk["label"], label)),
                    settings.max_order,
                )
                for contexts in contexts_by_order:
                    pairs = pa.table(
                        {
                            "context": contexts.view(np.int64),
                            "symbol": symbols.view(np.int64),
                        }
                    )
                    counts = pairs.group_by(
                        pairs.column_names, use_threads=False
                    ).aggregate([([], "count_all")])
                    yield from counts.append_column(
                        "label", pa.repeat(label, len(counts))
                    ).to_batches()

    labelled = examples.filter("label IS NOT NULL").select(
        col("label").cast("boolean"), sanitize_text()
    )
    partial_counts = labelled.mapInArrow(
        count_ngrams, "context long, symbol long, count_all long, label boolean"
    )
    counts, totals = materialize_with_metrics(
        partial_counts.groupBy("label", "context", "symbol").agg(
            F.sum("count_all").alias("n")
        ),
        true=expr(f"sum(if(label AND context = {_EMPTY_CONTEXT}, n, 0))"),
        false=expr(f"sum(if(NOT label AND context = {_EMPTY_CONTEXT}, n, 0))"),
    )
    weight = col("n") / F.sum(col("n") + 1).over(Window.partitionBy("label", "context"))
    min_count = (
        when(col("label"), totals["true"] or 0).otherwise(totals["false"] or 0)
        * settings.min_share
    )
    entries = (
        counts.withColumn("weight", weight)
        .filter(col("n") >= min_count)
        .drop("n")
        .toArrow()
    )
    return {
        label: CharacterModel(entries.filter(pc.field("label") == label))
        for label in (False, True)
    }


class _WeightLookup:
    """Lookup table from hash to total weight, defaulting to 0 for unknown hashes."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        self._hashes, indices = np.unique(
            np.append(hashes, ~np.uint64(0)), return_inverse=True
        )
        self._sums = np.bincount(indices, np.append(weights, 0.0))

    def at(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._hashes, hashes)
        return np.where(self._hashes[indices] == hashes, self._sums[indices], 0.0)
