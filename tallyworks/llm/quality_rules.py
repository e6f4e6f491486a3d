"""Filter documents by heuristic quality rules and by similarity to trusted text."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from tallyworks.llm.ngram_ratio import NgramRatio
from tallyworks.llm.tasks import iter_text_chunks, sanitize_text
from tallyworks.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    hash_ngrams,
    mix_hash64,
    split_words,
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has too few words, or too many words in repeated windows. It is
    kept if it passes them and its log-likelihood ratio per n-gram is at least ``min_log_ratio``. By
    default, its average n-gram must be at least three quarters as likely in trusted text as in raw text.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    min_log_ratio: float = math.log(3 / 4)

    def verdicts(self, metrics: Column) -> tuple[Column, Column]:
        """Return the ``base_failed`` and ``kept`` columns for a struct of quality metrics."""
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        return failed.alias("base_failed"), (
            ~failed & (metrics["log_ratio"] >= self.min_log_ratio)
        ).alias("kept")


def evaluate_quality(
    docs_df: DataFrame,
    ratio: NgramRatio,
    rules: QualityRules = QualityRules(),
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols``, quality metrics over the full ``text``, ``base_failed`` and ``kept`` for each row.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in a window that occurs more
    than once in the text) and ``log_ratio``. All metrics are 0 for null or empty text, and a value equal to
    its threshold passes. Duplicate rows get the same result. Other columns are ignored, and empty input
    yields empty output.
    """
    metrics_df = docs_df.select(
        *keep_cols, _compute_quality_metrics(ratio, rules).alias("_measures")
    )
    return metrics_df.select(
        *keep_cols, "_measures.*", *rules.verdicts(col("_measures"))
    )


def filter_by_quality(
    docs_df: DataFrame, ratio: NgramRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their columns and without a shuffle.

    Texts are evaluated in full, and null or empty ones are dropped. Duplicate rows are kept or dropped
    together, null ids have no effect, and empty input yields empty output.
    """
    _, is_kept = rules.verdicts(_compute_quality_metrics(ratio, rules))
    return docs_df.filter(is_kept)


def _compute_quality_metrics(ratio: NgramRatio, rules: QualityRules) -> Column:
    schema = StructType.fromDDL(_METRICS_SCHEMA)

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts)
        word_lengths = pc.utf8_length(words.spellings).to_numpy()[words.codes]
        symbol_counts = pc.count_substring_regex(
            words.spellings, _SYMBOL_PATTERN
        ).to_numpy()[words.codes]
        counts = [
            words.per_text,
            words.sum_per_text(word_lengths),
            words.sum_per_text(symbol_counts),
            [_count_duplicate_lines(text) for text in texts.to_pylist()],
            words.sum_per_text(_in_repeated_window(words, rules.window)),
        ]
        return [*np.array(counts, np.int64), ratio.mean_log_ratio(words)]

    @arrow_udf(schema)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(compute_metrics(chunk["text"]), schema.names)
                for chunk in chunks
            ]
        )

    return metrics_udf(sanitize_text())


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Return a mask of the words covered by a ``window_size``-word window that repeats within the same text."""
    positions = words.places()
    window_ends = np.flatnonzero(positions >= window_size - 1)
    window_hashes = hash_ngrams(
        mix_hash64((words.owners << 32) + words.codes), positions, window_size
    )[window_ends]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_ends = window_ends[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(positions), bool)
    for offset in range(window_size):
        is_covered[repeated_ends - offset] = True
    return is_covered
