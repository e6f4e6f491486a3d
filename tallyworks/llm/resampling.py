"""Select documents similar to a trusted target set by importance resampling (Xie et al., 2023).

A document's weight is the ratio of its probabilities under the target and raw corpus n-gram models.
Adding Gumbel noise to the log weights and taking the top k yields a sample without replacement.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    floor,
    isnotnull,
    lit,
    log,
)

from tallyworks.llm.columns import deterministic_uniform
from tallyworks.llm.ngram_ratio import NgramRatio, NgramSettings, fit_ratio
from tallyworks.llm.tasks import map_texts
from tallyworks.llm.words import split_words
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.sources.scratch import materialize

# Weights are normalized to this many n-grams per document to avoid length bias.
EXAMPLE_NGRAMS = 128


def resample_by_importance(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_size: int | None = None,
    settings: NgramSettings = NgramSettings(),
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` documents similar to those with ``quality`` 1 in ``labels_df``.

    ``sample_size`` defaults to the estimated number of such similar documents.

    Returns ``doc_id, log_weight, key, rank, kept`` for every row of ``docs_df``. Weights use the full text.
    Null or empty texts get a null weight and key, rank last and are never kept. Null or unmatched labels
    are ignored. Duplicate rows count as separate documents with the same key, and ties are broken by
    ascending id. Other columns are ignored, and empty input yields empty output.
    """
    ratio = fit_ratio(docs_df, labels_df, settings)
    weighted_df = materialize(compute_importance_weights(docs_df, ratio))
    return gumbel_top_k(
        weighted_df,
        (
            estimate_target_size(weighted_df, labels_df)
            if sample_size is None
            else sample_size
        ),
        seed,
    )


def compute_importance_weights(docs_df: DataFrame, ratio: NgramRatio) -> DataFrame:
    """Return ``doc_id`` and ``log_weight`` for each row."""

    def compute_log_weights(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        return [
            pa.array(
                EXAMPLE_NGRAMS * ratio.mean_log_ratio(words), mask=words.per_text == 0
            )
        ]

    return map_texts(docs_df, ["doc_id"], compute_log_weights, "log_weight double")


def gumbel_top_k(weighted_df: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Add a Gumbel-perturbed ``key``, an exact ``rank``, and a ``kept`` flag for the top ``sample_size`` rows."""
    if sample_size < 0:
        raise ValueError("the sample size must not be negative")
    noise = -log(-log(deterministic_uniform("resampling", seed, "doc_id")))
    keyed_df = weighted_df.select(
        "doc_id", "log_weight", (col("log_weight") + noise).alias("key")
    )
    ranked_df = add_row_numbers(
        keyed_df, [desc_nulls_last("key"), "doc_id"], "rank"
    ).rows
    return ranked_df.withColumn("kept", isnotnull("key") & (col("rank") <= sample_size))


def estimate_target_size(weighted_df: DataFrame, labels_df: DataFrame) -> int:
    """Count the documents above the weight threshold that best separates positive from negative labels.

    The threshold is the midpoint of the lowest and highest thresholds that minimize misclassified labels. If
    none beats keeping everything, all documents are counted. Log weights are first grouped into bins of width 1.
    There are at most a few thousand bins, because no log ratio exceeds the log of the n-gram count.
    """
    votes_df = labels_df.groupBy("doc_id").agg(
        F.max(expr("CASE quality WHEN 1 THEN 1 WHEN 0 THEN -1 END")).alias("vote")
    )
    histogram_df = (
        lookup_join(
            weighted_df.dropna(subset="log_weight"), votes_df, ["doc_id"], "left"
        )
        .groupBy(floor("log_weight"))
        .agg(count("*"), coalesce(F.sum("vote"), lit(0)))
    )
    bins, doc_counts, net_votes = (
        np.array(sorted(histogram_df.collect()), np.int64).reshape(-1, 3).T
    )
    error_deltas = np.cumsum(net_votes)
    if error_deltas.min(initial=0) == 0:
        return int(doc_counts.sum())
    best_indices = np.flatnonzero(error_deltas == error_deltas.min())
    threshold = (
        bins[best_indices[0]] + bins[min(best_indices[-1] + 1, len(bins) - 1)]
    ) / 2
    return int(doc_counts[bins > threshold].sum())
