"""Likelihood ratio of a text under a target model (trusted documents) versus a raw corpus model.

Both models are multinomials over hashed n-grams of words and of word shapes (case, punctuation, repetition
of the previous word). Shapes are included because low-quality texts rarely share words but often share formatting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyworks.llm.columns import deterministic_uniform
from tallyworks.llm.tasks import sum_over_partitions, iter_text_chunks, sanitize_text
from tallyworks.llm.words import (
    TokenizedTexts,
    lag_within_text,
    hash_strings,
    hash_ngrams,
    mix_hash64,
    split_words,
)


@dataclass(frozen=True)
class NgramSettings:
    """Settings for hashing n-grams of 1 to ``max_order`` words into ``2 ** bucket_bits`` buckets.

    The target model is fitted on at most ``max_labels`` labelled documents, sampled by id hash; the raw
    model always uses every document. Each target bucket gets ``smoothing`` pseudo-counts, and each raw
    bucket the same fraction of its total, so rare n-grams have a ratio near 1.

    Phrases from a heavily duplicated text are frequent in the raw corpus, which penalizes the text even if it
    is clean. To offset this, the target's phrase model (two or more words) can be interpolated with the raw
    model using the weight ``borrowed_phrases``. That weight is then a lower bound on every phrase's ratio,
    regardless of the number of duplicates, while out-of-domain words and shapes are still fully penalized.
    """

    max_order: int = 2
    bucket_bits: int = 18
    smoothing: float = 8.0
    max_labels: int = 200_000
    borrowed_phrases: float = 0.0

    def buckets(self, words: TokenizedTexts) -> np.ndarray:
        """Return the buckets of the n-grams ending at each word, one row per n-gram type. Phrases use odd buckets."""
        positions = words.places()
        stripped = pc.ascii_trim(words.spellings, punctuation)
        word_hashes = hash_strings(pc.utf8_lower(stripped))[words.codes]
        shape_hashes = mix_hash64(
            2 * _encode_word_shapes(words.spellings, stripped)[words.codes]
            + (word_hashes == lag_within_text(word_hashes, positions, 1))
        )
        orders = range(1, self.max_order + 1)
        hashes = np.stack(
            [
                hash_ngrams(unigrams, positions, order)
                for unigrams in (word_hashes, shape_hashes)
                for order in orders
            ]
        )
        buckets = (hashes >> np.uint64(64 - self.bucket_bits)).view(np.int64) & ~1
        buckets[1 : self.max_order] += 1
        return buckets


@dataclass(frozen=True)
class NgramRatio:
    """The natural log of the target-to-raw probability ratio for each bucket."""

    settings: NgramSettings
    log_ratios: np.ndarray

    def mean_log_ratio(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's mean log-likelihood ratio per n-gram, or 0 if it has no words."""
        word_log_ratios = self.log_ratios[self.settings.buckets(words)].mean(
            axis=0, dtype=np.float64
        )
        return words.sum_per_text(word_log_ratios) / np.maximum(words.per_text, 1)


def fit_ratio(
    docs_df: DataFrame, labels_df: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramRatio:
    """Fit the target and raw models on ``docs_df``. Documents with ``quality`` 1 in ``labels_df`` are trusted.

    Every row is counted, including duplicates and rows with a null id. Without trusted text, every ratio is 1.
    """
    num_buckets = 1 << settings.bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2 * num_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"])
            is_trusted = chunk["quality"].fill_null(0).to_numpy() == 1
            np.add.at(
                counts,
                (
                    settings.buckets(words) + num_buckets * is_trusted[words.owners]
                ).ravel(),
                1,
            )
        return counts

    sample_df = broadcast(_sample_labels(labels_df, settings.max_labels))
    labelled_df = (
        docs_df.select("doc_id", "text")
        .join(sample_df, "doc_id", "left")
        .select("quality", sanitize_text())
    )
    other_counts, target_counts = sum_over_partitions(
        labelled_df, count_ngrams, (2, num_buckets), np.int64
    )
    raw_counts = other_counts + target_counts
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    ratios = (target_counts + settings.smoothing) / (
        expected_counts + settings.smoothing
    )
    ratios[1::2] += settings.borrowed_phrases * (1 - ratios[1::2])
    return NgramRatio(settings, np.log(ratios).astype(np.float32))


def _sample_labels(labels_df: DataFrame, max_labels: int) -> DataFrame:
    """Sample at most ``max_labels`` labels, pre-filtering so that few rows reach the final top-k task."""
    valid_df = (
        labels_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    sampling_key = deterministic_uniform("labels", 0, "doc_id")
    return (
        valid_df.filter(sampling_key * valid_df.count() <= 2 * max_labels)
        .orderBy(sampling_key, "doc_id")
        .limit(max_labels)
    )


def _encode_word_shapes(words: pa.Array, stripped: pa.Array) -> np.ndarray:
    """Encode each word's case, character class and surrounding punctuation as an integer."""
    punct_chars = pa.array(list(punctuation))
    num_stripped = pc.subtract(pc.binary_length(words), pc.binary_length(stripped))
    shapes = np.minimum(num_stripped.to_numpy(), 3).astype(np.int64)
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = 2 * shapes + predicate(stripped).to_numpy(zero_copy_only=False)
    for edge_chars in (
        pc.utf8_slice_codeunits(words, 0, 1),
        pc.utf8_slice_codeunits(words, -1),
    ):
        shapes = (len(punct_chars) + 1) * shapes + pc.index_in(
            edge_chars, punct_chars
        ).fill_null(len(punct_chars)).to_numpy()
    return shapes
