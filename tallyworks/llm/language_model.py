"""Train a maximum-entropy language model on a corpus and score documents with it.

Tokens are ASCII-lowercased words, plus one end token per text. All token counts are stored in a table.
Context tokens are identified by their hash. For prediction, each of the most frequent tokens has its own
outcome, while the rest share hashed classes and are distinguished by a join with the counts table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    reverse,
    right,
    xxhash64,
)

from tallyworks.llm.maxent import NUM_BRANCHES, MaxentModel, Tokens, zero_weights
from tallyworks.llm.tasks import (
    map_texts,
    sum_over_partitions,
    iter_text_chunks,
    sanitize_text,
)
from tallyworks.llm.words import TokenizedTexts, hash_strings, split_words
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.scratch import materialize, materialize_with_metrics

# The end token is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"
# Number of trailing characters used to group tokens into classes.
_SUFFIX_LENGTH = 16
# A task flushes its partial counts once it has buffered this many.
_COUNTS_PER_FLUSH = 1 << 20
# Approximate number of tokens that a task trains on before it sends its weight updates.
TOKENS_PER_TASK = 1 << 22


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters, including the shortlist size, number of tail classes and size of each feature table.

    Each document is used once, in one of the ``cycles``. In a cycle, each task starts from the shared
    weights and runs gradient descent on its partition; the updates are then averaged row by row.
    """

    shortlist_size: int = 1 << 17
    row_bits: int = 16
    cycles: int = 4
    learning_rate: float = 0.3
    tail_classes: int = 1 << 12


@dataclass(frozen=True)
class Predictor:
    """Model state sent to tasks. ``masses`` covers the ``shortlist`` of token hashes first, then the tail classes."""

    shortlist: np.ndarray
    masses: np.ndarray
    weights: np.ndarray

    @cached_property
    def maxent(self) -> MaxentModel:
        return MaxentModel(self.masses, self.weights)

    def encode(self, tokens: TokenizedTexts) -> Tokens:
        """Encode tokens as outcome ids, context hashes and positions."""
        hashes = hash_strings(tokens.spellings)
        outcomes = _map_to_outcomes(hashes, self.shortlist, len(self.masses))
        return Tokens(
            outcomes[tokens.codes],
            hashes.astype(np.uint32)[tokens.codes],
            tokens.places(),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds each ``token`` in the training corpus and its count ``n``."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    predictor: Predictor


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train on the full ``text`` of every row, treating null as empty.

    A text's hash determines its cycle, partition and sort position, so the result is independent of input
    order and partitioning. Duplicate rows are counted each time, and other columns are ignored. With empty
    input, every token maps to the unknown token, which has probability 1.
    """
    counts, metrics = materialize_with_metrics(
        count_words(docs), tokens=F.sum("n"), distinct=count("*")
    )
    num_tokens = metrics["tokens"] or 0
    vocab_size = metrics["distinct"]
    shortlist = _build_shortlist(counts, settings.shortlist_size)
    tail_classes = min(settings.tail_classes, vocab_size - len(shortlist) + 1)
    predictor = Predictor(
        shortlist,
        _compute_smoothed_counts(counts, shortlist, tail_classes),
        zero_weights(settings.row_bits),
    )

    num_tasks = num_tokens // settings.cycles // TOKENS_PER_TASK + 1
    texts_df = docs.select(xxhash64("text").alias("draw"), sanitize_text())
    for cycle in range(settings.cycles):
        cycle_df = texts_df.filter(pmod("draw", settings.cycles) == cycle)
        cycle_df = cycle_df.repartitionById(
            num_tasks, pmod(F.hash("draw"), num_tasks)
        ).sortWithinPartitions("draw")
        predictor = _train_cycle(
            predictor, cycle_df.select("text"), num_tasks, settings.learning_rate
        )
    return LanguageModel(counts, num_tokens, vocab_size, predictor)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is that under a
    unigram model with add-one smoothing. The unigram model covers the training tokens plus one unknown token,
    while the full model has one unknown token per hashed class. A null or empty text is just an end token.
    Duplicate rows are preserved, other columns are ignored, and an empty input produces no rows.
    """
    predictor = model.predictor
    log_counts = np.log10(predictor.masses) * (
        np.arange(len(predictor.masses)) < len(predictor.shortlist)
    )

    def score_batch(texts: pa.Array) -> list:
        tokens = _tokenize(texts)
        encoded = predictor.encode(tokens)
        is_rare = encoded.outcomes >= len(predictor.shortlist)
        offsets = np.cumsum([0, *tokens.sum_per_text(is_rare)], dtype=np.int32)
        return [
            tokens.per_text,
            tokens.sum_per_text(log_counts[encoded.outcomes]),
            tokens.sum_per_text(predictor.maxent.log_gains(encoded)) / math.log(10),
            pa.ListArray.from_arrays(
                offsets, tokens.spellings.take(tokens.codes[is_rare])
            ),
        ]

    partial_df = map_texts(
        docs,
        ["doc_id"],
        score_batch,
        "n_tokens long, log_counts double, gain double, rare array<string>",
    )
    partial_df = materialize(
        partial_df.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )
    rare_df = lookup_join(
        partial_df.select("row", explode("rare").alias("token")),
        model.counts,
        ["token"],
    )
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("known"), F.sum(log10(col("n") + 1)).alias("rare_counts")
    )
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    base_score = (
        col("log_counts")
        + coalesce("rare_counts", lit(0.0))
        - col("n_tokens") * log_total
    )
    unknown_correction = col("n_tokens") * (
        math.log10(predictor.masses.sum()) - log_total
    )
    return partial_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_tokens - n_rare + coalesce(known, 0) AS n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain") - unknown_correction).alias("score"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` and its count ``n``, using map-side aggregation before the shuffle."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns(["token", "n"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_text_chunks(batches):
            tokens = _tokenize(chunk["text"])
            counts = np.bincount(tokens.codes, minlength=len(tokens.spellings))
            buffer.append(
                pa.record_batch({"token": tokens.spellings, "n": counts}).filter(
                    counts > 0
                )
            )
            if sum(map(len, buffer)) >= _COUNTS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_df = docs.select(sanitize_text()).mapInArrow(
        count_partition, "token string, n long"
    )
    return partial_df.groupBy("token").agg(F.sum("n").alias("n"))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.spellings))
    text_idx = np.repeat(np.arange(len(texts)), words.per_text + 1)
    return TokenizedTexts(
        pa.concat_arrays([words.spellings, pa.array([END_TOKEN], texts.type)]),
        codes,
        text_idx,
        words.per_text + 1,
    )


def _build_shortlist(counts: DataFrame, size: int) -> np.ndarray:
    """Return the hashes of the most frequent tokens, sorted by suffix so that similar words share classes."""
    # Derive a minimum count from a coarse histogram so that the top-k sort processes few rows.
    histogram = (
        counts.groupBy(floor(8 * log2("n"))).agg(F.min("n"), count("*")).collect()
    )
    min_count, num_selected = 0, 0
    for _, bin_min, bin_size in sorted(histogram, reverse=True):
        if num_selected < size:
            min_count = bin_min
            num_selected = num_selected + bin_size
    top_df = (
        counts.filter(col("n") >= min_count).orderBy(desc("n"), "token").limit(size)
    )
    suffixes_df = top_df.withColumn(
        "ending", reverse(right("token", lit(_SUFFIX_LENGTH)))
    )
    hashed_df = map_texts(
        suffixes_df,
        ["ending"],
        lambda tokens: [hash_strings(tokens).view(np.int64)],
        "hash long",
        "token",
    )
    return (
        hashed_df.toArrow()
        .sort_by([("ending", "ascending"), ("hash", "ascending")])["hash"]
        .to_numpy()
        .view(np.uint64)
    )


def _map_to_outcomes(
    hashes: np.ndarray, shortlist: np.ndarray, num_outcomes: int
) -> np.ndarray:
    """Map each hash to its shortlist index, falling back to a tail class numbered after the shortlist."""
    classes = len(shortlist) + (
        hashes % np.uint64(num_outcomes - len(shortlist))
    ).astype(np.int32)
    return (
        pc.coalesce(pc.index_in(hashes, pa.array(shortlist)), classes)
        .to_numpy()
        .astype(np.intp)
    )


def _compute_smoothed_counts(
    counts: DataFrame, shortlist: np.ndarray, tail_classes: int
) -> np.ndarray:
    """Sum add-one smoothed token counts per outcome, including one unknown token per tail class."""
    num_outcomes = len(shortlist) + tail_classes

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(num_outcomes, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                _map_to_outcomes(hash_strings(batch["token"]), shortlist, num_outcomes),
                batch["n"].to_numpy() + 1,
            )
        return totals

    return sum_over_partitions(counts, sum_partition, (num_outcomes,), np.float64) + (
        np.arange(num_outcomes) >= len(shortlist)
    )


def _train_cycle(
    predictor: Predictor, texts: DataFrame, tasks: int, learning_rate: float
) -> Predictor:
    """Run one training cycle, averaging the tasks' updates to each weight row, weighted by log visit count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_model = MaxentModel(predictor.masses, predictor.weights)
        for chunk in iter_text_chunks(batches):
            local_model.learn(predictor.encode(_tokenize(chunk["text"])), learning_rate)
        log_visits = np.log1p(local_model.visits, dtype=np.float32)[:, None]
        return np.hstack(
            [(local_model.weights - predictor.weights) * log_visits, log_visits],
            dtype=np.float16,
        )

    # float16 values sum exactly in float64, so the result is independent of task completion order.
    sums = sum_over_partitions(
        texts,
        train_partition,
        (len(predictor.weights), NUM_BRANCHES + 1),
        np.float64,
        tasks,
    )
    updates = sums[:, :-1] / np.maximum(sums[:, -1:], math.log(2))
    return replace(predictor, weights=(predictor.weights + updates).astype(np.float16))
