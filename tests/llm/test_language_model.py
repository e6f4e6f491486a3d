import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tallyworks.llm import language_model, queries
from tallyworks.llm.definitions import UNIGRAM_SCORES_SQL
from tallyworks.llm.language_model import (
    TrainingSettings,
    score_documents,
    train_language_model,
)
from tallyworks.llm.maxent import (
    NUM_BRANCHES,
    NUM_FEATURES,
    MaxentModel,
    Tokens,
    zero_weights,
)
from tallyworks.llm.words import mix_hash64
from tests.llm.support import make_documents_df, run_corpus_sql
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def generate_markov_text(seed):
    """Return 200 words from a Markov chain over a 40-word vocabulary with two successors per word."""
    rng, word, words = Random(seed), seed % 40, []
    for _ in range(200):
        word = (7 * word + rng.randint(1, 2)) % 40
        words.append(f"w{word}")
    return words


def as_tokens(outcomes, positions):
    return Tokens(outcomes, mix_hash64(outcomes).astype(np.uint32), positions)


def reference_score(words, predictor, counts):
    """Compute the log10 probability of a text with a naive, token-by-token hierarchical softmax."""
    tree = predictor.maxent.tree
    shortlist = predictor.shortlist.tolist()
    num_rows = len(predictor.weights) // NUM_FEATURES
    log_prob = 0.0
    hashes = [0, 0]
    classes = [0, 0, 0]
    multiplier = 0x9E3779B9
    for token in [*words, language_model.END_TOKEN]:
        token_hash = xxh3_64_intdigest(token.encode())
        hashed_class = len(shortlist) + token_hash % (
            len(predictor.masses) - len(shortlist)
        )
        outcome = (
            shortlist.index(token_hash) if token_hash in shortlist else hashed_class
        )
        path = tree.steps[tree.first[outcome] :][: tree.depth[outcome]]
        class_context = (classes[-1] * multiplier + classes[-2]) * multiplier + classes[
            -3
        ]
        for node, branch in (divmod(step, NUM_BRANCHES) for step in path.tolist()):
            logits = tree.log_shares[node].astype(float)
            for feature, context in enumerate(
                [
                    hashes[-1],
                    hashes[-1] * multiplier + hashes[-2],
                    hashes[-2],
                    class_context,
                ]
            ):
                logits += predictor.weights[
                    feature * num_rows
                    + ((context ^ node) * multiplier % 2**32) * num_rows // 2**32
                ]
            log_prob += math.log10(math.exp(logits[branch]) / np.exp(logits).sum())
        log_prob += math.log10((counts[token] + 1) / predictor.masses[outcome])
        hashes.append(token_hash)
        classes.append(int(mix_hash64(path[:1])[0]))
    return log_prob


@pytest.mark.parametrize("shortlist_size", [5, 100])
def test_scores_match_reference_softmax_and_capture_word_order_outside_shortlist(
    spark, shortlist_size
):
    texts = [generate_markov_text(seed) for seed in range(400)]
    settings = TrainingSettings(shortlist_size, row_bits=12, cycles=2)
    model = train_language_model(
        make_documents_df(spark, list(map(" ".join, texts))), settings
    )
    counts = Counter(
        token for words in texts for token in [*words, language_model.END_TOKEN]
    )
    unseen = [generate_markov_text(1000), [], ["w1", "strange", "w" * 500, "w8"]]
    scores = [
        row[-1]
        for row in collect_sorted_rows(
            score_documents(
                make_documents_df(spark, list(map(" ".join, unseen))), model
            )
        )
    ]
    assert scores == pytest.approx(
        [reference_score(words, model.predictor, counts) for words in unseen], rel=1e-5
    )
    assert 10 ** (-scores[0] / 201) < 6


def test_training_is_independent_of_row_order_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 3_000)
    texts = [" ".join(generate_markov_text(seed)) for seed in range(100)]
    settings = TrainingSettings(row_bits=8, cycles=2)
    baseline = train_language_model(make_documents_df(spark, texts), settings)
    reordered = train_language_model(
        make_documents_df(spark, texts[::-1]).repartition(5), settings
    )
    assert (
        baseline.predictor.weights.any()
        and (baseline.predictor.weights == reordered.predictor.weights).all()
    )


def test_counts_and_base_scores_match_reference_sql(spark, corpus):
    scores = queries.language_model_scores(spark, corpus).collect()
    assert_same_rows(
        [row[:6] for row in scores], run_corpus_sql(UNIGRAM_SCORES_SQL, corpus)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_tables):
    held_out = (
        queries.language_model_scores(spark, medium_tables).filter("held_out").collect()
    )
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.1
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_learns_word_order_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 10_000)
    train_df = make_documents_df(
        spark, [" ".join(generate_markov_text(seed)) for seed in range(400)]
    ).repartition(6)
    model = train_language_model(train_df, TrainingSettings(row_bits=12, cycles=2))
    unseen = generate_markov_text(1000)
    texts = [
        " ".join(words) for words in (unseen, Random(0).sample(unseen, len(unseen)))
    ]
    ordered, shuffled = collect_sorted_rows(
        score_documents(make_documents_df(spark, texts), model)
    )
    assert ordered[3] == pytest.approx(shuffled[3])
    assert 10 ** (-ordered[4] / 201) < 4 and shuffled[4] < shuffled[3]


@pytest.mark.parametrize("size", [1, 16, 17, 700])
def test_trained_model_probabilities_sum_to_one(size):
    masses = 1000 / np.arange(1, size + 1)
    rng = np.random.default_rng(0)
    model = MaxentModel(masses, zero_weights(row_bits=8))
    model.learn(as_tokens(rng.integers(size, size=9000), np.arange(9000) % 50), 0.3)
    texts = np.column_stack(
        [np.tile(rng.integers(size, size=3), (size, 1)), np.arange(size)]
    )
    log_gains = model.log_gains(as_tokens(texts.ravel(), np.tile(np.arange(4), size)))[
        3::4
    ]
    assert np.exp(log_gains) @ masses / masses.sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("shortlist_size", [1, 100])
def test_preserves_counts_of_words_outside_shortlist(spark, shortlist_size):
    model = train_language_model(
        make_documents_df(spark, ["a A a b É", "b"]),
        TrainingSettings(shortlist_size, 8, cycles=1),
    )
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, "B é É a"), (1, "B é É a"), (None, None)],
    )
    mixed_score = math.log10(3 * 1 * 2 * 4 * 3 / 13**5)
    end_token_score = math.log10(3 / 13)
    actual = score_documents(docs, model).drop("score").collect()
    assert_same_rows(
        actual,
        [(1, 5, 4, mixed_score), (1, 5, 4, mixed_score), (None, 1, 1, end_token_score)],
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = train_language_model(
        make_documents_df(spark, []), TrainingSettings(row_bits=8, cycles=1)
    )
    assert collect_sorted_rows(
        score_documents(make_documents_df(spark, ["a b"]), model)
    ) == [(0, 3, 0, 0, 0)]
    assert score_documents(make_documents_df(spark, []), model).count() == 0
