"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov, 2011).

Words are predicted hierarchically (class, subclass, ..., word), with a 16-way softmax at each level.
Each (context feature, class) pair hashes to one row of 16 weights. The weights are added to each
branch's log prior, derived from token frequencies, so all-zero weights yield the unigram model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyworks.llm.words import lag_within_text, positions_within_runs, mix_hash64

NUM_BRANCHES = 16
# Context features: previous word, previous bigram, second-to-last word, and top-level classes of the last three words.
NUM_FEATURES = 4
_BATCH_TOKENS = 1024
_MAX_LOGIT = 40.0
# Per-row learning rate decay: a pseudo-count of prior visits, and extra damping per visit within a batch.
_PRIOR_VISITS = 16
_BATCH_DAMPING = 0.1
# Fibonacci hashing constant: the odd number nearest to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


class ClassTree(NamedTuple):
    """Each outcome's path is ``steps[first : first + depth]``, with steps encoded as ``class * NUM_BRANCHES + branch``."""

    steps: np.ndarray
    first: np.ndarray
    depth: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def balanced(cls, frequencies: np.ndarray) -> "ClassTree":
        """Recursively split the outcomes, in the given order, into classes so that frequent ones get short paths."""
        levels, branch_probs = [], []
        outcomes = np.arange(len(frequencies))
        sizes = np.array([len(frequencies)])
        while len(outcomes):
            mass = frequencies[outcomes]
            classes = np.repeat(np.arange(len(sizes)), sizes)
            totals = np.bincount(classes, mass)
            steps = classes * NUM_BRANCHES + _assign_branches(mass, classes, sizes)
            levels.append(np.full(len(frequencies), -1, np.int32))
            levels[-1][outcomes] = steps + sum(probs.size for probs in branch_probs)
            branch_probs.append(
                np.bincount(steps, mass, len(sizes) * NUM_BRANCHES).reshape(
                    -1, NUM_BRANCHES
                )
                / totals[:, None]
            )
            branch_sizes = np.bincount(steps)
            outcomes = outcomes[branch_sizes[steps] > 1]
            sizes = branch_sizes[branch_sizes > 1]
        paths = np.stack(levels, axis=1)
        depth = np.count_nonzero(paths >= 0, axis=1)
        with np.errstate(divide="ignore"):
            return cls(
                paths[paths >= 0],
                np.cumsum(depth) - depth,
                depth,
                _copy_cache_aligned(np.log(np.concatenate(branch_probs))),
            )


class Tokens(NamedTuple):
    """Per-token arrays: the outcome to predict, the hash of the token string, and the position within its text."""

    outcomes: np.ndarray
    hashes: np.ndarray
    places: np.ndarray


class _Prediction(NamedTuple):
    """Forward pass output per step: feature rows, unnormalized branch probabilities, their sum, and the target's index."""

    token_starts: np.ndarray
    steps: np.ndarray
    rows: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    cells: np.ndarray


class MaxentModel:
    """Holds a task-local copy of the weights and runs sparse scoring and training on token batches."""

    def __init__(self, frequencies: np.ndarray, weights: np.ndarray):
        self.tree = ClassTree.balanced(frequencies)
        self.weights = _copy_cache_aligned(weights)
        self.visits = np.zeros(len(weights), np.uint32)
        self._class_codes = mix_hash64(self.tree.steps[self.tree.first]).astype(
            np.uint32
        )

    def log_gains(self, tokens: Tokens) -> np.ndarray:
        """Return the natural log of the ratio of model probability to unigram probability for each token."""
        outcomes = tokens.outcomes
        contexts = self._contexts(tokens)
        gains = np.zeros(len(tokens.outcomes))
        for start in range(0, len(outcomes), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            token_starts, steps, _, exp_logits, totals, target_indices = self._predict(
                outcomes[batch], contexts[:, batch]
            )
            step_gains = np.log(
                exp_logits.take(target_indices) / totals
            ) - self.tree.log_shares.take(steps)
            gains[batch] = np.add.reduceat(step_gains, token_starts)
        return gains

    def learn(self, tokens: Tokens, learning_rate: float) -> None:
        """Run mini-batch gradient ascent on the log likelihood. A row's learning rate decays with its ``visits``."""
        outcomes = tokens.outcomes
        contexts = self._contexts(tokens)
        # NumPy's scatter-add is only fast on 1-D arrays, and a complex view updates two weights at a time.
        columns = self.weights.view(np.complex64).T
        for batch in _iter_interleaved_batches(len(outcomes)):
            _, _, rows_by_feature, exp_logits, totals, target_indices = self._predict(
                outcomes[batch], contexts[:, batch]
            )
            exp_logits.ravel()[target_indices] -= totals
            gradient = exp_logits.view(np.complex64).T.copy()
            scale = -learning_rate / totals
            for rows in rows_by_feature:
                old_visits = self.visits.take(rows)
                np.add.at(self.visits, rows, np.uint32(1))
                visits = self.visits.take(rows)
                damping = np.sqrt(
                    visits + _PRIOR_VISITS, dtype="f4"
                ) + _BATCH_DAMPING * (visits - old_visits).astype("f4")
                step_sizes = (scale / damping).astype(np.complex64)
                for column, column_gradient in zip(columns, gradient, strict=True):
                    np.add.at(column, rows, column_gradient * step_sizes)

    def _contexts(self, tokens: Tokens) -> np.ndarray:
        word_hashes = tokens.hashes
        classes = self._class_codes.take(tokens.outcomes)
        positions = tokens.places
        word1, word2 = (lag_within_text(word_hashes, positions, lag) for lag in (1, 2))
        class1, class2, class3 = (
            lag_within_text(classes, positions, lag) for lag in (1, 2, 3)
        )
        return np.stack(
            [
                word1,
                word1 * _HASH_MULTIPLIER + word2,
                word2,
                (class1 * _HASH_MULTIPLIER + class2) * _HASH_MULTIPLIER + class3,
            ]
        )

    def _predict(self, outcomes: np.ndarray, contexts: np.ndarray) -> _Prediction:
        depth = self.tree.depth.take(outcomes)
        starts = np.cumsum(depth) - depth
        step_indices = np.arange(depth.sum())
        steps = self.tree.steps.take(
            np.repeat(self.tree.first.take(outcomes) - starts, depth) + step_indices
        )
        classes = steps // NUM_BRANCHES
        rows_per_feature = len(self.weights) // NUM_FEATURES
        hashes = (
            np.repeat(contexts, depth, axis=1) ^ classes.view(np.uint32)
        ) * _HASH_MULTIPLIER
        rows = (
            hashes >> np.uint32(33 - rows_per_feature.bit_length())
        ) + rows_per_feature * np.arange(NUM_FEATURES)[:, None]
        logits = self.tree.log_shares.take(classes, axis=0)
        for feature_rows in rows:
            # Prefetch: reading one element of each row first lets the CPU load many rows in parallel.
            self.weights.take(feature_rows * NUM_BRANCHES)
            logits += self.weights.take(feature_rows, axis=0)
        exp_logits = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        target_indices = steps + (step_indices - classes) * NUM_BRANCHES
        return _Prediction(
            starts,
            steps,
            rows,
            exp_logits,
            exp_logits @ np.ones(NUM_BRANCHES, np.float32),
            target_indices,
        )


def zero_weights(row_bits: int) -> np.ndarray:
    """Return all-zero weights (the unigram model) as float16, the dtype used to store and transfer weights."""
    return np.zeros((NUM_FEATURES << row_bits, NUM_BRANCHES), np.float16)


def _assign_branches(
    mass: np.ndarray, classes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each outcome's branch index within its class.

    The most frequent outcomes become leaves as long as the step they save outweighs the longer paths for the
    rest. The rest are split into contiguous groups of equal mass, or of equal count if they fit in one more level.
    """

    def prefix_sums_and_totals(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = np.bincount(classes, values)
        return (
            np.cumsum(values) - values - (np.cumsum(totals) - totals)[classes],
            totals[classes],
        )

    order = np.lexsort((-mass, classes))
    rank = positions_within_runs(sizes)
    size = sizes[classes]
    prefix_mass, total_mass = prefix_sums_and_totals(mass[order])
    free_branches = np.maximum(NUM_BRANCHES - 1 - rank, 1)
    reduces_cost = mass[order] * np.log(NUM_BRANCHES) > (
        total_mass - prefix_mass - mass[order]
    ) * np.log1p(1 / free_branches)
    is_leaf = size <= NUM_BRANCHES
    is_leaf[order] |= (rank < NUM_BRANCHES - 1) & (
        reduces_cost | (size - rank - 1 <= free_branches * NUM_BRANCHES)
    )

    leaf_branch, num_leaves = prefix_sums_and_totals(is_leaf.astype(float))
    weight = (
        np.where(
            size - num_leaves <= (NUM_BRANCHES - num_leaves) * NUM_BRANCHES, 1, mass
        )
        * ~is_leaf
    )
    prefix_weight, total_weight = prefix_sums_and_totals(weight)
    shared_branch = num_leaves + (NUM_BRANCHES - num_leaves) * (
        prefix_weight + weight / 2
    ) / np.where(is_leaf, 1, total_weight)
    return np.where(
        is_leaf, leaf_branch, np.clip(shared_branch, num_leaves, NUM_BRANCHES - 1)
    ).astype(int)


def _copy_cache_aligned(rows: np.ndarray) -> np.ndarray:
    """Return a float32 copy with each row aligned to one cache line, since row lookups dominate the runtime."""
    buffer = np.empty(rows.size + NUM_BRANCHES, np.float32)
    offset = -buffer.ctypes.data // buffer.itemsize % NUM_BRANCHES
    aligned = buffer[offset : offset + rows.size].reshape(rows.shape)
    aligned[:] = rows
    return aligned


def _iter_interleaved_batches(num_tokens: int) -> Iterator[slice]:
    """Yield strided slices so that each batch samples evenly from all texts in a chunk."""
    num_batches = -(-num_tokens // _BATCH_TOKENS)
    return (slice(offset, None, num_batches) for offset in range(num_batches))
