"""Find word pairs at edit distance 1 across two blocks, using a trie of character frequency vectors.

Each trie level branches on a word's character count for one letter group. An insertion increments one
count, a deletion decrements one, and a substitution does both or neither. The search therefore allows at
most one +1 and one -1 deviation from a word's path, and only words in the leaves it reaches are candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyworks.llm.words import to_code_points, positions_within_runs, mix_hash64

# Characters are grouped by code point modulo this value, which distributes any alphabet evenly.
LETTER_GROUPS = 16

# Bit flags for the edit budget consumed by following a branch whose count differs by +1 or -1.
_SURPLUS, _DEFICIT = 1, 2
_EDIT_COST_BY_SIGN = {0: 0, 1: _SURPLUS, -1: _DEFICIT}
# Maximum number of node pairs expanded per search step.
_BATCH_SIZE = 1 << 14
_COUNT_BITS = 32


def compute_frequency_vectors(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each word's character count per letter group."""
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * LETTER_GROUPS, lengths)
        + codes % LETTER_GROUPS
    )
    return np.bincount(flat_indices, minlength=len(lengths) * LETTER_GROUPS).reshape(
        -1, LETTER_GROUPS
    )


class FrequencyTrie:
    """Trie over a block of distinct words. Each level stores its nodes as sorted, packed (parent, count) keys."""

    def __init__(self, words: pa.Array):
        self.codes, self.lengths = to_code_points(words)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.levels = []
        self.leaves = np.zeros(len(words), np.int64)
        for counts in compute_frequency_vectors(self.codes, self.lengths).T:
            nodes, self.leaves = np.unique(
                (self.leaves << _COUNT_BITS) + counts, return_inverse=True
            )
            self.levels.append(nodes)
        self.halves = self._hash_halves()

    def near_words(
        self, other: "FrequencyTrie"
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into this block and ``other`` of words at edit distance 1. A self-join yields each pair once.

        A leaf can hold many anagrams. A single edit preserves the first or last half of the shorter word,
        so only candidates with a matching half are compared character by character.
        """
        leaf_order = np.argsort(self.leaves)
        sorted_leaves = self.leaves[leaf_order]
        leaf_lengths = np.zeros(len(other.levels[-1]), np.int64)
        leaf_lengths[other.leaves] = other.lengths
        keys = _hash_leaf_halves(
            other.halves, other.leaves, np.arange(4).reshape(2, 2, 1)
        ).ravel()
        key_order = np.argsort(keys)
        keys = keys[key_order]

        for left_leaves, right_leaves in self._search(other):
            pair_idx, positions = _find_range_matches(
                sorted_leaves, left_leaves, left_leaves
            )
            word_idx = leaf_order[positions]
            leaves = right_leaves[pair_idx]
            length_diff = self.lengths[word_idx] - leaf_lengths[leaves]
            left_longer = np.maximum(length_diff, 0)
            right_longer = np.maximum(-length_diff, 0)
            for half in (0, 1):
                probe_keys = _hash_leaf_halves(
                    self.halves[half, left_longer, word_idx],
                    leaves,
                    2 * half + right_longer,
                )
                probe_idx, positions = _find_range_matches(keys, probe_keys, probe_keys)
                left = word_idx[probe_idx]
                right = key_order[positions] % len(other.lengths)
                same_prefix = (
                    self.halves[0, left_longer[probe_idx], left]
                    == other.halves[0, right_longer[probe_idx], right]
                )
                is_new = ~same_prefix if half else same_prefix
                if other is self:
                    is_new &= (self.leaves[left] != self.leaves[right]) | (left < right)
                left, right = left[is_new], right[is_new]
                is_match = self._one_edit_apart(left, other, right)
                yield left[is_match], right[is_match]

    def _search(
        self, other: "FrequencyTrie"
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse both tries depth first, yielding leaf pairs whose counts differ by at most one +1 and one -1."""
        stack = [(0, np.zeros((3, 1), np.int64))]
        while stack:
            level, (left, right, used_budget) = stack.pop()
            if level == LETTER_GROUPS:
                yield left, right
                continue
            left_nodes = self.levels[level]
            right_nodes = other.levels[level]
            parents, children = _find_range_matches(
                left_nodes, left << _COUNT_BITS, ((left + 1) << _COUNT_BITS) - 1
            )
            same_count_keys = (right[parents] << _COUNT_BITS) + left_nodes[children] % (
                1 << _COUNT_BITS
            )
            used_budget, branches = used_budget[parents], []
            for delta, cost in _EDIT_COST_BY_SIGN.items():
                eligible = np.flatnonzero(used_budget & cost == 0)
                probe_keys = same_count_keys[eligible] + delta
                positions = np.minimum(
                    np.searchsorted(right_nodes, probe_keys), len(right_nodes) - 1
                )
                exists = right_nodes[positions] == probe_keys
                if other is self:
                    exists &= children[eligible] <= positions
                branches.append(
                    np.stack(
                        [
                            children[eligible[exists]],
                            positions[exists],
                            used_budget[eligible[exists]] | cost,
                        ]
                    )
                )
            frontier = np.concatenate(branches, axis=1)
            stack += [
                (level + 1, frontier[:, start : start + _BATCH_SIZE])
                for start in range(0, frontier.shape[1], _BATCH_SIZE)
            ]

    def _hash_halves(self) -> np.ndarray:
        """Hash each word's first and last half at two sizes: for matching words at least as long, and shorter ones."""
        from_start = positions_within_runs(self.lengths)
        ends = self.starts + self.lengths
        from_end = np.repeat(self.lengths - 1, self.lengths) - from_start
        prefix_sums, suffix_sums = (
            np.append(
                np.uint64(0),
                np.cumsum(mix_hash64((offsets << _COUNT_BITS) + self.codes)),
            )
            for offsets in (from_start, from_end)
        )
        sizes = np.stack([self.lengths, np.maximum(self.lengths - 1, 0)]) // 2
        return np.stack(
            [
                prefix_sums[self.starts + sizes] - prefix_sums[self.starts],
                suffix_sums[ends] - suffix_sums[ends - sizes],
            ]
        )

    def _one_edit_apart(
        self, left: np.ndarray, other: "FrequencyTrie", right: np.ndarray
    ) -> np.ndarray:
        """Check whether the common prefix and suffix of each pair of distinct words cover all but one character."""
        left_lengths = self.lengths[left]
        right_lengths = other.lengths[right]
        min_lengths = np.minimum(left_lengths, right_lengths)
        pair_idx = np.repeat(np.arange(len(left)), min_lengths)
        positions = positions_within_runs(min_lengths)

        def count_matching_chars(
            left_starts: np.ndarray, right_starts: np.ndarray, offsets: np.ndarray
        ) -> np.ndarray:
            is_mismatch = (
                self.codes[left_starts[pair_idx] + offsets]
                != other.codes[right_starts[pair_idx] + offsets]
            )
            match_lengths = min_lengths.copy()
            np.minimum.at(match_lengths, pair_idx[is_mismatch], positions[is_mismatch])
            return match_lengths

        prefix_len = count_matching_chars(
            self.starts[left], other.starts[right], positions
        )
        suffix_len = count_matching_chars(
            self.starts[left] + left_lengths - 1,
            other.starts[right] + right_lengths - 1,
            -positions,
        )
        return prefix_len + suffix_len >= np.maximum(left_lengths, right_lengths) - 1


def _hash_leaf_halves(
    half_hashes: np.ndarray, leaves: np.ndarray, half_ids: np.ndarray
) -> np.ndarray:
    """Build join keys from a half's hash, its word's leaf, and its index among the word's four halves."""
    return mix_hash64(half_hashes) + mix_hash64(4 * leaves + half_ids)


def _find_range_matches(
    sorted_values: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (range indices, value indices) for the entries of ``sorted_values`` within each inclusive range."""
    starts = np.searchsorted(sorted_values, lower)
    sizes = np.searchsorted(sorted_values, upper, side="right") - starts
    return np.repeat(np.arange(len(sizes)), sizes), np.repeat(
        starts, sizes
    ) + positions_within_runs(sizes)
