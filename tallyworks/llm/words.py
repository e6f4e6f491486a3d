"""Tokenize a chunk of texts into flat word arrays and hash their n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: word ``i`` is ``spellings[codes[i]]``, from text ``owners[i]``."""

    spellings: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        sums = np.zeros(len(self.per_text))
        has_words = self.per_text > 0
        sums[has_words] = np.add.reduceat(
            values, (np.cumsum(self.per_text) - self.per_text)[has_words], dtype=float
        )
        return sums

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return positions_within_runs(self.per_text)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    text_indices = np.repeat(
        np.arange(len(texts)), token_lists.value_lengths().to_numpy()
    )[is_word]
    return TokenizedTexts(
        encoded.dictionary,
        codes[is_word].astype(np.intp),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null strings and the length of each string."""
    code_points = np.frombuffer(
        "".join(strings.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    return code_points, pc.utf8_length(strings).to_numpy().astype(np.int64)


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the lengths of consecutive runs."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )


def lag_within_text(
    values: np.ndarray, positions: np.ndarray, offset: int, fill_value: int = 0
) -> np.ndarray:
    """Lag ``values`` by ``offset`` positions within each text, padding the start with ``fill_value``."""
    shifted = np.roll(values, offset)
    shifted[positions < offset] = fill_value
    return shifted


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers to pseudorandom 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def hash_ngrams(
    word_hashes: np.ndarray, positions: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram of ``ngram_size`` words ending at each word. N-grams near the start of a text are shorter."""
    combined = word_hashes + np.uint64(ngram_size)
    for offset in range(1, ngram_size):
        combined *= _FIRST
        combined += lag_within_text(word_hashes, positions, offset)
    return mix_hash64(combined)
