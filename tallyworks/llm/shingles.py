"""Word shingle sets, MinHash sketches and exact Jaccard similarities for a chunk of texts."""

import numpy as np
import pyarrow as pa

from tallyworks.llm.words import hash_strings, hash_ngrams, mix_hash64, split_words

SKETCH_SIZE = 128
_HASH_MULTIPLIERS = mix_hash64(np.arange(SKETCH_SIZE)).astype(np.uint32) | np.uint32(1)
# Number of cells of the set-by-shingle matrix to multiply at a time when computing intersections.
_CHUNK_CELLS = 1 << 22


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_words`` words.

    A shorter text, including an empty one, produces a single shingle containing all its words.
    """
    words = split_words(texts)
    hashes = hash_ngrams(
        hash_strings(words.spellings)[words.codes], words.places(), shingle_words
    )
    hashes_by_text = np.split(hashes, np.cumsum(words.per_text)[:-1])
    return [
        (
            _sorted_unique(ngrams[min(shingle_words, len(ngrams)) - 1 :])
            if len(ngrams)
            else np.zeros(1, np.uint64)
        )
        for ngrams in hashes_by_text
    ]


def compute_minhash_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute a MinHash sketch for each set, keeping 16 bits per hash function.

    The probability that two sketches match in a given column is the Jaccard similarity of their sets.
    """
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    offsets = np.cumsum([0, *map(len, shingle_sets[:-1])])
    min_hashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, offsets)
            for multiplier in _HASH_MULTIPLIERS
        ],
        axis=1,
    )
    return mix_hash64(min_hashes).astype(np.uint16)


def unpack_sketches(packed: pa.Array) -> np.ndarray:
    """Deserialise a binary column of sketches into a matrix."""
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), np.uint16
    ).reshape(-1, SKETCH_SIZE)


def compute_jaccard_matrix(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between ``left`` and ``right``, which may be the same list."""
    shingle_sets = left if left is right else left + right
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    order = np.argsort(shingles)
    equals_previous = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_indices = set_indices[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)))
    chunk_width = max(1, _CHUNK_CELLS // len(shingle_sets))
    boundaries = np.flatnonzero(np.diff(columns // chunk_width)) + 1
    for chunk_rows, chunk_columns in zip(
        np.split(set_indices, boundaries),
        np.split(columns % chunk_width, boundaries),
        strict=True,
    ):
        chunk = np.zeros(
            (len(shingle_sets), chunk_columns.max(initial=0) + 1), np.float32
        )
        chunk[chunk_rows, chunk_columns] = 1
        intersection_sizes += chunk[: len(left)] @ chunk[-len(right) :].T
    if left is right:
        np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersection_sizes
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
