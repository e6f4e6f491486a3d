"""Tests for spelling variant detection. All misspellings are synthetic."""

from collections import Counter
from itertools import permutations, product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.frequency_trie import FrequencyTrie
from tallyworks.llm.spelling import count_words, group_variants, extract_words
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

# "a", "q" and "á" fall into the same letter group.
WORD_LISTS = st.lists(
    st.text("abqá😀", max_size=6), min_size=1, max_size=60, unique=True
)


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variants(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_matches = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: candidate
        for word, candidate in best_matches.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def find_near_pairs(trie, other_trie):
    return [
        pair
        for left, right in trie.near_words(other_trie)
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    ]


@settings(deadline=None)
@given(WORD_LISTS, WORD_LISTS)
def test_trie_search_finds_each_single_edit_pair_once(words, other_words):
    other_words = [word for word in other_words if word not in words] or ["elsewhere"]
    trie = FrequencyTrie(pa.array(words))
    within = [
        (i, j)
        for i, left in enumerate(words)
        for j, right in enumerate(words)
        if i < j and is_one_edit_apart(left, right)
    ]
    between = [
        (i, j)
        for i, left in enumerate(words)
        for j, right in enumerate(other_words)
        if is_one_edit_apart(left, right)
    ]
    assert sorted(tuple(sorted(pair)) for pair in find_near_pairs(trie, trie)) == within
    assert (
        sorted(find_near_pairs(trie, FrequencyTrie(pa.array(other_words)))) == between
    )


def test_pair_count_for_all_short_words_matches_closed_form():
    trie = FrequencyTrie(
        pa.array(
            [
                "".join(word)
                for size in (2, 3)
                for word in product("abcdefghijkl", repeat=size)
            ]
        )
    )
    substitutions = (2 * 12**2 + 3 * 12**3) * 11 // 2
    insertions = 12**2 * (3 * 11 + 1)
    assert len(find_near_pairs(trie, trie)) == substitutions + insertions


def test_group_variants_resolves_forms_roots_and_ties(spark):
    counts = [
        ("house", 40),
        ("mouse", 40),
        ("ouse", 9),
        ("ouze", 4),
        ("ooze", 3),
        ("hosue", 1),
    ]
    assert collect_sorted_rows(
        group_variants(make_df(spark, "word string, n long", counts))
    ) == [
        ("hosue", None, "hosue", 1, 0, None),
        ("house", None, "house", 40, 2, None),
        ("mouse", None, "mouse", 40, 2, None),
        ("ooze", None, "ooze", 3, 1, None),
        ("ouse", "house", "house", 9, 3, 40),
        ("ouze", "ouse", "house", 4, 2, 9),
    ]


@pytest.mark.parametrize("block_words", [40, 150])
def test_finds_all_pairs_with_small_blocks_and_oversized_anagram_leaf(
    scattered, block_words
):
    rng = Random(0)
    words = {"".join(rng.choices("abcdepä", k=rng.randint(2, 5))) for _ in range(500)}
    words |= set(map("".join, permutations("abcde")))
    counts = {word: rng.choice([1, 2, 4, 8, 16, 32, 64]) for word in sorted(words)}
    vocabulary = make_df(scattered, "word string, n long", counts.items())
    assert collect_sorted_rows(
        group_variants(vocabulary, block_words=block_words)
    ) == reference_variants(counts)


def test_handles_vocabulary_edge_cases(spark):
    long_word = "ab" * 20_000
    rows = [
        (None, 5),
        ("", 1),
        ("x", 1),
        ("x", 1),
        ("y", None),
        ("z", 0),
        (long_word, 9),
        (long_word[1:], 1),
    ]
    vocabulary = make_df(spark, "word string, n int", rows).selectExpr(
        "*", "1 rank", "1 path", "1 form", "1 count"
    )
    assert collect_sorted_rows(group_variants(vocabulary)) == reference_variants(
        {"": 1, "x": 2, long_word: 9, long_word[1:]: 1}
    )
    assert collect_sorted_rows(group_variants(vocabulary.limit(0))) == []


def test_extract_words_splits_on_non_letters_without_truncating_text(spark):
    texts = [
        None,
        "",
        "Élan ÉLAN élan, tiny",
        "WORDS-words_Words9wordsy",
        "filler " * 50_000 + "Final final FINAL",
    ]
    words_df = extract_words(make_documents_df(spark, texts))
    expected = {
        "Élan": 2,
        "élan": 1,
        "tiny": 1,
        "words": 3,
        "wordsy": 1,
        "filler": 50_000,
        "final": 3,
    }
    assert Counter(word for _, word in words_df.collect()) == expected
    assert collect_sorted_rows(count_words(with_conflicting_columns(words_df))) == [
        ("filler", 50_000),
        ("final", 3),
        ("words", 3),
    ]
    assert collect_sorted_rows(extract_words(make_documents_df(spark, []))) == []
