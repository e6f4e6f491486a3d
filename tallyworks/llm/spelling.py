"""Group rare spelling variants in a corpus under more frequent words at edit distance 1.

The vocabulary is indexed in a single trie of letter-group counts (see ``frequency_trie``). Spark handles
the upper levels: each subtree below them is a block of words, and a join pairs up the blocks that may
contain matches. Tasks then search each pair of blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.columns import lower_ascii
from tallyworks.llm.frequency_trie import (
    LETTER_GROUPS,
    FrequencyTrie,
    compute_frequency_vectors,
)
from tallyworks.llm.tasks import map_texts, sanitize_text
from tallyworks.llm.words import to_code_points
from tallyworks.operators.graphs import symmetrize_edges
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import add_row_numbers
from tallyworks.sources.scratch import materialize, materialize_with_metrics

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
# Target number of words per block. A task searches two blocks at a time.
BLOCK_WORDS = 1 << 16


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id, word`` for every run of at least ``min_length`` letters, lowercasing ASCII letters only.

    Texts are read in full. Null or empty texts produce no words, duplicate rows produce duplicate words, and
    null ids are preserved. Other columns are ignored, and empty input returns an empty result.
    """
    words = regexp_extract_all(
        lower_ascii(sanitize_text()),
        lit(f"{letter_pattern}{{{max(min_length, 1)},}}"),
        0,
    )
    return docs.select("doc_id", explode(words).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return ``word, n`` for words with at least ``min_length`` code points and ``min_count`` occurrences.

    Null words and other columns are ignored.
    """
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return counts.filter((col("n") >= min_count) & (length("word") >= min_length))


def group_variants(
    vocabulary: DataFrame,
    min_frequency_ratio: float = 2,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word in ``vocabulary`` (``word, n``).

    Two words are neighbours if they differ by one code point insertion, deletion or substitution. A word's
    ``form`` is its most frequent neighbour, provided that is at least ``min_frequency_ratio`` times as frequent;
    ties go to the first in code-point order. Its ``root`` is the end of its chain of forms, or the word itself.

    Words may be empty or of any length. Counts of duplicate words are summed, and words that are null or have
    no positive count are dropped. Other columns are ignored, and empty input returns an empty result. The
    result does not depend on ``block_words``.
    """
    if min_frequency_ratio <= 1 or block_words < 1:
        raise ValueError(
            "a form must be more frequent than its variants, and a block must hold a word"
        )
    words = vocabulary.filter("word IS NOT NULL").groupBy(
        sanitize_text("word").alias("word")
    )
    words = materialize(words.agg(F.sum("n").cast("long").alias("n")).filter("n > 0"))
    ranked_words = add_row_numbers(words, [desc("n"), "word"], "rank").rows
    neighbours = (
        symmetrize_edges(
            _find_single_edit_pairs(_partition_trie(ranked_words, block_words))
        )
        .groupBy(col("source").alias("rank"))
        .agg(count("*").alias("n_near"), F.min("target").alias("best"))
    )
    words_by_rank = ranked_words.select(
        col("rank").alias("best"), struct("word", "n").alias("near")
    )
    form = when(col("near.n") >= min_frequency_ratio * col("n"), col("near"))
    word_forms = materialize(
        ranked_words.join(
            lookup_join(neighbours, words_by_rank, ["best"]), "rank", "left"
        ).select(
            "word",
            form["word"].alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _partition_trie(ranked_words: DataFrame, block_words: int) -> DataFrame:
    """Partition ``words`` by trie prefix (``path``), at the shallowest depth where each subtree roughly fits a block.

    Oversized subtrees, such as a leaf with many anagrams, are salted across several blocks.
    """

    def count_letters(words: pa.Array) -> list[pa.Array]:
        counts = (
            compute_frequency_vectors(*to_code_points(words)).ravel().astype(np.int32)
        )
        return [
            pa.ListArray.from_arrays(
                np.arange(0, len(counts) + 1, LETTER_GROUPS, np.int32), counts
            )
        ]

    letter_counts = materialize(
        map_texts(
            ranked_words,
            ["rank", "word"],
            count_letters,
            "counts array<int>",
            text="word",
        )
    )
    for depth in range(0, LETTER_GROUPS + 1, 2):
        with_paths = letter_counts.withColumn("path", F.slice("counts", 1, depth))
        subtree_sizes, metrics = materialize_with_metrics(
            with_paths.groupBy("path").count(), largest=F.max("count")
        )
        if (metrics["largest"] or 0) <= 2 * block_words:
            break
    salt = pmod(xxhash64("rank"), ceil(col("count") / block_words))
    words = collect_list(struct("rank", "word")).alias("words")
    blocks = (
        lookup_join(with_paths, subtree_sizes, ["path"])
        .groupBy("path", salt)
        .agg(words)
    )
    return materialize(
        blocks.select(monotonically_increasing_id().alias("block"), "path", "words")
    )


def _find_single_edit_pairs(blocks: DataFrame) -> DataFrame:
    """Return the ranks (``source``, ``target``) of words at edit distance 1, with one row per pair."""

    def search_tile(tile: pa.Table) -> pa.Table:
        sides = [words.values for words in tile["words"]]
        tries = [FrequencyTrie(side.field("word")) for side in sides]
        ranks = [side.field("rank") for side in sides]
        left_indices, right_indices = np.concatenate(
            [np.zeros((2, 0), np.int64), *tries[0].near_words(tries[-1])], axis=1
        )
        return pa.table(
            {
                "source": ranks[0].take(left_indices),
                "target": ranks[-1].take(right_indices),
            }
        )

    # Search the upper levels: enumerate the level whose count gains one (surplus) or loses one (deficit); -1 means none.
    level = explode(sequence(lit(-1), size("path") - 1))
    candidate_paths = (
        blocks.select("block", "path", level.alias("surplus"))
        .withColumn("deficit", level)
        .filter("surplus != deficit OR surplus = -1")
        .selectExpr(
            "block",
            "transform(path, (n, level) -> n + int(level = surplus) - int(level = deficit)) AS path",
        )
    )
    block_pairs = lookup_join(
        candidate_paths, blocks.selectExpr("path", "block AS partner"), ["path"]
    ).drop("path")
    tiles = blocks.join(block_pairs, "block").selectExpr(
        "array_sort(array(block, partner)) AS tile", "words"
    )
    return tiles.groupBy("tile").applyInArrow(search_tile, "source long, target long")


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops on each pass."""
    links = word_forms.filter("form IS NOT NULL").select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = lookup_join(links, links.toDF("root", "further"), ["root"], "left")
        next_hops, metrics = materialize_with_metrics(next_hops, moved=count("further"))
        links = next_hops.select("word", coalesce("further", "root").alias("root"))
        if not metrics["moved"]:
            return links
