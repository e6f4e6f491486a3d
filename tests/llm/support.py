"""Helpers for building small test corpora. All texts, including the deliberately malformed ones, are synthetic."""

import math
import re
import zlib
from collections import Counter
from pathlib import Path
from random import Random
from string import punctuation

import duckdb

from tests.support import make_df

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = """_measures _whole_text block chosen_id class_id component digest end id ids is_trusted kept key length
    log_ratio n n_words origin part path place quality rank row score shard size slice target times token""".split()

SPAM = "buy cheap pills online now at the best price and click here to win a casino bonus with free money today"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Ünï çödé 漢字 😀 a b c d e\x1cf g\x85h \x00",
    "it's  <|endoftext|>   they'LL\r\n\r\n 12345 ",
    "a | b\n\n \n \na | b\na | b\r\n# $5 & 7% <x> *",
    "x y z x y z x y z x y",
    "w" * 20_000,
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length=80):
    """Generate sentences of random words from a vocabulary of a few hundred."""
    rng = Random(seed)
    syllables = "ba ke lo mi nu pa ri so tu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(length)
    ]
    return " ".join(word + "." if i % 9 == 8 else word for i, word in enumerate(words))


def junk(seed):
    """Generate low-quality text by corrupting prose in one of three ways."""
    corrupt = [
        lambda word: word.upper() + "!!",
        lambda word: word + "###",
        lambda word: word + " |",
    ][seed % 3]
    return " ".join(map(corrupt, prose(seed).split()))


def reference_log_ratios(texts, trusted_indices, smoothing=8):
    """Compute each ASCII text's mean log ratio from exact unigram and bigram counts of words and word shapes."""

    def extract_ngrams(text):
        ngrams, prev_term, prev_shape = [], None, None
        for word in words_of(text):
            stripped = word.strip(punctuation)
            edge_punct = [char * (char in punctuation) for char in (word[0], word[-1])]
            char_flags = (
                stripped.islower(),
                stripped.isupper(),
                stripped.isalpha(),
                stripped.isdigit(),
            )
            term = stripped.lower()
            shape = (
                min(len(word) - len(stripped), 3),
                *char_flags,
                *edge_punct,
                stripped.lower() == prev_term,
            )
            ngrams += enumerate([term, (prev_term, term), shape, (prev_shape, shape)])
            prev_term, prev_shape = term, shape
        return ngrams

    ngrams_by_doc = list(map(extract_ngrams, texts))
    raw_counts = Counter(ngram for doc_ngrams in ngrams_by_doc for ngram in doc_ngrams)
    target_counts = Counter(
        ngram for i in trusted_indices for ngram in ngrams_by_doc[i]
    )
    target_share = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + smoothing) / (n * target_share + smoothing)
        )
        for ngram, n in raw_counts.items()
    }
    return [
        sum(map(log_ratios.get, doc_ngrams)) / max(len(doc_ngrams), 1)
        for doc_ngrams in ngrams_by_doc
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    )


def make_documents_df(spark, texts):
    """Build a three-partition documents DataFrame with zero-based IDs and extra columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", list(enumerate(texts)))
    ).repartition(3)


def make_labels_df(spark, labels):
    return make_df(spark, "doc_id long, quality int", labels)


def run_corpus_sql(statement, corpus_dir):
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for path in Path(corpus_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).fetchall()
