"""Helpers built only on native DataFrame functions: deterministic random values, running totals and filters."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from tallyworks.operators.ranking import top_n_per_group

_FRACTION_BITS = 52
# Bloom filter sizing: bits per value, and the maximum number of 64-bit words (8 MB).
_BITS_PER_VALUE, _MAX_FILTER_WORDS = 64, 1 << 20


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def deterministic_uniform(salt: str, seed: int, *columns: Column | str) -> Column:
    """Return a uniform value in (0, 1) that depends only on the arguments, so task retries reproduce it."""
    bits = shiftrightunsigned(
        xxhash64(lit(f"{salt}/{seed}"), *columns), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) / float(1 << _FRACTION_BITS)


def with_running_total(
    df: DataFrame,
    key_col: str,
    part_col: str,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running total of ``value`` for each non-null value of ``key_col``.

    Rows are ordered by ``part_col`` and then by ``order_by``. Each task processes one part of a key and
    receives only the total of the preceding parts.
    """
    part_window = Window.partitionBy(key_col).orderBy(part_col)
    totals_df = df.groupBy(key_col, part_col).agg(F.sum(value).alias(output_col))
    offsets_df = totals_df.withColumn(
        output_col, F.sum(output_col).over(part_window) - col(output_col)
    )
    row_window = (
        Window.partitionBy(key_col, part_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(offsets_df, [key_col, part_col]).withColumn(
        output_col, col(output_col) + F.sum(value).over(row_window)
    )


def filter_by_doc_ids(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` appears in ``selected_df``, with their columns unchanged."""
    ids_df = selected_df.select(col("doc_id").alias("chosen_id"))
    return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["chosen_id"], "left_semi")


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per value of ``keys``, chosen deterministically by a hash of the ``row`` struct."""
    return top_n_per_group(df, keys, [xxhash64(col("row").cast("string"))])


def bloom_filter_predicate(column: str, values_df: DataFrame) -> Column:
    """Build a Bloom filter predicate that tests ``column`` for membership in the single-column ``values_df``.

    There are no false negatives. The bitmap size is capped, so false positives are rare unless there are
    many millions of values. Apply it before a join to keep most unmatched rows out of the shuffle.
    """
    num_words = min(values_df.count() * _BITS_PER_VALUE // 64 + 1, _MAX_FILTER_WORDS)

    def get_index_and_mask(col_name: str) -> tuple[Column, Column]:
        return expr(f"int(pmod(xxhash64({col_name}), {num_words})) AS word"), expr(
            f"shiftleft(1L, hash({col_name}) & 63)"
        )

    word_index, mask = get_index_and_mask(values_df.columns[0])
    zeros_df = values_df.sparkSession.range(num_words).selectExpr("int(id)", "0L")
    words_df = (
        values_df.select(word_index, mask.alias("bits"))
        .union(zeros_df)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitmap = words_df.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    word_index, mask = get_index_and_mask(column)
    return get(bitmap, word_index).bitwiseAND(mask) != 0
