import numpy as np
import pyarrow as pa

from tallyworks.llm import tasks
from tallyworks.llm.words import split_words
from tests.llm.support import EDGE_CASE_TEXTS, words_of
from tests.support import collect_sorted_rows, session_with


def test_chunks_contain_each_row_once_and_respect_size_limits():
    texts = ["a" * 300_000] * 9 + ["b" * 3 * tasks.CHUNK_BYTES] + [""] * 40_000
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in (texts, [])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in tasks.iter_text_chunks(batches)]
    assert sum(chunks, []) == texts
    assert all(
        0 < len(chunk) < 20_000 and sum(map(len, chunk[1:])) <= tasks.CHUNK_BYTES
        for chunk in chunks
    )


def test_splits_words_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = split_words(pa.array(texts))
    assert words.spellings.take(words.codes).to_pylist() == sum(
        map(words_of, texts), []
    )
    assert words.per_text.tolist() == [len(words_of(text)) for text in texts]


def test_sums_arrays_with_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(tasks, "FAN_IN", 2)

    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 600, minlength=600)
            for batch in batches
        )

    total = tasks.sum_over_partitions(
        spark.range(6000, numPartitions=5), compute_histogram, (2, 300), np.int64
    )
    assert total.tolist() == [[10] * 300] * 2


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    session = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = session.range(100).selectExpr("bigint(sqrt(id)) AS key")

    def get_group_sizes(groups, sizes):
        return groups["key"].take(np.cumsum(sizes) - 1), sizes

    assert collect_sorted_rows(
        tasks.map_groups(df, ["key"], get_group_sizes, "key long, n long")
    ) == [(n, 2 * n + 1) for n in range(10)]
