from collections import Counter

import corpus_pipeline
from tallyworks.llm import queries
from tallyworks.llm.byte_pairs import decoded
from tallyworks.sources.scratch import materialize
from tests.llm.support import SPAM, make_documents_df, junk, make_labels_df, prose
from tests.support import collect_sorted_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = [*map(prose, range(60)), *map(junk, range(15)), None, ""]
    texts += [prose(7, 40) + " " + prose(7, 40), prose(3), prose(4) + " baba"]
    docs = make_documents_df(spark, texts).selectExpr(
        "*", "if(doc_id < 20, 'small', NULL) AS source"
    )
    docs = docs.union(docs.filter("doc_id = 5")).union(
        docs.filter("doc_id = 6").replace(6, None, "doc_id")
    )
    make_labels_df(
        spark, [*((n, 1) for n in range(30)), (60, 0), (61, 0), (62, 0)]
    ).write.parquet(f"{tmp_path}/labels.parquet")

    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())
        )
    classified, filtered, deduplicated, mixed, encoded = id_counts_by_stage
    assert classified == Counter([*range(60), 5, 77, 78, 79])
    assert filtered == Counter([*range(60), 5, 78, 79])
    assert deduplicated == Counter(range(60))
    # The "small" source targets 5/7 of 60 equal-length documents, or about 42.9.
    assert (sum(mixed[n] for n in range(20)), mixed.total()) == (43, 60)
    assert encoded == mixed
    decoded_df = docs.select(
        "doc_id", decoded("ids", queries.load_standard_codec()).cast("string")
    )
    assert collect_sorted_rows(decoded_df) == sorted(
        (doc_id, texts[doc_id]) for doc_id in mixed.elements()
    )


def test_preserves_long_text_deduplicates_clean_copies_and_drops_spam(spark, tmp_path):
    texts = [
        *map(prose, range(60)),
        prose(60, 150_000),
        *[prose(61)] * 100,
        *[SPAM] * 3_000,
    ]
    make_documents_df(spark, texts).selectExpr("*", "'all' AS source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_labels_df(spark, [(n, 1) for n in range(50)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = encoded_df.select(
        "doc_id", decoded("ids", queries.load_standard_codec()).cast("string")
    )
    assert collect_sorted_rows(decoded_df) == list(enumerate(texts[:62]))


def test_empty_input_returns_no_rows(spark, tmp_path, small_tables):
    for name in ("documents", "labels"):
        queries.read_table(spark, small_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_drops_low_quality_documents_from_sample_corpus(spark, small_tables):
    result = corpus_pipeline.run(spark, small_tables).join(
        queries.read_table(spark, small_tables, "labels"), "doc_id"
    )
    assert collect_sorted_rows(result.select("quality").distinct()) == [(1,)]
