import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, make_labels_df, prose


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Write edge-case, duplicate and very long documents plus a few labels, and return the directory."""
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        prose(0, 200_000),
    ]
    make_documents_df(spark, texts).write.parquet(f"{corpus_dir}/documents.parquet")
    make_labels_df(
        spark, [(0, 1), (1, None), (20, 1), (21, 0), (999, 1)]
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(params=["small_tables", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
