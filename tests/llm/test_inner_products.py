import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import inner_products, queries
from tallyworks.llm.definitions import NEAREST_VECTORS_SQL
from tallyworks.llm.inner_products import quantize, find_top_inner_products
from tallyworks.sources.scratch import materialize
from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, physical_plan, collect_sorted_rows


def brute_force_top_k(vectors, query_stride, k):
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        scores = sorted(
            (-int(vectors[query_id] @ v), vec_id)
            for vec_id, v in enumerate(vectors)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return rows


def make_varied_norm_vectors(n_vectors, dim):
    rng = np.random.default_rng(dim)
    return (
        rng.normal(size=(n_vectors, dim)) * rng.lognormal(4, 1, (n_vectors, 1))
    ).astype(int)


def make_equal_norm_vectors(n_vectors):
    directions = np.random.default_rng(0).normal(size=(n_vectors, 3))
    return (
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(int)


CASES = {
    "spread lengths": make_varied_norm_vectors(900, 8),
    "equal lengths": make_equal_norm_vectors(900),
    "ties and zeros": np.random.default_rng(0).integers(-1, 2, (900, 2)),
    "only negative scores": np.array([[9, 9]] + [[-n, -1] for n in range(1, 900)]),
}


@pytest.mark.parametrize("case", CASES)
def test_multi_pass_batched_search_matches_brute_force(scattered, case):
    vectors_df = make_df(
        scattered,
        "vec_id long, vector array<long>",
        list(enumerate(CASES[case].tolist())),
    )
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id % 9 = 0"),
        vectors_df,
        4,
        first_stretch=20,
        wave_rows=40,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(CASES[case], 9, 4)


@pytest.mark.parametrize(
    "vectors",
    [make_varied_norm_vectors(20_000, 8), make_equal_norm_vectors(20_000)],
    ids=["length", "coordinates"],
)
def test_pruning_skips_most_inner_products(monkeypatch, vectors):
    computed = []
    original_products = inner_products._products

    def record_products(*args):
        computed.append(original_products(*args))
        return computed[-1]

    monkeypatch.setattr(inner_products, "_products", record_products)
    candidates = inner_products._Vectors.of(
        pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()}), 8
    )
    search = inner_products._TopKSearch(
        candidates.take(slice(None, None, 50)), np.full(400, -(10**15)), 3, True
    )
    for bucket in inner_products._iter_norm_buckets(candidates):
        search.meet(bucket)
    scores = vectors[::50] @ vectors.T
    scores[np.arange(400), np.arange(400) * 50] = -(10**15)
    assert (
        search.scores()["vec_id"].to_pylist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )
    assert sum(products.size for products in computed) < scores.size / 20


def test_query_batches_do_not_shuffle_vectors(scattered, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(inner_products, "materialize", record_plan_and_materialize)
    vectors_df = make_df(
        scattered,
        "vec_id long, vector array<long>",
        list(enumerate(make_equal_norm_vectors(40).tolist())),
    )
    assert collect_sorted_rows(
        find_top_inner_products(vectors_df, vectors_df, 2, wave_rows=5)
    ) == brute_force_top_k(make_equal_norm_vectors(40), 1, 2)
    assert len(plans) == 8 and not any(
        "Exchange" in plan.partition("MapInArrow")[2] for plan in plans
    )


def test_handles_null_invalid_ragged_overflowing_and_duplicate_vectors(spark):
    rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [1e30, 0.0]),
        (None, [1.0, 1.0]),
    ] * 2
    rows += [
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )
    vectors_df = with_conflicting_columns(quantize(embeddings_df))
    result_df = find_top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 5)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, 256 * 128),
        (1, 3, 3, 0),
    ]
    assert find_top_inner_products(vectors_df.limit(0), vectors_df, 5).count() == 0
    assert find_top_inner_products(vectors_df, vectors_df.limit(0), 5).count() == 0


def test_nearest_vectors_match_reference_sql_on_sample_data(spark, large_tables):
    result_df = queries.nearest_vectors(spark, large_tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df.collect(), run_corpus_sql(NEAREST_VECTORS_SQL, large_tables)
    )
