import math

import numpy as np
import pytest

from arcmatch.llm import permutation_index, queries
from arcmatch.llm.permutation_index import (
    build_index,
    measure_recall,
    route_queries,
    search,
)
from tests.llm import corpus
from tests.support import assert_same_rows

pytestmark = pytest.mark.concurrent


def create_vector_df(spark, rows):
    return corpus.add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    )


def brute_force_knn(rows, query_rows, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    neighbors = []
    for query_id, query in query_rows:
        scores = (matrix * query).sum(axis=1)
        top_k = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][:k]
        neighbors += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbors


def recall(results, ground_truth):
    scores = {(row[0], row[2]): row[3] for row in results}
    hits = [row for row in ground_truth if (row[0], row[2]) in scores]
    assert all(
        math.isclose(scores[row[0], row[2]], row[3], rel_tol=1e-12) for row in hits
    )
    assert len(results) == len(ground_truth)
    return len(hits) / len(ground_truth)


def test_recall_on_input_embeddings(spark):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in corpus.read_input_rows("embeddings", "sf0.1")
    ]
    ground_truth = brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20)
    results = queries.nearest_embeddings(spark, corpus.get_data_dir("sf0.1")).collect()
    assert recall(results, ground_truth) >= 0.93


def test_recall_with_varying_norms_duplicate_vectors_and_multiple_shards(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 24)) * rng.lognormal(sigma=0.5, size=(6000, 1))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    index = build_index(create_vector_df(spark, rows), shard_values=150_000)
    query_df = create_vector_df(spark, rows[::50])
    actual_recall = recall(
        search(index, query_df, 10).collect(), brute_force_knn(rows, rows[::50], 10)
    )
    assert index.shard_count == 3 and actual_recall >= 0.9
    assert measure_recall(index, query_df, 10) == pytest.approx(actual_recall)
    assert measure_recall(index, query_df, 1, rerank_share=0) < 1


def test_recall_in_dense_cluster_indistinguishable_by_pivots(spark):
    matrix = np.random.default_rng(2).normal(size=(4500, 32))
    matrix[::3] = matrix[0] + 1e-4 * matrix[::3]
    rows = list(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    results_df = search(
        build_index(create_vector_df(spark, rows)),
        create_vector_df(spark, rows[::90]),
        10,
    )
    assert recall(results_df.collect(), brute_force_knn(rows, rows[::90], 10)) >= 0.95


def test_routing_prunes_shards_for_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(40, 32))[rng.integers(40, size=8000)]
    rows = list(enumerate((matrix + 0.3 * rng.normal(size=matrix.shape)).tolist()))
    index = build_index(
        create_vector_df(spark, rows), pivots=256, prefix=32, shard_values=8000
    )
    query_df = create_vector_df(spark, rows[::50])
    assert (
        recall(
            search(index, query_df, 10).collect(), brute_force_knn(rows, rows[::50], 10)
        )
        >= 0.95
    )

    query_df = query_df.selectExpr("vec_id AS id", "embedding AS vector")
    pruned_routes_df, all_routes_df = (
        route_queries(index, query_df, 10, coverage) for coverage in (0.995, 1)
    )
    assert (
        all_routes_df.count()
        == all_routes_df.distinct().count()
        == 160 * index.shard_count
    )
    assert (
        pruned_routes_df.count()
        == pruned_routes_df.distinct().count()
        < all_routes_df.count() / 4
    )


@pytest.mark.parametrize(
    ("options", "least"), [({}, 0.97), ({"coverage": 0, "rerank_share": 1}, 1)]
)
def test_recall_with_outliers_among_tight_clusters(spark, options, least):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(40, 32))[rng.integers(40, size=12_000)]
    matrix += 0.02 * rng.normal(size=matrix.shape)
    matrix[::4] = rng.normal(size=(3000, 32))
    rows = list(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    index = build_index(
        create_vector_df(spark, rows), pivots=256, prefix=32, shard_values=8000
    )
    assert index.shard_count == 48
    outliers, clustered = rows[::200], rows[1::200]
    results = search(
        index, create_vector_df(spark, outliers + clustered), 10, **options
    ).collect()
    for remainder, query_rows in enumerate((outliers, clustered)):
        group_results = [row for row in results if row.query_id % 4 == remainder]
        actual_recall = recall(group_results, brute_force_knn(rows, query_rows, 10))
        assert actual_recall >= least


def test_second_pass_skips_visited_shards_and_shards_below_score_threshold(spark):
    rng = np.random.default_rng(6)
    matrix = np.eye(16)[rng.integers(16, size=1600)] + 0.01 * rng.normal(
        size=(1600, 16)
    )
    rows = list(enumerate(matrix.tolist()))
    index = build_index(
        create_vector_df(spark, rows), pivots=64, prefix=8, shard_values=800
    )
    query_df = create_vector_df(spark, rows[:1]).selectExpr(
        "vec_id AS id", "embedding AS vector", "0.9D AS high", "double(NULL) AS missing"
    )
    first_pass_shards, remaining_shards, candidate_shards = (
        [row.shard for row in route_queries(index, query_df, 5, 0, score_col).collect()]
        for score_col in (None, "missing", "high")
    )
    assert sorted(first_pass_shards + remaining_shards) == list(range(32))
    assert set(candidate_shards) <= set(remaining_shards) and len(candidate_shards) <= 3


def test_splits_skewed_cell_and_returns_k_results_from_small_shards(spark):
    matrix = np.random.default_rng(4).normal(size=(600, 8))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    index = build_index(create_vector_df(spark, rows), prefix=8, shard_values=160)
    shard_sizes = [len(row.ids) // 8 for row in index.shards.collect()]
    assert sum(shard_sizes) == 600 and max(shard_sizes) <= 40
    assert (
        search(index, create_vector_df(spark, rows[:5]), 50, coverage=0).count() == 250
    )


def test_inverted_index_computes_footrule_distance_between_pivot_permutations(spark):
    matrix = np.random.default_rng(1).normal(size=(200, 8))
    index = build_index(
        create_vector_df(spark, list(enumerate(matrix.tolist()))), pivots=24, prefix=5
    )
    shard = permutation_index._Shard(
        index.shards.toArrow(), index.pivots.shape, index.prefix
    )
    permutations = np.argsort(-np.unique(matrix, axis=0) @ index.pivots.T)
    ranks = np.minimum(np.argsort(permutations), 5)
    assert (
        shard.footrules(permutations[7, :5]).tolist()
        == np.abs(ranks - ranks[7]).sum(1).tolist()
    )


def test_handles_invalid_rows_ties_duplicates_and_short_vectors(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [1.0, 9.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows[:4],
        (2, [3.0]),
        valid_rows[0],
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_vector_df(spark, rows)
    assert_same_rows(
        search(build_index(vectors_df), vectors_df, 20),
        brute_force_knn(valid_rows, valid_rows, 20),
    )


def test_empty_input_and_single_vector_return_no_neighbors(spark):
    empty_df = create_vector_df(spark, [])
    single_df = create_vector_df(spark, [(1, [1.0])])
    index = build_index(single_df)
    assert search(build_index(empty_df), single_df, 3).collect() == []
    assert (
        search(index, empty_df, 3).collect()
        == search(index, single_df, 3).collect()
        == []
    )
    assert_same_rows(search(index, single_df, 3, skip_own_id=False), [(1, 1, 1, 1.0)])
