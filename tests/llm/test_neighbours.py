from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest

from claimloom.llm import plans
from claimloom.llm.neighbours import LSHForest, count_blocks, find_nearest_neighbours
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def compute_recall(result_df, vectors, k=20):
    """Return recall@k against the true nearest neighbours, asserting that scores and ordering are exact."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize("shard_rows", [700, 10**6])
def test_meets_recall_target_with_varied_norms_and_duplicate_vectors(spark, shard_rows):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        shard_rows=shard_rows,
        block_rows=60,
    )
    assert compute_recall(result_df, vectors) >= 0.95


def test_query_blocks_grow_at_full_parallelism_without_changing_results(spark):
    assert [
        count_blocks(num_queries, 2**14, tasks_per_shard=4)
        for num_queries in (0, 2000, 2**16, 2**20)
    ] == [1, 2, 4, 64]
    embeddings_df = make_embeddings(
        spark,
        list(enumerate(np.random.default_rng(0).standard_normal((400, 8)).tolist())),
    )
    small_blocks_df, large_blocks_df = (
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id < 30"), block_rows=size
        )
        for size in (7, 1000)
    )
    assert sorted(small_blocks_df.collect()) == sorted(large_blocks_df.collect())


def test_clustered_vectors_require_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 50, axis=0
    ) + 0.2 * rng.standard_normal((10_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates, _ = LSHForest(vectors, trees=64, seed=0).ascend(
        vectors[0], 10, 0.95, slice(0, 1)
    )
    assert (
        len(candidates) < 100
        and len(set(candidates) & set(np.argsort(-vectors @ vectors[0])[1:11])) >= 9
    )


def test_ignores_invalid_rows_and_removes_duplicates(spark):
    invalid_rows = [
        (9, None),
        (10, []),
        (11, [0.0, 0.0]),
        (12, [1.0, None]),
        (13, [nan, 1.0]),
        (14, [-inf, 1.0]),
    ]
    valid_rows = [(0, [1.0, 0.0])] * 2 + [
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
    ]
    rows = [*invalid_rows, *valid_rows, (None, [9.0, 9.0]), (15, [1.0, 1.0, 1.0])]
    embeddings_df = with_conflicting_columns(
        make_embeddings(spark, rows), "score", "vector", "shard"
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 9")
    )
    assert_same_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_handles_empty_input(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(0, [1.0])])
    for embeddings_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(embeddings_df, queries_df).collect() == []


def test_plan_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in plans.read(spark, data_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert (
        compute_recall(plans.approximate_neighbours(spark, data_dir), vectors) >= 0.95
    )
