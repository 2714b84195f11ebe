"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np

from tests.llm.support import read_reference_sql
from tests.support import assert_matches_sql, frame, get_physical_plan
from visitcast.llm import queries, search


def create_vectors_df(spark, rows):
    records = (
        {"vec_id": vec_id, "embedding": vector, "id": "mine"} for vec_id, vector in rows
    )
    return search.quantize(
        frame(
            spark,
            "vec_id long, embedding array<float>, id string, terms int, score int",
            records,
        )
    )


def brute_force_top_k(rows, k):
    rows = [
        (vec_id, [math.floor(64 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
    ]
    for query_id, query in sorted(dict(rows).items()):
        scores = (
            (sum(a * b for a, b in zip(query, other)), vec_id)
            for vec_id, other in rows
            if vec_id != query_id
        )
        best = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(best, 1)
        )


def test_nearest_vectors_matches_reference_sql_without_cross_join(
    spark, corpus_dir, corpus
):
    result = queries.nearest_vectors(spark, corpus_dir)
    assert_matches_sql(result, corpus, read_reference_sql("nearest_vectors"))
    assert "Join" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


def test_top_k_handles_ties_and_skew_across_shards(spark):
    embeddings = np.random.default_rng(1).integers(-1, 2, (150, 4)) / 64
    embeddings[::3] = embeddings[0]
    rows = list(enumerate(embeddings.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    result = search.top_k(vectors_df, vectors_df, 3, shard_rows=60, tile_rows=50)
    assert sorted(result.collect()) == list(brute_force_top_k(rows, 3))


def test_top_k_handles_invalid_extreme_and_duplicate_vectors(spark):
    valid = [
        (-3, [0.5, -0.01]),
        (1, []),
        (2, [1.0]),
        (3, [0.25, 1.0, 9.0]),
        (4, [1.0, 1.0]),
        (4, [1.0, 1.0]),
    ]
    valid += [
        (5, [3e38, -3e38]),
        (6, [-1e30, 1e-30]),
        (7, [2.0**24, 1 / 64]),
        (8, [2.0**24, 1 / 32]),
    ]
    invalid = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    vectors_df = create_vectors_df(spark, valid + invalid)
    assert sorted(search.top_k(vectors_df, vectors_df).collect()) == list(
        brute_force_top_k(valid, 20)
    )


def test_top_k_is_empty_without_queries_or_candidates(spark):
    empty = create_vectors_df(spark, [])
    single = create_vectors_df(spark, [(0, [1.0])])
    assert [
        search.top_k(*dfs).collect()
        for dfs in ((empty, single), (single, empty), (single, single))
    ] == [[], [], []]


def test_block_index_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(2)
    vectors = np.repeat(np.eye(16), 500, axis=0) * 50 + rng.integers(-3, 4, (8000, 16))
    ids, scores, n_scored = search.BlockIndex.of(np.arange(8000), vectors).search(
        -1, vectors[0], 5
    )
    assert (
        scores.tolist()
        == (vectors[ids] @ vectors[0]).tolist()
        == sorted(vectors @ vectors[0])[:-6:-1]
    )
    assert n_scored <= 500 / search.BLOCK_ROWS + 1


def test_pruning_does_not_require_ids_ordered_by_cluster():
    rng = np.random.default_rng(3)
    vectors = np.floor(
        rng.normal(0, 8, (40, 64))[rng.integers(40, size=8000)]
        + rng.normal(0, 3, (8000, 64))
    )
    index = search.BlockIndex.of(np.arange(8000), vectors)
    assert sorted(index.ids[index.is_real]) == list(range(8000))
    for query in vectors[:20]:
        _, scores, n_scored = index.search(-1, query, 20)
        assert scores.tolist() == sorted(vectors @ query)[:-21:-1]
        assert n_scored <= len(index.ids) / 5
