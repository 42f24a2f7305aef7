import math

import numpy as np
import pyarrow as pa
import pytest

from courtcast.llm.neighbours import SHARD_SIZE, build_index, search_index
from courtcast.llm.pruned_graph import GraphParams, Points, robust_prune
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, make_df


def make_embeddings_df(spark, rows):
    return make_df(spark, {"vec_id": "bigint", "embedding": "array<double>"}, rows)


def spread_vectors(draw):
    return draw.normal(size=(3000, 48))


def uneven_lengths(draw):
    return spread_vectors(draw) * draw.lognormal(0, 0.7, (3000, 1))


def clusters(draw):
    return draw.normal(size=(60, 48))[
        draw.integers(60, size=3000)
    ] + 0.1 * spread_vectors(draw)


def crowd_of_near_copies(draw):
    vectors = spread_vectors(draw)
    vectors[::3] = vectors[0] + 0.001 * vectors[::3]
    return vectors


def beyond_single_precision(draw):
    return uneven_lengths(draw) * 1e100


@pytest.mark.parametrize(
    "make",
    [
        spread_vectors,
        uneven_lengths,
        clusters,
        crowd_of_near_copies,
        beyond_single_precision,
    ],
)
def test_recall_against_brute_force(spark, make):
    vectors = make(np.random.default_rng(1))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df)
    assert index.selectExpr("sum(size(ids))").first()[0] == len(vectors)
    results = search_index(index, embeddings_df.filter("vec_id % 20 = 0"), 20).collect()

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (q, vec_id)
        for q in range(0, 3000, 20)
        for vec_id in np.argsort(-dot_products[q])[:20]
    }
    assert len(results) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.97 * len(expected)
    assert all(
        row.score == pytest.approx(dot_products[row.query_id, row.vec_id])
        for row in results
    )


@pytest.mark.parametrize("dims", [64, 256])
def test_beam_width_increases_to_meet_recall_target_across_shards(spark, dims):
    vectors = np.random.default_rng(3).normal(size=(9000, dims))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, 3000, GraphParams(8, 16))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    nearest = np.argsort(-vectors[::20] @ vectors.T, axis=1)[:, 1:21]
    expected = {
        (20 * i, vec_id)
        for i, neighbours in enumerate(nearest)
        for vec_id in neighbours
    }

    def measure_recall(**options):
        results_df = search_index(index, queries_df, 20, **options).select(
            "query_id", "vec_id"
        )
        return len(expected.intersection(results_df.collect())) / len(expected)

    assert measure_recall(width=32, recall=0) < 0.8 and measure_recall(width=32) >= 0.93


@pytest.mark.parametrize("dims", [64, 256])
def test_recall_across_full_shards_with_default_settings(spark, dims):
    vectors = (
        np.random.default_rng(4).normal(size=(3 * SHARD_SIZE, dims)).astype(np.float32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = spark.createDataFrame(
        pa.table(
            {"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors))}
        )
    )
    nearest = np.argpartition(-vectors[::200] @ vectors.T, 21, axis=1)[:, :21]
    expected = {
        (200 * i, vec_id)
        for i, neighbours in enumerate(nearest)
        for vec_id in neighbours
    }
    results_df = search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 200 = 0"), 20
    )
    hits = expected.intersection(results_df.select("query_id", "vec_id").collect())
    assert len(hits) >= 0.93 * 20 * len(nearest)


def test_sharded_search_matches_brute_force_with_ties_and_invalid_vectors(spark):
    rng = np.random.default_rng(2)
    valid = {
        i: rng.integers(1, 4, size=3).astype(float).tolist() for i in range(-10, 120)
    }
    valid |= {200: [1.0, 2.0], 201: [3.0, -1.0], 202: [5.0]}
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, -math.inf, 1.0],
    ]
    rows = [*valid.items(), *enumerate(invalid, 300), (None, [9.0] * 3)]
    rows += [(7, valid[7]), (8, [9.0] * 3)]
    embeddings_df = add_conflicting_columns(make_embeddings_df(spark, rows))

    expected = []
    for query_id, vector in valid.items():
        candidate_ids = (
            i for i in valid if i != query_id and len(valid[i]) == len(vector)
        )
        nearest = sorted((-float(np.dot(vector, valid[i])), i) for i in candidate_ids)[
            :7
        ]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(nearest, 1)
        ]
    results_df = search_index(
        build_index(embeddings_df, shard_size=50), embeddings_df, 7, block_size=60
    )
    assert_same_rows(results_df.collect(), expected)


def test_robust_prune_drops_candidate_occluded_by_selected_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.3])
    points = Points.of(np.column_stack([np.cos(angles), np.sin(angles)]))
    node = np.array([0])
    candidates = np.array([[3, 2, 1]])
    assert robust_prune(points, node, candidates, GraphParams(3)).tolist() == [
        [1, 3, 0]
    ]
    relaxed_params = GraphParams(3, relaxation=2.5)
    assert robust_prune(points, node, candidates, relaxed_params).tolist() == [
        [1, 3, 2]
    ]


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df, 5).count() == 0
    assert search_index(build_index(single_row_df), empty_df, 5).count() == 0
