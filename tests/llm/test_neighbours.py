import math
from dataclasses import replace

import numpy as np

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import read_sample_column, table, with_conflicting_columns
from tillsight.llm import queries
from tillsight.llm.neighbours import VectorIndex, nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidates = [
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
        ]
        nearest = sorted(
            candidate for candidate in candidates if candidate[1] != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    retrieved_pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in retrieved_pairs for row in expected])


def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(0, 4, (30, 12)), 100, axis=0) + rng.normal(
        size=(3000, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = VectorIndex.build(
        vectors_df, leaf_rows=30, branching=8, max_sample_rows=1000
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    num_probes, measured_recall = index.calibrate(queries_df, 10, max_queries=60)
    assert index.rows.count() == 3000
    assert measured_recall >= 0.97 and num_probes < index.tree.leaf_count / 4

    expected = brute_force(vectors, range(0, 3000, 20), 10)
    assert (
        recall(collect_rows(index.search(queries_df, 10, num_probes)), expected) > 0.93
    )
    assert recall(collect_rows(index.search(queries_df, 10, 1)), expected) < 0.9


def test_splits_skewed_leaf_and_breaks_ties_by_lowest_id(spark, spread_out):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: [1.0, 2.0] if vec_id % 3 else rng.normal(size=2).tolist()
        for vec_id in range(300)
    }
    vectors_df = table(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = replace(VectorIndex.build(vectors_df, leaf_rows=20), slice_rows=16)
    result_df = index.search(
        vectors_df.filter("vec_id % 5 = 0"), 4, index.tree.leaf_count
    )
    assert_same_rows(collect_rows(result_df), brute_force(vectors, range(0, 300, 5), 4))


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid = {0: [3.0, 4.0], 1: [3.0, 4.0], 2: [0.0, -1.0], 3: [1e30, 1.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid.items(), *valid.items(), *enumerate(invalid, 10), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("NOT vec_id <=> 3"))
    assert_same_rows(
        [row[:4] for row in collect_rows(result_df)], brute_force(valid, [0, 1, 2], 10)
    )


def test_sample_search_reaches_target_recall_with_exact_distances(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = read_sample_column(data_dir, "embeddings", "vec_id", "embedding")
    actual = collect_rows(queries.vector_search(spark, data_dir))
    expected = brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.95
    for query_id, _, vec_id, distance, *_ in actual:
        assert math.isclose(
            distance, math.dist(vectors[query_id], vectors[vec_id]), rel_tol=1e-14
        )
