"""Test near-duplicate vector detection against brute-force cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, find_connected_components, make_df
from tracewright.llm.multi_index import MultiIndex, near_duplicate_vectors

COLUMNS = "vec_id long, embedding array<double>, label int"


def make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return make_df(
        spark, COLUMNS, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )


def brute_force_links(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def test_traverse_returns_all_cells_within_slack_sorted_by_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(5, 3)), rng.normal(size=(7, 2)), 4.0)
    points = rng.normal(size=(40, 5))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    for point, cells in zip(points, index.traverse(points)):
        distances = ((centroids - point) ** 2).sum(axis=1)
        assert cells == [
            cell
            for cell in np.argsort(distances)
            if distances[cell] <= distances.min() + 4.0
        ]


@pytest.mark.parametrize("block_vectors", [1024, 7])
def test_link_counts_and_components_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 16))[np.minimum(rng.integers(90, size=500), 59)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.05, 0.14], size=(500, 1)
    )
    labels = rng.integers(2, size=500)
    adjacency = brute_force_links(vectors, labels)
    components = find_connected_components(list(zip(*np.nonzero(np.tril(adjacency)))))
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum(),
            min_id := min(components.get(vec_id, {vec_id})),
            min_id == vec_id,
        )
        for vec_id in range(500)
    ]

    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, labels), "id", "vector", "n_links"
    )
    result_df = near_duplicate_vectors(
        embeddings_df, target_recall=1.0, cell_vectors=4, block_vectors=block_vectors
    )
    assert_rows_equal(result_df, expected)


def test_meets_target_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(2000, 64))
    vectors = np.concatenate(
        [originals, originals + 0.19 * rng.normal(size=originals.shape)]
    )
    labels = np.zeros(4000, int)
    degrees = brute_force_links(vectors, labels).sum(axis=1)
    embeddings_df = make_embeddings_df(spark, vectors, labels)
    result_df = near_duplicate_vectors(
        embeddings_df, target_recall=0.95, sample_size=1500, cell_vectors=8
    )
    n_links = np.array([row.n_links for row in sorted(result_df.collect())])
    assert (n_links <= degrees).all() and n_links.sum() >= 0.93 * degrees.sum() > 2000


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark):
    """Comparing all pairs in this cluster would require 40 billion dot products."""
    embedding_col = array(lit(1.0), col("id") * 1e-7, col("id") % 7 * 1e-3).alias(
        "embedding"
    )
    embeddings_df = spark.range(200_000).select(
        col("id").alias("vec_id"), embedding_col, lit(1).alias("label")
    )
    assert_rows_equal(
        near_duplicate_vectors(embeddings_df)
        .groupBy("n_links", "component_id")
        .count(),
        [(199_999, 0, 200_000)],
    )


def test_isolates_invalid_vectors_and_handles_extreme_magnitudes(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [-float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(1, [1.0, 0.0], 1)] * 2 + [
        (2, [1e300, 1e298], 1),
        (3, [1e-300, -0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    result_df = near_duplicate_vectors(make_df(spark, COLUMNS, rows))
    assert_rows_equal(
        result_df, [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    )


def test_exact_duplicates_ignore_sign_of_zero_but_not_null_elements(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, -0.0], 1),
        (3, [1.0, None, 0.0], 1),
        (4, [0.0, 1.0], 1),
        (5, [1.0, 0.0], 2),
    ]
    result_df = near_duplicate_vectors(make_df(spark, COLUMNS, rows))
    assert_rows_equal(
        result_df,
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            *((vec_id, 0, vec_id, True) for vec_id in (3, 4, 5)),
        ],
    )


def test_deduplicates_by_id_keeping_max_vector(spark):
    rows = [
        (1, [0.0, 1.0], 1),
        (1, [1.0, 0.0], 1),
        (1, None, None),
        (2, [1.0, 0.0], 1),
        (3, [0.0, 1.0], 1),
    ]
    result_df = near_duplicate_vectors(make_df(spark, COLUMNS, rows))
    assert_rows_equal(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_df(spark, COLUMNS, [])).collect() == []
