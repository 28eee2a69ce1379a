"""Test root lookup, connected components and set overlaps against Python reference implementations."""

import random
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit

from tests.support import assert_rows_equal, find_connected_components, make_df
from tracewright.operators.graphs import connected_components, find_roots
from tracewright.operators.overlap import overlap_groups


def test_finds_roots_and_distances_in_random_forest(spark):
    rng = random.Random(0)
    parents = {node: rng.randrange(max(0, node - 6), node) for node in range(3, 150)}
    expected = {root: (root, 0) for root in range(3)}
    for node, parent in parents.items():
        expected[node] = expected[parent][0], expected[parent][1] + 1
    rows = [(node, parent, parent < 3) for node, parent in parents.items()]
    edges_df = make_df(spark, "node long, parent long, parent_is_root boolean", rows)
    assert_rows_equal(
        find_roots(edges_df), [(node, *expected[node]) for node in parents]
    )


def test_finds_connected_components_of_long_shuffled_paths(spark):
    nodes = random.Random(1).sample(range(1000), 200)
    edges = [*pairwise(nodes[:150]), *pairwise(nodes[150:])]
    expected = [
        (node, min(members))
        for node, members in find_connected_components(edges).items()
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a long, b long", edges)), expected
    )


@pytest.mark.parametrize("min_common", [1, 2, 3])
def test_overlap_groups_match_pairwise_comparison(spark, min_common):
    rng = random.Random(min_common)
    item_sets = {
        member: set(rng.sample(range(10, 150), rng.randrange(1, 7)))
        for member in range(120)
    }
    for member in range(0, 120, 3):
        item_sets[member] |= set(rng.sample(range(4), rng.randrange(1, 5)))
    item_sets |= {
        member: set(rng.sample(range(100, 170), 40)) for member in (200, 201, 202)
    }

    edges = [
        (a, b)
        for a, b in permutations(item_sets, 2)
        if len(item_sets[a] & item_sets[b]) >= min_common
    ]
    expected = [
        (member, min(group), len(group), sum(a == member for a, _ in edges))
        for member, group in find_connected_components(edges).items()
    ]
    rows = [(member, item) for member, items in item_sets.items() for item in items]
    assert_rows_equal(
        overlap_groups(
            make_df(spark, "member long, item long", rows + rows[:50]), min_common
        ),
        expected,
    )


def test_overlap_groups_avoid_pair_explosion_when_all_members_share_items(spark):
    """Materializing every edge would produce ten billion rows."""
    items = array(lit(-1), lit(-2), col("id") % 50)
    memberships_df = spark.range(100_000).select(
        col("id").alias("member"), explode(items).alias("item")
    )
    summary_df = (
        overlap_groups(memberships_df, 2)
        .groupBy("group_id", "group_size", "n_links")
        .count()
    )
    assert_rows_equal(summary_df, [(0, 100_000, 99_999, 100_000)])


def test_overlap_groups_match_matrix_product_for_dense_sets(spark):
    has_item = np.random.default_rng(0).permuted(
        np.tile(np.arange(30) < 15, (4000, 1)), axis=1
    )
    n_links = (has_item.astype(np.float32) @ has_item.T >= 2).sum(axis=1) - 1
    memberships_df = make_df(
        spark, "member long, item long", np.argwhere(has_item).tolist()
    )
    assert_rows_equal(
        overlap_groups(memberships_df, 2),
        [(member, 0, 4000, n_links[member]) for member in range(4000)],
    )
