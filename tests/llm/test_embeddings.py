"""Tests for the grid order join, using a brute-force all-pairs comparison as the reference."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.build import create_df, ordered
from tests.llm.corpus import reference_connected_components
from tillbook.llm.embeddings import (
    GridConfig,
    find_candidate_interval_pairs,
    near_duplicate_vectors,
    assign_tiles,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.995), (40, 0.9)])
def test_neighbor_counts_and_clusters_match_brute_force(spark, length, threshold):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(600, length))
    vectors[:200] = vectors[599] + rng.normal(size=(200, length)) * 0.35
    vectors[200:260] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = reference_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )

    grid = GridConfig(dimensions=3, interval_values=25 * length, leaf_rows=7)
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    actual = ordered(near_duplicate_vectors(vectors_df, threshold, grid))
    assert actual == [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(600)
    ]


def test_invalid_vectors_have_no_matches_and_similarity_is_scale_invariant(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 1.0]), (20, [1.0, 1.0, 0.0])]
    rows += [(21, [1e300, 1e300]), (22, [1e-300, 1.1e-300]), *[(23, [-1.0, 0.0])] * 2]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 AS key", "2 AS kept"
    )
    assert ordered(near_duplicate_vectors(vectors_df)) == [
        *((n, 0, n, True) for n in (None, *range(12), 20)),
        (21, 1, 21, True),
        (22, 1, 21, False),
        *[(23, 1, 23, True)] * 2,
    ]


def test_candidate_pairs_exclude_distant_intervals(spark):
    bounding_boxes = [(n, [float(n)], [n + 0.9]) for n in range(300)]
    bounding_boxes = create_df(
        spark, "interval long, low array<double>, high array<double>", bounding_boxes
    )
    expected_pairs = [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]
    assert (
        ordered(
            find_candidate_interval_pairs(
                bounding_boxes, 300, dimensions=1, epsilon=0.5
            )
        )
        == expected_pairs
    )


def test_dense_pairs_are_assigned_once_to_bounded_tiles(spark):
    pairs = [(left, right) for left in range(40) for right in range(left, 40)]
    assignments = assign_tiles(
        create_df(spark, "left long, right long", pairs), side=4
    ).collect()
    assert (
        sorted((row.interval, right) for row in assignments for right in row.partners)
        == pairs
    )
    assert max(Counter(tuple(row.tile) for row in assignments).values()) == 8


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, [])).count() == 0
