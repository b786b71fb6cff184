"""Exact near-duplicate clustering of embeddings using an epsilon grid order join.

Unit vectors meet the cosine similarity threshold if and only if they are within distance epsilon.
Vectors are sorted by their cell in a grid of width epsilon over the top principal components.
Intervals of the sorted sequence are then joined recursively, and a pair of intervals is pruned once
their bounding boxes are more than epsilon apart. See Böhm, Braunmüller, Krebs and Kriegel,
"Epsilon grid order", SIGMOD 2001.

The upper levels of the recursion run as Spark joins, down to intervals of bounded size. Candidate
interval pairs are partitioned into square tiles, so no task processes all partners of an interval.
Each task continues the recursion within its pairs and returns link counts and a spanning forest
instead of the links, so a dense cluster is spread over many tasks and its full edge list is never
materialized. Pruning depends on the data: if variance is spread evenly over many dimensions,
nothing can be pruned and the cost is quadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    first,
    floor,
    forall,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.batches import Batches, map_batches, map_arrow_slices
from tillbook.llm.expressions import let
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import Lookup
from tillbook.operators.ordered import scan_groups
from tillbook.storage import materialize, materialize_steps

COSINE_THRESHOLD = 0.9

_FAN_OUT = 16


@dataclass(frozen=True)
class GridConfig:
    """Performance settings for the join; none of them affect its result.

    A task holds at most ``tile_intervals`` intervals of ``interval_values`` components each.
    """

    dimensions: int = 16
    interval_values: int = 200_000
    leaf_rows: int = 256
    tile_intervals: int = 16


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    config: GridConfig = GridConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, meets
    the threshold. The component id is the smallest id in the connected component; that row is kept.

    Vectors that are null, empty, zero, or contain a null or non-finite value are never linked.
    Neither are vectors of different lengths, or rows with a null id, whose component is null. Rows
    with duplicate ids count as separate vectors but share a component. No other column is read.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")

    def build_clusters() -> DataFrame:
        unit = when(
            col("vec_id").isNotNull(),
            _l2_normalize(col("embedding").cast("array<double>")),
        )
        normalized = vectors.select("vec_id", unit.alias("unit"))
        normalized = materialize(
            normalized.withColumn("key", _hash_vector(col("unit"))), "vectors"
        )
        distinct = normalized.filter(col("key").isNotNull()).groupBy("key")
        distinct = distinct.agg(F.min("vec_id"), F.count("*"), first("unit"))
        distinct = materialize(
            distinct.toDF("key", "vec_id", "copies", "unit"), "distinct"
        )

        # Identical vectors are linked to each other and enter the join as a single row.
        min_id = col("vec_id")
        link_dfs = [distinct.select("key", min_id, col("copies") - 1, min_id)]
        length_counts = (
            distinct.groupBy(size("unit")).count().filter("count > 1").collect()
        )
        for length, count in length_counts:
            same_length = distinct.filter(size("unit") == length)
            link_dfs.append(
                _join_in_grid_order(same_length, length, count, threshold, config)
            )
        links = reduce(DataFrame.union, link_dfs).toDF("key", "a", "links", "b")
        links = materialize(
            links.groupBy("key", "a", "b").agg(F.sum("links").alias("n")), "links"
        )

        totals = links.groupBy("key").agg(
            F.sum("n").alias("n_links"), F.min("a").alias("first")
        )
        with_counts = Lookup(totals.filter("n_links > 0")).join_to(
            normalized.drop("unit"), ["key"], "left"
        )
        duplicate_links = with_counts.select("vec_id", "first")
        clusters = connected_components(links.select("a", "b").union(duplicate_links))
        component = coalesce("component", "vec_id")
        return with_counts.join(
            clusters.withColumnRenamed("node", "vec_id"), "vec_id", "left"
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )

    return materialize_steps(vectors.sparkSession, "vector-classes", build_clusters)


def _l2_normalize(vector: Column) -> Column:
    """Return the unit vector, or null. Scale by the max absolute value first to avoid overflow."""

    def safe_divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: when(d > 0, transform(values, lambda x: x / d)))

    def l2_norm(values: Column) -> Column:
        return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))

    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    scaled = safe_divide(vector, greatest(array_max(vector), -array_min(vector)))
    return when(
        is_finite, let(scaled, lambda values: safe_divide(values, l2_norm(values)))
    )


def _hash_vector(vector: Column) -> Column:
    hashes = (xxhash64(lit(seed), vector).cast("string") for seed in (1, 2))
    return when(vector.isNotNull(), concat_ws(" ", *hashes))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_principal_axes(
    vectors: DataFrame, length: int, n_vectors: int, dimensions: int
) -> np.ndarray:
    """Compute the top eigenvectors of the covariance matrix from per-task partial sums."""

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros((length + 1, length))
        for batch in batches:
            unit_vectors = _to_matrix(batch["unit"])
            sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
        yield pa.record_batch(
            [np.arange(sums.size), sums.ravel()], names=["cell", "value"]
        )

    partial_sums = map_batches(
        vectors.select("unit"), compute_partial_sums, "cell long, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    means = totals["value"].to_numpy().reshape(length + 1, length) / n_vectors
    return np.linalg.eigh(means[:-1] - np.outer(means[-1], means[-1]))[1][:, ::-1][
        :, :dimensions
    ]


def _join_in_grid_order(
    vectors: DataFrame,
    length: int,
    n_vectors: int,
    threshold: float,
    config: GridConfig,
) -> DataFrame:
    """Self-join vectors of one length, returning key, id, link count and a connected id."""
    # The tolerance stops rounding errors in the projection from pruning a pair at the threshold.
    epsilon = math.sqrt(2 - 2 * threshold) + 1e-6
    axes = _compute_principal_axes(vectors, length, n_vectors, config.dimensions)

    def project(unit_vectors: pa.Array) -> list:
        return [unit_vectors, list(_to_matrix(unit_vectors) @ axes)]

    projected = map_arrow_slices(
        vectors, ["unit"], project, "unit array<double>, point array<double>"
    )
    projected = projected.withColumn(
        "cell", transform("point", lambda x: floor(x / epsilon))
    )
    ordered = scan_groups(projected, by=[], order=["cell", "point", "key"])

    interval_rows = max(config.interval_values // length, 2)
    member = struct("number", "key", "vec_id", "copies", "unit", "point")
    intervals = ordered.groupBy(
        expr(f"(number - 1) div {interval_rows}").alias("interval")
    ).agg(
        sort_array(collect_list(member)).alias("members"),
        *_bounding_box_aggs("point", "point", axes.shape[1]),
    )
    intervals = materialize(intervals, "intervals")
    n_intervals = -(-n_vectors // interval_rows)
    pairs = find_candidate_interval_pairs(
        intervals.drop("members"), n_intervals, axes.shape[1], epsilon
    )
    # Larger tiles reduce shuffle volume, but aim for about two tiles per core.
    tiles_per_axis = 2 * math.sqrt(vectors.sparkSession.sparkContext.defaultParallelism)
    tile_size = min(math.ceil(n_intervals / tiles_per_axis), config.tile_intervals)
    tiled = assign_tiles(pairs, tile_size).join(
        intervals.select("interval", "members"), "interval"
    )
    tiled = tiled.repartition("tile").sortWithinPartitions("tile", desc("interval"))

    def join_tiles(batches: Batches) -> Batches:
        """Join each interval to its partners, which the descending sort ensures are cached first."""
        current_tile, partner_cache = None, {}
        for batch in batches:
            for row, members in zip(
                batch.drop_columns("members").to_pylist(), batch["members"]
            ):
                if row["tile"] != current_tile:
                    current_tile, partner_cache = row["tile"], {}
                if row["is_partner"]:
                    partner_cache[row["interval"]] = members.values
                for right in map(partner_cache.get, row["partners"]):
                    yield _join_intervals(
                        members.values, right, threshold, epsilon, config.leaf_rows
                    )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return map_batches(
        tiled, join_tiles, f"key string, a {id_type}, links long, b {id_type}"
    )


def assign_tiles(pairs: DataFrame, side: int) -> DataFrame:
    """Group interval pairs into ``side`` x ``side`` tiles, with one row per tile and ``interval``.

    ``partners`` lists the right intervals of the tile's pairs that have this interval on the left.
    ``is_partner`` is true if this interval is itself on the right of a pair in the tile.
    """
    tile = expr(f"array(`left` div {side}, `right` div {side})").alias("tile")
    endpoints = pairs.select(tile, "right", posexplode(array("left", "right")))
    is_right = col("pos") == 1
    return endpoints.groupBy("tile", col("col").alias("interval")).agg(
        collect_list(when(~is_right, col("right"))).alias("partners"),
        bool_or(is_right).alias("is_partner"),
    )


def _bounding_box_aggs(low_col: str, high_col: str, dimensions: int) -> list[Column]:
    return [
        array(*(agg_func(col(column)[axis]) for axis in range(dimensions))).alias(name)
        for name, column, agg_func in (
            ("low", low_col, F.min),
            ("high", high_col, F.max),
        )
    ]


def find_candidate_interval_pairs(
    boxes: DataFrame, n_intervals: int, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the interval pairs ``left`` <= ``right`` whose bounding boxes are within epsilon.

    ``boxes`` has columns ``interval`` (0 to ``n_intervals`` - 1), ``low`` and ``high``. Adjacent
    intervals are merged into parents, and only children of candidate parent pairs are compared.
    """
    if n_intervals <= 1:
        return boxes.select(
            col("interval").alias("left"), col("interval").alias("right")
        )
    parents = boxes.groupBy(expr(f"`interval` div {_FAN_OUT}").alias("interval"))
    parents = parents.agg(*_bounding_box_aggs("low", "high", dimensions))
    pairs = find_candidate_interval_pairs(
        parents, -(-n_intervals // _FAN_OUT), dimensions, epsilon
    )
    for side in ("left", "right"):
        children = sequence(col(side) * _FAN_OUT, col(side) * _FAN_OUT + _FAN_OUT - 1)
        side_boxes = boxes.toDF(side, f"{side}_low", f"{side}_high")
        pairs = pairs.withColumn(side, explode(children)).join(side_boxes, side)

    def axis_distance(axis: int) -> Column:
        bounds = (("left_low", "right_high"), ("right_low", "left_high"))
        return greatest(
            lit(0), *(col(low)[axis] - col(high)[axis] for low, high in bounds)
        )

    is_close = sum(axis_distance(axis) ** 2 for axis in range(dimensions)) <= epsilon**2
    return pairs.filter((col("left") <= col("right")) & is_close).select(
        "left", "right"
    )


def _join_intervals(
    left: pa.StructArray,
    right: pa.StructArray,
    threshold: float,
    epsilon: float,
    leaf_rows: int,
) -> pa.RecordBatch:
    is_self_join = left[0]["number"] == right[0]["number"]
    members = left if is_self_join else pa.concat_arrays([left, right])
    _, keys, ids, copy_counts, unit_vectors, points = members.flatten()
    copy_counts = copy_counts.to_numpy()
    unit_vectors = _to_matrix(unit_vectors)
    points = _to_matrix(points)
    link_counts = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))

    full_slices = slice(0, len(left)), slice(len(members) - len(right), len(members))
    for leaf_a, leaf_b in _iter_candidate_leaf_pairs(
        points, *full_slices, epsilon, leaf_rows
    ):
        adjacency = unit_vectors[leaf_a] @ unit_vectors[leaf_b].T >= threshold
        if adjacency.any():
            adjacency = np.triu(adjacency, 1) if leaf_a == leaf_b else adjacency
            link_counts[leaf_a] += adjacency @ copy_counts[leaf_b]
            link_counts[leaf_b] += copy_counts[leaf_a] @ adjacency
            rows, columns = np.nonzero(adjacency)
            roots = _union_components(
                roots, rows + leaf_a.start, columns + leaf_b.start
            )
    matched = np.flatnonzero(link_counts)
    columns = [
        keys.take(matched),
        ids.take(matched),
        link_counts[matched],
        ids.take(roots[matched]),
    ]
    return pa.record_batch(columns, names=["key", "a", "links", "b"])


def _iter_candidate_leaf_pairs(
    points: np.ndarray, left: slice, right: slice, epsilon: float, leaf_rows: int
) -> Iterator[tuple[slice, slice]]:
    """Bisect two identical or disjoint intervals down to leaf size, pruning pairs beyond epsilon."""
    left_pts, right_pts = points[left], points[right]
    gaps = np.maximum(
        left_pts.min(axis=0) - right_pts.max(axis=0),
        right_pts.min(axis=0) - left_pts.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(left_pts), len(right_pts)) <= leaf_rows:
        yield left, right
        return
    longer, shorter = (
        (left, right) if len(left_pts) >= len(right_pts) else (right, left)
    )
    middle = (longer.start + longer.stop) // 2
    low = slice(longer.start, middle)
    high = slice(middle, longer.stop)
    self_join_pairs = [(low, low), (low, high), (high, high)]
    child_pairs = (
        self_join_pairs if left == right else [(low, shorter), (high, shorter)]
    )
    for pair in child_pairs:
        yield from _iter_candidate_leaf_pairs(points, *pair, epsilon, leaf_rows)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find over the given edges and return each node's root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
