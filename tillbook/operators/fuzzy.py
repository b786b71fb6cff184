"""Fuzzy join on edit distance, without comparing all pairs of strings.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact and
shift it by at most ``k`` positions. Joining on segments therefore finds every match, and only
strings that share a segment are compared. See Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
    when,
)


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_col: str,
    right_col: str,
    max_distance: int,
    condition: Column,
) -> DataFrame:
    """Return distinct pairs with equal ``on`` keys and Levenshtein distance <= ``max_distance``.

    Apart from ``on``, the two sides must have different column names. ``condition`` is an extra
    join predicate, applied before the distance is computed. Adds the column ``distance``.
    """
    n_segments = max_distance + 1

    def extract_segment(column: str, shift: Column) -> Column:
        start, end = (
            expr(f"((_piece + {i}) * _length) DIV {n_segments}") for i in (0, 1)
        )
        return when(
            start + shift >= 0, substring(column, start + shift + 1, end - start)
        )

    indexed = (
        right.withColumn("_piece", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("_length", length(right_col))
        .withColumn("_text", extract_segment(right_col, lit(0)))
    )
    alignments = ", ".join(
        f"struct{alignment}" for alignment in _segment_alignments(max_distance)
    )
    probes = (
        left.selectExpr(
            "*", f"inline(array({alignments})) AS (_longer, _piece, _shift)"
        )
        .withColumn("_length", length(left_col) - col("_longer"))
        .withColumn("_text", extract_segment(left_col, col("_shift")))
    )
    distance = levenshtein(left_col, right_col, max_distance)
    return (
        probes.join(indexed, [*on, "_length", "_piece", "_text"])
        .filter(condition & (distance >= 0))
        .select(*left.columns, *right.drop(*on).columns, distance.alias("distance"))
        .distinct()
    )


def _segment_alignments(max_distance: int) -> list[tuple[int, int, int]]:
    """Return every (length difference, segment index, shift) to probe for a match.

    Some intact segment ``i`` has at most ``i`` edits before it and ``max_distance - i`` after it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
