"""Test the generic operators against brute-force reference implementations on skewed data."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    spark_partition_id,
)

from tests.build import create_df, sort_rows, listed, ordered
from tests.compare import get_physical_plan
from tillbook.operators.baskets import frequent_pairs
from tillbook.operators.cleaning import (
    canonicalize_values,
    flag_outliers,
    impute_group_mean,
)
from tillbook.operators.constraints import (
    TableConstraints,
    check_constraints,
    require_constraints,
)
from tillbook.operators.cube import cube_with_distinct
from tillbook.operators.fuzzy import edit_distance_join
from tillbook.operators.graph import with_component
from tillbook.operators.joins import BROADCAST_LIMIT_SETTING, salted_join
from tillbook.operators.ordered import scan_groups
from tillbook.operators.projection import conform_columns
from tillbook.operators.validation import (
    RejectedInput,
    flag_duplicates,
    require_columns,
    require_rows,
)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, configure):
    if request.param == "shuffle":
        configure(BROADCAST_LIMIT_SETTING, "0")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_replacements_match_whole_values_and_are_not_chained(spark):
    cities_df = create_df(
        spark, "city string", [("a",), ("b",), ("A",), ("a ",), (None,)]
    )
    replaced_df = canonicalize_values(cities_df, "city", {"a": "b", "b": "c"})
    assert listed(replaced_df) == [("b",), ("c",), ("A",), ("a ",), (None,)]


@pytest.mark.usefixtures("either_join")
def test_imputes_group_mean_for_non_null_keys(spark):
    observed = [("a", 1.0), ("a", 4.0), (None, 9.0)]
    missing = [("a", None), ("b", None), (None, None)]
    prices_df = create_df(spark, "item string, price double", observed + missing)
    imputed_df = impute_group_mean(prices_df, "price", "item")
    assert ordered(imputed_df) == sort_rows(
        [*observed, ("a", 2.5), ("b", None), (None, None)]
    )


def test_outlier_threshold_is_inclusive_and_nulls_are_not_flagged(spark):
    df = flag_outliers(
        create_df(spark, "n int", [(99,), (100,), (None,)]), "n", 100, "flag"
    )
    assert listed(df) == [(99, 0), (100, 1), (None, 0)]


def test_conform_columns_renames_reorders_and_drops(spark):
    df = create_df(spark, "a int, b int, c int", [(1, 2, 3)])
    assert conform_columns(df, {"a": "z"}, ["c", "z"]).first().asDict() == {
        "c": 3,
        "z": 1,
    }


def test_validation_errors_report_empty_input_and_missing_columns(spark):
    empty_df = create_df(spark, "a int, B int", [])
    with pytest.raises(RejectedInput, match="The file is empty"):
        require_rows(empty_df, "The file")
    with pytest.raises(RejectedInput, match="The file lacks the columns b, c"):
        require_columns(empty_df, ["c", "b", "a"], "The file")


def test_counts_every_constraint_violation_type(spark):
    people_df = create_df(
        spark, "id int, name string", [(1, "a"), (1, None), (2, ""), (None, "d")]
    )
    cards_df = create_df(spark, "owner int", [(2,), (3,), (3,), (None,), (None,)])
    constraints = {
        "people": TableConstraints(people_df, "id", not_null=("name",)),
        "cards": TableConstraints(cards_df, "owner", parent="people"),
    }
    assert dict(listed(check_constraints(constraints))) == {
        "people_null_keys": 1,
        "people_repeated_keys": 1,
        "people_null_name": 1,
        "cards_null_keys": 2,
        "cards_repeated_keys": 1,
        "cards_orphans": 2,
    }
    with pytest.raises(RejectedInput, match=r"cards_orphans \(2\)"):
        require_constraints(constraints)


@pytest.mark.usefixtures("either_join")
def test_flags_all_but_first_row_per_key_as_duplicates(spark):
    rng = Random(1)
    ids = [-(2**63), *range(-200, 200), 2**40, 2**63 - 1]
    rows = [(id, rng.choice([None, None, rng.randrange(150)])) for id in ids]
    first_id_by_key = {key: id for id, key in reversed(rows)}
    unordered_df = create_df(spark, "id long, key int", rng.sample(rows, len(rows)))
    flagged_df = flag_duplicates(unordered_df, ["key"], "id", "repeat")
    assert ordered(flagged_df) == [
        (id, key, id != first_id_by_key[key]) for id, key in rows
    ]


@pytest.mark.parametrize("by", [["key"], []])
def test_scan_groups_preserves_order_across_partitions(spark, configure, by):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(2)
    rows = [
        (
            rng.choice([0, 0, None, rng.randrange(60)]),
            step,
            rng.choice([None, -1.5, 2.0, 8.25]),
        )
        for step in range(600)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if by else "all"].append(row)
    expected = []
    for group in groups.values():
        values = [value for *_, value in group]
        sums = list(
            accumulate(values, lambda acc, x: acc if x is None else (acc or 0) + x)
        )
        padded = [None, *values, None]
        for i, row in enumerate(group):
            expected.append((*row, i + 1, sums[i], sums[-1], padded[i], padded[i + 2]))

    result_df = scan_groups(
        create_df(
            spark, "key int, step int, value double", rng.sample(rows, len(rows))
        ),
        by,
        ["step"],
        "number",
        running={"so_far": "value"},
        total={"overall": "value"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    assert ordered(result_df) == sort_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_df(
        spark, "n long, key long", [(n, [7, 7, n, None][n % 4]) for n in range(4000)]
    )
    lookup = create_df(
        spark, "key long, salt string", [(7, "a"), (7, "b"), (2, "c"), (None, "d")]
    )
    expected = df.join(lookup, "key", how)
    assert ordered(salted_join(df, lookup, ["key"], how), *expected.columns) == ordered(
        expected
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(8000).withColumn("key", col("id") - col("id"))
    joined_df = salted_join(
        df, create_df(spark, "key long, name string", [(0, "hot")]), ["key"]
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 4000
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_finds_connected_components_in_chain_and_star_graphs(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    ids = Random(3).sample(range(1000), 200)
    chain = ids[:80]
    star = ids[80:190]
    isolated = ids[190:]
    edges = [*pairwise(chain), *((leaf, star[0]) for leaf in star), (isolated[0], None)]
    labelled_df = with_component(
        create_df(spark, "id long", [(id,) for id in ids]),
        "id",
        create_df(spark, "a long, b long", edges * 2),
    )
    components = defaultdict(set)
    for id, component in listed(labelled_df):
        components[component].add(id)
    expected = [set(chain), set(star), *({id} for id in isolated)]
    assert sorted(components.values(), key=min) == sorted(expected, key=min)


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("most", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_threshold(spark, most):
    rng = Random(4)
    texts = {
        "".join(rng.choices("ab\U0001f600", k=rng.randrange(9))) for _ in range(120)
    }
    left_df = create_df(
        spark, "area int, a string", [(1, text) for text in texts] + [(2, "ab")]
    )
    right_df = create_df(spark, "area int, b string", [(1, text) for text in texts])
    joined_df = edit_distance_join(
        left_df, right_df, ["area"], "a", "b", most, lit(True)
    )
    expected = [
        (1, a, b, edits(a, b)) for a in texts for b in texts if edits(a, b) <= most
    ]
    assert ordered(joined_df) == sorted(expected)


@pytest.mark.parametrize("support", [1, 3])
def test_frequent_pairs_counts_all_pairs_in_large_baskets(spark, support):
    rng = Random(5)
    sizes = [30, 30, 25, 20, *rng.choices([1, 2, 3], k=80)]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    items_df = create_df(
        spark, "basket int, item int", [*rows, *rows[:9], (None, 1), (999, None)]
    )
    assert ordered(
        frequent_pairs(items_df, "basket", "item", support, tile_size=4)
    ) == [
        (
            a,
            b,
            n,
            counts[a],
            counts[b],
            pytest.approx(n * len(baskets) / counts[a] / counts[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= support
    ]


def test_cube_with_distinct_matches_builtin_cube(spark):
    rng = Random(6)
    rows = [
        (*rng.choices([None, 1, 2], k=3), rng.choice([0, None, rng.randrange(90)]), 0.5)
        for _ in range(400)
    ]
    facts_df = create_df(spark, "x int, y int, z int, who int, amount double", rows)
    expected_df = facts_df.cube("x", "y", "z").agg(
        grouping_id().alias("rolled_up"),
        count("*").alias("n_rows"),
        count_distinct("who").alias("people"),
        F.sum("amount").alias("amount"),
    )
    result_df = cube_with_distinct(
        facts_df, ["x", "y", "z"], {"people": "who"}, ["amount"]
    )
    assert ordered(result_df, *expected_df.columns) == ordered(expected_df)


def test_cube_groups_only_by_dimensions_and_grouping_id_after_expansion(spark):
    facts_df = spark.range(100).selectExpr(
        "id % 3 AS x", "id % 5 AS y", "id % 7 AS who"
    )
    plan = get_physical_plan(
        cube_with_distinct(facts_df, ["x", "y"], {"people": "who"}, [])
    )
    groupings = [
        set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"keys=\[(.*?)\]", plan)
    ]
    non_dimension_keys = [keys - {"x", "y"} for keys in groupings if "x" in keys]
    assert max(map(len, non_dimension_keys)) == 1
