"""Test the physical plan properties that determine scalability: scans, shuffles and broadcasts."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.build import sort_rows, write_csv
from tests.compare import get_physical_plan, watching_writes
from tillbook.catalog import QUERIES
from tillbook.jobs.sales import SalesStore
from tillbook.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from tillbook.operators.ordered import scan_groups
from tillbook.operators.ranking import last_per_group
from tillbook.operators.validation import flag_duplicates
from tillbook.plans.sales import reports
from tillbook.plans.sales.prepare import (
    add_financials,
    correct_cities,
    flag_quantities,
    parse_dates,
)
from tillbook.sources.csv_files import SALES_HEADERS, read_sales_csv
from tillbook.sources.tables import read_raw


def largest_task_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def one_hot_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_LIMIT_SETTING, "0")
    return spark.range(40_000, numPartitions=1).withColumn("key", col("id") < 39_000)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "revenue_vs_target",
            "state_ranking_12m",
            "growth_by_channel",
            "category_margin",
        ),
        *("forecast_by_segment", "state_month_attainment", "target_hit_day"),
    ],
)
def test_financial_report_scans_sales_once_with_column_pruning(spark, small_dir, name):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(QUERIES[name](spark, small_dir)),
    )
    (columns,) = (scan for scan in scans if "quantidade" in scan)
    assert columns.count("#") <= 5


def test_sales_cube_parses_raw_dates_once(spark, small_dir):
    plans = []
    with watching_writes(plans.append):
        QUERIES["sales_cube"](spark, small_dir)
    assert len(re.findall(r"FileScan parquet \[[^]]*data#", "".join(plans))) == 1


def test_channel_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(QUERIES["repurchase_by_first_delivery"](spark, small_dir))
    assert re.search(r"PushedFilters: \[.*In\(canal", plan)


def test_report_on_stored_sales_prunes_year_partitions(spark, small_dir, tmp_path):
    store = SalesStore(spark, str(tmp_path))
    store.replace(read_raw(spark, small_dir, "raw_sales"))
    plan = get_physical_plan(reports.growth_by_channel(store.sales()))
    assert re.search(r"PartitionFilters: \[ano#\d+ IN \(2024,2025\)", plan)


def test_sales_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys
):
    sales_df = read_sales_csv(
        spark, write_csv(tmp_path / "sales.csv", SALES_HEADERS, [[""] * 19])
    )
    cleaned_df = parse_dates(
        add_financials(flag_quantities(correct_cities(sales_df))), strict=True
    )
    cleaned_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_validation_avoids_hash_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["payments_validate"](spark, small_dir))
    assert "Exchange hashpartitioning" not in plan


def test_broadcasts_only_within_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_LIMIT_SETTING, "100000")
    small_plan, large_plan = (
        get_physical_plan(
            spark.range(10**9).join(broadcast_if_small(spark.range(n)), "id")
        )
        for n in (100, 100_000)
    )
    assert "BroadcastHashJoin" in small_plan and "Broadcast" not in large_plan


def test_last_per_group_applies_window_group_limit_before_shuffle(one_hot_key):
    plan = get_physical_plan(
        last_per_group(one_hot_key.repartition(2), ["key"], ["id"])
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_scan_groups_distributes_hot_key_across_partitions(one_hot_key):
    numbered_df = scan_groups(one_hot_key, ["key"], ["id"], "number")
    assert largest_task_share(numbered_df.filter("number > 0")) < 0.5


def test_flag_duplicates_distributes_hot_key_across_partitions(one_hot_key):
    flagged_df = flag_duplicates(one_hot_key, ["key"], "id", "repeat")
    assert largest_task_share(flagged_df.filter("repeat")) < 0.25


@pytest.mark.parametrize("name", ["contract_statement", "user_duplicate_groups"])
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, small_dir, name
):
    result_df = QUERIES[name](spark, small_dir)
    expected = sort_rows(result_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert sort_rows(result_df.collect()) == expected
