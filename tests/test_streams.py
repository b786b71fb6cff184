"""Tests that streaming results match batch results regardless of arrival order or failures."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tests.build import create_df, ordered
from tillbook.cli import main
from tillbook.sources.tables import Table
from tillbook.streaming import queries
from tillbook.streaming.keyed_table import KeyedTable

FINAL_RESULTS = {
    "revenue": queries.stream_revenue_vs_target,
    "feedback": queries.stream_feedback_windows,
    "customer-orders": queries.stream_customer_orders,
    "contract-balances": queries.stream_contract_balances,
    "indicators": queries.stream_user_kpis,
}


def split_into_micro_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into two interleaved batches, keeping payments with the same run date together."""
    split_keys = [
        row["run_date"].day if "run_date" in row else i for i, row in enumerate(rows)
    ]
    return [
        [row for row, key in zip(rows, split_keys) if key % 2 == batch_id]
        for batch_id in (0, 1)
    ]


def write_and_fail(table, df, *args, original_write=Table._write):
    original_write(table, df, *args)
    raise OSError("Stopped for the test.")


def test_balance_stream_rejects_files_per_batch_option(spark, tmp_path):
    path_args = [
        arg
        for name in ("data", "out", "progress")
        for arg in (f"--{name}", str(tmp_path))
    ]
    assert (
        main(["stream", "contract-balances", *path_args, "--files-per-batch", "1"]) == 1
    )
    assert not list(tmp_path.iterdir())


def test_keyed_table_handles_compaction_and_replayed_batches(spark, tmp_path):
    batches = [
        [("a", 1), (None, 1)],
        [("b", 2), (None, 2), ("c", 0)],
        [("a", 4)] * 2,
        [("b", 16)],
    ]
    batch_dfs = [create_df(spark, "key string, n long", rows) for rows in batches]
    aggregations = {"n": F.sum("n")}
    table = KeyedTable(
        spark,
        str(tmp_path),
        batch_dfs[0].schema,
        ("key",),
        aggregations,
        fewest_to_fold=2,
    )
    changes = [
        ordered(table.merge(batch_id, batch_dfs[batch_id]))
        for batch_id in (0, 1, 2, 2, 3)
    ]
    assert changes[2] == changes[3] == [("a", 1, -1), ("a", 9, 1)]
    assert ordered(table.read()) == [(None, 3), ("a", 9), ("b", 18), ("c", 0)]
    assert not any("batch=0" in file for file in table.read().inputFiles())
    with pytest.raises(ValueError, match="progress folder"):
        table.merge(0, batch_dfs[0])


def test_small_batch_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    state_df = spark.range(20_000).withColumn("n", lit(1).cast("long"))
    schema = state_df.schema.toNullable()
    aggregations = {"n": F.sum("n")}
    table = KeyedTable(
        spark, str(tmp_path), schema, ("id",), aggregations, part="id div 1000"
    )
    table.add(0, state_df)
    unaffected_files = {
        f: f.read_bytes()
        for f in tmp_path.rglob("*.parquet")
        if "part=7/" not in str(f)
    }
    for file in unaffected_files:
        file.write_bytes(b"Corrupted for the test: reading this would fail.")
    assert ordered(table.merge(1, state_df.filter("id = 7007"))) == [
        (7007, 1, -1),
        (7007, 2, 1),
    ]
    assert [folder.parent.name for folder in tmp_path.glob("*/batch=1")] == ["part=7"]
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert table.read().agg(F.sum("n")).first()[0] == 20_001
