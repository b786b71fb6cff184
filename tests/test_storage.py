"""Tests for scratch storage and table overwrites."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.build import create_df, ordered
from tillbook.session import run_concurrently
from tillbook.sources.tables import Table
from tillbook.storage import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    temporary_scratch,
)


def test_temporary_scratch_removes_only_its_own_folders(spark):
    outer_dir = Path(create_scratch_folder(spark, "test"))
    with temporary_scratch(spark):
        thread_dir = Path(
            *run_concurrently(spark, [lambda: create_scratch_folder(spark, "test")])
        )
        assert thread_dir.is_dir()
    assert outer_dir.is_dir() and not thread_dir.exists()
    assert str(outer_dir.parent) == spark.conf.get(CHECKPOINT_SETTING)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
        patch.object(spark.sparkContext, "master", "yarn"),
        pytest.raises(ValueError, match=CHECKPOINT_SETTING),
    ):
        create_scratch_folder(spark, "test")


@pytest.fixture
def table(spark, tmp_path):
    df = create_df(spark, "part int, n int", [(1, 10), (2, 20)])
    partitioned_table = Table(spark, str(tmp_path / "table"), df.schema, ("part",))
    partitioned_table.replace(df)
    return partitioned_table


def interrupt_partition_rewrite(table):
    doubled_df = table.read().filter("part = 1").withColumn("n", col("n") * 2)
    with patch.object(Table, "replace_partitions", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.rewrite_partitions(doubled_df)


def test_recovery_of_interrupted_rewrite_is_idempotent(table):
    interrupt_partition_rewrite(table)
    table.recover()
    table.recover()
    assert ordered(table.read()) == [(1, 20), (2, 20)]


def test_interrupted_rewrite_blocks_new_rewrite(table):
    interrupt_partition_rewrite(table)
    with pytest.raises(RuntimeError, match="recovered first"):
        table.rewrite_partitions(table.read())


def test_table_overwrite_discards_interrupted_rewrite(spark, table):
    interrupt_partition_rewrite(table)
    table.replace(create_df(spark, "part int, n int", [(3, 30)]))
    table.recover()
    assert ordered(table.read()) == [(3, 30)]


def test_partition_rejects_path_traversal(table):
    with pytest.raises(ValueError, match="name of a folder"):
        table.partition("../elsewhere")
