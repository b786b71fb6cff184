"""Tests for the CLI query commands. Job commands are tested alongside their jobs."""

from tests.build import listed, create_raw_df, user
from tillbook.catalog import QUERIES
from tillbook.cli import main
from tillbook.jobs.users import UserStore
from tillbook.jobs.views import register_views


def test_query_command_writes_result_to_parquet(spark, small_dir, tmp_path):
    assert (
        main(["query", "total_target", "--data", small_dir, "--out", str(tmp_path)])
        == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/total_target")
    assert listed(output_df) == listed(QUERIES["total_target"](spark, small_dir))


def test_sql_command_queries_stored_tables(spark, tmp_path, capsys):
    UserStore(spark, str(tmp_path)).replace(
        create_raw_df(spark, "user_docs", [user(1, home="Reno")])
    )
    assert register_views(spark, str(tmp_path)) == [
        "users",
        "address",
        "company",
        "bank",
    ]
    statement = (
        "SELECT first_name || ' of ' || city FROM users JOIN address ON id = user_id"
    )
    assert main(["sql", "--out", str(tmp_path), statement]) == 0
    assert "Ana of Reno" in capsys.readouterr().out
