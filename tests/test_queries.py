"""Test every query against its DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, get_physical_plan, watching_writes
from tillbook.catalog import QUERIES
from tillbook.expected import expected_facts_sql, expected_sql
from tillbook.operators.validation import RejectedInput
from tillbook.storage import temporary_scratch

# Prediction columns other than "probability". Prediction quality is tested in test_models.py.
PREDICTION_COLUMNS = {
    "customer_segments": "segment",
    "revenue_model_forecast": "forecast",
    "price_imputation_model": "predicted",
    "product_recommendations": "produto",
}


def assert_scalable(plan):
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "Coalesce 1\n",
    ):
        assert operator not in plan


def check(spark, name, data_dir):
    with temporary_scratch(spark):
        result_df = QUERIES[name](spark, data_dir)
        if sql := expected_sql(QUERIES[name]):
            assert_matches_sql(result_df, sql, data_dir)
        elif sql := expected_facts_sql(QUERIES[name]):
            prediction_col = PREDICTION_COLUMNS.get(name, "probability")
            assert_matches_sql(result_df.drop(prediction_col), sql, data_dir)
            assert (
                result_df.select(prediction_col)
                .toPandas()[prediction_col]
                .notna()
                .all()
            )
        else:
            result_df.collect()
        assert_scalable(get_physical_plan(result_df))


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    data_dirs = {tables: request.getfixturevalue(tables) for _, tables in cases}
    pool = ThreadPoolExecutor(6)
    with watching_writes(assert_scalable):
        yield {
            (name, key): pool.submit(check, spark, name, data_dirs[key])
            for name, key in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, tables):
    if (name, tables) == ("sales_incremental_load", "awkward_dir"):
        with pytest.raises(RejectedInput, match="Unreadable data"):
            checks[name, tables].result()
    else:
        checks[name, tables].result()
