"""Tests for the control totals of published tables."""

import re

import pytest

from tests.build import listed, create_raw_df, user
from tests.compare import watching_collects
from tillbook.jobs.sales import SalesStore
from tillbook.jobs.users import UserStore
from tillbook.jobs.views import summarize_published_tables

SALE = {"id_venda": "o1", "data": "2025-07-15", "produto": "A", "quantidade": 2}
PRICED_SALE = {**SALE, "valor_unitario": 10.25}
OUTLIER_SALE = {**SALE, "quantidade": 100, "valor_unitario": 10.0}
TARGETS = [{"ano": 2025, "meta_faturamento_mensal": 80.0}, {}]


def test_computes_sales_count_and_revenue_in_single_scan(spark, tmp_path):
    output_dir, plans = str(tmp_path), []
    sales_df = create_raw_df(
        spark, "raw_sales", [PRICED_SALE, PRICED_SALE, SALE, OUTLIER_SALE, {}]
    )
    SalesStore(spark, output_dir).replace(
        sales_df, create_raw_df(spark, "raw_targets", TARGETS)
    )
    UserStore(spark, output_dir).replace(
        create_raw_df(spark, "user_docs", [user(1, 40, "Manager")])
    )
    with watching_collects(plans.append):
        totals = listed(summarize_published_tables(spark, output_dir))
    assert totals == [(5, 2, 1, 1, 1, 1, 61.33, 80.0, None, 40.0, None, None)]
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*price_missing#", "".join(plans))) == 1
    )


@pytest.mark.parametrize("rows", [[], [{}], [OUTLIER_SALE, OUTLIER_SALE]])
def test_counts_sales_without_revenue(spark, tmp_path, rows):
    SalesStore(spark, str(tmp_path)).replace(create_raw_df(spark, "raw_sales", rows))
    totals_df = summarize_published_tables(spark, str(tmp_path))
    assert listed(totals_df, "n_vendas", "receita", "n_users") == [(len(rows), None, 0)]


def test_omits_sales_totals_when_sales_not_loaded(spark, tmp_path):
    SalesStore(spark, str(tmp_path)).replace(
        targets=create_raw_df(spark, "raw_targets", TARGETS)
    )
    totals_df = summarize_published_tables(spark, str(tmp_path))
    assert not {"n_vendas", "receita"} & set(totals_df.columns)
    assert listed(totals_df, "n_metas", "meta_total") == [(2, 80.0)]
