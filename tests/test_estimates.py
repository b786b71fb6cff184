"""Tests that compare sketch- and sample-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.build import listed, ordered
from tests.compare import fetch_sql_rows
from tillbook.jobs.queries import approx_active_customers
from tillbook.plans.payments.queries import payments_validate
from tillbook.plans.payments.validation import audit_sample
from tillbook.plans.sales import inputs, queries
from tillbook.plans.sales.estimates import sampled_single_order_share


def test_merged_sketches_count_distinct_customers(spark, large_dir):
    exact = fetch_sql_rows(
        """SELECT ano_mes, canal, count(DISTINCT id_cliente) FROM kept
        WHERE id_cliente IS NOT NULL AND canal IS NOT NULL AND ano_mes IS NOT NULL
        GROUP BY CUBE (ano_mes, canal)""",
        large_dir,
    )
    estimates = {
        row[:2]: row[2] for row in listed(approx_active_customers(spark, large_dir))
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2], rel=0.03, abs=1) for row in exact
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, large_dir):
    exact = fetch_sql_rows(
        """SELECT estado, canal, list(value ORDER BY value) FROM (
            SELECT estado, canal, id_venda, fsum(revenue) AS value FROM kept GROUP BY ALL
        ) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        large_dir,
    )
    estimates = ordered(queries.approx_order_value_quantiles(spark, large_dir))
    for (*key, values), estimate in zip(exact, estimates, strict=True):
        assert estimate[:3] == (*key, len(values))
        tolerance = 0.005 * len(values) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            lower_rank = bisect_left(values, value - 1e-6)
            upper_rank = bisect_right(values, value + 1e-6)
            assert lower_rank < upper_rank
            assert (
                lower_rank + 1 - tolerance
                <= quantile * len(values)
                <= upper_rank + tolerance
            )


def test_approx_frequent_keys_finds_all_heavy_hitters(spark, large_dir):
    ((total,),) = fetch_sql_rows("SELECT count(*) FROM raw_sales", large_dir)
    value_counts = fetch_sql_rows(
        """SELECT name, value, count(*)
        FROM (UNPIVOT raw_sales ON id_cliente, produto, id_parceiro, cidade) GROUP BY ALL""",
        large_dir,
    )
    exact = {row[:2]: row[2] for row in value_counts}
    estimates = {
        row[:2]: row[2]
        for row in listed(queries.approx_frequent_keys(spark, large_dir))
    }
    assert {key for key, n in exact.items() if n >= 0.01 * total} <= set(estimates)
    assert all(
        exact[key] >= 0.005 * total >= abs(n - exact[key])
        for key, n in estimates.items()
    )


def test_bounded_customer_sample_approximates_single_order_share(spark, large_dir):
    sales_df = inputs.read_flagged_sales(spark, large_dir)
    exact = queries.single_order_share(spark, large_dir).first()[0]
    estimate = listed(sampled_single_order_share(sales_df, sample_size=5_000))
    assert estimate == [(5_000, pytest.approx(exact, abs=0.02))]
    assert estimate == listed(
        sampled_single_order_share(sales_df.repartition(5), sample_size=5_000)
    )


def test_audit_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, medium_dir
):
    strata = fetch_sql_rows(
        "SELECT run_date, status_validacao, count(*), median(row_id) FROM payments GROUP BY ALL",
        medium_dir,
    )
    sizes, medians = ({row[:2]: row[index] for row in strata} for index in (2, 3))
    validated_df = payments_validate(spark, medium_dir)
    sample = ordered(audit_sample(validated_df))
    assert sample == ordered(audit_sample(validated_df.repartition(5)))

    sample_counts = Counter(row[1:3] for row in sample)
    assert sample_counts == {stratum: min(10, size) for stratum, size in sizes.items()}
    assert all(
        row[4:] == (sizes[row[1:3]], sizes[row[1:3]] / sample_counts[row[1:3]])
        for row in sample
    )
    below_median = [row[0] < medians[row[1:3]] for row in sample if row[4] > 20]
    assert (
        len(below_median) >= 1000
        and 0.42 <= sum(below_median) / len(below_median) <= 0.58
    )
