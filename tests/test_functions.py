"""Tests for the date, number and text column functions."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.build import create_df, listed
from tillbook.functions.dates import (
    normalize_to_iso,
    month_index,
    month_index_label,
    parse_date,
    parse_timestamp,
)
from tillbook.functions.numbers import (
    money_sum,
    parse_number,
    safe_divide,
    round_half_up,
)
from tillbook.functions.text import contains_any, digits, marker_to_null, plain_form


def assert_maps(spark, function, cases, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(listed(df.withColumn("result", function("value")))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_accepts_only_iso_format(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    invalid = [
        "2025-02-29",
        "2026-10",
        "2026-1-5",
        "05/01/2026",
        "2026-01-05 10:00",
        "",
        None,
    ]
    invalid += [
        "2026-01-05T10:00:00Z",
        " 2026-01-05",
        "2026-01-05\n",
        "2026-01-05 24:00:00",
    ]
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2026-01-05T10:00:00.25": datetime(2026, 1, 5, 10, 0, 0, 250_000),
        # This time falls in the session time zone's DST gap.
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    assert_maps(spark, parse_timestamp, dict.fromkeys(invalid) | valid)


def test_whole_seconds_truncates_fractional_seconds(spark):
    cases = {"2025-12-31 23:59:59.999": datetime(2025, 12, 31, 23, 59, 59)}
    assert_maps(spark, lambda text: parse_timestamp(text, whole_seconds=True), cases)


def test_parse_date_rejects_trailing_text(spark):
    cases = {
        "2026-08-05": date(2026, 8, 5),
        "2026-08-05 00:00:00": None,
        "2026-02-30": None,
    }
    assert_maps(spark, parse_date, cases)


def test_normalize_to_iso_converts_only_matching_values(spark):
    unchanged = {text: text for text in ("31/02/2026", "2026-01-05", "soon", None)}
    normalized = {
        " 05/01/2026": "2026-01-05 00:00:00",
        "08/03/2026 02:30": "2026-03-08 02:30:00",
    }
    assert_maps(
        spark,
        lambda text: normalize_to_iso(text, "dd/MM/yyyy[ HH:mm]"),
        unchanged | normalized,
    )


def test_month_index_is_continuous_across_years(spark):
    cases = {1: "2024-12", 12: "2025-11", None: None}
    assert_maps(
        spark, lambda m: month_index_label(month_index(lit(2025), m) - 1), cases, "int"
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    invalid = dict.fromkeys(
        ["inf", "NaN", "30d", "1f", "1,5", "R$ 3", "0x10", "1e999", ".", ""]
    )
    valid = {" 7.25 ": 7.25, "1.5e2": 150.0, ".50": 0.5, "+3.": 3.0, "-5": -5.0}
    assert_maps(spark, parse_number, invalid | valid)


def test_money_sum_nets_sales_and_returns_to_exactly_zero(spark):
    rng = Random(0)
    amounts = [rng.randrange(1, 10**6) / 100 * rng.randrange(1, 9) for _ in range(2000)]
    df = create_df(
        spark, "amount double", [(sign * a,) for sign in (1, -1) for a in amounts]
    )
    assert listed(df.repartition(7).agg(money_sum("amount"))) == [(0.0,)]


def test_money_sum_preserves_fractional_cents_and_returns_null_for_all_nulls(spark):
    df = create_df(
        spark, "key int, amount double", [(1, 1 / 3), (1, 1 / 3), (1, None), (2, None)]
    )
    sums = dict(listed(df.groupBy("key").agg(money_sum("amount"))))
    assert sums == {1: pytest.approx(2 / 3, rel=1e-12), 2: None}


def test_round_half_up_rounds_ties_away_from_zero(spark):
    cases = {1.005: 1.01, -1.005: -1.01, 0.125: 0.13, 1.15 * 0.1: 0.12, 1.0049: 1.0}
    assert_maps(spark, lambda value: round_half_up(value, 2), cases, "double")


def test_safe_divide_returns_null_for_zero_divisor(spark):
    assert_maps(
        spark,
        lambda value: safe_divide(lit(1), value),
        {0: None, None: None, 4: 0.25},
        "int",
    )


def test_marker_to_null_requires_exact_match(spark):
    unchanged = {text: text for text in (" NA", "na", "NULL", " ")}
    assert_maps(
        spark,
        marker_to_null,
        dict.fromkeys(["", "NA", "N/A", "null", "NaN"]) | unchanged,
    )


def test_digits_extracts_only_ascii_digits(spark):
    assert_maps(spark, digits, {"012.345-6": "0123456", "١٢3": "3", "": ""})


def test_contains_any_ignores_case_for_ascii_only(spark):
    cases = {
        "MISCHIEF": True,
        "Chıef": False,
        "c++ lead": True,
        "cc lead": False,
        None: None,
    }
    assert_maps(spark, lambda title: contains_any(title, ["Chief", "C++"]), cases)


def test_plain_form_lowercases_strips_accents_and_trims(spark):
    cases = {" SÃO Paulo ": "sao paulo", "São": "sao", None: None}
    assert_maps(spark, plain_form, cases)
