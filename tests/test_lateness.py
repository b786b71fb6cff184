"""Tests that the lateness model uses point-in-time features without extra shuffles or recomputation."""

import math
from datetime import date
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.build import create_df, ordered
from tests.compare import get_physical_plan
from tillbook.models import lateness
from tillbook.models.linear import fit_classifier
from tillbook.operators.joins import BROADCAST_LIMIT_SETTING

CUTOFF = date(2026, 9, 1)
PAYMENTS_SCHEMA = (
    "row_id long, run_date date, cpf string, id_contrato string, days_late int"
)


@pytest.fixture
def paid(spark):
    # Synthetic, skewed data: one payer and one contract each have hundreds of payments.
    rng = Random(3)
    payers = [
        None,
        "00000000000",
        *["12345678901"] * 9,
        *(f"9876543210{n}" for n in range(9)),
    ]
    contracts = [None, *["busy"] * 9, *"abcdefghi"]
    run_dates = [date(2026, month, day) for month in (4, 5, 7, 8) for day in (1, 30)]
    choices = run_dates, payers, contracts, range(-9, 20)
    df = create_df(
        spark, PAYMENTS_SCHEMA, [(n, *map(rng.choice, choices)) for n in range(800)]
    )
    return df.withColumns({"due_date": col("run_date"), "late": col("days_late") > 0})


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts its computed rows."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def test_builds_training_features_from_prior_months_in_two_shuffles(
    paid, configure, tmp_path
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = paid.collect()

    def compute_expected_features(row, key_col):
        history = (r for r in rows if r.run_date.month < row.run_date.month)
        delays = [r.days_late for r in history if r[key_col] == row[key_col]]
        if not delays or row[key_col] in (None, "00000000000"):
            return None, None
        late_count = sum(delay > 0 for delay in delays)
        log_odds = math.log((late_count + 1) / (len(delays) - late_count + 1))
        log_delay_sum = sum(
            math.copysign(math.log1p(abs(delay)), delay) for delay in delays
        )
        return round(log_odds, 1), round(log_delay_sum / (len(delays) + 1), 1)

    def check_training_data(training_df, feature_cols, *_):
        assert get_physical_plan(training_df).count("Exchange hashpartitioning") == 2
        assert ordered(training_df, "row_id", *feature_cols[1:]) == [
            (
                row.row_id,
                *compute_expected_features(row, "cpf"),
                *compute_expected_features(row, "id_contrato"),
            )
            for row in rows
        ]

    with patch.object(
        lateness, "fit_classifier", side_effect=check_training_data
    ) as mock_fit:
        lateness.train(paid, CUTOFF, str(tmp_path))
    mock_fit.assert_called_once()


def test_fit_classifier_computes_training_data_once(paid, tmp_path):
    training_df, row_counter = with_row_counter(paid)
    fit_classifier(training_df, ["id_contrato"], "late", str(tmp_path / "model"))
    assert row_counter.value == paid.count()


def test_scoring_computes_input_once_when_history_is_not_broadcast(
    paid, configure, tmp_path
):
    lateness.train(paid, CUTOFF, str(tmp_path))
    broadcast_scores = ordered(lateness.score(paid, CUTOFF, str(tmp_path)))
    configure(BROADCAST_LIMIT_SETTING, "0")
    input_df, row_counter = with_row_counter(paid)
    assert ordered(lateness.score(input_df, CUTOFF, str(tmp_path))) == broadcast_scores
    assert row_counter.value == paid.count()
