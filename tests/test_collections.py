"""Tests for debt collection reports, using synthetic payments and hand-computed results."""

from datetime import date

from tests.build import (
    MONDAY,
    TUESDAY,
    create_df,
    listed,
    ordered,
    payment,
    create_raw_df,
    raw_payments,
)
from tillbook.models import lateness
from tillbook.models.saved import MODELS
from tillbook.plans.payments.contracts import overdue_contracts, roll_rates
from tillbook.plans.payments.recovery import recoverable_payments
from tillbook.plans.payments.schedule import reconcile_instalments
from tillbook.plans.payments.validation import valid_payments

TODAY = date(2026, 9, 20)


def create_schedule_df(spark, rows):
    columns = "id_contrato", "data_vencimento", "valor_devido", "data_fim"
    records = [dict(zip(columns, row), instalment_id=n) for n, row in enumerate(rows)]
    return create_raw_df(spark, "contract_schedule", records)


def test_instalment_not_yet_due_does_not_roll_to_unpaid(spark):
    rows = [
        payment("slips", "2026-08-05", due="2026-08-05"),
        payment("slips", "2026-09-08", due="2026-09-05"),
        payment("stops", "2026-08-01", due="2026-08-05"),
        payment("has time", "2026-08-20", due="2026-08-20"),
        payment("before the files", "2026-08-09", due="2026-06-05"),
    ]
    rates_df = roll_rates(
        valid_payments(raw_payments(spark, {TODAY: rows})), MONDAY, TODAY
    )
    assert ordered(rates_df) == [
        ("2026-08", "on_time", "1_7", 1, 0.5),
        ("2026-08", "on_time", "unpaid", 1, 0.5),
    ]


def test_recoverable_payments_excludes_duplicates_of_valid_payments_and_resends(spark):
    monday_rows = [
        payment("k1", "09/08/2026"),
        payment("k1"),
        payment(None, "09/08/2026"),
    ]
    tuesday_rows = [payment(None, cpf="111.222.333-44")]
    resent_rows = [payment("resent", amount="1,50")]
    payments_df = raw_payments(
        spark, {MONDAY: monday_rows + resent_rows, TUESDAY: tuesday_rows + resent_rows}
    )
    assert listed(recoverable_payments(payments_df), "run_date", "id_contrato") == [
        (MONDAY, "resent")
    ]


def test_overdue_contracts_flags_pending_payments_duplicates_and_ended_contracts(spark):
    rows = [payment(contract) for contract in ("chase", "pending", "twin", "ended")]
    rows += [
        payment("pending", "2026-09-04", "1,50", due="2026-09-05"),
        payment("chase", "2026-08-08", "1,50"),
        payment("TWIN", "2026-09-04", due="2026-09-05"),
    ]
    schedule_df = create_schedule_df(
        spark, [("ended", None, 1.0, date(2026, 8, 31)), ("chase", None, 1.0, TODAY)]
    )
    overdue_df = overdue_contracts(
        raw_payments(spark, {TODAY: rows}), schedule_df, TODAY
    )
    flags = "has_pending_payment", "has_current_twin", "has_ended"
    assert ordered(overdue_df, "id_contrato", "days_overdue", *flags) == [
        ("chase", 15, False, False, False),
        ("ended", 15, False, False, True),
        ("pending", 15, True, False, False),
        ("twin", 15, False, True, False),
    ]


def test_lateness_model_scores_upcoming_instalments_higher_for_late_payer(
    spark, tmp_path
):
    def build_monthly_batch(month):
        on_time_payment = payment(
            "prompt", f"2026-0{month}-01", cpf="12345678901", due=f"2026-0{month}-05"
        )
        return date(2026, month, 28), [
            on_time_payment,
            payment("slow", f"2026-0{month}-25", due=f"2026-0{month}-05"),
        ]

    payments_by_date = dict(map(build_monthly_batch, range(4, 9))) | {
        MONDAY: [payment("lapsed", due="2026-06-05")]
    }
    paid_df = lateness.instalments(
        valid_payments(raw_payments(spark, payments_by_date))
    )
    as_of = date(2026, 9, 1)
    lateness.train(paid_df, as_of, str(tmp_path))
    scores_df = MODELS["lateness"].score(paid_df, as_of, str(tmp_path))
    assert ordered(
        scores_df.selectExpr("id_contrato", "due_date", "probability > 0.5")
    ) == [
        ("prompt", date(2026, 9, 5), False),
        ("slow", date(2026, 9, 5), True),
    ]


def test_reconciliation_assigns_status_to_all_instalments_and_payments(spark):
    due = date(2026, 9, 5)
    instalments = [
        ("settled", due, 99.0),
        ("settled", due, 0.3),
        ("over", due, float("nan")),
    ]
    instalments += [
        ("waits", TODAY, 5.0),
        ("part", due, 5.0),
        ("unpaid", due, 5.0),
        (None, due, 5.0),
    ]
    instalments += [("ended", due, 5.0), ("ended", due, 5.0, MONDAY)]
    payments = [
        ("settled", 0.1),
        ("settled", 0.2),
        ("over", 1.0),
        ("part", 1.005),
        ("ended", 5.0),
    ]
    ledger = [(contract, "2026-09-30", amount) for contract, amount in payments] + [
        (None, "soon", 2.0)
    ]
    ledger = create_df(
        spark, "id_contrato string, data_vencimento string, valor_pago double", ledger
    )
    reconciled_df = reconcile_instalments(
        create_schedule_df(spark, instalments), ledger, TODAY
    )
    assert ordered(
        reconciled_df, "id_contrato", "due_month", "n_payments", "balance", "status"
    ) == [
        (None, None, 1, -2, "unscheduled"),
        ("ended", "2026-09", 1, -5, "unscheduled"),
        ("over", "2026-09", 1, -1, "overpaid"),
        ("part", "2026-09", 1, 4, "partial"),
        ("settled", "2026-09", 2, 0, "settled"),
        ("unpaid", "2026-09", 0, 5, "unpaid"),
        ("waits", "2026-09", 0, 5, "not_due"),
    ]
