"""Test payment row validation and the jobs that ingest payment files."""

import csv
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, to_date

from tests.build import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    SUNDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    write_landing_file,
    listed,
    ordered,
    payment,
    raw_payments,
)
from tests.compare import get_physical_plan, watching_writes
from tillbook.cli import main
from tillbook.jobs.ledger import Ledger
from tillbook.jobs.payments import PaymentsJob, validate_files
from tillbook.operators.joins import BROADCAST_LIMIT_SETTING
from tillbook.operators.validation import REASONS, STATUS, RejectedInput, Rule
from tillbook.plans.payments.recovery import recoverable_payments
from tillbook.plans.payments.validation import validate_payments
from tillbook.sources.csv_files import read_headers
from tillbook.sources.daily_files import list_daily_files
from tillbook.sources.jdbc import JdbcTable, append_jdbc
from tillbook.sources.schemas import PAYMENT_COLUMNS, PAYMENTS_SCHEMA
from tillbook.sources.tables import Table, create_local_dataframe
from tillbook.streaming.payments import ingest_on_arrival

BAD_DATE = "data_pagamento ausente ou invalida| "
FUTURE = "data_pagamento no futuro| "
BAD_AMOUNT = "valor_pago ausente ou invalido| "
NEGATIVE = "valor_pago negativo| "
DUPLICATE = "pagamento duplicado| "
BAD_CPF = "cpf com formato estranho| "
# Synthetic payments for a Monday file, each paired with its expected validation failure reasons.
VALIDATION_CASES = [
    (payment("k1", "2026-08-09", "100.50", "111.222.333-44"), ""),
    (payment("k1", "2026-08-09T00:00:00", "99", "111.222.333-44"), DUPLICATE),
    (payment("k1", "2026-08-09", "0", "11122233344"), ""),
    (payment("k2", " 2026-08-10 23:59:59.25 ", "1e1", "01234567890"), ""),
    (payment("k3", "2026-08-11", "-5", "222.333.444-55"), FUTURE + NEGATIVE),
    (payment("k4", None, "abc", "123"), BAD_DATE + BAD_AMOUNT + BAD_CPF),
    (payment("k4", "2026-02-30", "1", "123"), BAD_DATE + DUPLICATE + BAD_CPF),
    (payment("k5", "2026-08-08", "NaN", "N/A"), BAD_AMOUNT + BAD_CPF),
]
ROWS = [row for row, _ in VALIDATION_CASES]
NOTE = ' pago, "em mãos"\nNA '


def create_job(spark, base_dir, **options):
    return PaymentsJob(spark, str(base_dir / "in"), str(base_dir / "out"), **options)


def test_validation_lists_all_failure_reasons_in_order(spark):
    validated_df = validate_payments(
        raw_payments(spark, {MONDAY: ROWS, TUESDAY: ROWS[:1]})
    )
    reasons = [reason for _, reason in VALIDATION_CASES] + [""]
    assert listed(validated_df.orderBy("row_id"), REASONS, STATUS) == [
        (reason, "pendente" if reason else "valido") for reason in reasons
    ]


def test_validation_accepts_custom_duplicate_key_and_extra_rules(spark):
    df = raw_payments(
        spark, {MONDAY: [payment(), payment("k1", "2026-08-09 12:00:00", "900")]}
    )
    validated_df = validate_payments(
        df,
        duplicate_key=["id_contrato", to_date("data_pagamento")],
        extra_rules=[Rule("large", "valor alto", col("valor_pago") > 500)],
    )
    assert ordered(validated_df, REASONS) == [("",), (DUPLICATE + "valor alto| ",)]


def test_recovers_locale_formatted_payments_except_duplicates(spark):
    rows = [
        payment("fine"),
        payment("local", "09/08/2026", "R$ 1.204,10", "122233344"),
        payment("fine", "09/08/2026"),
        payment("ambiguous", amount="1,204"),
        payment("impossible", "31/02/2026"),
    ]
    recovered_df = recoverable_payments(raw_payments(spark, {MONDAY: rows}))
    reasons = BAD_DATE + BAD_AMOUNT + BAD_CPF
    assert listed(recovered_df) == [
        (2, MONDAY, reasons, "00122233344", "local", datetime(2026, 8, 9), 1204.1)
    ]


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    """Return a job already run on a week of valid and invalid files, with no file for Sunday."""
    base_dir = tmp_path_factory.mktemp("week")
    landing = base_dir / "in"
    note_header = ("observacao", *PAYMENT_COLUMNS[::-1])
    write_landing_file(landing, MONDAY, ROWS)
    write_landing_file(
        landing, TUESDAY, [(NOTE, *payment("t")[::-1], "x")], [*note_header, STATUS]
    )
    write_landing_file(landing, WEDNESDAY, [], header=["cpf_cliente"])
    write_landing_file(
        landing, THURSDAY, [payment()[:4]], ["CPF_CLIENTE", *PAYMENT_COLUMNS[1:4]]
    )
    write_landing_file(landing, FRIDAY, [], header=[], line_end="")
    write_landing_file(
        landing, SATURDAY, [(NOTE, *row[::-1]) for row in ROWS], note_header
    )
    job = create_job(spark, base_dir)
    job.run()
    return job


def test_records_outcome_for_each_daily_file(week):
    assert ordered(week.runs()) == [
        (MONDAY, 8, "ok", None, "carregar_banco", 3, 5, False),
        (TUESDAY, 1, "ok", None, "carregar_banco", 1, 0, False),
        (WEDNESDAY, 0, "empty", None, None, 0, 0, False),
        (THURSDAY, 1, "missing_columns", "cpf_cliente,valor_pago", None, 0, 0, False),
        (FRIDAY, 0, "empty", None, None, 0, 0, False),
        (SATURDAY, 8, "ok", None, "arquivar_log", 3, 5, False),
    ]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_preserves_row_order_across_output_files(
    spark, configure, tmp_path, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_landing_file(tmp_path / "in", MONDAY, [payment(str(n)) for n in range(1000)])
    create_job(spark, tmp_path, rows_per_file=300).run()
    files = sorted((tmp_path / "out" / "validated").glob("*/part-*"))
    output_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) == 4
    assert [int(row["id_contrato"]) for row in output_rows] == list(range(1000))


def test_landing_and_validated_files_are_each_parsed_once(spark, tmp_path):
    write_landing_file(tmp_path / "in", MONDAY, ROWS)
    plans = []
    headers_patch = patch(
        "tillbook.sources.daily_files.read_headers", wraps=read_headers
    )
    with watching_writes(plans.append), headers_patch as read_headers_spy:
        create_job(spark, tmp_path).run()
    staging_plan, load_plan = (plan for plan in plans if "FileScan csv" in plan)
    assert staging_plan.count("FileScan csv") == 1 and "InMemoryRelation" in load_plan
    assert [len(call.args[1]) for call in read_headers_spy.call_args_list] == [1, 0]


def test_rejected_correction_retains_and_reports_existing_rows(spark, tmp_path, caplog):
    job = create_job(spark, tmp_path)
    for rows in (ROWS, []):
        write_landing_file(tmp_path / "in", MONDAY, rows)
        job.run()
    assert listed(job.runs()) == [(MONDAY, 0, "empty", None, None, 3, 5, True)]
    assert listed(job.stored_days()) == [(MONDAY, "empty", 3, 5, 8, 0, 205.5)]
    assert "the 8 rows of an earlier file are kept" in caplog.text


def test_stored_days_scans_each_table_once(week):
    assert get_physical_plan(week.stored_days()).count("FileScan parquet") == 3
    assert "valor_pago" not in get_physical_plan(week.reconcile())


def test_stored_days_counts_null_and_duplicate_rows(spark, tmp_path):
    job = create_job(spark, tmp_path)
    assert listed(job.stored_days()) == []
    write_landing_file(tmp_path / "in", MONDAY, [[None] * 5] * 2)
    write_landing_file(
        tmp_path / "in", TUESDAY, [payment(), payment(), payment(None, amount=None)]
    )
    write_landing_file(tmp_path / "in", WEDNESDAY, [])
    write_landing_file(tmp_path / "in", SATURDAY, [payment()])
    job.run()
    assert ordered(job.stored_days()) == [
        (MONDAY, "ok", 0, 2, 2, 0, None),
        (TUESDAY, "ok", 1, 2, 3, 0, 20.0),
        (SATURDAY, "ok", 1, 0, 0, 1, None),
    ]


def test_validated_file_is_plain_csv_in_input_order(week):
    (path,) = week.validated([MONDAY]).inputFiles()
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as file:
        output_rows = list(csv.DictReader(file))
    assert list(output_rows[0]) == [*PAYMENT_COLUMNS, REASONS, STATUS]
    assert [row[REASONS] for row in output_rows] == [
        reason for _, reason in VALIDATION_CASES
    ]


def test_extra_columns_are_preserved_without_overwriting_status(week):
    extras = ["observacao", f"{STATUS}_"]
    assert listed(week.validated([TUESDAY], extras), *extras, STATUS) == [
        (NOTE, "x", "valido")
    ]


def test_weekday_loads_include_pending_rows(week):
    loaded = listed(week.collections())
    assert sorted(row[-1] for row in loaded) == [MONDAY] * 8 + [TUESDAY]
    paid_at = datetime(2026, 8, 10, 23, 59, 59, 250_000)
    assert ("01234567890", "k2", paid_at, "2026-08-05", 10.0, MONDAY) in loaded


def test_weekend_rows_are_archived_unchanged(week):
    archived_df = week.archive(["observacao"]).orderBy("row_id")
    expected = [(SATURDAY, *row, NOTE) for row in ROWS]
    assert listed(archived_df, "run_date", *PAYMENT_COLUMNS, "observacao") == expected


def test_run_day_raises_on_invalid_or_missing_file(week):
    with pytest.raises(RejectedInput, match="is empty"):
        week.run_day(WEDNESDAY)
    with pytest.raises(RejectedInput, match="lacks the columns cpf_cliente,valor_pago"):
        week.run_day(THURSDAY)
    with pytest.raises(FileNotFoundError):
        week.run_day(SUNDAY)


def test_file_validation_rejects_extra_fields_but_allows_short_rows(spark, tmp_path):
    header = [*PAYMENT_COLUMNS, "observacao"]
    write_landing_file(
        tmp_path,
        MONDAY,
        [(*payment(), None), (*payment(amount="1"), "50", None)],
        header,
    )
    write_landing_file(tmp_path, TUESDAY, [payment("a,b,c,d,e,\nf")[:3]], header)
    validated_df, results = validate_files(
        spark, list_daily_files(spark, str(tmp_path))
    )
    assert [result.outcome for result in results] == ["surplus_fields", "ok"]
    assert listed(validated_df, "run_date", "valor_pago") == [(TUESDAY, None)]


def test_rerun_overwrites_only_its_date_partition(spark, tmp_path):
    job = create_job(spark, tmp_path, only_valid=True, batch_bytes=1)
    write_landing_file(tmp_path / "in", MONDAY, [payment("old")])
    write_landing_file(tmp_path / "in", TUESDAY, [payment("kept")])
    assert [run.run_date for run in job.run()] == [MONDAY, TUESDAY]
    write_landing_file(
        tmp_path / "in", MONDAY, [payment("new"), payment("pending", amount="-1")]
    )
    job.run_day(MONDAY)
    assert ordered(job.collections(), "id_contrato") == [("kept",), ("new",)]
    assert ordered(job.validated(), "id_contrato") == [
        ("kept",),
        ("new",),
        ("pending",),
    ]


def test_rerun_without_valid_rows_clears_date_partition(spark, tmp_path):
    write_landing_file(tmp_path / "in", MONDAY, [payment(paid="09/08/2026")])
    for date_format, expected in (
        ("dd/MM/yyyy", [(datetime(2026, 8, 9),)]),
        (None, []),
    ):
        job = create_job(spark, tmp_path, only_valid=True, date_format=date_format)
        job.run()
        assert listed(job.collections(), "data_pagamento") == expected


def test_weekend_archive_runs_standalone_and_tolerates_missing_file(spark, tmp_path):
    job = create_job(spark, tmp_path)
    command = ["payments-archive", "--landing", job.landing, "--out", job.out, "--date"]
    assert main([*command, str(SUNDAY)]) == 0
    for day in (FRIDAY, SATURDAY, SUNDAY):
        write_landing_file(tmp_path / "in", day, [payment("old")])
    assert main([*command, str(MONDAY), "--until", str(SUNDAY)]) == 0
    write_landing_file(tmp_path / "in", SUNDAY, [payment("new")])
    assert main([*command, str(SUNDAY)]) == 0
    assert ordered(job.archive(), "run_date", "id_contrato") == [
        (SATURDAY, "old"),
        (SUNDAY, "new"),
    ]


def test_date_range_continues_after_invalid_file_and_exits_nonzero(
    spark, tmp_path, caplog
):
    job = create_job(spark, tmp_path)
    write_landing_file(tmp_path / "in", MONDAY, [])
    write_landing_file(tmp_path / "in", TUESDAY, [payment()])
    date_args = ["--date", str(MONDAY), "--until", str(FRIDAY)]
    assert (
        main(["payments-run", "--landing", job.landing, "--out", job.out, *date_args])
        == 1
    )
    assert f"{TUESDAY}: 1 rows, 1 valid, 0 pending" in caplog.text
    assert listed(job.collections(), "run_date") == [(TUESDAY,)]


def test_correction_replaces_database_rows_for_its_run_date(spark, tmp_path):
    # Derby is bundled with Spark and runs in-process.
    database = JdbcTable("jdbc:derby:memory:collections;create=true", "regua_cobranca")
    job = create_job(spark, tmp_path, database=database)
    write_landing_file(tmp_path / "in", MONDAY, ROWS)
    write_landing_file(tmp_path / "in", TUESDAY, [payment("t")])
    job.run()
    stored_rows = listed(database.read(spark), "id_contrato", "valor_pago")
    assert len(stored_rows) == len(ROWS) + 1
    assert {("t", 10.0), ("k1", 100.5), ("k5", None)} < set(stored_rows)

    write_landing_file(tmp_path / "in", MONDAY, [payment("corrected")])
    write_landing_file(
        tmp_path / "in", MONDAY, [payment("late part")], name="second part.csv"
    )
    job.run([MONDAY])
    assert ordered(database.read(spark), "id_contrato") == [
        ("corrected",),
        ("late part",),
        ("t",),
    ]


def test_load_without_run_date_column_is_idempotent_and_rejects_changes(
    spark, tmp_path
):
    database = JdbcTable("jdbc:derby:memory:undated;create=true", "regua_cobranca")
    append_jdbc(
        create_local_dataframe(spark, [], PAYMENTS_SCHEMA), database, PAYMENT_COLUMNS
    )
    job = create_job(spark, tmp_path, database=database)
    write_landing_file(tmp_path / "in", MONDAY, [payment()])
    job.run()
    job.run()
    write_landing_file(tmp_path / "in", MONDAY, [payment(amount="11")])
    with pytest.raises(RejectedInput, match="have changed"):
        job.run()
    assert listed(database.read(spark), "valor_pago") == [(10,)]


def test_stream_processes_files_once_across_restarts(spark, tmp_path):
    job = create_job(spark, tmp_path)
    checkpoint_dir = str(tmp_path / "progress")
    write_landing_file(tmp_path / "in", TUESDAY, ROWS)
    write_landing_file(tmp_path / "in", WEDNESDAY, [["1"]], ["id"])
    failure_patch = patch.object(PaymentsJob, "_report", side_effect=OSError)
    with failure_patch, pytest.raises(StreamingQueryException):
        ingest_on_arrival(job, checkpoint_dir).awaitTermination()

    write_landing_file(tmp_path / "in", SATURDAY, [payment()])
    write_landing_file(tmp_path / "in", MONDAY, [], header=[], line_end="")
    ingest_on_arrival(job, checkpoint_dir).awaitTermination()
    with patch.object(
        PaymentsJob, "run", side_effect=AssertionError("Nothing is new.")
    ):
        ingest_on_arrival(job, checkpoint_dir).awaitTermination()

    assert ordered(job.reconcile()) == [
        (TUESDAY, "carregar_banco", 3, 5, 8, 0),
        (SATURDAY, "arquivar_log", 1, 0, 0, 1),
    ]
    failed_runs = ordered(job.runs().filter("outcome != 'ok'"), "run_date", "outcome")
    assert failed_runs == [(MONDAY, "empty"), (WEDNESDAY, "missing_columns")]


def test_ledger_merge_handles_out_of_order_files_replays_and_failures(spark, tmp_path):
    landing = tmp_path / "in"
    ledger = Ledger(spark, str(tmp_path))
    write_landing_file(
        landing,
        MONDAY,
        [payment(None), payment("july", "2026-07-01"), payment(amount="1,5")],
    )
    write_landing_file(
        landing, TUESDAY, [payment(None, amount="12", cpf="111.222.333-44", due=None)]
    )
    write_landing_file(landing, WEDNESDAY, [["1"]], ["id"])
    ledger.merge_files(str(landing), [TUESDAY])
    with patch.object(Table, "replace_partitions", side_effect=OSError), pytest.raises(
        OSError
    ):
        ledger.merge_files(str(landing), [MONDAY])
    date_args = ["--date", str(MONDAY), "--until", str(WEDNESDAY)]
    assert (
        main(
            [
                "ledger-merge",
                "--landing",
                str(landing),
                "--out",
                str(tmp_path),
                *date_args,
            ]
        )
        == 0
    )

    assert ordered(ledger.entries()) == [
        ("11122233344", None, datetime(2026, 8, 9), None, 12.0, MONDAY, TUESDAY),
        (
            "11122233344",
            "july",
            datetime(2026, 7, 1),
            "2026-08-05",
            10.0,
            MONDAY,
            MONDAY,
        ),
    ]
    quarantined_rows = listed(
        ledger.quarantine(), "run_date", "valor_pago_text", REASONS
    )
    assert quarantined_rows == [(MONDAY, "1,5", BAD_AMOUNT)]

    write_landing_file(landing, MONDAY, [payment(amount="1.5")])
    ledger.merge_files(str(landing), [MONDAY])
    assert listed(ledger.quarantine()) == []
