"""Tests for the sales job and its reports, using a small dataset with hand-computed results."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest

from tests.build import listed, ordered, create_raw_df, write_csv
from tests.compare import watching_writes
from tillbook.cli import main
from tillbook.jobs.sales import (
    SalesStore,
    load_sales,
    load_targets,
    unpivot_reports,
    run_sales,
)
from tillbook.operators.validation import RejectedInput
from tillbook.plans.sales import audits, products, reports
from tillbook.plans.sales.forecast import revenue_forecast
from tillbook.plans.sales.prepare import clean_sales
from tillbook.plans.sales.rules import DEFAULT_PERIOD, ReportPeriod
from tillbook.sources.csv_files import SALES_RENAMES, ExportFormat, read_sales_csv
from tillbook.sources.schemas import SALES_SCHEMA, TARGETS_SCHEMA
from tillbook.sources.tables import Table, create_local_dataframe

COLUMNS = (
    "id_venda data canal estado produto quantidade valor_unitario custo_unitario "
    "categoria_produto id_cliente status_entrega feedback_cliente"
).split()
LATE = "A entrega atrasou muito."
BROKEN = "O produto veio quebrado."
ROWS = [
    dict(zip(COLUMNS, values))
    for values in [
        (
            "o1",
            "2024-07-10",
            "Ecomm mono",
            "SP",
            "A",
            10,
            10.0,
            6.0,
            "X",
            "c1",
            "Late",
            LATE,
        ),
        ("o2", "2024-08-05", "Store", "RJ", "B", 5, 20.0, 10.0, "Y", "c2", None, None),
        (
            "o3",
            "2025-06-30",
            "Ecomm mono",
            "SP",
            "A",
            3,
            None,
            6.0,
            "X",
            "c1",
            "OnTime",
            None,
        ),
        (
            "o4",
            "2025-07-15",
            "Ecomm mono",
            "SP",
            "A",
            6,
            20.0,
            6.0,
            "X",
            "c3",
            "Late",
            "Ok",
        ),
        (
            "o4",
            "2025-07-15",
            "Ecomm mono",
            "SP",
            "B",
            3,
            20.0,
            10.0,
            "Y",
            "c3",
            "Late",
            "Ok",
        ),
        ("o5", "2025-07-20", "Store", "RJ", "A", 100, 30.0, 6.0, "X", "c2", None, None),
        (
            "o6",
            "2026-06-01",
            "Ecomm multi",
            "RJ",
            "A",
            3,
            20.0,
            None,
            "X",
            None,
            "OnTime",
            BROKEN,
        ),
    ]
]
TARGET_ROWS = [
    (2024, 7, "SP", 80.0),
    (2024, 8, "RJ", 200.0),
    (2025, 6, "SP", 0.0),
    (2025, 7, "RJ", 50.0),
    (2025, 7, "SP", 150.0),
    (2026, 5, "SP", 30.0),
]
EXPECTED_REPORTS = {
    "revenue_vs_target": [
        ("2024-07", 100, 80, 1.25),
        ("2024-08", 100, 200, 0.5),
        ("2025-06", 60, 0, None),
        ("2025-07", 180, 200, 0.9),
    ],
    "total_revenue": [(500,)],
    "total_target": [(510,)],
    "best_month": [("2024-7", 1.25)],
    "state_ranking": [("SP", 340, 260, 1.3077, -80), ("RJ", 160, 250, 0.64, 90)],
    "state_ranking_12m": [("SP", 240, 180, 1.3333, -60), ("RJ", 60, 50, 1.2, -10)],
    "growth_by_category": [("X", 0.8), ("Y", -0.4)],
    "growth_by_channel": [("Ecomm mono", 1.4)],
    "category_margin": [("X", 340, 166, 0.4882, 0.68), ("Y", 160, 80, 0.5, 0.32)],
    "single_order_share": [(0.5,)],
    "delivery_status_share": [("Late", 3, 0.6), ("OnTime", 2, 0.4)],
    "negative_feedback_rate": [("Late", 3, 1, 0.3333), ("OnTime", 2, 1, 0.5)],
    "revenue_forecast": [
        ("2024-07", 100, None),
        ("2024-08", 100, None),
        ("2025-06", 60, None),
        ("2025-07", 180, None),
        ("2026-06", 60, 60),
        ("2026-07", None, 168),
        ("2026-08", None, 120),
    ],
}
UNSORTED_REPORTS = ("delivery_status_share", "negative_feedback_rate")


def write_sales_csv(folder, rows, name="sales.csv"):
    """Write a sales CSV with a byte-order mark, reversed column order and one extra column."""
    columns = dict(reversed(SALES_RENAMES.items())) | {"Lote": "lote"}
    values = [[row.get(column) for column in columns.values()] for row in rows]
    return write_csv(folder / name, columns, values, "utf-8-sig")


def write_targets_csv(folder, rows=TARGET_ROWS):
    return write_csv(
        folder / "targets.csv", ["Ano", "Mês", "UF", "Meta"], rows, "utf-8-sig"
    )


def create_clean_sales_df(spark, rows):
    return clean_sales(create_raw_df(spark, "raw_sales", rows))


def make_sale(sale_date, price, quantity=1, **columns):
    return {
        "data": sale_date,
        "valor_unitario": price,
        "quantidade": quantity,
        **columns,
    }


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sales")
    return run_sales(
        spark,
        write_sales_csv(folder, ROWS),
        write_targets_csv(folder),
        str(folder / "out"),
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_published_report(published, name):
    collect_rows = ordered if name in UNSORTED_REPORTS else listed
    assert collect_rows(published[name]) == EXPECTED_REPORTS[name]


def test_unpivot_preserves_null_values_and_unlabelled_rows(published):
    unpivoted_rows = listed(unpivot_reports(published))
    assert ("revenue_vs_target", "2025-06", "pct_atingimento", None) in unpivoted_rows
    assert ("total_revenue", None, "receita", 500) in unpivoted_rows
    values = [
        value for rows in EXPECTED_REPORTS.values() for row in rows for value in row
    ]
    assert len(unpivoted_rows) == sum(not isinstance(value, str) for value in values)


def test_state_ranking_selects_top_states_by_revenue_before_dropping_unmatched(spark):
    states = [None, *"BCDEFGHIJK"]
    sales_df = create_clean_sales_df(
        spark,
        [make_sale(None, 100.0 - i, estado=state) for i, state in enumerate(states)],
    )
    target_rows = [
        (2025, 1, state, 1.0 if state == "K" else 100.0)
        for state in states
        if state != "B"
    ]
    ranking_df = reports.state_ranking(
        sales_df, create_local_dataframe(spark, target_rows, TARGETS_SCHEMA)
    )
    assert [row.estado for row in ranking_df.collect()] == list("CDEFGHIJ")


def test_forecast_month_with_actuals_appears_twice(spark):
    sales_df = create_clean_sales_df(
        spark, [make_sale(f"{2024 + i}-07-01", 10.0 + 10 * i) for i in range(3)]
    )
    assert listed(revenue_forecast(sales_df))[-2:] == [
        ("2026-07", 30, 30),
        ("2026-07", None, 30),
    ]


def test_growth_bridge_separates_volume_price_and_assortment_effects(spark):
    rows = [
        ("2024-01-01", 10.0, 2, "A"),
        ("2025-01-01", 12.0, 3, "A"),
        ("2025-01-01", 7.0, 1, "B"),
    ]
    sales_df = create_clean_sales_df(
        spark,
        [make_sale(*row[:3], produto=row[3], categoria_produto="X") for row in rows],
    )
    assert listed(products.growth_bridge(sales_df)) == [("X", 20, 10, 6, 7, 43)]


def test_report_period_is_derived_from_closed_month():
    assert (
        replace(ReportPeriod.closing(2026, 6), recent_sales_before=None)
        == DEFAULT_PERIOD
    )
    assert ReportPeriod.closing(2026, 12) == ReportPeriod(
        2025,
        2026,
        (*range(1, 13),),
        date(2025, 12, 31),
        ((2026, 1), (2026, 12)),
        date(2027, 1, 1),
    )


def test_load_applies_cleaning_rules_and_preserves_other_values(spark, tmp_path):
    feedback = ' He said "fine",\nthen left \\ '
    rows = [
        make_sale(
            "2026-03-08T02:30:00.9",
            "NaN",
            "3.0",
            produto="A",
            cidade="BH",
            custo_unitario=1,
        ),
        make_sale(
            "N/A",
            5,
            100,
            produto="A",
            cidade="bh",
            id_cliente="007",
            feedback_cliente=feedback,
        ),
    ]
    store = load_sales(
        spark,
        write_sales_csv(tmp_path, rows),
        write_targets_csv(tmp_path),
        str(tmp_path),
    )
    assert store.sales().schema == SALES_SCHEMA
    first, second = (
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in store.sales().drop("produto").orderBy("quantidade").collect()
    )
    assert first == {
        "data": datetime(2026, 3, 8, 2, 30),
        "ano": 2026,
        "mes": 3,
        "cidade": "Belo Horizonte",
        "quantidade": 3,
        "valor_unitario": 5,
        "custo_unitario": 1,
        "flag_outlier_qtd": 0,
        "receita": 15,
        "custo": 3,
        "margem": 12,
    }
    assert second == {
        "cidade": "bh",
        "quantidade": 100,
        "valor_unitario": 5,
        "id_cliente": "007",
        "feedback_cliente": feedback,
        "flag_outlier_qtd": 1,
        "receita": 500,
    }


def test_invalid_export_does_not_overwrite_tables(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    store = load_sales(
        spark, write_sales_csv(tmp_path, ROWS), write_targets_csv(tmp_path), output_dir
    )
    invalid_exports = {
        "Unreadable data: 31/12/2025": write_sales_csv(
            tmp_path, [make_sale("31/12/2025", 1)], "date.csv"
        ),
        "Unreadable quantidade: 1.5": write_sales_csv(
            tmp_path, [make_sale(None, 1, 1.5)], "units.csv"
        ),
        "Unreadable quantidade: 30d": write_sales_csv(
            tmp_path, [make_sale(None, 1, "30d")], "suffix.csv"
        ),
        "Unreadable valor_unitario: 12f": write_sales_csv(
            tmp_path, [make_sale(None, "12f")], "float.csv"
        ),
        "Unreadable valor_unitario: inf": write_sales_csv(
            tmp_path, [make_sale(None, "inf")], "endless.csv"
        ),
        "lacks the columns Canal, ": write_csv(
            tmp_path / "narrow.csv", ["Data"], [["2025-01-01"]]
        ),
        "Too many fields": write_csv(
            tmp_path / "wide.csv", SALES_RENAMES, [["o1"] + [""] * 19]
        ),
    }
    for message, path in invalid_exports.items():
        with pytest.raises(RejectedInput, match=message):
            load_sales(spark, path, write_targets_csv(tmp_path, []), output_dir)
    with pytest.raises(RejectedInput, match="Too many fields"):
        load_targets(
            spark, write_targets_csv(tmp_path, [(2026, 1, "SP", 80, 50)]), output_dir
        )
    with pytest.raises(RejectedInput, match="Unreadable meta_faturamento_mensal: 80d"):
        load_targets(
            spark, write_targets_csv(tmp_path, [(2026, 1, "SP", "80d")]), output_dir
        )
    with pytest.raises(RejectedInput, match="3 columns"):
        load_targets(
            spark, write_csv(tmp_path / "three.csv", "abc", [(2026, 1, 80)]), output_dir
        )
    assert (store.sales().count(), ordered(store.targets())) == (len(ROWS), TARGET_ROWS)


def test_export_supports_custom_date_format_and_null_markers(spark, tmp_path):
    path = write_sales_csv(tmp_path, [make_sale("31/12/2025", "?", estado="NA")])
    sales_df = read_sales_csv(
        spark, path, ExportFormat("dd/MM/yyyy", False, markers=["?"])
    )
    (row,) = listed(sales_df, "data", "valor_unitario", "estado")
    assert row == ("2025-12-31 00:00:00", None, "NA")


def test_cli_fails_on_missing_export(spark, tmp_path):
    input_args = [
        "--sales",
        str(tmp_path / "absent.csv"),
        "--targets",
        write_targets_csv(tmp_path),
    ]
    assert main(["sales-load", *input_args, "--out", str(tmp_path / "out")]) == 1
    assert not (tmp_path / "out").exists()


def test_reloading_targets_overwrites_existing_rows(spark, tmp_path):
    revised_rows = [
        ("", "NA", " sp", "NaN"),
        (2026, 1, "None", 0),
        (2026, 1, "None", 0),
    ]
    for rows in (TARGET_ROWS, revised_rows):
        path = write_targets_csv(tmp_path, rows)
        assert main(["targets-load", "--targets", path, "--out", str(tmp_path)]) == 0
    assert ordered(SalesStore(spark, str(tmp_path)).targets()) == [
        (None, None, " sp", None),
        (2026, 1, None, 0),
        (2026, 1, None, 0),
    ]


def test_incremental_load_matches_full_load_after_failure_and_retries(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    store = load_sales(
        spark,
        write_sales_csv(tmp_path, ROWS[:3]),
        write_targets_csv(tmp_path),
        output_dir,
    )
    assert listed(store.sales().filter("id_venda = 'o3'"), "valor_unitario") == [(10,)]

    add_args = [
        "sales-add",
        "--sales",
        write_sales_csv(tmp_path, ROWS[3:]),
        "--out",
        output_dir,
        "--name",
        "july",
    ]
    with patch.object(Table, "replace_partitions", side_effect=OSError), pytest.raises(
        OSError
    ):
        main(add_args)
    full_load_rows = ordered(create_clean_sales_df(spark, ROWS), *SALES_SCHEMA.names)
    for _ in range(2):
        assert main(add_args) == 0
        assert ordered(store.sales()) == full_load_rows


def test_cli_publishes_reports_for_custom_closed_month(spark, tmp_path):
    input_args = [
        "--sales",
        write_sales_csv(tmp_path, ROWS),
        "--targets",
        write_targets_csv(tmp_path),
    ]
    assert (
        main(
            [
                "sales-run",
                *input_args,
                "--out",
                str(tmp_path),
                "--closed-month",
                "2026-12",
            ]
        )
        == 0
    )
    growth, ranking = (
        listed(spark.read.parquet(f"{tmp_path}/reports/{name}"))
        for name in ("growth_by_category", "state_ranking_12m")
    )
    assert (growth, ranking) == ([("X", -0.6667)], [])


def test_historical_ranking_uses_twelve_month_window_for_sales_and_targets(
    spark, tmp_path
):
    store = load_sales(
        spark,
        write_sales_csv(tmp_path, ROWS),
        write_targets_csv(tmp_path),
        str(tmp_path),
    )
    ranking_df = store.publish_reports(ReportPeriod.closing(2025, 6))[
        "state_ranking_12m"
    ]
    assert listed(ranking_df) == [("SP", 160, 80, 2, -80), ("RJ", 100, 200, 0.5, 100)]


def test_incremental_export_cannot_overwrite_initial_load(spark, tmp_path):
    path = write_sales_csv(tmp_path, ROWS)
    store = load_sales(spark, path, write_targets_csv(tmp_path), str(tmp_path))
    assert (
        main(
            ["sales-add", "--sales", path, "--out", str(tmp_path), "--name", "initial"]
        )
        == 1
    )
    assert store.sales().count() == len(ROWS)


def test_load_scans_each_csv_once_and_commits_atomically(spark, tmp_path):
    def fail_on_targets_write(table):
        if table == "metas":
            raise OSError("Stopped for the test.")

    def get_row_counts():
        return [df.count() for df in SalesStore(spark, str(tmp_path)).tables().values()]

    plans = []
    with watching_writes(plans.append):
        load_sales(
            spark,
            write_sales_csv(tmp_path, ROWS),
            write_targets_csv(tmp_path),
            str(tmp_path),
        )
    assert "".join(plans).count("FileScan csv") == 2
    reload_args = (
        write_sales_csv(tmp_path, ROWS[:1]),
        write_targets_csv(tmp_path, TARGET_ROWS[:2]),
        str(tmp_path),
    )
    with pytest.raises(OSError):
        load_sales(spark, *reload_args, on_write=fail_on_targets_write)
    assert get_row_counts() == [len(ROWS), len(TARGET_ROWS)]
    load_sales(spark, *reload_args)
    assert get_row_counts() == [1, 2]


def test_revenue_exported_after_month_close_is_late(spark):
    export_times = [datetime(2026, 2, 5, 23), datetime(2026, 2, 6), None]
    rows = [
        make_sale("2026-01-31", 10.0 * i, exportado_em=ts)
        for i, ts in enumerate(export_times, 1)
    ]
    late_exports_df = audits.late_exports(create_raw_df(spark, "raw_sales", rows))
    assert listed(late_exports_df) == [(2026, 1, 3, 1, 6, 60, 20, 1 / 3)]
