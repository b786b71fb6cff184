"""Synthetic raw tables covering the edge cases that their schemas allow.

Values are drawn from short lists to produce duplicate keys, tied ranks and sums that cancel out.
Any value may be null, and some dates, amounts and JSON bodies are deliberately malformed.
"""

import json
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.plans.sales.rules import NEGATIVE_FEEDBACK, ONLINE_CHANNELS
from tillbook.sources.schemas import PAYMENT_COLUMNS, RAW_TABLE_SCHEMAS

STATES = ["SP"] * 6 + "RJ MG BA PR RS SC GO PE CE PA AM sp".split()
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
PRODUCTS = ["a"] * 4 + ["b", "c", "d", "e", "f", "B", "unpriced", "～", "\U0001f600"]
CITIES = ["São Paulo"] * 12 + [
    "Sao Paolo",
    "sao paulo ",
    "São Paulo",
    "BH",
    "BR",
    "x",
    "",
]
BAD_DATES = [
    "2025-02-30",
    "2025-7-1",
    "01/07/2025",
    "2025-07",
    "2025-07-01 24:00:00",
    "soon",
]
TIMES = ["", " 00:00:00", "T02:30:00", " 23:59:59.999"]
FEEDBACK = [
    *NEGATIVE_FEEDBACK,
    "a entrega atrasou muito.",
    'Ótimo, "nota dez"\nmas caro',
    " ",
    "!",
]
CPF_VALUES = [
    "11122233344",
    "111.222.333-44",
    "01234567890",
    "00000000000",
    "123",
    "NA",
    " 98765432100",
]
AMOUNTS = [
    "10.0",
    "0",
    "-0",
    "-5",
    " 7.25 ",
    "1.5e2",
    ".50",
    "3.",
    "1,5",
    "inf",
    "30d",
    "NaN",
]
FIRST_RUN_DATE = date(2026, 11, 20)

EDGE_CASE_STRINGS = [
    "",
    " ",
    '"',
    "\\",
    "a\rb",
    "a\r\nb",
    "\n",
    "#x",
    "a\x00b",
    "x" * 3000,
]
BOUNDARY_DATES = [
    "0000-01-01",
    "0001-01-08",
    "1582-10-10",
    "9999-12-31",
    "1899-12-30T01:02:03.1234567",
]
# Boundary values by table and column; each is injected into two rows.
EXTREME_VALUES = {
    "raw_sales": {
        "data": [*BOUNDARY_DATES, "2025-07-01 10:60:00", "2025-07-01 10:00:60"],
        "quantidade": [2**31 - 1, -1000],
        "valor_unitario": [-3.5, 1e-7, 123456.789, -0.0],
        **dict.fromkeys(
            ["id_venda", "produto", "id_cliente", "estado", "cidade"], EDGE_CASE_STRINGS
        ),
    },
    "raw_targets": {"ano": [2**31 - 1, -1], "mes": [0, 13, 103, 2**31 - 1]},
    "raw_payments": {
        "data_pagamento": [*BOUNDARY_DATES, "\t2026-11-01"],
        "data_vencimento": BOUNDARY_DATES,
        "valor_pago": ["1e9", "1e-9", "1e400", "1e", "\t1", "\u0661"],
        **dict.fromkeys(
            ["cpf_cliente", "id_contrato", "observacao"], EDGE_CASE_STRINGS
        ),
    },
    "user_docs": {"age": [2**31 - 1, -1]},
}


class _NullableRandom(Random):
    def pick(self, values):
        """Return a random element of ``values``, or None with 8% probability."""
        return None if self.random() < 0.08 else self.choice(list(values))


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = _NullableRandom(seed)
    sales = [_random_sale(rng) for _ in range(900)]
    duplicates = [
        row | {"exportado_em": _random_export_time(rng)}
        for row in rng.choices(sales, k=90)
    ]
    run_dates = [FIRST_RUN_DATE + timedelta(days=n) for n in range(18) if n != 4]
    rows_by_table = {
        "raw_sales": sales + duplicates,
        "raw_targets": [_random_target(rng) for _ in range(150)],
        "raw_payments": _payments(rng, run_dates[1:]),
        "payment_files": [
            _random_file_metadata(rng, run_date) for run_date in run_dates[:-1]
        ],
        "user_docs": [
            _random_user(rng, user_id) for user_id in rng.sample(range(-5, 400), 120)
        ],
        "user_pages": _random_pages(rng),
        "contract_schedule": _random_schedule(_NullableRandom(seed)),
    }
    for table, columns in EXTREME_VALUES.items():
        first_half = rows_by_table[table][: len(rows_by_table[table]) // 2]
        for column, values in columns.items():
            for row, value in zip(rng.sample(first_half, 2 * len(values)), 2 * values):
                row[column] = value
    return rows_by_table


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every raw table and return the directory path. Omitted tables are written empty."""
    for name in RAW_TABLE_SCHEMAS:
        write_part(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def write_part(data_dir: Path, table: str, rows: list[dict], part: int = 0) -> None:
    """Write one Parquet part file to a raw table."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(RAW_TABLE_SCHEMAS[table]))
    pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")


def _random_export_time(rng: _NullableRandom) -> datetime | None:
    return rng.pick(
        [datetime(2025, 7, 2), datetime(2026, 6, 1), datetime(2026, 7, 15, 4)]
    )


def _random_sale(rng: _NullableRandom) -> dict:
    year = rng.choice([2023, 2024, 2024, 2025, 2025, 2026])
    sale_date = (
        f"{year}-{rng.choice(['01-01', '03-09', '06-29', '06-30', '07-10', '12-31'])}"
    )
    product = rng.pick(PRODUCTS)
    prices = [nan] if product == "unpriced" else [0.0, 0.1, 0.2, 19.99, 250.0, nan]
    return {
        "id_venda": rng.pick(["big"] * 30 + [f"o{n}" for n in range(300)]),
        "data": rng.pick([sale_date + time for time in TIMES] * 12 + BAD_DATES),
        "canal": rng.pick([*ONLINE_CHANNELS, *ONLINE_CHANNELS, "Loja", "ecomm mono"]),
        "tipo_pagamento": rng.pick(["Pix", "Boleto"]),
        "estado": rng.pick(STATES),
        "cidade": rng.pick(CITIES),
        "produto": product,
        "quantidade": rng.pick([1, 1, 1, 2, 2, 3, 0, -1, 40, 99, 100]),
        "valor_unitario": rng.pick(prices),
        "custo_unitario": rng.pick([0.0, 0.3, 12.5, nan]),
        "categoria_produto": rng.pick(["X", "Y", "x "]),
        "id_parceiro": rng.pick(["p1", "p2", None]),
        "id_cliente": rng.pick(["everyone"] * 100 + [f"c{n}" for n in range(200)]),
        "feedback_cliente": rng.pick(FEEDBACK),
        "status_entrega": rng.pick(["No prazo", "No prazo", "Atrasado", "atrasado"]),
        "cupom_utilizado": rng.pick(["DEZ", None]),
        "flag_primeira_compra": rng.pick(["Sim", "Não", "sim"]),
        "exportado_em": _random_export_time(rng),
    }


def _random_target(rng: _NullableRandom) -> dict:
    return {
        "ano": rng.pick([2024, 2025, 2026]),
        "mes": rng.pick([1, 2, 3, 6, 7, 12]),
        "estado": rng.pick(state for state in STATES if state != "RJ"),
        "meta_faturamento_mensal": rng.pick([0.0, 0.3, 500.0, 4000.25, -10.0, nan]),
    }


def _payments(rng: _NullableRandom, run_dates: list[date]) -> list[dict]:
    def random_payment() -> dict:
        payment_date = rng.choice(
            ["2026-10-01", "2026-11-19", "2026-11-25", "2026-12-02"]
        )
        return {
            "cpf_cliente": rng.pick(
                CPF_VALUES + [f"5550001{rng.randrange(25):04}"] * 3
            ),
            "id_contrato": rng.pick(
                ["hot", "hot", "HOT", "", "null", f"k{rng.randrange(30)}"]
            ),
            "data_pagamento": rng.pick(
                [payment_date + t for t in TIMES] * 6
                + [f" {payment_date} "]
                + BAD_DATES
            ),
            "data_vencimento": rng.pick(
                [
                    "2025-12-31",
                    "2026-08-01",
                    "2026-10-20",
                    "2026-11-19",
                    "2026-11-31",
                    "20/11/2026",
                ]
            ),
            "valor_pago": rng.pick(AMOUNTS + ["10"] * 13),
            "observacao": rng.pick([None] * 9 + ['a, "b"\nc ', "N/A"]),
        }

    rows_by_date = {
        run_date: [random_payment() for _ in range(rng.randrange(20, 60))] + [{}, {}]
        for run_date in run_dates
    }
    rows_by_date[run_dates[2]] = rows_by_date[run_dates[1]][::-1]
    rows_by_date[run_dates[6]] = (
        rows_by_date[run_dates[5]] + rows_by_date[run_dates[5]][:3]
    )
    rows = [
        row | {"run_date": run_date}
        for run_date in run_dates[::-1]
        for row in rows_by_date[run_date]
    ]
    return [row | {"row_id": 7 * n - 500} for n, row in enumerate(rows)]


def _random_schedule(rng: _NullableRandom) -> list[dict]:
    due_dates = [
        date(2026, 8, 1),
        date(2026, 11, 1),
        date(2026, 11, 19),
        date(2026, 12, 7),
    ]
    return [
        {
            "instalment_id": n,
            "id_contrato": rng.pick(["hot", "", "null", *(f"k{k}" for k in range(20))]),
            "data_vencimento": rng.pick(due_dates),
            "valor_devido": rng.pick([10.0, 10.0, 20.005, 0.0, -1.0, nan, inf]),
            "data_fim": rng.pick([None, None, None, date(2026, 11, 1)]),
        }
        for n in range(150)
    ]


def _random_file_metadata(rng: _NullableRandom, run_date: date) -> dict:
    column_names = rng.sample([*PAYMENT_COLUMNS, "observacao"], 6)
    header = rng.pick(
        [column_names] * 6
        + [[*PAYMENT_COLUMNS, "a,b"], column_names[2:], [], ["CPF_CLIENTE"]]
    )
    return {
        "run_date": run_date,
        "received_at": datetime(2026, 12, 31),
        "header": header,
    }


def _random_user(rng: _NullableRandom, user_id: int | None) -> dict:
    def random_identifier(prefix: str) -> str | None:
        return rng.pick([f"{prefix}{rng.randrange(250)}"] * 8 + ["", " "])

    cities = ["Reno", "reno", "Austin"]
    address = {
        "city": rng.pick(cities),
        "state": rng.pick("NT"),
        "coordinates": {"lat": 1.5},
    }
    titles = ["Sales MANAGER", "chief", "Mischief maker", "Chıef", "Engineer"]
    company = {
        "title": rng.pick(titles),
        "address": rng.pick([{"city": rng.pick(cities)}]),
    }
    card = {"cardType": rng.pick(["American Express", "american express", "Visa"])}
    return {
        "id": user_id,
        "firstName": rng.choice(["Ana", "", 'Zoë "Z"\n'] * 40 + [None]),
        "lastName": rng.choice(["Lima"] * 120 + [None]),
        "age": rng.pick([0, 34, 35, 61]),
        "email": random_identifier(rng.choice(["é", " É"])),
        "phone": rng.choice(["placeholder", random_identifier("")]),
        "address": rng.pick([address]),
        "company": rng.pick([company | {"department": rng.pick(["Legal", "Sales"])}]),
        "bank": rng.pick([card | {"cardNumber": random_identifier("")}]),
    }


def _random_pages(rng: _NullableRandom) -> list[dict]:
    pages = []
    for source_id in range(8):
        for extraction_id in range(4):
            user_ids = rng.sample(
                range(50 * source_id, 50 * source_id + 40), rng.choice([0, 3, 6, 31])
            )
            user_ids += rng.choice([[]] * 8 + [[None], user_ids[:1]])
            for skip in range(0, len(user_ids) or 1, 30):
                users = [
                    _random_user(rng, user_id) for user_id in user_ids[skip : skip + 30]
                ]
                body = json.dumps(
                    {"total": len(user_ids), "users": users}, indent=rng.pick([1])
                )
                malformed_bodies = [
                    body[:-9],
                    body + "}",
                    '{"total": 3}',
                    '{"users": []}',
                    "[]",
                    None,
                ]
                response = {
                    "source_id": source_id,
                    "extraction_id": extraction_id,
                    "fetched_at": datetime(2026, 8, 1 + rng.choice([extraction_id, 0])),
                    "page_skip": skip,
                    "http_status": rng.choice([200] * 20 + [500]),
                    "body": rng.choice([body] * 30 + malformed_bodies),
                }
                pages += [response] * rng.choice([1] * 12 + [0, 2])
    return [
        response | {"page_id": n}
        for n, response in enumerate(rng.sample(pages, len(pages)))
    ]
