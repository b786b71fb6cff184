"""Builders for small test inputs. All people, numbers and cards in the tests are fictitious."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.sources.schemas import PAYMENT_COLUMNS, RAW_TABLE_SCHEMAS
from tillbook.sources.tables import create_local_dataframe

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = (
    date(2026, 8, day) for day in range(10, 17)
)


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def create_raw_df(spark, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a raw table's schema, filling omitted columns with null."""
    schema = RAW_TABLE_SCHEMAS[table]
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def listed(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in rows.select(*columns or "*").collect()]


def ordered(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted in ascending order, nulls first."""
    return sort_rows(listed(rows, *columns))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_csv(
    path: Path, header, rows, encoding: str = "utf-8", line_end: str = "\n"
) -> str:
    """Write a CSV file with a header row and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


def payment(
    contract_id="k1",
    paid="2026-08-09",
    amount="10",
    cpf="11122233344",
    due="2026-08-05",
):
    """Build a five-field payment row with valid defaults."""
    return cpf, contract_id, paid, due, amount


def raw_payments(spark, payments_by_date: dict[date, list[tuple]]) -> DataFrame:
    """Create a DataFrame from :func:`payment` rows keyed by run date, with row IDs from 1."""
    rows = [
        (run_date, *fields)
        for run_date, payments in payments_by_date.items()
        for fields in payments
    ]
    column_names = ("row_id", "run_date", *PAYMENT_COLUMNS)
    return create_raw_df(
        spark,
        "raw_payments",
        [dict(zip(column_names, (row_id, *row))) for row_id, row in enumerate(rows, 1)],
    )


def write_landing_file(
    landing_dir: Path,
    day: date,
    rows,
    header=PAYMENT_COLUMNS,
    name="payments.csv",
    **options,
):
    """Write a payments CSV to its ``run_date`` partition in the landing directory."""
    return write_csv(landing_dir / f"run_date={day}" / name, header, rows, **options)


def user(
    id, age=None, title=None, card_type=None, home=None, work_city=None, **fields
) -> dict:
    """Build a nested user record, omitting empty nested objects."""
    record = {"id": id, "firstName": "Ana", "lastName": "Lima", "age": age, **fields}
    if home:
        record["address"] = {"city": home}
    if title or work_city:
        record["company"] = {
            "title": title,
            "address": {"city": work_city} if work_city else None,
        }
    if card_type:
        record["bank"] = {"cardType": card_type}
    return record


def page(
    page_id, users, source=1, extraction=1, skip=0, total=None, day=1, **overrides
) -> dict:
    """Build a recorded API response, by default the only page of its extraction."""
    body = {
        "users": users,
        "total": len(users) if total is None else total,
        "skip": skip,
    }
    return {
        "page_id": page_id,
        "source_id": source,
        "extraction_id": extraction,
        "fetched_at": datetime(2026, 8, day),
        "page_skip": skip,
        "http_status": 200,
        "body": json.dumps(body),
        **overrides,
    }
