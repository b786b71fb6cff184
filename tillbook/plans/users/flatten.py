"""Flatten nested user records into the ``users``, ``address``, ``company`` and ``bank`` tables.

Each record produces one row per table, with nulls for missing nested objects, so the tables
join one-to-one.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tillbook.operators.constraints import TableConstraints
from tillbook.operators.projection import select_paths
from tillbook.sources.schemas import USER_SCHEMA, build_schema

# Per-table mappings from output column to source field path.
USER_COLUMNS = {
    "id": "id",
    "first_name": "firstName",
    "last_name": "lastName",
    "age": "age",
    "gender": "gender",
    "email": "email",
    "phone": "phone",
    "username": "username",
    "birth_date": "birthDate",
    "university": "university",
}
ADDRESS_COLUMNS = {
    "user_id": "id",
    "address": "address.address",
    "city": "address.city",
    "state": "address.state",
    "state_code": "address.stateCode",
    "postal_code": "address.postalCode",
    "country": "address.country",
    "lat": "address.coordinates.lat",
    "lng": "address.coordinates.lng",
}
COMPANY_COLUMNS = {
    "user_id": "id",
    "department": "company.department",
    "name": "company.name",
    "title": "company.title",
    "city": "company.address.city",
    "state": "company.address.state",
    "country": "company.address.country",
}
BANK_COLUMNS = {
    "user_id": "id",
    "card_expire": "bank.cardExpire",
    "card_number": "bank.cardNumber",
    "card_type": "bank.cardType",
    "currency": "bank.currency",
}


def _schema_of(columns: dict[str, str]) -> StructType:
    def get_field_type(path: str) -> DataType:
        return reduce(
            lambda parent, name: parent[name].dataType, path.split("."), USER_SCHEMA
        )

    return build_schema(
        **{name: get_field_type(path) for name, path in columns.items()}
    )


TABLE_SCHEMAS = {
    "users": _schema_of(USER_COLUMNS),
    "address": _schema_of(ADDRESS_COLUMNS),
    "company": _schema_of(COMPANY_COLUMNS),
    "bank": _schema_of(BANK_COLUMNS),
}


class UserTables(NamedTuple):
    """The four user tables. Child tables reference ``users.id`` through ``user_id``."""

    users: DataFrame
    address: DataFrame
    company: DataFrame
    bank: DataFrame

    def constraints(self) -> dict[str, TableConstraints]:
        """Return each table with its primary key, not-null and foreign key constraints."""
        return {
            "users": TableConstraints(
                self.users, "id", not_null=("first_name", "last_name")
            ),
            "address": TableConstraints(self.address, "user_id", parent="users"),
            "company": TableConstraints(self.company, "user_id", parent="users"),
            "bank": TableConstraints(self.bank, "user_id", parent="users"),
        }


def flatten_users(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each user's top-level fields."""
    return select_paths(records, USER_COLUMNS, *extra_cols)


def flatten_address(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each user's home address and coordinates."""
    return select_paths(records, ADDRESS_COLUMNS, *extra_cols)


def flatten_company(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each user's job details and employer location."""
    return select_paths(records, COMPANY_COLUMNS, *extra_cols)


def flatten_bank(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each user's card details. The card number is not masked."""
    return select_paths(records, BANK_COLUMNS, *extra_cols)


def split_records(records: DataFrame, *extra_cols: str) -> UserTables:
    """Split records into the four user tables, including ``extra_cols`` in each."""
    return UserTables(
        flatten_users(records, *extra_cols),
        flatten_address(records, *extra_cols),
        flatten_company(records, *extra_cols),
        flatten_bank(records, *extra_cols),
    )


def join_tables(tables: UserTables) -> DataFrame:
    """Join the tables into one wide row per user, prefixing employer columns with ``company_``."""
    company_renames = {
        name: f"company_{name}" for name in COMPANY_COLUMNS if name != "user_id"
    }
    joined = tables.users
    for child in (
        tables.address,
        tables.company.withColumnsRenamed(company_renames),
        tables.bank,
    ):
        joined = joined.join(child.withColumnRenamed("user_id", "id"), "id")
    return joined
