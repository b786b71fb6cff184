"""Primary key, NOT NULL and foreign key checks, which Parquet tables do not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.operators.validation import RejectedInput


@dataclass(frozen=True)
class TableConstraints:
    """A table with its primary key, NOT NULL columns and the parent table its key references."""

    rows: DataFrame
    key: str
    not_null: tuple[str, ...] = ()
    parent: str | None = None


def check_constraints(tables: Mapping[str, TableConstraints]) -> DataFrame:
    """Count constraint violations in tables that share a key type, in a single shuffle.

    For each table, ``<table>_null_keys`` counts rows with a null key, ``<table>_repeated_keys``
    duplicated keys, ``<table>_null_<column>`` nulls in a required column, and
    ``<table>_orphans`` rows whose key is missing from the parent table.
    """
    flag_dfs, checks = [], {}
    for name, table in tables.items():
        null_checks = {f"{name}_null_{column}": column for column in table.not_null}
        flags = (
            f"int({column} IS NULL) AS {check}" for check, column in null_checks.items()
        )
        flag_dfs.append(
            table.rows.selectExpr(f"{table.key} AS _key", f"1 AS in_{name}", *flags)
        )

        checks[f"{name}_null_keys"] = f"sum(in_{name}) FILTER (WHERE _key IS NULL)"
        checks[f"{name}_repeated_keys"] = f"count(_key) FILTER (WHERE in_{name} > 1)"
        checks |= {check: f"sum({check})" for check in null_checks}
        if table.parent:
            is_orphan = f"_key IS NOT NULL AND in_{table.parent} IS NULL"
            checks[f"{name}_orphans"] = f"sum(in_{name}) FILTER (WHERE {is_orphan})"

    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), flag_dfs)
    per_key = unioned.groupBy("_key").agg(
        *(F.sum(c).alias(c) for c in unioned.columns[1:])
    )
    count_exprs = (f"zeroifnull({expr}) AS {name}" for name, expr in checks.items())
    return unpivot_violation_counts(per_key.selectExpr(*count_exprs))


def unpivot_violation_counts(counts: DataFrame) -> DataFrame:
    """Unpivot a single row of counts into (``check_name``, ``violations``) rows."""
    return counts.unpivot([], None, "check_name", "violations")


def require_constraints(tables: Mapping[str, TableConstraints]) -> None:
    """Raise ``RejectedInput`` if :func:`check_constraints` finds any violation."""
    failed_checks = sorted(
        check_constraints(tables).filter(col("violations") > 0).collect()
    )
    if failed_checks:
        details = ", ".join(
            f"{row.check_name} ({row.violations})" for row in failed_checks
        )
        raise RejectedInput(f"Constraints are violated: {details}.")
