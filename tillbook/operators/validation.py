"""Batch-level checks that reject an entire input, and row-level rules that annotate failures."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    raise_error,
    when,
    zeroifnull,
)

from tillbook.functions.columns import ColumnOrName
from tillbook.operators.joins import broadcast_if_small

# Validation output columns, status values, and the terminator appended to each failure reason.
REASONS = "motivo_validacao"
STATUS = "status_validacao"
VALID, PENDING = "valido", "pendente"
REASON_END = "| "


class RejectedInput(ValueError):
    """Raised when an entire input is rejected; none of its data was written."""


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule: a short name, a user-facing reason and a failure condition."""

    name: str
    reason: str
    broken: Column


def require_rows(df: DataFrame, input_name: str) -> None:
    """Raise :class:`RejectedInput` if the input has no data rows."""
    if df.isEmpty():
        raise RejectedInput(f"{input_name} is empty.")


def missing_columns(present: Iterable[str], required: Iterable[str]) -> list[str]:
    """Return the sorted names of the missing required columns. Matching is case-sensitive."""
    return sorted(set(required) - set(present))


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise :class:`RejectedInput` listing the missing required columns, if any."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise RejectedInput(f"{input_name} lacks the columns {', '.join(missing)}.")


def require_parsed(parsed: Column, source_col: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``source_col`` value could not be parsed."""
    parse_error = raise_error(
        concat(lit(f"Unreadable {source_col}: "), col(source_col))
    )
    return when(col(source_col).isNotNull(), coalesce(parsed, parse_error))


@contextmanager
def rejecting_unreadable() -> Iterator[None]:
    """Re-raise a :func:`require_parsed` failure in the block as :class:`RejectedInput`."""
    try:
        yield
    except PySparkException as exc:
        if exc.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise RejectedInput(exc.getMessageParameters()["errorMessage"]) from exc


def flag_duplicates(
    df: DataFrame, keys: Sequence[ColumnOrName], id_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if a row with a lower ``id_col`` has the same keys (null-safe).

    An aggregate finds each key's first row, so no task receives all duplicates of a key. The
    first rows are joined back on the unique ``id_col`` as a bitmap with one bit per id. A bitmap
    of 100 million contiguous ids can still be broadcast, which avoids shuffling the input rows.
    """
    word_index = expr(f"shiftright({id_col}, 6)")
    bit_mask = expr(f"shiftleft(1L, int({id_col} & 63))")
    bitmap_df = (
        df.groupBy(*keys)
        .agg(F.min(id_col).alias(id_col))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_firsts"))
    )
    joined_df = df.join(
        broadcast_if_small(bitmap_df), word_index == col("_word"), "left"
    )
    is_duplicate = zeroifnull("_firsts").bitwiseAND(bit_mask) == 0
    return joined_df.withColumn(flag_col, is_duplicate).drop("_word", "_firsts")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the reasons for all failed rules, in rule order, and a status. No rows are dropped.

    A rule whose condition evaluates to null passes.
    """
    reasons = concat(
        *(when(r.broken, r.reason + REASON_END).otherwise("") for r in rules)
    )
    status = when(col(REASONS) == "", VALID).otherwise(PENDING)
    return df.withColumn(REASONS, reasons).withColumn(STATUS, status)


def validation_summary(validated_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return total, valid and pending row counts."""
    return validated_df.groupBy(*by).agg(
        count("*").alias("total"),
        count_if(col(STATUS) == VALID).alias("valid"),
        count_if(col(STATUS) == PENDING).alias("pending"),
    )
