"""Parsing, aggregation and rounding of amounts."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nanvl, rint, try_divide, when

from tillbook.functions.columns import ColumnOrName, as_column

_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_FLOAT_TOLERANCE = 1e-8
_GUARD_DIGITS = 6


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark propagates NaN in sums and sorts it above every number."""
    return nanvl(value, lit(None).cast("double"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent, or return null.

    Leading and trailing spaces are ignored. A plain cast would also accept ``inf``, ``NaN``
    and ``30d``.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def money_sum(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum monetary amounts without floating-point error that depends on row order.

    Whole cents, which doubles add exactly, are summed separately from the fractional cents of
    imputed prices. Sales and their returns therefore cancel to exactly 0 and results are
    reproducible to the cent, with the performance of double sums and no decimal overflow. Like
    ``sum``, this ignores nulls and returns null when there are no non-null values.
    """

    def sum_column(column: Column) -> Column:
        return F.sum(column) if window is None else F.sum(column).over(window)

    cents = as_column(amount) * 100
    whole_cents = rint(cents)
    remainder = cents - whole_cents
    fractional_cents = when(
        F.abs(remainder).between(_FLOAT_TOLERANCE, 1), remainder
    ).otherwise(0.0)
    return (sum_column(whole_cents) + sum_column(fractional_cents)) / 100


def money_mean(amount: ColumnOrName) -> Column:
    """Average the non-null amounts with the same reproducibility as :func:`money_sum`."""
    return safe_divide(money_sum(amount), count(amount))


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two values with ``sum`` semantics: the result is null only if both are null."""
    return coalesce(left + right, left, right)


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning null for a null operand or zero divisor regardless of ANSI mode."""
    return try_divide(numerator, divisor)


def round_half_up(value: ColumnOrName, scale: int) -> Column:
    """Round ties away from zero, including values just short of a tie due to floating-point error."""
    return F.round(F.round(value, scale + _GUARD_DIGITS), scale)
