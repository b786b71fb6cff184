"""ISO date parsing and calendar month helpers, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    lpad,
    substring,
    timestamp_add,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column

_ISO_DATE_PREFIX = r"^(?!0000)\d\d\d\d-\d\d-\d\d"
_ISO_DATE = _ISO_DATE_PREFIX + r"\z"
_ISO_TIMESTAMP = _ISO_DATE_PREFIX + r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)?\z"


def parse_timestamp(text: ColumnOrName, whole_seconds: bool = False) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss[.fraction]``.

    Returns a ``timestamp_ntz``, or null for invalid dates and any other format. A plain cast
    would also accept ``2026-10`` or a time zone suffix.
    """
    text = as_column(text)
    timestamp_str = substring(text, 1, 19) if whole_seconds else text
    return when(text.rlike(_ISO_TIMESTAMP), timestamp_str.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def normalize_to_iso(text: ColumnOrName, pattern: str | None) -> Column:
    """Convert strings matching a Spark datetime pattern such as ``dd/MM/yyyy`` to ISO format.

    Non-matching strings are returned unchanged.
    """
    text = as_column(text)
    if pattern is None:
        return text
    # Parse as UTC to avoid daylight saving gaps in the session time zone.
    timestamp = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{pattern} X"))
    return coalesce(to_utc_ntz(timestamp).cast("string"), text)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), start_of_day(date(1970, 1, 1))
    )


def month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a year and month as ``YYYY-MM``, returning null if either is null."""
    return concat(
        lpad(as_column(year).cast("string"), 4, "0"),
        lit("-"),
        lpad(as_column(month).cast("string"), 2, "0"),
    )


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return as_column(year) * 12 + as_column(month) - 1


def month_index_from_date(date_col: ColumnOrName) -> Column:
    """Return the :func:`month_index` of a date or ``timestamp_ntz``."""
    return month_index(F.year(date_col), F.month(date_col))


def month_index_label(index: ColumnOrName) -> Column:
    """Format a :func:`month_index` as ``YYYY-MM``."""
    index = as_column(index)
    return month_label(floor(index / 12), index % 12 + 1)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")
