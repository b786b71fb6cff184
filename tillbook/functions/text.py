"""Text normalisation."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import octet_length, pandas_udf, regexp_replace, trim, when

from tillbook.functions.columns import ColumnOrName, as_column

# Placeholders that source systems use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "null", "None", "NaN")


def marker_to_null(
    text: ColumnOrName, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace exact matches of a missing-value marker with null; padded markers are unchanged."""
    text = as_column(text)
    # The length check short-circuits most values and is far cheaper than the string comparisons.
    max_marker_bytes = max((len(marker.encode()) for marker in markers), default=-1)
    return when((octet_length(text) > max_marker_bytes) | ~text.isin(*markers), text)


def digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def contains_any(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Return true if the text contains any of the substrings, ignoring ASCII case."""
    return as_column(text).rlike(
        "(?i)" + "|".join(rf"\Q{substring}\E" for substring in substrings)
    )


def plain_form(text: ColumnOrName) -> Column:
    """Trim spaces, convert to lowercase and strip accents.

    Spark has no built-in Unicode decomposition, so this uses a pandas UDF. Apply it to distinct
    values rather than to every row of a fact table.
    """

    def normalize_value(value: str) -> str:
        decomposed = unicodedata.normalize("NFD", value.lower())
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )

    @pandas_udf("string")
    def normalize_udf(values: pd.Series) -> pd.Series:
        return values.map(normalize_value, na_action="ignore")

    return normalize_udf(trim(text))
