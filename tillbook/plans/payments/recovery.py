"""Suggested corrections for pending rows that fail validation only because of formatting.

Validation stays strict. This module also parses common local formats, so that an operator can
approve those rows instead of re-entering them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lpad, regexp_replace, translate, when

from tillbook.functions.columns import all_of
from tillbook.operators.ranking import first_per_group
from tillbook.operators.validation import REASONS, STATUS, VALID
from tillbook.plans.payments.validation import (
    CPF_DIGITS,
    PAYMENT_KEY,
    valid_payments,
    validate_payments,
)

_DAY_FIRST = r"^ *(\d\d)/(\d\d)/(\d{4}) *\z"
_CURRENCY = r"^ *R\$"
_DECIMAL_COMMA = r"^ *[+-]?(\d+|\d{1,3}(\.\d{3})+),\d\d? *\z"
# A CPF stored as a number in a spreadsheet may have lost up to two leading zeros.
_SHORTENED_CPF = rf"^\d{{{CPF_DIGITS - 2},{CPF_DIGITS - 1}}}\z"


def rewrite_local_formats(raw_df: DataFrame) -> DataFrame:
    """Normalize ``dd/MM/yyyy`` dates, ``R$ 1.204,10`` amounts and unpadded CPFs for validation."""
    amount = regexp_replace("valor_pago", _CURRENCY, "")
    cpf = col("cpf_cliente")
    normalized_amount = when(amount.rlike(_DECIMAL_COMMA), translate(amount, ",.", "."))
    padded_cpf = when(cpf.rlike(_SHORTENED_CPF), lpad(cpf, CPF_DIGITS, "0"))
    return raw_df.withColumns(
        {
            "cpf_cliente": coalesce(padded_cpf, cpf),
            "data_pagamento": regexp_replace("data_pagamento", _DAY_FIRST, "$3-$2-$1"),
            "valor_pago": coalesce(normalized_amount, amount),
        }
    )


def recoverable_payments(raw_df: DataFrame) -> DataFrame:
    """Return pending rows that are valid once normalized, with failure reasons and new values.

    Approving them cannot create duplicates: payments that already have a valid row in any file are
    excluded, and pending rows for the same payment are deduplicated.
    """
    pending_df = (
        validate_payments(raw_df).filter(col(STATUS) != VALID).select("row_id", REASONS)
    )
    recovered_df = valid_payments(rewrite_local_formats(raw_df)).join(
        pending_df.hint("merge"), "row_id"
    )
    valid_keys_df = valid_payments(raw_df).select(
        *(col(k).alias(f"known_{k}") for k in PAYMENT_KEY)
    )
    join_condition = all_of(col(k).eqNullSafe(col(f"known_{k}")) for k in PAYMENT_KEY)
    deduped_df = first_per_group(recovered_df, PAYMENT_KEY, ["run_date", "row_id"])
    return deduped_df.join(
        valid_keys_df.distinct().hint("merge"), join_condition, "left_anti"
    ).select(
        "row_id",
        "run_date",
        REASONS,
        "cpf_cliente",
        "id_contrato",
        "data_pagamento",
        "valor_pago",
    )
