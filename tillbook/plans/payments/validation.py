"""The six validation rules for payment records.

Input rows contain the payment columns as strings, the ``run_date`` of their source file and a
unique ``row_id`` that increases in file order. Dates are validated against ``run_date`` rather
than the current date, so reruns produce the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    length,
    lit,
    min_by,
    to_date,
    trim,
    when,
    xxhash64,
)

from tillbook.functions.columns import ColumnOrName, all_of
from tillbook.functions.dates import normalize_to_iso, parse_date, parse_timestamp
from tillbook.functions.numbers import parse_number, safe_divide
from tillbook.functions.text import digits
from tillbook.operators.cleaning import nullify_markers
from tillbook.operators.projection import compute_once
from tillbook.operators.ranking import top_per_group
from tillbook.operators.validation import (
    REASONS,
    STATUS,
    Rule,
    apply_rules,
    flag_duplicates,
)
from tillbook.storage import materialize

# Number of digits in a Brazilian taxpayer ID (CPF).
CPF_DIGITS = 11
# Deduplication key within a file. The CPF is compared as entered, without normalization.
DUPLICATE_KEY = ("cpf_cliente", "id_contrato", "data_pagamento")
# Business key of a payment across files. ``cpf`` is ``cpf_cliente`` with non-digits removed.
PAYMENT_KEY = ("cpf", "id_contrato", "data_pagamento")

# Failure reason written to motivo_validacao for each rule.
REASON_TEXTS = {
    "bad_date": "data_pagamento ausente ou invalida",
    "future_date": "data_pagamento no futuro",
    "bad_amount": "valor_pago ausente ou invalido",
    "negative_amount": "valor_pago negativo",
    "duplicate": "pagamento duplicado",
    "bad_cpf": "cpf com formato estranho",
}

_DUPLICATE_FLAG = "_repeat"


def _rule(name: str, violation: Column) -> Rule:
    return Rule(name, REASON_TEXTS[name], violation)


def rule_invalid_date(column: str = "data_pagamento") -> Rule:
    """Flag rows whose parsed date is null."""
    return _rule("bad_date", col(column).isNull())


def rule_future_date(
    column: str = "data_pagamento", run_date_col: str = "run_date"
) -> Rule:
    """Flag payments dated after their file's run date."""
    return _rule("future_date", to_date(column) > col(run_date_col))


def rule_invalid_amount(column: str = "valor_pago") -> Rule:
    """Flag rows whose parsed amount is null."""
    return _rule("bad_amount", col(column).isNull())


def rule_negative_amount(column: str = "valor_pago") -> Rule:
    """Flag negative amounts; zero is valid."""
    return _rule("negative_amount", col(column) < 0)


def rule_duplicate(flag_col: str = _DUPLICATE_FLAG) -> Rule:
    """Flag duplicates of an earlier row in the same file, valid or not; see ``flag_duplicates``."""
    return _rule("duplicate", col(flag_col))


def rule_digit_count(
    column: str = "cpf_cliente", expected_digits: int = CPF_DIGITS
) -> Rule:
    """Flag CPFs that are null or have the wrong number of digits. Check digits are not verified."""
    return _rule("bad_cpf", ~length(digits(column)).eqNullSafe(expected_digits))


def payment_rules() -> list[Rule]:
    """Return all payment rules, in the order their failure reasons are reported."""
    return [
        rule_invalid_date(),
        rule_future_date(),
        rule_invalid_amount(),
        rule_negative_amount(),
        rule_duplicate(),
        rule_digit_count(),
    ]


def _passes_all_rules(*rules: Rule) -> Column:
    return all_of(~rule.broken for rule in rules)


def parse_payments(raw: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse the date and amount. Missing-value markers and unparseable values become null."""
    paid_at = parse_timestamp(normalize_to_iso(trim("data_pagamento"), date_format))
    parsed = compute_once(raw, "data_pagamento", paid_at)
    return nullify_markers(parsed.withColumn("valor_pago", parse_number("valor_pago")))


def validate_payments(
    raw: DataFrame,
    duplicate_key: Sequence[ColumnOrName] = DUPLICATE_KEY,
    extra_rules: Sequence[Rule] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Parse every row and add its validation status and failure reasons.

    ``date_format`` is a Spark datetime pattern accepted for the payment date in addition to ISO.
    """
    parsed = parse_payments(raw, date_format)
    flagged = flag_duplicates(
        parsed, ["run_date", *duplicate_key], "row_id", _DUPLICATE_FLAG
    )
    return apply_rules(flagged, [*payment_rules(), *extra_rules]).drop(_DUPLICATE_FLAG)


def valid_payments(raw: DataFrame) -> DataFrame:
    """Return the rows :func:`validate_payments` marks valid, with ``cpf`` and ``due_date`` added.

    Only the first row per key can be valid, so a single aggregation is enough. This avoids the
    second scan and the join needed to flag every row.
    """
    value_cols = ("valor_pago", "data_vencimento", "due_date")
    return (
        parse_payments(raw)
        .filter(
            _passes_all_rules(
                rule_invalid_date(), rule_future_date(), rule_digit_count()
            )
        )
        .withColumn("due_date", parse_date("data_vencimento"))
        .groupBy("run_date", *DUPLICATE_KEY)
        .agg(
            F.min("row_id").alias("row_id"),
            *(min_by(c, "row_id").alias(c) for c in value_cols)
        )
        .filter(_passes_all_rules(rule_invalid_amount(), rule_negative_amount()))
        .withColumn("cpf", digits("cpf_cliente"))
    )


def daily_summary(raw: DataFrame) -> DataFrame:
    """Count valid rows, pending rows and violations of each rule per run date.

    Every row after the first for a key is a duplicate, so the counts can be aggregated by key
    without flagging individual rows.
    """
    row_rules = [rule for rule in payment_rules() if rule.name != "duplicate"]
    first_is_valid = F.min("row_id").eqNullSafe(
        F.min(when(_passes_all_rules(*row_rules), col("row_id")))
    )
    n_rows = F.count("*")
    n_valid = first_is_valid.cast("long")
    counts = {"total": n_rows, "valid": n_valid, "pending": n_rows - n_valid}
    for rule in payment_rules():
        counts[rule.name] = (
            n_rows - 1 if rule.name == "duplicate" else count_if(rule.broken)
        )
    return (
        parse_payments(raw)
        .groupBy("run_date", *DUPLICATE_KEY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("run_date")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def audit_sample(
    validated: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample stratified by run date and status, with sampling weights."""
    stratum_cols = ["run_date", STATUS]
    population = materialize(
        validated.select("row_id", *stratum_cols, REASONS), "audit"
    )
    row_hash = xxhash64(lit(seed), "row_id")
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = safe_divide("stratum_rows", least("stratum_rows", lit(sample_size)))
    return (
        top_per_group(
            population, stratum_cols, [row_hash, "row_id"], sample_size, "drawn"
        )
        .join(stratum_sizes, stratum_cols)
        .select(*population.columns, "stratum_rows", weight.alias("weight"))
    )
