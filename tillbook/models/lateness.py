"""Predict which instalments will be paid late, to target payment reminders.

An instalment's features are the payment history of its payer and contract up to a cutoff date, and
the time from that cutoff to its due date. The model trains on every month before the actual
cutoff, using point-in-time features as of the start of each month.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    floor,
    lit,
    log,
    log1p,
    months_between,
    signum,
    struct,
    when,
)

from tillbook.functions.columns import ColumnOrName
from tillbook.models.linear import fit_classifier, with_probability
from tillbook.operators.joins import Lookup
from tillbook.plans.payments.contracts import days_late
from tillbook.session import run_concurrently
from tillbook.sources.tables import overwrite_table
from tillbook.storage import materialize, temporary_scratch

_ENTITY_KEYS = ("cpf", "id_contrato")
_PAYMENT_STAT_COLUMNS = ("n_payments", "n_late", "delay")
# A CPF of one repeated digit is a placeholder for an unknown payer and has no payment history.
_PLACEHOLDER_CPF_PATTERN = r"^(\d)\1*\z"
# An entity with more payments than this is a hot key and is aggregated across multiple tasks.
_HOT_KEY_PAYMENT_THRESHOLD = 256
# Cap on the number of hot keys. Any key beyond the cap holds under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
FEATURES = (
    "due_week",
    *(
        f"{entity_key}_{feature}"
        for entity_key in _ENTITY_KEYS
        for feature in ("odds", "delay")
    ),
)


def instalments(valid: DataFrame) -> DataFrame:
    """Select valid payments that have a due date, adding ``days_late`` and ``late``."""
    return valid.filter(col("due_date").isNotNull()).select(
        "row_id",
        "run_date",
        *_ENTITY_KEYS,
        "due_date",
        "valor_pago",
        days_late().alias("days_late"),
        (days_late() > 0).alias("late"),
    )


def train(paid: DataFrame, cutoff: date, model_dir: str) -> None:
    """Train on :func:`instalments` received before ``cutoff``; save the model and feature tables."""
    spark = paid.sparkSession
    month_offset = -ceil(months_between(lit(cutoff), "run_date")).cast("int")
    history = paid.filter(col("run_date") < cutoff).withColumn("month", month_offset)

    def save_feature_table(entity_key: str) -> DataFrame:
        features = _entity_features(entity_key, *map(col, _PAYMENT_STAT_COLUMNS))
        feature_table = _aggregate_payment_stats(history, entity_key).select(
            entity_key, "n_payments", *features
        )
        return overwrite_table(feature_table, f"{model_dir}/{entity_key}")

    feature_tables = run_concurrently(
        spark, [partial(save_feature_table, entity_key) for entity_key in _ENTITY_KEYS]
    )
    with temporary_scratch(spark):
        examples = _with_due_week(history, add_months(lit(cutoff), "month"))
        for entity_key, feature_table in zip(_ENTITY_KEYS, feature_tables):
            examples = _with_history_features(
                examples,
                entity_key,
                _hot_key_monthly_features(history, entity_key, feature_table),
            )
        fit_classifier(examples, FEATURES, "late", f"{model_dir}/classifier")


def score(due: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Add the late-payment ``probability``. Requires ``cpf``, ``id_contrato`` and ``due_date``."""
    rows = _with_due_week(due, lit(cutoff))
    for entity_key in _ENTITY_KEYS:
        feature_lookup = Lookup(
            due.sparkSession.read.parquet(f"{model_dir}/{entity_key}").drop(
                "n_payments"
            )
        )
        if not feature_lookup.is_small:
            # A salted join reads its input twice, so materialize to avoid recomputing the lineage.
            rows = materialize(rows, "due")
        rows = feature_lookup.join_to(rows, [entity_key], "left")
    return with_probability(rows, f"{model_dir}/classifier").drop(*FEATURES)


def _has_valid_key(entity_key: str) -> Column:
    return (
        ~col(entity_key).rlike(_PLACEHOLDER_CPF_PATTERN)
        if entity_key == "cpf"
        else col(entity_key).isNotNull()
    )


def _payment_aggregates() -> list[Column]:
    """Return aggregates for payment count, late payment count and total log-scaled delay."""
    log_delay = signum("days_late") * log1p(F.abs("days_late"))
    return [F.sum(value) for value in (lit(1), col("late").cast("int"), log_delay)]


def _aggregate_payment_stats(paid: DataFrame, entity_key: str, *by: str) -> DataFrame:
    """Compute :func:`_payment_aggregates` grouped by entity and any ``by`` columns."""
    stats = (
        paid.filter(_has_valid_key(entity_key))
        .groupBy(entity_key, *by)
        .agg(*_payment_aggregates())
    )
    return stats.toDF(entity_key, *by, *_PAYMENT_STAT_COLUMNS)


def _prior_months_window(*keys: ColumnOrName) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _hot_key_monthly_features(
    known: DataFrame, entity_key: str, feature_table: DataFrame
) -> DataFrame:
    """Precompute hot keys' features (``busy_traits``) as of the start of each month."""
    hot_keys = feature_table.filter(col("n_payments") > _HOT_KEY_PAYMENT_THRESHOLD)
    hot_keys = hot_keys.orderBy(desc("n_payments"), entity_key).limit(_MAX_HOT_KEYS)
    monthly_stats = _aggregate_payment_stats(
        known.join(broadcast(hot_keys), entity_key, "left_semi"), entity_key, "month"
    )
    features = _entity_features(
        entity_key,
        *(
            F.sum(name).over(_prior_months_window(entity_key))
            for name in _PAYMENT_STAT_COLUMNS
        ),
    )
    return materialize(
        monthly_stats.select(
            entity_key, "month", struct(features).alias("busy_traits")
        ),
        "busy",
    )


def _with_history_features(
    rows: DataFrame, entity_key: str, hot_key_features: DataFrame
) -> DataFrame:
    """Add the entity's features as of the start of each row's month, in a single shuffle.

    A window aggregates each entity's prior months. Hot keys use precomputed features and invalid
    keys have none, so rows of both kinds are salted across all tasks to avoid skew.
    """
    needs_window = _has_valid_key(entity_key) & col("busy_traits").isNull()
    rows = rows.join(broadcast(hot_key_features), [entity_key, "month"], "left")
    rows = rows.withColumn(
        "spread", when(needs_window, None).otherwise(F.hash("row_id"))
    )
    prior_months = _prior_months_window(entity_key, "spread")
    running_totals = (
        when(col("spread").isNull(), total.over(prior_months))
        for total in _payment_aggregates()
    )
    rows = rows.withColumns(dict(zip(_PAYMENT_STAT_COLUMNS, running_totals)))
    features = coalesce(
        "busy_traits",
        struct(_entity_features(entity_key, *map(col, _PAYMENT_STAT_COLUMNS))),
    )
    rows = rows.withColumn("traits", features).select("*", "traits.*")
    return rows.drop("traits", "busy_traits", "spread", *_PAYMENT_STAT_COLUMNS)


def _entity_features(
    entity_key: str, n_payments: Column, late: Column, total_delay: Column
) -> list[Column]:
    """Return the log odds of lateness and mean delay, both shrunk towards 0 for small samples."""
    return [
        F.round(log((late + 1) / (n_payments - late + 1)), 1).alias(
            f"{entity_key}_odds"
        ),
        F.round(total_delay / (n_payments + 1), 1).alias(f"{entity_key}_delay"),
    ]


def _with_due_week(rows: DataFrame, cutoff: Column) -> DataFrame:
    return rows.withColumn(
        "due_week", floor(datediff("due_date", cutoff) / 7).cast("string")
    )
