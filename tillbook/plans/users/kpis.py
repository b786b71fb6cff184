"""The four audience KPIs and their campaign audience lists.

KPIs are computed from user attributes, derived either from the four user tables or directly
from nested records. Percentages range from 0 to 100 and are null, not 0, when no users
match.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, nullifzero, when

from tillbook.functions.numbers import safe_divide, round_half_up
from tillbook.functions.text import contains_any
from tillbook.plans.users.flatten import UserTables, join_tables

# Maps KPI columns to their names in the indicadores table.
INDICATOR_NAMES = {
    "pct_premium_leaders": "percentual_usuarios_lideranca_cartao_premium",
    "leader_age": "idade_media_usuarios_lideranca",
    "pct_same_city": "percentual_usuarios_mesmo_cidade_empresa",
    "pct_young_premium": "percentual_usuarios_jovens_cartao_premium",
}
AUDIENCES = ("premium_leader", "young_premium", "same_city")
ATTRIBUTES = (*AUDIENCES, "age_as_leader")
# Source fields for the attributes, in the parameter order of ``AudienceCriteria.traits``.
ATTRIBUTE_FIELDS = (
    "age",
    "company.title",
    "bank.cardType",
    "address.city",
    "company.address.city",
)


@dataclass(frozen=True)
class AudienceCriteria:
    """Criteria for classifying users as leaders, premium customers or young users."""

    leader_words: tuple[str, ...] = ("Manager", "Chief")
    premium_card: str = "American Express"
    young_below: int = 35

    def traits(
        self, age: str, title: str, card: str, home_city: str, work_city: str
    ) -> dict[str, Column]:
        """Build the :data:`ATTRIBUTES` expressions from the given source columns."""
        is_leader = contains_any(title, self.leader_words)
        is_premium = col(card) == self.premium_card
        return {
            "premium_leader": is_premium & is_leader,
            "young_premium": is_premium & (col(age) < self.young_below),
            "same_city": col(home_city) == col(work_city),
            "age_as_leader": when(is_leader, col(age)),
        }


DEFAULT_AUDIENCE = AudienceCriteria()


def attributes_from_records(
    records: DataFrame, audience: AudienceCriteria = DEFAULT_AUDIENCE
) -> DataFrame:
    """Add the attribute columns to nested records."""
    return records.withColumns(audience.traits(*ATTRIBUTE_FIELDS))


def attributes_from_tables(
    tables: UserTables, audience: AudienceCriteria = DEFAULT_AUDIENCE
) -> DataFrame:
    """Join the four user tables and add the attribute columns."""
    attributes = audience.traits(
        "age", "company_title", "card_type", "city", "company_city"
    )
    return join_tables(tables).withColumns(attributes)


def aggregate_attributes(
    users: DataFrame, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Aggregate the counts and sums used by the KPIs. A ``weight`` value of -1 retracts a user."""
    row_weight = col(weight) if weight else lit(1)
    age = col("age_as_leader")
    return users.groupBy(*keys).agg(
        F.sum(row_weight).alias("n_users"),
        *(F.sum(when(col(name), row_weight)).alias(f"n_{name}") for name in AUDIENCES),
        F.sum(when(age.isNotNull(), row_weight)).alias("n_leader_ages"),
        F.sum(age.cast("long") * row_weight).alias("leader_years"),
    )


def compute_indicators(counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the four unrounded KPI columns from the output of :func:`aggregate_attributes`."""

    def percentage(count_col: str) -> Column:
        return safe_divide(100 * nullifzero(count_col), "n_users")

    return counts.select(
        *extra_cols,
        percentage("n_premium_leader").alias("pct_premium_leaders"),
        safe_divide("leader_years", "n_leader_ages").alias("leader_age"),
        percentage("n_same_city").alias("pct_same_city"),
        percentage("n_young_premium").alias("pct_young_premium"),
    )


def indicator_rows(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the KPIs into four ``indicadores`` rows per group, rounded to 2 decimal places."""
    kpi_cols = (
        round_half_up(column, 2).alias(name) for column, name in INDICATOR_NAMES.items()
    )
    wide = compute_indicators(counts, *keys).select(*keys, *kpi_cols)
    return wide.unpivot(list(keys), None, "nm_indicador", "vlr_indicador")


def kpi_table(
    tables: UserTables,
    keys: Sequence[str] = (),
    audience: AudienceCriteria = DEFAULT_AUDIENCE,
) -> DataFrame:
    """Build ``indicadores`` in one pass over the user tables, optionally grouped by ``keys``."""
    return indicator_rows(
        aggregate_attributes(attributes_from_tables(tables, audience), keys), keys
    )


def _single_indicator(
    tables: UserTables, audience: AudienceCriteria, column: str
) -> DataFrame:
    wide = compute_indicators(
        aggregate_attributes(attributes_from_tables(tables, audience))
    )
    name = lit(INDICATOR_NAMES[column])
    return wide.select(
        name.alias("nm_indicador"), round_half_up(column, 2).alias("vlr_indicador")
    )


def kpi_premium_leaders(
    tables: UserTables, audience: AudienceCriteria = DEFAULT_AUDIENCE
) -> DataFrame:
    """Compute the percentage of all users who are leaders with the premium card."""
    return _single_indicator(tables, audience, "pct_premium_leaders")


def kpi_leader_age(
    tables: UserTables, audience: AudienceCriteria = DEFAULT_AUDIENCE
) -> DataFrame:
    """Compute the mean age of leaders, ignoring null ages."""
    return _single_indicator(tables, audience, "leader_age")


def kpi_same_city(
    tables: UserTables, audience: AudienceCriteria = DEFAULT_AUDIENCE
) -> DataFrame:
    """Compute the percentage of all users living in their employer's city, matched by name only."""
    return _single_indicator(tables, audience, "pct_same_city")


def kpi_young_premium(
    tables: UserTables, audience: AudienceCriteria = DEFAULT_AUDIENCE
) -> DataFrame:
    """Compute the percentage of all users who are young and have the premium card."""
    return _single_indicator(tables, audience, "pct_young_premium")


def kpis_by_segment(
    records: DataFrame, audience: AudienceCriteria = DEFAULT_AUDIENCE
) -> DataFrame:
    """Compute unrounded KPIs by home country, home state and department."""
    keys = ["address.country", "address.state", "company.department"]
    counts = aggregate_attributes(attributes_from_records(records, audience), keys)
    return compute_indicators(counts, "country", "state", "department", "n_users")


def campaign_audiences(
    records: DataFrame, audience: AudienceCriteria = DEFAULT_AUDIENCE
) -> DataFrame:
    """Return one row per user and matching audience, with the user's email and city."""
    memberships = array(*(when(col(name), name) for name in AUDIENCES))
    return (
        attributes_from_records(records, audience)
        .select(explode(memberships).alias("audience"), "id", "email", "address.city")
        .filter(col("audience").isNotNull())
    )
