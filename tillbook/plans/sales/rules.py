"""Business rule constants for sales, used by all plans as overridable defaults."""

from dataclasses import dataclass
from datetime import date, timedelta

# Maps known city misspellings to their canonical names.
CITY_CORRECTIONS = {
    "Belo Horisonte": "Belo Horizonte",
    "BH": "Belo Horizonte",
    "Brasilia": "Brasília",
    "Rio de Janero": "Rio de Janeiro",
    "Rio de Janeiro/RJ": "Rio de Janeiro",
    "SP - São Paulo": "São Paulo",
    "Sao Paolo": "São Paulo",
    "Sâo Paulo": "São Paulo",
}

# Quantities at or above this threshold are treated as data entry errors.
OUTLIER_QUANTITY = 100

# Online sales channels.
ONLINE_CHANNELS = ("Ecomm mono", "Ecomm multi")

# Standard feedback phrases that count as complaints.
NEGATIVE_FEEDBACK = (
    "Suporte não responde.",
    "A entrega atrasou muito.",
    "O produto veio quebrado.",
)

# The years compared for annual growth, and the months forecast from them.
BASE_YEAR, CURRENT_YEAR = 2024, 2025
FORECAST_MONTHS = (7, 8, 9, 10, 11, 12)

# Sales start date and inclusive target month range for the twelve-month ranking.
RECENT_SALES_FROM = date(2025, 6, 30)
RECENT_TARGET_MONTHS = ((2025, 7), (2026, 6))

# Number of states included in the rankings.
RANKED_STATES = 10


@dataclass(frozen=True)
class ReportPeriod:
    """Date ranges covered by the published reports."""

    base_year: int = BASE_YEAR
    current_year: int = CURRENT_YEAR
    forecast_months: tuple[int, ...] = FORECAST_MONTHS
    recent_sales_from: date = RECENT_SALES_FROM
    recent_target_months: tuple[tuple[int, int], tuple[int, int]] = RECENT_TARGET_MONTHS
    recent_sales_before: date | None = None

    @classmethod
    def closing(cls, year: int, month: int) -> "ReportPeriod":
        """Build the reporting period for a month-end close, excluding later sales.

        The class defaults match the June 2026 close, but with no end date for recent sales.
        """
        next_year = year + month // 12
        next_month = month % 12 + 1
        return cls(
            base_year=next_year - 2,
            current_year=next_year - 1,
            forecast_months=tuple(range(next_month, 13)),
            recent_sales_from=date(next_year - 1, next_month, 1) - timedelta(days=1),
            recent_target_months=((next_year - 1, next_month), (year, month)),
            recent_sales_before=date(next_year, next_month, 1),
        )


DEFAULT_PERIOD = ReportPeriod()
