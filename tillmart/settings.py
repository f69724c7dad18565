"""Business parameters for all jobs: reporting years, thresholds and rule tables."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

from tillmart import labels
from tillmart.errors import ConfigurationError


@dataclass(frozen=True)
class Period:
    """The reporting years: actuals for last year and this year, forecasts for next year.

    Source dates lag reporting dates by ``shift_years``; use 0 for sources that are current.
    """

    this_year: int = 2025
    shift_years: int = 1

    @property
    def last_year(self) -> int:
        return self.this_year - 1

    @property
    def next_year(self) -> int:
        return self.this_year + 1


@dataclass(frozen=True)
class ProfileRules:
    """Thresholds for classifying weekly demand as seasonal or stable."""

    week_starts_on: int = (
        1  # First day of the week for volatility metrics: 0 is Monday, 1 Tuesday.
    )
    seasonal_min_weeks: int = 10
    stable_min_weeks: int = 40
    volatile_pct: int = 75
    steady_pct: int = 25


@dataclass(frozen=True)
class SelectionRules:
    """Size limits and thresholds for portfolio selection.

    A ``*_limit`` is the maximum number of products a shortlist may admit; 0 skips the shortlist.
    A ``*_pct`` is a percentile of this year's value over all products.
    """

    target_size: int = 60

    core_limit: int = 16
    growth_limit: int = 8
    forecast_limit: int = 8
    stable_limit: int = 6
    seasonal_limit: int = 6
    review_limit: int = 6

    min_growth: float = 0.10
    min_forecast_growth: float = 0.05
    review_max_growth: float = 0.0
    review_max_forecast_growth: float = 0.02

    low_value_pct: int = 30
    mid_value_pct: int = 40
    stable_value_pct: int = 40
    high_value_pct: int = 90

    min_per_cluster: int = 6
    max_cluster_share: float = 0.5
    eligible_categories: int = 15
    covered_categories: int = 12
    covered_suppliers: int = 6
    dominant_category_cap: int | None = 15

    def __post_init__(self) -> None:
        if self.target_size < 1 or self.min_per_cluster < 1:
            raise ConfigurationError(
                "target_size and min_per_cluster must be at least 1"
            )

    @property
    def value_pcts(self) -> set[int]:
        return {
            self.low_value_pct,
            self.mid_value_pct,
            self.stable_value_pct,
            self.high_value_pct,
        }


@dataclass(frozen=True)
class ClassRules:
    """Thresholds for strategic product classes and high-potential forecasts."""

    leader_share: float = 0.25
    at_risk_below: float = -0.05
    emerging_above: float = 0.0
    high_potential_from: float = 0.15


@dataclass(frozen=True)
class RiskRules:
    """Thresholds for supplier dependency (by relative rank) and priority (by share of value)."""

    high_dependency_share: float = 0.25
    medium_dependency_share: float = 0.50
    slow_lead_time_quantile: float = 0.75
    leaders_at_risk: float = 0.10
    severe_risk: float = 0.70
    high_risk: float = 0.50
    notable_risk: float = 0.30


@dataclass(frozen=True)
class SupplyTerms:
    """Placeholder delivery terms for a supplier type; a type of None is the fallback."""

    supplier_type: str | None
    min_lead_days: int
    max_lead_days: int
    min_orders: Sequence[float]


@dataclass(frozen=True)
class Campaign:
    """A standard campaign, flagged in the calendar as ``is_<key>_week``.

    Each period is an inclusive date range, either ``MM-DD`` (recurring yearly) or ``YYYY-MM-DD``.
    A campaign relative to the last Friday of November sets ``days_after_black_friday`` instead.
    """

    key: str
    name: str
    group: str
    priority: int
    periods: Sequence[Sequence[str]] = ()
    days_after_black_friday: int | None = None

    def __post_init__(self) -> None:
        if not self.periods and self.days_after_black_friday is None:
            raise ConfigurationError(f"The campaign {self.name} has no dates")

    @property
    def flag(self) -> str:
        return f"is_{self.key}_week"


# Lead-time range in days and minimum-order options by supplier type.
SUPPLY_TERMS = (
    SupplyTerms(labels.NATIONAL_MANUFACTURER, 3, 5, (150, 250, 350)),
    SupplyTerms(labels.NATIONAL_DISTRIBUTOR, 4, 6, (200, 300, 500)),
    SupplyTerms(labels.MEDICAL_SPECIALIST, 5, 7, (120, 240, 360)),
    SupplyTerms(labels.INTERNATIONAL_MANUFACTURER, 7, 10, (400, 600, 800)),
    SupplyTerms(labels.INTERNATIONAL_DISTRIBUTOR, 9, 14, (500, 750, 1000)),
    SupplyTerms(None, 4, 7, (200, 300, 500)),
)

# The standard retail campaigns with group, priority and dates, in the calendar's column order.
_PROMOTION = "Promoción comercial"
_SEASON = "Campaña estacional"
_SEASONALITY = "Estacionalidad"
_HOLY_WEEKS = (
    ("2024-03-24", "2024-03-31"),
    ("2025-04-13", "2025-04-20"),
    ("2026-03-29", "2026-04-05"),
)
CAMPAIGNS = (
    Campaign("black_friday", "Black Friday", _PROMOTION, 1, days_after_black_friday=0),
    Campaign("cyber_monday", "Cyber Monday", _PROMOTION, 2, days_after_black_friday=3),
    Campaign("navidad", "Navidad", _SEASON, 3, (("12-15", "12-31"),)),
    Campaign(
        "rebajas_invierno", "Rebajas Invierno", _PROMOTION, 4, (("01-01", "01-15"),)
    ),
    Campaign("rebajas_verano", "Rebajas Verano", _PROMOTION, 5, (("07-01", "07-15"),)),
    Campaign("san_valentin", "San Valentín", _SEASON, 9, (("02-10", "02-14"),)),
    Campaign("vuelta_al_cole", "Vuelta al cole", _SEASON, 8, (("09-01", "09-15"),)),
    Campaign("agosto", "Agosto", _SEASONALITY, 10, (("08-01", "08-31"),)),
    Campaign("prime_day", "Prime Day", _PROMOTION, 6, (("07-08", "07-14"),)),
    Campaign("semana_santa", "Semana Santa", _SEASON, 7, _HOLY_WEEKS),
)


@dataclass(frozen=True)
class Settings:
    """All business parameters of the mart."""

    period: Period = Period()
    profile: ProfileRules = ProfileRules()
    selection: SelectionRules = SelectionRules()
    quota_only_selection: SelectionRules = SelectionRules(
        core_limit=18, review_limit=0, dominant_category_cap=None
    )
    pareto_selection: SelectionRules = SelectionRules(
        core_limit=25,
        forecast_limit=6,
        review_limit=0,
        min_growth=0.0,
        min_forecast_growth=0.10,
        stable_value_pct=50,
        covered_suppliers=8,
        dominant_category_cap=None,
    )
    classes: ClassRules = ClassRules()
    risk: RiskRules = RiskRules()
    home_country: str = "España"
    top_k: int = 10  # Number of top suppliers and top forecast products to list.
    ordinary_weeks_compete: bool = (
        True  # Whether "no campaign" can be a product's top campaign.
    )
    supply_terms: Sequence[SupplyTerms] = SUPPLY_TERMS
    campaigns: Sequence[Campaign] = CAMPAIGNS

    def updated(self, overrides: Mapping[str, Any]) -> "Settings":
        """Return a copy with nested ``overrides``, e.g. ``{"period": {"this_year": 2026}}``."""
        return _apply_overrides(self, overrides)

    @classmethod
    def from_file(cls, path: Path) -> "Settings":
        """Load overrides from a JSON file and apply them to the defaults."""
        try:
            return cls().updated(json.loads(path.read_text(encoding="utf-8")))
        except (OSError, ValueError, TypeError) as exc:
            raise ConfigurationError(
                f"Cannot use the settings in {path}: {exc}"
            ) from exc


DEFAULTS = Settings()

_ROW_TYPES = {"supply_terms": SupplyTerms, "campaigns": Campaign}


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    field_types = {field.name: field.type for field in fields(section)}
    values = {}
    for name, override in dict(overrides).items():
        if name not in field_types:
            raise ConfigurationError(f"{type(section).__name__} has no setting {name}")
        if is_dataclass(field_types[name]):
            values[name] = _apply_overrides(getattr(section, name), override)
        elif name in _ROW_TYPES:
            values[name] = tuple(_ROW_TYPES[name](**row) for row in override)
        elif isinstance(
            override, int | float if field_types[name] is float else field_types[name]
        ):
            values[name] = override
        else:
            raise ConfigurationError(
                f"{override!r} has the wrong type for the setting {name}"
            )
    return replace(section, **values)
