"""Spanish labels used in published data. Dashboards filter on these exact strings."""

from typing import NamedTuple

# Placeholders for missing attributes.
UNKNOWN = "Desconocido"
NO_CLUSTER = "Sin cluster"
NO_CAMPAIGN = "No campaña"
NO_FAMILY = "No clasificada"
NO_FORMAT = "Mixto / No dominante"
NOT_AVAILABLE = "No disponible"
NOT_APPLICABLE = "No aplica"

# Behaviour profiles.
SEASONAL = "Estacional/Irregular"
STABLE = "Estable"
GROWING = "Creciente"
MIXED = "Mixto"

# Strategic product classes.
CONSOLIDATED_LEADER = "Líder consolidado"
LEADER_AT_RISK = "Líder en riesgo"
EMERGING = "Emergente"
LAGGING = "Rezagado"

# Supplier dependency and review priority levels.
HIGH = "Alta"
MEDIUM = "Media"
LOW = "Baja"

# Rank changes.
RANK_NEW = "Nuevo en ranking"
RANK_UP = "Sube posiciones"
RANK_DOWN = "Baja posiciones"
RANK_SAME = "Mantiene posición"

# Portfolio entry reasons by selection step, followed by the overrides for the Pareto strategy.
ENTRY_REASONS = {
    1: "Core valor {this_year}",
    2: "Crecimiento YoY",
    3: "Oportunidad forecast {next_year}",
    4: "Producto estable",
    5: "Producto estacional/irregular",
    6: "Producto a revisar",
    7: "Cobertura categoría top",
    8: "Cobertura proveedor top",
    9: "Relleno por valor controlado",
    10: "Relleno por valor ampliado",
    11: "Relleno final relajado",
}
PARETO_ENTRY_REASONS = {
    1: "Core Pareto valor {this_year}",
    6: "Cobertura categoría",
    7: "Cobertura clúster",
    8: "Cobertura proveedor",
    9: "Relleno por valor",
}

# Supplier types.
NATIONAL_MANUFACTURER = "Fabricante nacional"
NATIONAL_DISTRIBUTOR = "Distribuidor nacional"
MEDICAL_SPECIALIST = "Especializado / medical"
INTERNATIONAL_MANUFACTURER = "Fabricante internacional"
INTERNATIONAL_DISTRIBUTOR = "Distribuidor internacional"

# The provider_id of report rows aggregated over all suppliers.
ALL_SUPPLIERS = "ALL"

MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


class Scenario(NamedTuple):
    """An input forecast scenario. ``series`` is its column prefix in wide tables."""

    series: str
    label: str
    name: str
    description: str


# The scenario label for actual sales, and the forecast scenarios in display order.
ACTUAL = "Real"
BASE = Scenario("base", "Forecast base", "Base", "Escenario más probable")
OPTIMISTIC = Scenario(
    "optimistic", "Forecast optimista", "Optimista", "Escenario de mayor crecimiento"
)
PESSIMISTIC = Scenario(
    "pessimistic", "Forecast pesimista", "Pesimista", "Escenario conservador"
)
SCENARIOS = (BASE, OPTIMISTIC, PESSIMISTIC)
