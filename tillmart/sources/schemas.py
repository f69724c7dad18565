"""Schema definitions for the raw sources and the published star schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillmart.errors import MissingColumnsError
from tillmart.labels import SCENARIOS
from tillmart.settings import Campaign


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` missing from ``df``."""
    existing_columns = set(df.columns)
    _raise_if_missing(
        table_name, [column for column in columns if column not in existing_columns]
    )


def _raise_if_missing(table_name: str, missing: Sequence[str]) -> None:
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns and data types.

    ``optional`` maps columns that may be missing from the input to their default SQL expressions.
    ``aliases`` maps columns to the alternative names accepted in the input.
    """

    name: str
    columns: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns from ``df``, matching names case-insensitively.

        Raises if a required column is missing. Values that cannot be cast become null.
        """
        source_columns = {name.lower(): name for name in df.columns}
        exprs = dict(self.optional)
        for column in self.columns:
            if source_name := source_columns.get(column) or source_columns.get(
                self.aliases.get(column)
            ):
                exprs[column] = f"`{source_name}`"
        _raise_if_missing(
            self.name, [column for column in self.columns if column not in exprs]
        )
        return df.selectExpr(
            *(
                f"try_cast({exprs[column]} AS {data_type}) AS {column}"
                for column, data_type in self.columns.items()
            )
        )


def _columns_of_type(data_type: str, *columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, data_type)


HISTORY = Table(
    "daily_history",
    {
        "product_id": "string",
        "sale_date": "date",
        "cluster_id": "string",
        "sales_quantity": "double",
        "precio_medio": "double",
        "is_outlier": "boolean",
        "loaded_at": "timestamp_ntz",
    },
    optional={"is_outlier": "NULL", "loaded_at": "NULL"},
    aliases={"sale_date": "date"},
)

FORECASTS = {
    scenario: Table(
        f"forecast_{scenario.series}",
        {
            "product_id": "string",
            "forecast_date": "date",
            "cluster_id": "string",
            "y_pred_estacional": "double",
            "loaded_at": "timestamp_ntz",
        },
        optional={"loaded_at": "NULL"},
        aliases={"forecast_date": "date"},
    )
    for scenario in SCENARIOS
}

_CATALOG_DETAILS = {
    **_columns_of_type(
        "string",
        "ean13",
        "marca",
        "proveedor",
        "nombre",
        "categoria",
        "cluster_catalogo",
    ),
    "precio_medio": "double",
    "is_outlier": "boolean",
    **_columns_of_type("string", "pack_size", "uom"),
}

CATALOG = Table(
    "product_catalog",
    {"line_no": "bigint", "product_id": "string", **_CATALOG_DETAILS},
    optional=dict.fromkeys(["line_no", *_CATALOG_DETAILS], "NULL"),
    aliases={"cluster_catalogo": "cluster"},
)

SUPPLIER_DIRECTORY = Table(
    "supplier_directory",
    _columns_of_type(
        "string",
        "provider_name_norm",
        "cif",
        "pais",
        "ccaa",
        "provincia",
        "ciudad",
        "tipo_proveedor",
    ),
)

CATEGORY_ATTRIBUTES = Table(
    "category_attributes",
    {
        "categoria": "string",
        "familia_categoria": "string",
        "orden_categoria": "int",
        "formato_categoria": "string",
    },
)

PRODUCT_IMAGES = Table(
    "product_images", _columns_of_type("string", "product_id", "image_url", "image_alt")
)

PRODUCT_LIST = Table("The product list", {"product_id": "string"})

CAMPAIGN_PERIODS = Table(
    "campaign_periods",
    {
        **_columns_of_type("string", "campaign_name", "campaign_group"),
        **_columns_of_type("int", "campaign_priority", "campaign_year"),
        **_columns_of_type("date", "start_date", "end_date"),
    },
)

DAILY_SOURCES = (HISTORY, *FORECASTS.values())
CORE_SOURCES = (*DAILY_SOURCES, CATALOG)

# The fact table stores units and value for each series, both as reported and scaled to a full week.
SERIES = ("actual", *(scenario.series for scenario in SCENARIOS))
FACT_MEASURES = {
    f"{series}_{measure}{suffix}": data_type
    for suffix in ("", "_adjusted")
    for measure, data_type in (("units", "double"), ("value", "decimal(18,4)"))
    for series in SERIES
}

CATEGORY_DIMENSION = Table(
    "dim_categoria",
    {
        **_columns_of_type("string", "category_id", "category", "category_family"),
        "display_order": "int",
        "category_format": "string",
    },
)

SUPPLIER_DIMENSION = Table(
    "dim_proveedor",
    {
        **_columns_of_type("string", "provider_id", "supplier", "tax_id"),
        **_columns_of_type(
            "string", "country", "region_name", "province", "city", "supplier_type"
        ),
        "lead_time_days_sim": "int",
        "min_order_sim": "decimal(18,2)",
    },
)

PRODUCT_DIMENSION = Table(
    "dim_producto",
    {
        **_columns_of_type("string", "product_id", "category_id", "provider_id"),
        **_columns_of_type("string", "product_name", "brand", "ean13"),
        "pack_size": "double",
        **_columns_of_type("string", "uom", "cluster_final", "profile"),
        "unit_price": "decimal(18,4)",
    },
)

FACT = Table(
    "fact_ventas",
    {
        **_columns_of_type(
            "string", "product_id", "category_id", "provider_id", "year_week_key"
        ),
        "unit_price": "decimal(18,4)",
        **FACT_MEASURES,
    },
)

CALENDAR_NAME = "dim_calendario"


def calendar_dimension(campaigns: Sequence[Campaign]) -> Table:
    """Build the calendar dimension's schema, with one flag column per standard campaign."""
    columns = {
        "year_week_key": "string",
        **_columns_of_type("int", "year_label", "week_number"),
        **_columns_of_type("date", "week_start", "week_end"),
        "week_label": "string",
        "n_days": "int",
        "is_partial_week": "boolean",
        **_columns_of_type("int", "week_start_key", "week_end_key"),
    }
    for boundary in ("start", "end"):
        columns |= {
            f"quarter_{boundary}_num": "int",
            f"quarter_{boundary}_label": "string",
            f"month_{boundary}_num": "int",
            **_columns_of_type(
                "string", f"month_{boundary}_name", f"month_{boundary}_short_name"
            ),
            f"year_month_key_{boundary}": "int",
            f"year_month_label_{boundary}": "string",
            **_columns_of_type(
                "int", f"yearmonth_{boundary}", f"yearmonth_{boundary}_num"
            ),
            f"yearmonth_{boundary}_text": "string",
        }
    columns |= {
        **_columns_of_type("boolean", "crosses_month", "crosses_quarter"),
        **_columns_of_type("boolean", "is_first_week_of_year", "is_last_week_of_year"),
        **_columns_of_type(
            "boolean", *(campaign.flag for campaign in campaigns), "is_campaign_week"
        ),
        **_columns_of_type("string", "campaign_name", "campaign_group"),
        "campaign_priority": "int",
    }
    return Table(CALENDAR_NAME, columns)


# Primary keys of the star schema tables, in load order.
PRIMARY_KEYS = {
    CATEGORY_DIMENSION.name: ["category_id"],
    SUPPLIER_DIMENSION.name: ["provider_id"],
    PRODUCT_DIMENSION.name: ["product_id"],
    CALENDAR_NAME: ["year_week_key"],
    FACT.name: ["product_id", "year_week_key"],
}

# Each entry is (table, foreign key column, referenced table).
FOREIGN_KEYS = (
    (PRODUCT_DIMENSION.name, "category_id", CATEGORY_DIMENSION.name),
    (PRODUCT_DIMENSION.name, "provider_id", SUPPLIER_DIMENSION.name),
    (FACT.name, "category_id", CATEGORY_DIMENSION.name),
    (FACT.name, "provider_id", SUPPLIER_DIMENSION.name),
    (FACT.name, "product_id", PRODUCT_DIMENSION.name),
    (FACT.name, "year_week_key", CALENDAR_NAME),
)


class Star(NamedTuple):
    """DataFrames for the five star schema tables, in load order."""

    categories: DataFrame
    suppliers: DataFrame
    products: DataFrame
    calendar: DataFrame
    fact: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by published table name."""
        return dict(zip(PRIMARY_KEYS, self, strict=True))

    def conformed(self, campaigns: Sequence[Campaign]) -> "Star":
        """Return the tables conformed to their declared schemas."""
        calendar = calendar_dimension(campaigns)
        tables = (
            CATEGORY_DIMENSION,
            SUPPLIER_DIMENSION,
            PRODUCT_DIMENSION,
            calendar,
            FACT,
        )
        return Star(*map(Table.conform, tables, self))
