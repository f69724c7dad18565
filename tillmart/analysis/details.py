"""Denormalized weekly tables, each backing one dashboard page.

Weekly measures are additive. Columns ending in ``_ly``, ``_ty`` and ``_ny``, and all category,
supplier and scenario metrics, are repeated on every weekly row, so aggregate them with ``max``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillmart.analysis.comparisons import with_week_details
from tillmart.analysis.products import ATTRIBUTE_COLUMNS, with_category_benchmark
from tillmart.analysis.scenarios import next_year, this_year
from tillmart.functions.sql import with_columns, literal, aggregate_by
from tillmart.functions.weeks import month_short_name
from tillmart.labels import SCENARIOS
from tillmart.operators.lookups import join_lookup
from tillmart.settings import Period
from tillmart.sources.schemas import FACT_MEASURES
from tillmart.sources.scratch import checkpoint

_CALENDAR_COLUMNS = """
    year_label week_number year_week_key week_label week_start week_end is_partial_week
    is_campaign_week campaign_name campaign_group month_start_name quarter_start_label
""".split()
_CLASS_COLUMNS = """
    product_id product_class class_order class_description
    rank_ty share_ty value_growth_ty base_value_ny value_growth_ny
""".split()
_SUPPLIER_METRIC_COLUMNS = """
    provider_id supplier_units_ty supplier_value_ty supplier_rank supplier_share
    supplier_cumulative_share dependency dependency_order
    priority priority_order priority_reason needs_review
    n_products n_consolidated n_leader_at_risk n_emerging n_lagging n_at_risk
    leader_at_risk_value lagging_value at_risk_value
    leader_at_risk_share lagging_share at_risk_share
""".split()


def sales_base(
    fact: DataFrame, attributes: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Enrich each fact row with product, category, supplier and calendar attributes."""
    measures = fact.selectExpr("product_id", "year_week_key", *FACT_MEASURES)
    enriched_df = measures.join(attributes, "product_id", "left").join(
        broadcast(calendar), "year_week_key", "left"
    )
    return enriched_df.selectExpr(
        *ATTRIBUTE_COLUMNS, *_CALENDAR_COLUMNS, *FACT_MEASURES
    )


def classified_weeks(week_yoy: DataFrame, classification: DataFrame) -> DataFrame:
    """Add each product's class and annual metrics to the weekly year-over-year rows."""
    return _join_lookup(
        week_yoy, classification.selectExpr(*_CLASS_COLUMNS), "product_id"
    )


def product_detail(
    week_yoy: DataFrame, records: DataFrame, images: DataFrame
) -> DataFrame:
    """Enrich weekly rows with the product's annual record, category benchmark and image."""
    products = with_category_benchmark(checkpoint(records), "category_id")
    return _join_lookup(
        week_yoy, _join_lookup(products, images, "product_id"), "product_id"
    )


def supplier_detail(
    week_yoy: DataFrame,
    records: DataFrame,
    supplier_risk: DataFrame,
    concentration: DataFrame,
    period: Period,
) -> DataFrame:
    """Enrich this year's weekly rows with the product's annual record and supplier risk metrics."""
    products = with_supplier_metrics(records, supplier_risk, concentration)
    # Pack the columns into a struct: the join copies wide rows field by field, but a struct whole.
    struct_fields = ", ".join(
        column for column in products.columns if column not in week_yoy.columns
    )
    product_structs = products.selectExpr(
        "product_id", f"struct({struct_fields}) AS product"
    )
    joined_df = week_yoy.filter(this_year(period)).join(
        product_structs, "product_id", "left"
    )
    return joined_df.select(*week_yoy.columns, "product.*")


def with_supplier_metrics(
    products: DataFrame, supplier_risk: DataFrame, concentration: DataFrame
) -> DataFrame:
    """Add supplier risk and concentration metrics to each product.

    The join key can be skewed, since one supplier may account for most products.
    """
    risk_metrics = supplier_risk.selectExpr(*_SUPPLIER_METRIC_COLUMNS)
    suppliers = checkpoint(
        _join_lookup(risk_metrics, concentration.drop("supplier"), "provider_id")
    )
    return join_lookup(products, suppliers, "provider_id")


def forecast_detail(
    week_yoy: DataFrame,
    attributes: DataFrame,
    forecast_products: DataFrame,
    scenario_totals: DataFrame,
    reporting_weeks: DataFrame,
    period: Period,
) -> DataFrame:
    """Enrich next year's weekly rows with month labels and annual product and scenario forecasts.

    Each scenario also gets its own units and value columns, null on other scenarios' rows, so that
    a chart can plot one series per scenario.
    """
    forecast_weeks = with_week_details(
        week_yoy.filter(next_year(period)),
        reporting_weeks,
        own=[],
        prior=["week_start", "week_end"],
    ).selectExpr(*week_yoy.columns, "week_start_prior", "week_end_prior")
    forecast_weeks = with_columns(
        forecast_weeks,
        month_start="trunc(week_start, 'month')",
        month_number="month(week_start)",
        quarter_number="quarter(week_start)",
        year_month_key="left(string(week_start), 7)",
        month_label=f"concat({month_short_name('week_start')}, ' ', string(year_label))",
        quarter_label="concat('T', string(quarter(week_start)))",
        **{
            f"{scenario.series}_{suffix}": f"if(scenario = {literal(scenario.label)}, {column}, NULL)"
            for scenario in SCENARIOS
            for suffix, column in (("units", "units"), ("value", "sales_value"))
        },
    )
    products = _join_lookup(forecast_products, attributes, "product_id")
    # Collect scenarios into a map to join on product_id alone and avoid shuffling the weekly rows.
    struct_fields = ", ".join(
        column for column in products.columns if column not in forecast_weeks.columns
    )
    scenario_map = (
        f"map_from_entries(collect_list(struct(scenario, struct({struct_fields}))))"
    )
    annual_forecasts = aggregate_by(products, ["product_id"], outlooks=scenario_map)
    enriched_df = with_columns(
        forecast_weeks.join(annual_forecasts, "product_id", "left"),
        outlook="try_element_at(outlooks, scenario)",
    ).select(*forecast_weeks.columns, "outlook.*")
    return _join_lookup(enriched_df, broadcast(scenario_totals), "scenario")


def _join_lookup(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join ``lookup_df`` on ``keys``, appending only the columns not already in ``df``."""
    existing_columns = df.columns
    new_columns = [
        column for column in lookup_df.columns if column not in existing_columns
    ]
    return df.join(
        lookup_df.selectExpr(*keys, *new_columns), list(keys), "left"
    ).selectExpr(*existing_columns, *new_columns)
