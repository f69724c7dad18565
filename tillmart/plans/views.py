"""Dashboard SQL views over the published star schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmart.analysis.details import with_supplier_metrics
from tillmart.analysis.forecasts import scenario_summary
from tillmart.analysis.products import category_benchmark
from tillmart.analysis.rankings import rank_movement
from tillmart.concurrency import run_concurrently
from tillmart.errors import ConfigurationError
from tillmart.functions.arithmetic import sum_money
from tillmart.functions.sql import literal, union_all
from tillmart.plans import definitions
from tillmart.plans.analysis import Analysis
from tillmart.settings import Settings
from tillmart.sources.schemas import PRIMARY_KEYS, PRODUCT_IMAGES, Star
from tillmart.sources.scratch import checkpoint
from tillmart.sources.warehouse import Warehouse

VIEW_NAMESPACE = "sales_analytics"

# Dashboard views, each mapped to the column summed for its control total.
VIEWS = {
    "sales_base": "actual_value",
    "product_ranking": "sales_value",
    "supplier_ranking": "sales_value",
    "product_rank_movement": "sales_value",
    "supplier_rank_movement": "sales_value",
    "product_week_yoy_classified": "sales_value",
    "category_week_yoy": "sales_value",
    "product_classification": "value_ty",
    "product_detail": "sales_value",
    "supplier_detail": "sales_value",
    "forecast_detail": "sales_value",
    "scenario_summary": "total_value_ny",
}

# Annual metrics materialized as tables for the views, so their business logic runs in one place.
SUMMARY_TABLES: dict[str, Callable[[Analysis], DataFrame]] = {
    "product_attributes": lambda analysis: analysis.product_attributes,
    "product_ranks": lambda analysis: analysis.product_ranks,
    "product_records": lambda analysis: analysis.product_records,
    "product_movement": lambda analysis: rank_movement(
        analysis.product_ranking, "product_id", analysis.period
    ),
    "product_supplier_figures": lambda analysis: with_supplier_metrics(
        analysis.product_suppliers,
        analysis.assessed_suppliers,
        analysis.supplier_concentration,
    ),
    "supplier_ranks": lambda analysis: analysis.supplier_ranks,
    "supplier_movement": lambda analysis: rank_movement(
        analysis.supplier_ranking, "provider_id", analysis.period
    ),
    "category_benchmark": lambda analysis: category_benchmark(
        analysis.fact, analysis.keyed_products, analysis.period
    ),
    "forecast_product": lambda analysis: analysis.forecast_products,
    "scenario_totals": lambda analysis: scenario_summary(analysis.forecast_products),
}


def build_summary_tables(star: Star, settings: Settings) -> dict[str, DataFrame]:
    """Build the ``SUMMARY_TABLES``, which are refreshed whenever the star schema is reloaded.

    They let dashboard queries avoid ranking the full catalog, and let single-product queries read
    only that product's rows.
    """
    analysis = Analysis.of(star, settings)
    summary_dfs = run_concurrently(
        analysis.spark, *(partial(build, analysis) for build in SUMMARY_TABLES.values())
    )
    return dict(zip(SUMMARY_TABLES, summary_dfs, strict=True))


def publish_views(
    warehouse: Warehouse,
    images_df: DataFrame,
    settings: Settings,
    namespace: str = VIEW_NAMESPACE,
) -> None:
    """Create or replace the dashboard views and their helper views in a separate namespace.

    These are SQL views over the published tables, so they reflect any reload of the star schema.
    The product images and summary tables they read are published alongside the star schema.
    """
    if namespace.lower() == warehouse.namespace.lower():
        raise ConfigurationError(
            "The views need a namespace apart from the star's tables"
        )
    supporting_tables = {
        PRODUCT_IMAGES.name: images_df,
        **build_summary_tables(warehouse.star(), settings),
    }
    warehouse.publish(warehouse.stage(supporting_tables))
    table_names = [*PRIMARY_KEYS, *supporting_tables]

    def qualify_name(name: str) -> str:
        return f"{warehouse.namespace if name in table_names else namespace}.{name}"

    def create_view(view: str) -> None:
        query = definitions.render_statement(view, settings, qualify_name)
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {qualify_name(view)} AS\n{query}")

    Warehouse(warehouse.spark, namespace, warehouse.folder).create_namespace()
    for layer in definitions.resolve_build_order(VIEWS, given=table_names):
        run_concurrently(
            warehouse.spark, *(partial(create_view, view) for view in layer)
        )


def compute_view_totals(
    spark: SparkSession, namespace: str = VIEW_NAMESPACE
) -> DataFrame:
    """Return the row count and control total of each published view."""

    def compute_totals(view: str) -> DataFrame:
        aggregates = f"count(*) AS n_rows, {sum_money(VIEWS[view])} AS total_value"
        query = (
            f"SELECT {literal(view)} AS view_name, {aggregates} FROM {namespace}.{view}"
        )
        return checkpoint(spark.sql(query))

    return union_all(
        run_concurrently(spark, *(partial(compute_totals, view) for view in VIEWS))
    )
