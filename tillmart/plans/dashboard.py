"""Materialize the dashboard's report tables, using only a published star schema."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillmart.analysis import forecasts, reports, suppliers
from tillmart.concurrency import run_concurrently
from tillmart.functions.sql import literal, union_all
from tillmart.plans.analysis import Analysis
from tillmart.settings import Settings
from tillmart.sources.schemas import Star
from tillmart.sources.scratch import stash
from tillmart.sources.workspace import Workspace

# Key columns of each headline report on the four dashboard pages.
HEADLINE_KEYS = {
    "executive_kpis": (),
    "weekly_trend": ("provider_id", "week_start"),
    "product_card": ("product_id",),
    "supplier_card": ("provider_id",),
    "forecast_kpis": ("scenario", "provider_id"),
}
_SINGLE_ROW_KEY = "ALL"


def write_dashboard(
    star: Star, workspace: Workspace, settings: Settings
) -> dict[str, DataFrame]:
    """Write every report to ``<workspace>/dashboard/<report>`` and return the stored tables.

    Existing reports are overwritten. The new ones become visible together once all are written.
    """
    builders = _reports(Analysis.of(star, settings))
    with workspace.stage("dashboard") as writer:

        def write_report(name: str) -> DataFrame:
            return writer.write(name, builders[name]())

        report_dfs = run_concurrently(
            workspace.spark, *(partial(write_report, name) for name in builders)
        )
        return dict(zip(builders, report_dfs, strict=True))


def union_headline_reports(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the headline reports, adding ``report`` and ``row_key`` columns to identify rows."""

    def with_report_keys(name: str, key: tuple[str, ...]) -> DataFrame:
        key_parts = ", ".join(f"string({column})" for column in key) or literal(
            _SINGLE_ROW_KEY
        )
        row_key = f"concat_ws('|', {key_parts}) AS row_key"
        return report_dfs[name].selectExpr(f"{literal(name)} AS report", row_key, "*")

    return union_all(with_report_keys(name, key) for name, key in HEADLINE_KEYS.items())


def _reports(analysis: Analysis) -> dict[str, Callable[[], DataFrame]]:
    period = analysis.period
    classes = analysis.settings.classes
    top_k = analysis.settings.top_k
    # Most reports need only these few rows per product, so materialize the YoY comparison once.
    totals, labels = run_concurrently(
        analysis.spark,
        lambda: stash(analysis.matched_totals),
        lambda: stash(analysis.product_labels),
    )
    outlook = forecasts.outlook(totals, period, classes)
    supplier_ids = analysis.product_suppliers
    return {
        "executive_kpis": lambda: reports.executive_kpis(totals, labels, period),
        "weekly_trend": lambda: reports.weekly_trend(
            analysis.compared_weeks, supplier_ids, period
        ),
        "sales_by_dimension": lambda: reports.sales_by_dimension(
            totals, labels, period
        ),
        "sales_by_class": lambda: reports.sales_by_class(
            analysis.product_classification, supplier_ids
        ),
        "top_suppliers": lambda: reports.top_suppliers(
            totals, labels, analysis.supplier_keys, period, top_k
        ),
        "product_card": lambda: reports.product_card(totals, labels, period),
        "supplier_card": lambda: analysis.assessed_suppliers.selectExpr(
            *suppliers.SCORECARD_COLUMNS
        ),
        "supplier_products": lambda: reports.supplier_products(
            analysis.product_standings, analysis.product_traits, analysis.keyed_products
        ),
        "forecast_kpis": lambda: forecasts.forecast_kpis(
            totals, supplier_ids, period, classes
        ),
        "product_forecast_kpis": lambda: forecasts.product_forecast_kpis(
            totals, analysis.keyed_products, period, classes
        ),
        "forecast_trend": lambda: forecasts.forecast_trend(
            analysis.compared_weeks, period
        ),
        "forecast_by_dimension": lambda: forecasts.forecast_by_dimension(
            totals, labels, period
        ),
        "top_forecast_products": lambda: forecasts.top_forecast_products(
            outlook, labels, top_k
        ),
        "scenario_summary": lambda: forecasts.scenario_summary(outlook),
    }
