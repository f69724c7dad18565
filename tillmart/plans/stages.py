"""The eight pipeline stages that build the star schema.

Each stage validates its inputs, writes its outputs and a summary, and returns its main output as
written. Rerunning a stage overwrites its previous outputs.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillmart.concurrency import run_concurrently
from tillmart.errors import ValidationError
from tillmart.functions.sql import literal, named_struct, inline_structs
from tillmart.labels import ACTUAL, SCENARIOS
from tillmart.operators import calendar, dimensions, fact, metrics, preparation
from tillmart.operators.preparation import FORECAST_KEY, HISTORY_KEY
from tillmart.quality import summaries
from tillmart.quality.keys import (
    N_EXAMPLES,
    format_duplicates_message,
    get_duplicate_examples,
    require_unique,
)
from tillmart.quality.star import require_single_price
from tillmart.selection.audit import selection_summary
from tillmart.selection.strategies import BalancedSelection, Selection
from tillmart.settings import Settings
from tillmart.sources import schemas
from tillmart.sources.formats import require_format
from tillmart.sources.raw import Sources
from tillmart.sources.schemas import require_columns
from tillmart.sources.scratch import checkpoint, stash
from tillmart.sources.workspace import Workspace

log = logging.getLogger(__name__)


def prepare_sources(
    sources: Sources,
    workspace: Workspace,
    settings: Settings,
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Stage 1: clean, date-shift and align history and forecasts. Returns the summary.

    Duplicate product-date keys are deduplicated and reported, or raise an error if ``strict``.
    """
    require_format(file_format)
    sources.require(schemas.CORE_SOURCES)
    period = settings.period
    catalog_df = stash(preparation.catalog_universe(sources.catalog))
    valid_ids_df = catalog_df.select("product_id")
    history_df = preparation.settle_history(
        preparation.clean_history_records(sources.history, period)
    )
    forecast_df = preparation.deduplicate_and_pivot_scenarios(
        preparation.forecast_reports(sources.forecasts, period)
    )
    excluded_df = preparation.excluded_products(
        sources.history, sources.forecasts, valid_ids_df, period
    )
    *deduped_dfs, excluded_df = run_concurrently(
        workspace.spark,
        *(partial(stash, df) for df in (history_df, forecast_df, excluded_df)),
    )
    history_df, forecast_df = preparation.drop_excluded_products(
        deduped_dfs, valid_ids_df, excluded_df
    )

    duplicates_df = checkpoint(
        get_duplicate_examples(stash(_find_duplicate_keys(history_df, forecast_df)))
    )
    if message := format_duplicates_message(duplicates_df, "The daily input"):
        if strict:
            raise ValidationError(message)
        log.warning(message)

    with workspace.stage("prepare_sources") as outputs:
        outputs.write_all(
            ("history", preparation.finalize_history(history_df), file_format),
            ("forecast", preparation.combine_scenarios(forecast_df), file_format),
            ("valid_ids", valid_ids_df, "csv"),
            ("excluded_ids", excluded_df, "csv"),
            ("repeated_keys", duplicates_df, "csv"),
            # Downstream stages read this snapshot, so a newer catalog cannot affect a restart.
            ("catalog", catalog_df, "parquet"),
        )
        summary_df = summaries.source_summary(
            outputs["history"],
            outputs["forecast"],
            outputs["valid_ids"],
            outputs["excluded_ids"],
            period,
        )
        return outputs.write("summary", summary_df, "csv")


def select_portfolio(
    history_df: DataFrame,
    forecast_df: DataFrame,
    catalog_df: DataFrame,
    workspace: Workspace,
    settings: Settings,
    strategy: type[Selection] = BalancedSelection,
) -> DataFrame:
    """Stage 2: compute product metrics and select the portfolio. Returns the portfolio."""
    _require_daily_columns(history_df, forecast_df, "cluster_id")
    required_columns = [
        "product_id",
        *dimensions.PRODUCT_LABELS,
        "catalog_cluster",
        "catalog_price",
    ]
    require_columns(catalog_df, required_columns, "The catalog")
    products_df = metrics.described_products(history_df, catalog_df, settings)
    metrics_df, thresholds = metrics.compute_metrics_and_thresholds(
        products_df, forecast_df, settings
    )
    selection = strategy(metrics_df, settings, thresholds)
    summary_df = selection_summary(
        selection.selected, metrics_df, selection.rules.target_size
    )
    with workspace.stage("select_portfolio") as outputs:
        outputs.write_all(
            ("portfolio", selection.portfolio, "csv"),
            ("trace", selection.trace, "csv"),
            ("summary", summary_df, "csv"),
            ("product_metrics", metrics_df, "parquet"),
        )
        return outputs["portfolio"]


def weekly_fact(
    history_df: DataFrame,
    forecast_df: DataFrame,
    prices_df: DataFrame,
    workspace: Workspace,
    settings: Settings,
    products_df: DataFrame | None = None,
) -> DataFrame:
    """Stage 3: build the weekly fact for ``products_df`` (default: all products). Returns the fact.

    ``prices_df`` provides ``catalog_price``, the fallback for products with no average price this
    year.
    """
    _require_daily_columns(history_df, forecast_df)
    require_columns(prices_df, ["product_id", "catalog_price"], "The price list")
    require_unique(prices_df, ["product_id"], "The price list")
    units_df = fact.weekly_units(
        _filter_to_products(history_df, products_df),
        _filter_to_products(forecast_df, products_df),
    )
    priced_df = fact.with_unit_price(units_df, prices_df, settings.period)
    with workspace.stage("weekly_fact") as outputs:
        weekly_df = outputs.write("fact", fact.weekly_fact(priced_df))
        run_concurrently(
            workspace.spark,
            lambda: require_unique(
                weekly_df, ["product_id", "year_week_key"], "The weekly fact"
            ),
            lambda: outputs.write("summary", summaries.fact_summary(weekly_df), "csv"),
        )
        return weekly_df


def dim_calendar(
    weekly_df: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Stage 4: build the calendar for the weeks in the weekly fact. Returns the dimension."""
    require_columns(weekly_df, fact.WEEK_COLUMNS, "The weekly fact")
    with workspace.stage("dim_calendar") as outputs:
        dim_df = outputs.write(
            "calendar", calendar.dim_calendar(weekly_df, settings.campaigns)
        )
        outputs.write(
            "summary", summaries.calendar_summary(dim_df, settings.campaigns), "csv"
        )
        return dim_df


def dim_product(
    catalog_df: DataFrame,
    metrics_df: DataFrame,
    workspace: Workspace,
    products_df: DataFrame | None = None,
) -> DataFrame:
    """Stage 5: build the product dimension with category and supplier surrogate keys.

    Covers ``products_df`` if given, otherwise all products. Returns the product dimension.
    """
    require_columns(
        metrics_df, ["product_id", "cluster_final", "profile"], "The product metrics"
    )
    required_columns = [
        "product_id",
        *dimensions.PRODUCT_LABELS,
        "ean13",
        "pack_size",
        "uom",
    ]
    require_columns(catalog_df, required_columns, "The catalog")
    filtered_catalog_df = _filter_to_products(catalog_df, products_df)
    keys_df = dimensions.surrogate_keys(filtered_catalog_df)
    keyed_products_df = dimensions.keyed_products(filtered_catalog_df, keys_df)
    with workspace.stage("dim_product") as outputs:
        outputs.write_all(
            ("products", dimensions.dim_product(keyed_products_df, metrics_df), "csv"),
            ("categories", dimensions.category_keys(keys_df), "csv"),
            ("suppliers", dimensions.supplier_keys(keys_df), "csv"),
        )
        summary_df = summaries.dimension_key_summary(
            outputs["products"], outputs["categories"], outputs["suppliers"]
        )
        _require_no_violations(
            outputs.write("summary", summary_df, "csv"), "n_repeated_products"
        )
        return outputs["products"]


def dim_supplier(
    suppliers_df: DataFrame,
    directory_df: DataFrame,
    workspace: Workspace,
    settings: Settings,
) -> DataFrame:
    """Stage 6: add tax id, location, type and delivery terms. Returns the dimension."""
    require_columns(
        suppliers_df, ["provider_id", "supplier"], "The base supplier dimension"
    )
    enriched_df = dimensions.enrich_suppliers(
        suppliers_df, directory_df, settings.home_country
    )
    with workspace.stage("dim_supplier") as outputs:
        dim_df = outputs.write(
            "suppliers", dimensions.dim_supplier(enriched_df, settings.supply_terms)
        )
        outputs.write("summary", summaries.supplier_summary(dim_df), "csv")
        return dim_df


def dim_category(
    categories_df: DataFrame, attributes_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Stage 7: add family, format and display order. Returns the dimension."""
    require_columns(
        categories_df, ["category_id", "category"], "The base category dimension"
    )
    enriched_df = checkpoint(dimensions.enrich_categories(categories_df, attributes_df))
    missing_order_df = enriched_df.filter("placed_last").select(
        "category_id", "category", "display_order"
    )
    if examples := [row.category for row in missing_order_df.take(N_EXAMPLES)]:
        log.warning(
            "Categories without a display order are placed last, such as %s", examples
        )
    with workspace.stage("dim_category") as outputs:
        outputs.write_all(
            ("categories", dimensions.dim_category(enriched_df), "parquet"),
            ("placed_last", missing_order_df, "csv"),
        )
        outputs.write(
            "summary", summaries.category_summary(outputs["categories"]), "csv"
        )
        return outputs["categories"]


def final_fact(
    weekly_df: DataFrame,
    products_df: DataFrame,
    categories_df: DataFrame,
    suppliers_df: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Stage 8: add dimension keys to the fact and prices to the products. Returns the fact."""
    required_columns = [
        "product_id",
        "year_week_key",
        "unit_price",
        *schemas.FACT_MEASURES,
    ]
    require_columns(weekly_df, required_columns, "The weekly fact")
    require_columns(products_df, dimensions.PRODUCT_COLUMNS, "The product dimension")
    prices_df, *_ = run_concurrently(
        workspace.spark,
        lambda: checkpoint(fact.summarize_fact_prices(weekly_df)),
        lambda: require_unique(products_df, ["product_id"], "The product dimension"),
        lambda: require_unique(
            categories_df, ["category_id"], "The category dimension"
        ),
        lambda: require_unique(suppliers_df, ["provider_id"], "The supplier dimension"),
    )
    require_single_price(prices_df)

    with workspace.stage("final_fact") as outputs:
        outputs.write_all(
            ("fact", fact.final_fact(weekly_df, products_df), "parquet"),
            ("products", fact.priced_products(products_df, prices_df), "parquet"),
        )
        summary_df = summaries.model_summary(
            outputs["fact"], outputs["products"], categories_df, suppliers_df
        )
        _require_no_violations(
            outputs.write("summary", summary_df, "csv"),
            "n_repeated_fact_keys",
            "n_fact_rows_without_category",
            "n_fact_rows_without_supplier",
        )
        return outputs["fact"]


def _require_no_violations(summary_df: DataFrame, *violation_columns: str) -> None:
    """Raise if any of the ``violation_columns`` is nonzero in a single-row summary."""
    counts = summary_df.first()
    if violations := [
        f"{column}={counts[column]}" for column in violation_columns if counts[column]
    ]:
        raise ValidationError(f"The stage's output has {', '.join(violations)}")


def _require_daily_columns(
    history_df: DataFrame, forecast_df: DataFrame, *extra_history_columns: str
) -> None:
    require_columns(
        history_df,
        [*HISTORY_KEY, "units", "price", *extra_history_columns],
        "The prepared history",
    )
    require_columns(
        forecast_df, [*FORECAST_KEY, *fact.FORECAST_UNITS], "The combined forecast"
    )


def _filter_to_products(df: DataFrame, products_df: DataFrame | None) -> DataFrame:
    return (
        df if products_df is None else df.join(products_df, "product_id", "left_semi")
    )


def _find_duplicate_keys(
    deduped_history_df: DataFrame, deduped_forecast_df: DataFrame
) -> DataFrame:
    unpivot_expr = inline_structs(
        named_struct(
            scenario=literal(scenario.label), n_rows=f"{scenario.series}_reports"
        )
        for scenario in SCENARIOS
    )
    actuals_df = deduped_history_df.selectExpr(
        "product_id",
        "sale_date AS report_date",
        f"{literal(ACTUAL)} AS scenario",
        "n_reports AS n_rows",
    )
    # Few days have duplicates, so filter to those before unpivoting the scenarios.
    has_duplicates = " OR ".join(
        f"{scenario.series}_reports > 1" for scenario in SCENARIOS
    )
    forecasts_df = deduped_forecast_df.filter(has_duplicates).selectExpr(
        *FORECAST_KEY, unpivot_expr
    )
    return actuals_df.union(forecasts_df).filter("n_rows > 1")
