"""Dashboard report tables for this year's sales.

Growth is always a ratio of sums. A ``matched`` metric includes last year's week only if the product
also has that week this year, so it can be lower than last year's total.
"""

from pyspark.sql import DataFrame

from tillmart.analysis.products import with_category_benchmark
from tillmart.analysis.rankings import rank_by_value
from tillmart.analysis.scenarios import this_year
from tillmart.analysis.suppliers import with_provider_id
from tillmart.functions.arithmetic import (
    money_growth,
    safe_divide,
    scaled_to_units,
    sum_money,
    sum_scaled_units,
    sum_units,
    units_growth,
)
from tillmart.functions.sql import with_columns, literal, aggregate_by
from tillmart.labels import ALL_SUPPLIERS
from tillmart.operators.dimensions import unpivot_dimensions_expr, fill_missing_labels
from tillmart.operators.ordering import top_k_overall, with_rank_stats
from tillmart.settings import Period
from tillmart.sources.scratch import checkpoint

_SCORECARD_COLUMNS = """
    product_id value_ty units_ty matched_value_growth matched_units_growth share_ty rank_ty
    weekly_value_ty weekly_units_ty category_mean_value category_max_value
    value_to_mean value_to_max
""".split()
_LISTED_COLUMNS = """
    product_name category product_class profile value_ty units_ty value_growth_ty
    base_value_ny rank_ty
""".split()


def with_all_suppliers_rollup(df: DataFrame) -> DataFrame:
    """Emit each row twice: with its own ``provider_id`` and with the ``ALL_SUPPLIERS`` key."""
    return with_columns(
        df, provider_id=f"explode(array(provider_id, {literal(ALL_SUPPLIERS)}))"
    )


def executive_kpis(
    matched_df: DataFrame, product_labels_df: DataFrame, period: Period
) -> DataFrame:
    """Return a single row with value, units, growth, the top category and the top product."""
    category_totals_df = aggregate_by(
        matched_df.filter(this_year(period)).join(product_labels_df, "product_id"),
        ["category"],
        value=sum_money("sales_value"),
        unit_steps=sum_scaled_units("units"),
        matched_value=sum_money("matched_value"),
        top_product="min(struct(-sales_value, product_id, product_name, sales_value))",
    )
    overall_df = aggregate_by(
        category_totals_df,
        [],
        value_ty=sum_money("value"),
        units_ty=scaled_to_units("sum(unit_steps)"),
        matched_value_ly=sum_money("matched_value"),
        top_category="min(struct(-value, category, value))",
        top_product="min(top_product)",
    )
    return overall_df.selectExpr(
        "value_ty",
        "units_ty",
        "matched_value_ly",
        f"{money_growth('value_ty', 'matched_value_ly')} AS value_growth_ty",
        "top_category.category AS top_category",
        "top_category.value AS top_category_value",
        "top_product.product_id AS top_product_id",
        "top_product.product_name AS top_product_name",
        "top_product.sales_value AS top_product_value",
    )


def weekly_trend(
    comparison_df: DataFrame, product_suppliers_df: DataFrame, period: Period
) -> DataFrame:
    """Compare weekly value with last year's, unadjusted and adjusted, per supplier and overall."""
    measures_by_alias = {
        "value_ty": "sales_value",
        "value_adjusted_ty": "sales_value_adjusted",
        "matched_value_ly": "sales_value_prior",
        "matched_value_adjusted_ly": "sales_value_adjusted_prior",
    }
    group_keys = ["provider_id", "week_start"]
    supplier_weekly_df = aggregate_by(
        comparison_df.filter(this_year(period)).join(
            product_suppliers_df, "product_id"
        ),
        group_keys,
        **{alias: sum_money(measure) for alias, measure in measures_by_alias.items()},
    )
    return aggregate_by(
        with_all_suppliers_rollup(supplier_weekly_df),
        group_keys,
        **{alias: sum_money(alias) for alias in measures_by_alias},
    )


def sales_by_dimension(
    totals_df: DataFrame, product_labels_df: DataFrame, period: Period
) -> DataFrame:
    """Aggregate units and value by category, by supplier and by brand."""
    products_df = totals_df.filter(this_year(period)).join(
        product_labels_df, "product_id"
    )
    unpivot_expr = unpivot_dimensions_expr(
        category="category", supplier="supplier", brand="brand"
    )
    return aggregate_by(
        products_df.selectExpr("*", unpivot_expr),
        ["dimension", "member"],
        units_ty=sum_units("units"),
        value_ty=sum_money("sales_value"),
    )


def sales_by_class(
    classification_df: DataFrame, product_suppliers_df: DataFrame
) -> DataFrame:
    """Compute product count, value and value share by strategic class, per supplier and overall."""
    class_totals_df = aggregate_by(
        with_all_suppliers_rollup(
            classification_df.join(product_suppliers_df, "product_id")
        ),
        ["provider_id", "product_class", "class_order"],
        n_products="count(*)",
        value_ty=sum_money("value_ty"),
    )
    return with_columns(
        class_totals_df,
        value_share=safe_divide(
            "value_ty", "sum(value_ty) OVER (PARTITION BY provider_id)"
        ),
    )


def top_suppliers(
    totals_df: DataFrame,
    product_labels_df: DataFrame,
    suppliers_df: DataFrame,
    period: Period,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` suppliers by value, breaking ties by name."""
    supplier_totals_df = aggregate_by(
        totals_df.filter(this_year(period)).join(product_labels_df, "product_id"),
        ["supplier"],
        value_ty=sum_money("sales_value"),
    )
    top_k_df = top_k_overall(supplier_totals_df, ["-value_ty", "supplier"], k)
    return with_provider_id(
        top_k_df.selectExpr("supplier", "position AS list_position", "value_ty"),
        suppliers_df,
    )


def product_card(
    matched_df: DataFrame, product_labels_df: DataFrame, period: Period
) -> DataFrame:
    """Compute each sold product's KPIs and benchmark its value against its category."""
    sales_df = matched_df.filter(this_year(period)).join(
        product_labels_df, "product_id"
    )
    metrics_df = with_columns(
        rank_by_value(checkpoint(sales_df.drop("brand", "supplier")), "product_id"),
        value_ty="sales_value",
        units_ty="units",
        matched_value_growth=money_growth("sales_value", "matched_value"),
        matched_units_growth=units_growth("units", "matched_units"),
        share_ty="value_share",
        rank_ty="value_rank",
        weekly_value_ty=safe_divide("sales_value", "n_weeks"),
        weekly_units_ty=safe_divide("units", "n_weeks"),
    )
    return with_category_benchmark(metrics_df, "category").selectExpr(
        *_SCORECARD_COLUMNS
    )


def supplier_products(
    product_metrics_df: DataFrame, profiles_df: DataFrame, keyed_products_df: DataFrame
) -> DataFrame:
    """List all sold products for each supplier, numbered by descending value."""
    products_df = (
        product_metrics_df.filter("value_ty IS NOT NULL")
        .join(keyed_products_df, "product_id")
        .join(profiles_df, "product_id", "left")
    )
    listing_df = fill_missing_labels(products_df, ["profile"]).selectExpr(
        "product_id", "provider_id", *_LISTED_COLUMNS
    )
    ranked_df = with_rank_stats(
        checkpoint(listing_df), ["provider_id"], ["-value_ty", "product_id"]
    )
    return ranked_df.selectExpr(
        "product_id", "provider_id", "position AS list_position", *_LISTED_COLUMNS
    )
