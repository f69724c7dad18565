"""Reports comparing next year's forecast scenarios with this year's actuals."""

from pyspark.sql import DataFrame

from tillmart.analysis.comparisons import with_prior_year
from tillmart.analysis.reports import with_all_suppliers_rollup
from tillmart.analysis.scenarios import MEASURES, next_year
from tillmart.functions.arithmetic import (
    round_for_comparison,
    money_growth,
    safe_divide,
    scaled_to_units,
    sum_money,
    sum_scaled_units,
    sum_units,
    units_growth,
)
from tillmart.functions.sql import (
    with_columns,
    case_when,
    literal,
    named_struct,
    inline_structs,
    aggregate_by,
)
from tillmart.labels import SCENARIOS
from tillmart.operators.dimensions import unpivot_dimensions_expr
from tillmart.settings import ClassRules, Period

_PRODUCT_COLUMNS = [
    *"""
    product_id scenario units_ny value_ny units_adjusted_ny value_adjusted_ny
    units_ty value_ty units_adjusted_ty value_adjusted_ty
    units_growth_ny value_growth_ny value_per_unit_ny
    """.split(),
    "value_rank AS rank_ny",
    "value_share AS share_ny",
    "cumulative_share AS cumulative_share_ny",
    "high_potential",
]


def outlook(totals: DataFrame, period: Period, rules: ClassRules) -> DataFrame:
    """Return each product's next-year totals with this year's full-year actuals and growth."""
    column_mapping = {}
    for measure in MEASURES:
        base_name = measure.removeprefix("sales_")
        column_mapping |= {
            measure: f"{base_name}_ny",
            f"{measure}_prior": f"{base_name}_ty",
        }
    yoy_df = with_prior_year(totals, ["product_id"], MEASURES, period).filter(
        next_year(period)
    )
    growth = money_growth("value_ny", "value_ty")
    is_high_potential = (
        f"{round_for_comparison(growth)} >= {literal(rules.high_potential_from)}"
    )
    return with_columns(
        yoy_df.withColumnsRenamed(column_mapping),
        units_growth_ny=units_growth("units_ny", "units_ty"),
        value_growth_ny=growth,
        value_per_unit_ny=safe_divide("value_ny", "units_ny"),
        high_potential=f"coalesce({is_high_potential}, false)",
    )


def forecast_product(
    ranked_totals: DataFrame, period: Period, rules: ClassRules
) -> DataFrame:
    """Return the ``outlook`` for each product and scenario, with its rank and value shares."""
    return outlook(ranked_totals, period, rules).selectExpr(*_PRODUCT_COLUMNS)


def top_forecast_products(
    outlook_df: DataFrame, product_labels: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per scenario by forecast value, including ties at the cutoff.

    Each task keeps only its local top ``k`` before the shuffle, so the full catalog is not ranked.
    """
    rank_expr = "rank() OVER (PARTITION BY scenario ORDER BY value_ny DESC)"
    top_k_df = with_columns(outlook_df, place=rank_expr).filter(f"place <= {k}")
    labelled_df = with_columns(top_k_df, rank_ny="bigint(place)").join(
        product_labels, "product_id"
    )
    return labelled_df.select(
        "scenario",
        "product_id",
        "product_name",
        "category",
        "rank_ny",
        "units_ny",
        "value_ny",
        "value_growth_ny",
    )


def scenario_summary(outlook_df: DataFrame) -> DataFrame:
    """Aggregate ``outlook`` rows by scenario. Only products with a forecast are included."""
    totals = aggregate_by(
        outlook_df,
        ["scenario"],
        total_units_ny=sum_units("units_ny"),
        total_value_ny=sum_money("value_ny"),
        total_units_ty=sum_units("units_ty"),
        total_value_ty=sum_money("value_ty"),
        total_units_growth=units_growth(sum_units("units_ny"), sum_units("units_ty")),
        total_value_growth=money_growth(sum_money("value_ny"), sum_money("value_ty")),
        total_value_per_unit=safe_divide(sum_money("value_ny"), sum_units("units_ny")),
        n_high_potential="count_if(high_potential)",
    )
    labels_expr = case_when(
        (
            f"scenario = {literal(scenario.label)}",
            named_struct(
                scenario_name=literal(scenario.name),
                scenario_label=literal(scenario.name.upper()),
                scenario_description=literal(scenario.description),
                scenario_order=order,
            ),
        )
        for order, scenario in enumerate(SCENARIOS, start=1)
    )
    return with_columns(totals, wording=labels_expr).selectExpr(
        "scenario", "wording.*", *totals.columns[1:]
    )


def forecast_kpis(
    matched_totals: DataFrame,
    product_suppliers: DataFrame,
    period: Period,
    rules: ClassRules,
) -> DataFrame:
    """Compute KPIs per scenario and supplier, compared with this year's sales in matching weeks."""
    outlook_df = outlook(matched_totals, period, rules).join(
        product_suppliers, "product_id"
    )
    forecast_value = sum_money("value_ny")
    matched_value = sum_money("matched_value")
    return aggregate_by(
        with_all_suppliers_rollup(outlook_df),
        ["scenario", "provider_id"],
        value_ny=forecast_value,
        units_ny=sum_units("units_ny"),
        matched_value_ty=matched_value,
        value_growth_ny=money_growth(forecast_value, matched_value),
        value_per_unit_ny=safe_divide(forecast_value, sum_units("units_ny")),
        n_high_potential="count_if(high_potential)",
    )


def product_forecast_kpis(
    matched_totals: DataFrame,
    keyed_products: DataFrame,
    period: Period,
    rules: ClassRules,
) -> DataFrame:
    """Compute forecast KPIs per scenario and product. ``high_potential`` uses full-year growth."""
    product_lookup = keyed_products.select("product_id", "product_name", "provider_id")
    outlook_df = outlook(matched_totals, period, rules).join(
        product_lookup, "product_id"
    )
    return outlook_df.selectExpr(
        "scenario",
        *product_lookup.columns,
        "value_ny",
        "units_ny",
        "matched_value AS matched_value_ty",
        f"{money_growth('value_ny', 'matched_value')} AS matched_value_growth",
        "value_per_unit_ny",
        "high_potential",
    )


def forecast_trend(yoy_df: DataFrame, period: Period) -> DataFrame:
    """Aggregate each scenario by week and by month. A week belongs to the month it starts in."""
    weekly_totals = aggregate_by(
        yoy_df.filter(next_year(period)),
        ["scenario", "week_start"],
        unit_steps=sum_scaled_units("units"),
        value_ny=sum_money("sales_value"),
        matched_value_ty=sum_money("sales_value_prior"),
    )
    grains = [
        named_struct(grain="'week'", period_start="week_start"),
        named_struct(grain="'month'", period_start="trunc(week_start, 'month')"),
    ]
    return aggregate_by(
        weekly_totals.selectExpr("*", inline_structs(grains)),
        ["scenario", "grain", "period_start"],
        units_ny=scaled_to_units("sum(unit_steps)"),
        value_ny=sum_money("value_ny"),
        matched_value_ty=sum_money("matched_value_ty"),
    )


def forecast_by_dimension(
    totals: DataFrame, product_labels: DataFrame, period: Period
) -> DataFrame:
    """Aggregate next year's units and value per scenario by category, supplier and product."""
    product_totals = totals.filter(next_year(period)).join(product_labels, "product_id")
    unpivot_expr = unpivot_dimensions_expr(
        category="category", supplier="supplier", product="product_id"
    )
    return aggregate_by(
        product_totals.selectExpr("*", unpivot_expr),
        ["scenario", "dimension", "member"],
        units_ny=sum_units("units"),
        value_ny=sum_money("sales_value"),
    )
