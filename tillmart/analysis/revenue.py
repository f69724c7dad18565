"""Revenue at actual prices, compared with the fact table's estimate at one price per product."""

from pyspark.sql import DataFrame

from tillmart.functions.arithmetic import (
    MONEY_TOTAL,
    or_zero,
    rounded_quotient,
    sum_money,
    sum_product_units,
    to_money,
    to_scaled_int,
    rounded_value,
)
from tillmart.functions.sql import with_columns, aggregate_by
from tillmart.functions.weeks import week_start
from tillmart.operators.fact import with_unit_price
from tillmart.operators.partitioning import repartition_by_product
from tillmart.settings import Period

_COLUMNS = """
    product_id units_ly units_ty revenue_ly revenue_ty estimated_value_ly estimated_value_ty
    estimate_error_ly estimate_error_ty revenue_change volume_effect price_effect
""".split()


def price_volume_bridge(
    daily_df: DataFrame, catalog_df: DataFrame, period: Period
) -> DataFrame:
    """Split each catalog product's year-over-year revenue change into volume and price effects.

    ``daily_df`` holds deduplicated daily sales. Revenue uses each day's price, falling back to the
    product's unit price when it is null; ``estimate_error`` is the weekly fact's value minus that
    revenue. ``volume_effect`` values the change in units at last year's revenue per unit, and is
    the entire change if either year has zero units. ``price_effect`` is the remainder.
    """
    years_by_suffix = {"ly": period.last_year, "ty": period.this_year}
    annual_aggs = {}
    revenue_exprs = {}
    error_exprs = {}
    for suffix, year in years_by_suffix.items():
        year_filter = f"year(week_start) = {year}"
        annual_aggs[f"units_{suffix}"] = or_zero(
            sum_product_units("units", year_filter)
        )
        annual_aggs[f"charged_{suffix}"] = or_zero(
            f"sum(charged) FILTER (WHERE {year_filter})"
        )
        annual_aggs[f"estimated_value_{suffix}"] = or_zero(
            sum_money("estimated_value", year_filter)
        )
        revenue_exprs[f"revenue_{suffix}"] = _scaled_to_money(
            rounded_quotient(f"charged_{suffix}", "10000")
        )
        error_exprs[f"estimate_error_{suffix}"] = _money_difference(
            f"estimated_value_{suffix}", f"revenue_{suffix}"
        )
    product_totals_df = aggregate_by(
        _aggregate_weekly_revenue(daily_df, catalog_df, period),
        ["product_id"],
        **annual_aggs,
    )

    prior_units = _steps("units_ly")
    units_delta = f"({_steps('units_ty')} - {_steps('units_ly')})"
    comparison_df = with_columns(
        with_columns(product_totals_df, **revenue_exprs),
        **error_exprs,
        revenue_change=_money_difference("revenue_ty", "revenue_ly"),
        at_old_prices=f"{units_delta} * {_money_to_scaled('revenue_ly')}",
    )
    delta_at_prior_price = _scaled_to_money(
        rounded_quotient("at_old_prices", prior_units)
    )
    volume_effect = (
        f"if(units_ly = 0 OR units_ty = 0, revenue_change, {delta_at_prior_price})"
    )
    effects_df = with_columns(comparison_df, volume_effect=volume_effect)
    price_effect = _money_difference("revenue_change", "volume_effect")
    return with_columns(effects_df, price_effect=price_effect).select(_COLUMNS)


def _aggregate_weekly_revenue(
    daily_df: DataFrame, catalog_df: DataFrame, period: Period
) -> DataFrame:
    """Compute units, estimated value and ``charged`` revenue (scaled by 1e8) per product-week.

    A single shuffle by product serves the weekly aggregation, the unit price and the annual totals.
    """
    weekly_df = aggregate_by(
        repartition_by_product(daily_df),
        ["product_id", f"{week_start('sale_date')} AS week_start"],
        units=or_zero(sum_product_units("units")),
        unpriced_units=or_zero(sum_product_units("units", "price IS NULL")),
        at_own_prices=or_zero(f"sum({_steps('units')} * {_steps('price')})"),
        price_steps=f"sum({to_scaled_int('price')})",
        n_prices="count(price)",
    )
    return with_columns(
        with_unit_price(weekly_df, catalog_df, period),
        charged=f"at_own_prices + {_steps('unpriced_units')} * {_money_to_scaled('unit_price')}",
        estimated_value=rounded_value("units", "unit_price"),
    )


def _steps(expr: str) -> str:
    return f"CAST({to_scaled_int(expr)} AS DECIMAL(19, 0))"


def _money_to_scaled(money_expr: str) -> str:
    return f"CAST({money_expr} * 10000 AS DECIMAL(28, 0))"


def _scaled_to_money(scaled_expr: str) -> str:
    return to_money(f"{scaled_expr} * 0.0001", MONEY_TOTAL)


def _money_difference(left: str, right: str) -> str:
    return to_money(f"{left} - {right}", MONEY_TOTAL)
