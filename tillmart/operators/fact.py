"""The fact table: actuals and three forecasts per product and business week, at one unit price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmart.functions.arithmetic import (
    exact_value,
    full_week_units,
    full_week_value,
    mean_price,
    or_zero,
    sum_product_units,
    to_money,
    to_scaled_int,
)
from tillmart.functions.sql import with_columns, literal, aggregate_by, union_all
from tillmart.functions.weeks import week_columns, week_start
from tillmart.labels import SCENARIOS
from tillmart.operators.partitioning import repartition_by_product
from tillmart.settings import Period
from tillmart.sources.schemas import FACT, FACT_MEASURES, SERIES

WEEK_COLUMNS = list(week_columns("week_start"))
WEEKLY_COLUMNS = ["product_id", *WEEK_COLUMNS, "unit_price", *FACT_MEASURES]
FORECAST_UNITS = [f"{scenario.series}_units" for scenario in SCENARIOS]


def aggregate_weekly_units(
    days: DataFrame, date_col: str, units: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Sum a daily table's ``units`` columns per product and business week, without pricing them.

    ``keep`` lists pass-through columns that are constant within each product and week.
    """
    totals_df = aggregate_by(
        days,
        ["product_id", f"{week_start(date_col)} AS week_start", *keep],
        n_days_reported="count(*)",
        **{column: or_zero(sum_product_units(column)) for column in units},
    )
    weekly_df = with_columns(totals_df, **week_columns("week_start"))
    return weekly_df.selectExpr(
        "product_id", *WEEK_COLUMNS, "n_days_reported", *units, *keep
    )


def weekly_units(
    history: DataFrame, forecast: DataFrame, versions: Sequence[str] = ()
) -> DataFrame:
    """Sum the units of every series per product and business week; missing series are 0.

    Actuals and forecasts are unioned and summed rather than joined. The result stays partitioned
    by product, so pricing, annual totals and prior-year lookups need no further shuffle.
    ``price_steps`` and ``n_prices`` are the weekly partial aggregates of the product's mean price.

    Each of ``versions`` is aggregated separately. A row with a null ``version`` counts in all.
    """
    keys = ["product_id", "version"] if versions else ["product_id"]
    actuals_df = history.selectExpr(
        *keys, "sale_date AS day", "units AS actual_units", "price"
    )
    forecasts_df = forecast.selectExpr(*keys, "forecast_date AS day", *FORECAST_UNITS)
    daily_df = repartition_by_product(union_all([actuals_df, forecasts_df]))
    if versions:
        all_versions = f"array({', '.join(map(literal, versions))})"
        daily_df = with_columns(
            daily_df,
            version=f"explode(if(version IS NULL, {all_versions}, array(version)))",
        )
    return aggregate_by(
        daily_df,
        [*keys, f"{week_start('day')} AS week_start"],
        **{
            f"{series}_units": or_zero(sum_product_units(f"{series}_units"))
            for series in SERIES
        },
        price_steps=f"sum({to_scaled_int('price')})",
        n_prices="count(price)",
    )


def with_unit_price(
    weeks: DataFrame, catalog: DataFrame, period: Period, per: Sequence[str] = ()
) -> DataFrame:
    """Keep catalog products and add ``unit_price``: this year's mean, else the catalog price, or 0.

    ``per`` lists extra window partition columns; a product is priced separately for each value.
    """

    def sum_this_year(column: str) -> str:
        this_year_expr = f"if(year(week_start) = {period.this_year}, {column}, NULL)"
        return f"sum({this_year_expr}) OVER (PARTITION BY {', '.join(['product_id', *per])})"

    totals_df = with_columns(
        weeks,
        year_steps=sum_this_year("price_steps"),
        year_prices=sum_this_year("n_prices"),
    )
    priced_df = with_columns(
        totals_df.join(catalog.select("product_id", "catalog_price"), "product_id"),
        avg_price_ty=mean_price("year_steps", "year_prices"),
    )
    return with_columns(
        priced_df, unit_price="coalesce(avg_price_ty, catalog_price, 0)"
    ).drop("year_steps", "year_prices")


def weekly_fact(priced_weeks: DataFrame) -> DataFrame:
    """Compute weekly sales values, and scale partial weeks at year boundaries to seven days.

    The adjusted measures are for comparing trends; totals use the unadjusted ones.
    """
    exact_exprs = {}
    value_exprs = {}
    adjusted_exprs = {}
    for series in SERIES:
        units_col = f"{series}_units"
        value_col = f"{series}_value"
        amount_col = f"{series}_amount"
        # Skip decimal arithmetic for empty series (half of each row) and full weeks (most rows).
        exact_exprs[amount_col] = (
            f"if({units_col} = 0, 0, {exact_value(units_col, 'unit_price')})"
        )
        value_exprs[value_col] = to_money(amount_col)
        adjusted_exprs[f"{units_col}_adjusted"] = full_week_units(units_col, "n_days")
        adjusted_exprs[f"{value_col}_adjusted"] = (
            f"if(is_partial_week, {full_week_value(amount_col, 'n_days')}, {value_col})"
        )
    weekly_df = with_columns(priced_weeks, **week_columns("week_start"), **exact_exprs)
    return with_columns(
        with_columns(weekly_df, **value_exprs), **adjusted_exprs
    ).selectExpr(*WEEKLY_COLUMNS)


def summarize_fact_prices(fact: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return the row count, distinct price count and unit price per product in the fact table.

    ``also`` lists pass-through columns that are constant within each product.
    """
    by_price_df = aggregate_by(
        fact, ["product_id", "unit_price", *also], n_rows="count(*)"
    )
    return aggregate_by(
        by_price_df,
        ["product_id"],
        n_fact_rows="sum(n_rows)",
        n_prices="count(unit_price)",
        **{column: f"max({column})" for column in ("unit_price", *also)},
    )


def priced_products(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the fact table's price to the product dimension; null for products without fact rows."""
    return products.join(
        prices.select("product_id", "unit_price"), "product_id", "left"
    )


def final_fact(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Build the star schema's fact table: four dimension keys, the price and sixteen measures."""
    keys_df = products.select("product_id", "category_id", "provider_id")
    return fact.join(keys_df, "product_id", "left").selectExpr(*FACT.columns)
