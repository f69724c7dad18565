"""Star schema validation: keys, prices, periods and cross-layer reconciliation."""

from pyspark.sql import DataFrame

from tillmart.analysis.scenarios import YEAR_SCENARIO
from tillmart.errors import ValidationError
from tillmart.functions.arithmetic import or_zero, sum_money, sum_units
from tillmart.functions.sql import (
    with_columns,
    literal,
    one_of,
    named_struct,
    inline_structs,
    aggregate_by,
    union_all,
)
from tillmart.labels import ACTUAL, SCENARIOS
from tillmart.operators.fact import FORECAST_UNITS, summarize_fact_prices
from tillmart.quality.keys import (
    N_EXAMPLES,
    ForeignKey,
    compute_key_stats,
    count_rows_per_key,
    count_orphans,
)
from tillmart.settings import Period
from tillmart.sources.schemas import FACT, FOREIGN_KEYS, PRIMARY_KEYS, Star
from tillmart.sources.scratch import checkpoint

# These checks flag data issues rather than a broken star schema, so they never fail the job.
_ADVISORY_CHECKS = ("zero_price", "actual_period", "forecast_period")


def validate_star(star: Star, period: Period, enforce: bool = False) -> DataFrame:
    """Return one row per table and check, with the number of violations.

    With ``enforce``, a failed key or single-price check raises an error.
    """
    report_df = union_all([check_keys(star), _check_fact(star.fact, period)])
    if enforce:
        report_df = checkpoint(report_df)
        require_checks_passed(report_df)
    return report_df


def check_keys(star: Star) -> DataFrame:
    """Check the five primary and six foreign keys, returning rows in ``validate_star`` format."""
    tables = star.by_name()
    pk_check_dfs = (
        compute_key_stats(tables[name], key).selectExpr(
            f"{literal(name)} AS table_name",
            "'primary_key' AS check_name",
            "n_rows",
            "n_rows - n_keys AS n_violations",
        )
        for name, key in PRIMARY_KEYS.items()
    )
    foreign_keys = (
        ForeignKey(
            f"{name}.{column}",
            target,
            count_rows_per_key(tables[name], [f"{column} AS key"]),
        )
        for name, column, target in FOREIGN_KEYS
    )
    target_dfs = {
        name: tables[name].selectExpr(f"{key} AS key") for _, key, name in FOREIGN_KEYS
    }
    fk_checks_df = count_orphans(foreign_keys, target_dfs).selectExpr(
        "split_part(relation, '.', 1) AS table_name",
        "split_part(relation, '.', 2) AS check_name",
        "n_rows",
        "n_null_keys + n_orphan_rows AS n_violations",
    )
    return _with_passed_flag(union_all([*pk_check_dfs, fk_checks_df]))


def require_checks_passed(report_df: DataFrame) -> None:
    """Raise an error listing any failed checks in the report, ignoring advisory checks."""
    failed_checks = report_df.filter(
        f"NOT passed AND NOT {one_of('check_name', _ADVISORY_CHECKS)}"
    ).collect()
    if failed_checks:
        messages = (
            f"{row.table_name} {row.check_name} ({row.n_violations})"
            for row in failed_checks
        )
        raise ValidationError(
            f"The star fails its checks: {', '.join(sorted(messages))}"
        )


def require_single_price(prices_df: DataFrame) -> None:
    """Stop if any product among ``fact_prices`` has more than one price."""
    if product_ids := [
        row.product_id for row in prices_df.filter("n_prices > 1").take(N_EXAMPLES)
    ]:
        raise ValidationError(
            f"Products have more than one price, such as: {', '.join(product_ids)}"
        )


def check_prices(priced_weekly_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Report each catalog product's fact price and its source, flagging non-positive prices.

    Raises if a product has more than one price.
    """
    prices_df = checkpoint(
        summarize_fact_prices(priced_weekly_df, also=["avg_price_ty"])
    )
    require_single_price(prices_df)
    return catalog_df.join(prices_df, "product_id", "left").selectExpr(
        "product_id",
        f"{or_zero('n_fact_rows')} AS n_fact_rows",
        f"{or_zero('n_prices')} AS n_prices",
        "unit_price",
        """CASE WHEN avg_price_ty IS NOT NULL THEN 'history'
                WHEN catalog_price IS NOT NULL THEN 'catalog'
                ELSE 'none' END AS price_source""",
        "coalesce(unit_price <= 0, false) AS needs_review",
    )


def reconcile_layers(
    history_df: DataFrame,
    forecast_df: DataFrame,
    weekly_df: DataFrame,
    product_ranking_df: DataFrame,
    supplier_ranking_df: DataFrame,
) -> DataFrame:
    """Return each layer's totals by year and scenario, with a flag for whether they reconcile."""
    scenario_structs = (
        named_struct(scenario=literal(scenario.label), units=f"{scenario.series}_units")
        for scenario in SCENARIOS
    )
    daily_df = history_df.selectExpr(
        "year(sale_date) AS year_label", f"{literal(ACTUAL)} AS scenario", "units"
    ).union(
        forecast_df.selectExpr("year(forecast_date)", inline_structs(scenario_structs))
    )
    total_units = sum_units("units")
    total_value = sum_money("sales_value")
    layer_totals_df = union_all(
        aggregate_by(layer_df, YEAR_SCENARIO, **aggregates)
        for layer_df, aggregates in (
            (daily_df, {"daily_units": total_units}),
            (weekly_df, {"weekly_units": total_units, "weekly_value": total_value}),
            (
                product_ranking_df,
                {"product_value": total_value, "n_products": "count(*)"},
            ),
            (
                supplier_ranking_df,
                {
                    "supplier_value": total_value,
                    "n_supplier_products": "sum(n_products)",
                },
            ),
        )
    )
    comparison_pairs = (
        ("daily_units", "weekly_units"),
        ("weekly_value", "product_value"),
        ("product_value", "supplier_value"),
        ("n_products", "n_supplier_products"),
    )
    total_exprs = {
        column: or_zero(f"max({column})")
        for pair in comparison_pairs
        for column in pair
    }
    comparison_df = aggregate_by(
        layer_totals_df,
        YEAR_SCENARIO,
        **total_exprs,
        reported="count(weekly_units) > 0",
    )
    is_consistent = " AND ".join(
        f"{left} = {right}" for left, right in comparison_pairs
    )
    return with_columns(
        comparison_df.filter("reported").drop("reported"), consistent=is_consistent
    )


def _check_fact(fact_df: DataFrame, period: Period) -> DataFrame:
    def year_not_in(*years: int) -> str:
        return f"NOT {one_of('year_text', map(str, years))}"

    has_forecast = " OR ".join(f"{column} != 0" for column in FORECAST_UNITS)
    violation_conditions = {
        "zero_price": "coalesce(unit_price, 0) = 0",
        "actual_period": f"actual_units != 0 AND {year_not_in(period.last_year, period.this_year)}",
        "forecast_period": f"({has_forecast}) AND {year_not_in(period.next_year)}",
    }
    row_checks_df = with_columns(
        fact_df, year_text="substring_index(year_week_key, '_', 1)"
    ).selectExpr(
        inline_structs(
            named_struct(
                check_name=literal(name),
                n_rows="count(*)",
                n_violations=f"count_if({condition})",
            )
            for name, condition in violation_conditions.items()
        )
    )
    price_check_df = summarize_fact_prices(fact_df).selectExpr(
        "'single_price' AS check_name",
        f"{or_zero('sum(n_fact_rows)')} AS n_rows",
        "count_if(n_prices > 1) AS n_violations",
    )
    return _with_passed_flag(
        with_columns(price_check_df.union(row_checks_df), table_name=literal(FACT.name))
    )


def _with_passed_flag(checks_df: DataFrame) -> DataFrame:
    return with_columns(checks_df, passed="n_violations = 0")
