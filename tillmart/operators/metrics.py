"""One row of metrics per product: sales, volatility, forecast uplift and behaviour profile."""

from pyspark.sql import DataFrame

from tillmart import labels
from tillmart.functions.arithmetic import (
    MONEY_TOTAL,
    round_for_comparison,
    mean_price,
    money_growth,
    or_zero,
    safe_divide,
    sum_product_units,
    to_scaled_int,
    units_change,
    units_growth,
    rounded_value,
)
from tillmart.functions.sql import with_columns, case_when, literal, aggregate_by
from tillmart.functions.weeks import in_years, weekday_on_or_before
from tillmart.operators.dimensions import PRODUCT_LABELS, fill_missing_labels
from tillmart.operators.partitioning import repartition_by_product
from tillmart.operators.quantiles import Percentiles, Thresholds, compute_thresholds
from tillmart.settings import Period, ProfileRules, Settings
from tillmart.sources.scratch import checkpoint

ANNUAL_COLUMNS = """
    product_id units_ly units_ty avg_price_ty value_ly value_ty units_change_ty value_change_ty
    units_growth_ty value_growth_ty sales_cluster
""".split()
VOLATILITY_COLUMNS = """
    product_id n_weeks active_weeks weekly_mean weekly_std weekly_max cv peak_share
""".split()
UPLIFT_COLUMNS = """
    product_id units_ty base_units_ny optimistic_units_ny pessimistic_units_ny
    forecast_change forecast_growth
""".split()
PROFILE_COLUMNS = (
    "product_id units_growth_ty active_weeks cv peak_share profile".split()
)
METRIC_COLUMNS = """
    product_id product_name brand supplier category cluster_final price_final
    units_ly units_ty value_ly value_ty units_growth_ty value_growth_ty
    active_weeks cv peak_share profile
    base_units_ny optimistic_units_ny pessimistic_units_ny forecast_growth
    has_sales_ly has_sales_ty has_forecast_ny
""".split()
_WEEKLY_AGGREGATES = {
    "units": or_zero(sum_product_units("units")),
    "price_steps": f"sum({to_scaled_int('price')})",
    "n_prices": "count(price)",
}


def sales_metrics(
    history: DataFrame, period: Period, rules: ProfileRules, with_cluster: bool = False
) -> DataFrame:
    """Compute annual totals, growth and this year's weekly volatility per product with history.

    Both years are valued at this year's unweighted mean price. Volatility is measured on regular
    seven-day weeks, over the weeks that have data; it is null if there are none this year.

    ``with_cluster`` adds ``sales_cluster``, the product's most frequent cluster, computed per year.
    Ties within a year and disagreements between years resolve to the smallest label.
    """
    is_this_year = f"year_label = {period.this_year}"
    this_year_filter = f"FILTER (WHERE {is_this_year})"
    # One shuffle by product serves the weekly and annual aggregates and the cluster mode.
    daily_df = repartition_by_product(history)
    # Only last year's total is needed, so that year is not split into weeks.
    week_keys = [
        "product_id",
        "year(sale_date) AS year_label",
        f"if({in_years('sale_date', period.this_year, period.this_year)}, "
        f"{weekday_on_or_before('sale_date', rules.week_starts_on)}, NULL) AS week",
    ]
    agg_exprs = {
        "units_ly": or_zero(
            sum_product_units("units", f"year_label = {period.last_year}")
        ),
        "units_ty": or_zero(sum_product_units("units", is_this_year)),
        "avg_price_ty": mean_price(
            f"sum(price_steps) {this_year_filter}", f"sum(n_prices) {this_year_filter}"
        ),
        "n_weeks": f"count(*) {this_year_filter}",
        "active_weeks": f"sum(if(units > 0, 1, 0)) {this_year_filter}",
        "weekly_std": f"coalesce(stddev_samp(units) {this_year_filter}, 0)",
        "weekly_max": f"max(units) {this_year_filter}",
    }
    if with_cluster:
        totals_df = _aggregate_metrics_with_cluster(
            daily_df, week_keys, agg_exprs, period
        )
    else:
        totals_df = aggregate_by(
            aggregate_by(daily_df, week_keys, **_WEEKLY_AGGREGATES),
            ["product_id"],
            **agg_exprs,
        )
    metrics_df = with_columns(
        totals_df,
        value_ly=rounded_value("units_ly", "avg_price_ty", MONEY_TOTAL),
        value_ty=rounded_value("units_ty", "avg_price_ty", MONEY_TOTAL),
        weekly_mean=safe_divide("units_ty", "n_weeks"),
    )
    return with_columns(
        metrics_df,
        units_change_ty=units_change("units_ty", "units_ly"),
        value_change_ty=f"CAST(value_ty - value_ly AS {MONEY_TOTAL})",
        units_growth_ty=units_growth("units_ty", "units_ly"),
        value_growth_ty=money_growth("value_ty", "value_ly"),
        cv=safe_divide("weekly_std", "weekly_mean"),
        peak_share=safe_divide("weekly_max", "weekly_mean * active_weeks"),
    )


def with_forecast_uplift(metrics: DataFrame, forecast: DataFrame) -> DataFrame:
    """Add each scenario's total units and the base scenario's uplift over this year's units."""
    totals_df = aggregate_by(
        forecast,
        ["product_id"],
        **{
            f"{scenario.series}_units_ny": or_zero(
                sum_product_units(f"{scenario.series}_units")
            )
            for scenario in labels.SCENARIOS
        },
    )
    return with_columns(
        metrics.join(totals_df, "product_id", "left"),
        forecast_change=units_change("base_units_ny", "units_ty"),
        forecast_growth=units_growth("base_units_ny", "units_ty"),
        has_forecast_ny="coalesce(base_units_ny > 0, false)",
    )


def with_catalog_attributes(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add labels and the final price (from history, else catalog), and recompute ``value_ty``."""
    attributes_df = fill_missing_labels(catalog).selectExpr(
        "product_id", *PRODUCT_LABELS, "catalog_cluster", "catalog_price"
    )
    enriched_df = with_columns(
        metrics.join(attributes_df, "product_id"),
        price_final="coalesce(avg_price_ty, catalog_price)",
        has_sales_ly="units_ly > 0",
        has_sales_ty="units_ty > 0",
    )
    return with_columns(
        enriched_df, value_ty=rounded_value("units_ty", "price_final", MONEY_TOTAL)
    )


def profile_percentiles(rules: ProfileRules) -> Percentiles:
    """Return the percentiles used as thresholds for behaviour profiles."""
    return {
        "cv": {rules.steady_pct, rules.volatile_pct},
        "peak_share": {rules.volatile_pct},
    }


def rule_percentiles(settings: Settings) -> Percentiles:
    """Return the percentiles used by the profiles and all selection strategies."""
    strategies = (
        settings.selection,
        settings.quota_only_selection,
        settings.pareto_selection,
    )
    value_pcts = set().union(*(rules.value_pcts for rules in strategies))
    return {"value_ty": value_pcts, **profile_percentiles(settings.profile)}


def with_profile(metrics: DataFrame, rules: ProfileRules) -> DataFrame:
    """Add ``profile``: seasonal, stable, growing or mixed, whichever matches first.

    Volatility is compared with percentiles over all products, so ``metrics`` is evaluated eagerly.
    """
    metrics = checkpoint(metrics)
    return _assign_profile(
        metrics, compute_thresholds(metrics, profile_percentiles(rules)), rules
    )


def _assign_profile(
    metrics: DataFrame, thresholds: Thresholds, rules: ProfileRules
) -> DataFrame:
    def compare_to_threshold(metric: str, operator: str, pct: int) -> str:
        return f"{round_for_comparison(metric)} {operator} {round_for_comparison(thresholds[metric, pct])}"

    has_high_peak_share = compare_to_threshold("peak_share", ">=", rules.volatile_pct)
    has_high_cv = compare_to_threshold("cv", ">=", rules.volatile_pct)
    has_low_cv = compare_to_threshold("cv", "<=", rules.steady_pct)
    conditions = {
        labels.SEASONAL: f"active_weeks >= {rules.seasonal_min_weeks} "
        f"AND ({has_high_peak_share} OR {has_high_cv})",
        labels.STABLE: f"active_weeks >= {rules.stable_min_weeks} AND {has_low_cv}",
        labels.GROWING: f"{round_for_comparison('units_growth_ty')} > 0",
    }
    branches = (
        (condition, literal(profile)) for profile, condition in conditions.items()
    )
    return with_columns(metrics, profile=case_when(branches, literal(labels.MIXED)))


def described_products(
    history: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Return sales metrics with catalog attributes. The catalog's cluster takes precedence."""
    sales_df = sales_metrics(
        history, settings.period, settings.profile, with_cluster=True
    )
    return with_columns(
        with_catalog_attributes(sales_df, catalog),
        cluster_final=f"coalesce(catalog_cluster, sales_cluster, {literal(labels.NO_CLUSTER)})",
    )


def product_metrics(
    products: DataFrame, forecast: DataFrame, rules: ProfileRules
) -> DataFrame:
    """Compute all portfolio selection metrics from the output of ``described_products``."""
    metrics_df = with_forecast_uplift(products, forecast)
    return with_profile(metrics_df, rules).selectExpr(*METRIC_COLUMNS)


def compute_metrics_and_thresholds(
    products: DataFrame, forecast: DataFrame, settings: Settings
) -> tuple[DataFrame, Thresholds]:
    """Return ``product_metrics`` and thresholds, computing all ``rule_percentiles`` in one job."""
    metrics_df = checkpoint(with_forecast_uplift(products, forecast))
    thresholds = compute_thresholds(metrics_df, rule_percentiles(settings))
    return (
        _assign_profile(metrics_df, thresholds, settings.profile).selectExpr(
            *METRIC_COLUMNS
        ),
        thresholds,
    )


def product_traits(products: DataFrame, rules: ProfileRules) -> DataFrame:
    """Return the cluster and profile for the product dimension; neither needs a forecast."""
    input_cols = [column for column in PROFILE_COLUMNS if column != "profile"]
    profiled_df = with_profile(products.selectExpr(*input_cols, "cluster_final"), rules)
    return profiled_df.select("product_id", "cluster_final", "profile")


def _aggregate_metrics_with_cluster(
    history: DataFrame, week_keys: list[str], agg_exprs: dict[str, str], period: Period
) -> DataFrame:
    """Apply ``agg_exprs`` to each product's weekly totals and derive its ``sales_cluster``.

    Each (week, cluster) partial aggregate is exploded into two rows: one for the weekly totals and
    one (``is_ballot``) for the cluster's day count in that year. Both are plain sums, so only a
    product's few cluster counts are ever sorted.
    """
    partials_df = aggregate_by(
        history,
        [*week_keys, "cluster_id"],
        **_WEEKLY_AGGREGATES,
        n_days="count(cluster_id)",
    )
    grouping_sets_df = aggregate_by(
        with_columns(partials_df, is_ballot="explode(array(false, true))"),
        [
            "product_id",
            "if(is_ballot, NULL, year_label) AS year_label",
            "if(is_ballot, NULL, week) AS week",
            "if(is_ballot, year_label, NULL) AS ballot_year",
            "if(is_ballot, cluster_id, NULL) AS cluster_id",
        ],
        units=sum_product_units("units"),
        price_steps="sum(price_steps)",
        n_prices="sum(n_prices)",
        n_days="sum(n_days)",
    )
    cluster_keys = ["product_id", "ballot_year", "cluster_id"]
    aggregated_df = aggregate_by(
        grouping_sets_df, cluster_keys, **agg_exprs, n_days="sum(n_days)"
    )
    yearly_modes = (
        f"min(if(ballot_year = {year} AND n_days > 0, struct(-n_days, cluster_id), NULL))"
        for year in (period.last_year, period.this_year)
    )
    return aggregate_by(
        aggregated_df,
        ["product_id"],
        **{
            name: f"max({name}) FILTER (WHERE ballot_year IS NULL)"
            for name in agg_exprs
        },
        sales_cluster=f"least({', '.join(f'{mode}.cluster_id' for mode in yearly_modes)})",
    )
