"""Year-to-date comparisons with the prior year, and a breakdown of year-over-year growth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillmart.analysis.scenarios import YEAR_SCENARIO
from tillmart.functions.arithmetic import (
    MONEY_TOTAL,
    UNIT_SCALE,
    money_growth,
    or_zero,
    sum_money,
    to_scaled_int,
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
from tillmart.labels import ACTUAL, SCENARIOS
from tillmart.operators.partitioning import repartition_by_product
from tillmart.settings import Period
from tillmart.sources.scratch import checkpoint

_MAX_WEEKS_PER_YEAR = 54


def year_to_date(
    weekly_df: DataFrame, calendar_df: DataFrame, period: Period
) -> DataFrame:
    """Compute YTD units and value per product for each calendar week of this year and next.

    Each row includes the product's prior-year actuals up to the same week number, whether or not
    the weeks match. These are null only if the product has no rows in the entire prior year.

    Years and scenarios are pivoted into columns so that one window over the product's week numbers
    covers them all. Missing weeks are forward-filled and scenarios unpivoted only afterwards.
    """
    series = [(period.last_year, ACTUAL), (period.this_year, ACTUAL)]
    series += [(period.next_year, scenario.label) for scenario in SCENARIOS]
    series_filters = [
        f"year_label = {year} AND scenario = {literal(label)}" for year, label in series
    ]
    indexed_df = weekly_df.selectExpr(
        "product_id",
        "week_number",
        f"{case_when((condition, str(i)) for i, condition in enumerate(series_filters))} AS series",
        f"{to_scaled_int('units')} AS steps",
        "sales_value AS value",
    )
    pivot_aggs = {
        f"{measure}_{i}": f"max({measure}) FILTER (WHERE series = {i})"
        for measure in ("steps", "value")
        for i in range(len(series))
    }
    pivoted_df = aggregate_by(
        repartition_by_product(indexed_df),
        ["product_id", "week_number"],
        present="bit_or(shiftleft(1, series))",
        **pivot_aggs,
    )
    window_spec = "PARTITION BY product_id ORDER BY week_number"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    cumulative_df = pivoted_df.selectExpr(
        "product_id",
        "week_number AS since",
        f"lag(week_number) OVER ({window_spec}) IS NULL AS is_first",
        f"lead(week_number, 1, {_MAX_WEEKS_PER_YEAR + 1}) OVER ({window_spec}) AS next_week",
        f"bit_or(present) OVER ({window_spec} {unbounded_frame}) AS present",
        *(
            f"sum({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in pivot_aggs
        ),
    )
    filled_df = with_columns(
        cumulative_df,
        week_number="explode(sequence(if(is_first, 1, since), next_week - 1))",
    )

    def series_ytd_expr(measure: str, year: int, label: str) -> str:
        i = series.index((year, label))
        total = or_zero(f"if(week_number >= since, {measure}_{i}, NULL)")
        return f"if(bit_get(present, {i}) = 1, {total}, NULL)"

    def ytd_expr(measure: str, is_prior: bool) -> str:
        series_keys = (
            (year - 1, ACTUAL) if is_prior else (year, label)
            for year, label in series[1:]
        )
        return case_when(
            zip(
                series_filters[1:],
                (series_ytd_expr(measure, *key) for key in series_keys),
            )
        )

    output_series = (
        named_struct(year_label=year, scenario=literal(label))
        for year, label in series[1:]
    )
    ytd_df = with_columns(
        filled_df.selectExpr("*", inline_structs(output_series)),
        units_ytd=f"{ytd_expr('steps', is_prior=False)} / {UNIT_SCALE}",
        units_ytd_prior=f"{ytd_expr('steps', is_prior=True)} / {UNIT_SCALE}",
        value_ytd=f"CAST({ytd_expr('value', is_prior=False)} AS {MONEY_TOTAL})",
        value_ytd_prior=f"CAST({ytd_expr('value', is_prior=True)} AS {MONEY_TOTAL})",
    ).filter("units_ytd IS NOT NULL")
    week_ends_df = broadcast(
        calendar_df.select("year_label", "week_number", "week_end")
    )
    return ytd_df.join(week_ends_df, ["year_label", "week_number"]).selectExpr(
        *YEAR_SCENARIO,
        "product_id",
        "week_number",
        "week_end",
        "units_ytd",
        "units_ytd_prior",
        f"{units_growth('units_ytd', 'units_ytd_prior')} AS units_ytd_growth",
        "value_ytd",
        "value_ytd_prior",
        f"{money_growth('value_ytd', 'value_ytd_prior')} AS value_ytd_growth",
    )


def growth_bridge(
    fact_df: DataFrame, product_labels_df: DataFrame, period: Period
) -> DataFrame:
    """Reconcile matched-week growth with total growth, per category and scenario.

    Each year's value is split into weeks that the product has in both years, its unmatched weeks,
    and products that appear only in that year.
    """
    product_totals_df = aggregate_by(
        _align_current_and_prior(fact_df, period),
        ["product_id", *YEAR_SCENARIO],
        current=sum_money("current"),
        matched=or_zero(sum_money("current", "prior IS NOT NULL")),
        prior=sum_money("prior"),
        matched_prior=or_zero(sum_money("prior", "current IS NOT NULL")),
    )

    def sum_or_zero(expr: str, condition: str | None = None) -> str:
        return or_zero(sum_money(expr, condition))

    category_totals_df = checkpoint(
        aggregate_by(
            product_totals_df.join(product_labels_df, "product_id"),
            [*YEAR_SCENARIO, "category"],
            sales_value=sum_or_zero("current"),
            matched_value=sum_or_zero("matched"),
            new_week_value=sum_or_zero("current - matched", "prior IS NOT NULL"),
            new_product_value=sum_or_zero("current", "prior IS NULL"),
            sales_value_prior=sum_or_zero("prior"),
            matched_value_prior=sum_or_zero("matched_prior"),
            lost_week_value=sum_or_zero("prior - matched_prior", "current IS NOT NULL"),
            lost_product_value=sum_or_zero("prior", "current IS NULL"),
            n_new_products="count_if(prior IS NULL)",
            n_lost_products="count_if(current IS NULL)",
            annual_growth=money_growth(sum_or_zero("current"), sum_or_zero("prior")),
            dashboard_growth=money_growth(
                sum_or_zero("current"), sum_or_zero("matched_prior")
            ),
            reported="count(current) > 0",
        )
    )
    reported_keys_df = broadcast(
        category_totals_df.filter("reported").select(*YEAR_SCENARIO).distinct()
    )
    return category_totals_df.drop("reported").join(
        reported_keys_df, list(YEAR_SCENARIO), "left_semi"
    )


def _align_current_and_prior(fact_df: DataFrame, period: Period) -> DataFrame:
    """Return nullable ``current`` and ``prior`` values per product, week, year and scenario."""

    def value_expr(series: str, year: int) -> str:
        return f"max({series}_value) FILTER (WHERE year_label = {year})"

    comparisons = [(period.this_year, ACTUAL, "actual")]
    comparisons += [
        (period.next_year, scenario.label, scenario.series) for scenario in SCENARIOS
    ]
    comparison_structs = (
        named_struct(
            year_label=year,
            scenario=literal(label),
            current=value_expr(series, year),
            prior=value_expr("actual", year - 1),
        )
        for year, label, series in comparisons
    )
    weekly_df = aggregate_by(
        fact_df,
        ["product_id", "week_number"],
        sides=f"array({', '.join(comparison_structs)})",
    )
    exploded_df = weekly_df.selectExpr("product_id", "inline(sides)")
    return exploded_df.dropna("all", subset=["current", "prior"])
