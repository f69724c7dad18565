"""Control totals that each stage writes alongside its outputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillmart.functions.arithmetic import (
    or_zero,
    scaled_to_units,
    sum_money,
    sum_product_units,
    sum_scaled_units,
)
from tillmart.functions.sql import (
    create_literal_df,
    with_columns,
    literal,
    named_struct,
    inline_structs,
    aggregate_by,
    union_all,
)
from tillmart.quality.keys import compute_key_stats
from tillmart.settings import Campaign, Period
from tillmart.sources.schemas import SERIES


def source_summary(
    history: DataFrame,
    forecast: DataFrame,
    catalog: DataFrame,
    excluded: DataFrame,
    period: Period,
) -> DataFrame:
    """Summarize the prepared history and forecast, with catalog and excluded product counts."""
    datasets = (
        (
            f"ventas_{period.last_year}_{period.this_year}_preparadas",
            history,
            "sale_date",
        ),
        (f"forecast_{period.next_year}_preparado", forecast, "forecast_date"),
    )
    dataset_stats = union_all(
        df.selectExpr(
            f"{literal(name)} AS dataset",
            "count(*) AS n_rows",
            "count(DISTINCT product_id) AS n_products",
            f"min({date_column}) AS first_date",
            f"max({date_column}) AS last_date",
        )
        for name, df, date_column in datasets
    )
    return _attach_scalar_columns(
        dataset_stats,
        catalog.selectExpr("count(*) AS n_catalog_products"),
        excluded.selectExpr("count(*) AS n_excluded_products"),
    )


def fact_summary(fact: DataFrame) -> DataFrame:
    """Summarize the weekly fact in one row: counts, date range, control totals and partial weeks.

    Runs in a single pass. Distinct weeks are counted with a bitmask per year, and distinct
    products by counting each product only in its first year.
    """
    unit_columns = [f"{series}_units" for series in SERIES]
    value_aggs = {
        column: or_zero(sum_money(column)) for column in ("actual_value", "base_value")
    }
    product_year_totals = aggregate_by(
        fact,
        ["product_id", "year_label"],
        n_rows="count(*)",
        weeks="bit_or(shiftleft(1L, week_number))",
        first_date="min(week_start)",
        last_date="max(week_end)",
        **{column: sum_product_units(column) for column in unit_columns},
        **value_aggs,
        n_partial_rows="count_if(n_days < 7)",
        n_cross_year_rows="count_if(year(week_start) != year_label)",
    )
    rollup_aggs = {
        "first_date": "min(first_date)",
        "last_date": "max(last_date)",
        **{column: sum_scaled_units(column) for column in unit_columns},
        **value_aggs,
        **{
            column: or_zero(f"sum({column})")
            for column in ("n_partial_rows", "n_cross_year_rows")
        },
    }
    yearly_totals = aggregate_by(
        with_columns(
            product_year_totals,
            first_year="min(year_label) OVER (PARTITION BY product_id)",
        ),
        ["year_label"],
        n_rows="sum(n_rows)",
        n_products="count_if(year_label = first_year)",
        n_weeks="bit_count(bit_or(weeks))",
        **rollup_aggs,
    )
    count_aggs = {
        name: or_zero(f"sum({name})") for name in ("n_rows", "n_products", "n_weeks")
    }
    rollup_aggs |= {
        column: or_zero(scaled_to_units(f"sum({column})")) for column in unit_columns
    }
    return aggregate_by(yearly_totals, [], **count_aggs, **rollup_aggs)


def calendar_summary(calendar: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Summarize the calendar in one row: week and year counts, and weeks per campaign."""
    return aggregate_by(
        calendar,
        [],
        n_weeks="count(*)",
        n_years="count(DISTINCT year_label)",
        first_date="min(week_start)",
        last_date="max(week_end)",
        n_partial_weeks="count_if(is_partial_week)",
        n_repeated_keys=_duplicate_count_expr("year_week_key"),
        n_campaign_weeks="count_if(is_campaign_week)",
        **{
            f"n_{campaign.key}_weeks": f"count_if({campaign.flag})"
            for campaign in campaigns
        },
        n_primary_campaigns="count(DISTINCT campaign_name)",
    )


def dimension_key_summary(
    products: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Summarize the three dimensions in one row: counts, duplicate keys and null foreign keys."""
    return _attach_scalar_columns(
        aggregate_by(
            products,
            [],
            n_products="count(*)",
            n_repeated_products=_duplicate_count_expr("product_id"),
            n_products_without_category=_null_count_expr("category_id"),
            n_products_without_supplier=_null_count_expr("provider_id"),
        ),
        aggregate_by(
            categories,
            [],
            n_categories="count(*)",
            n_repeated_categories=_duplicate_count_expr("category_id"),
        ),
        aggregate_by(
            suppliers,
            [],
            n_suppliers="count(*)",
            n_repeated_suppliers=_duplicate_count_expr("provider_id"),
        ),
    )


def supplier_summary(suppliers: DataFrame) -> DataFrame:
    """One row on the supplier dimension: how many have each attribute, and their variety."""
    attributes = suppliers.drop("provider_id", "supplier").columns
    return aggregate_by(
        suppliers,
        [],
        n_suppliers="count(*)",
        n_repeated_ids=_duplicate_count_expr("provider_id"),
        **{f"n_with_{attribute}": f"count({attribute})" for attribute in attributes},
        n_countries="count(DISTINCT country)",
        n_supplier_types="count(DISTINCT supplier_type)",
    )


def category_summary(categories: DataFrame) -> DataFrame:
    """Summarize the category dimension in one row: family, format, duplicate and null counts."""
    return aggregate_by(
        categories,
        [],
        n_categories="count(*)",
        n_families="count(DISTINCT category_family)",
        n_formats="count(DISTINCT category_format)",
        n_repeated_ids=_duplicate_count_expr("category_id"),
        n_repeated_orders=_duplicate_count_expr("display_order"),
        n_without_family=_null_count_expr("category_family"),
        n_without_order=_null_count_expr("display_order"),
        n_without_format=_null_count_expr("category_format"),
    )


def model_summary(
    fact: DataFrame, products: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Summarize the final star schema in one row: counts, duplicate keys, null keys and prices."""
    null_count_aggs = {
        "n_fact_rows_without_category": _null_count_expr("category_id"),
        "n_fact_rows_without_supplier": _null_count_expr("provider_id"),
        "n_fact_rows_without_week": _null_count_expr("year_week_key"),
        "n_fact_rows_without_price": _null_count_expr("unit_price"),
    }
    return _attach_scalar_columns(
        compute_key_stats(
            fact, ["product_id", "year_week_key"], **null_count_aggs
        ).selectExpr(
            "n_rows AS n_fact_rows",
            "n_rows - n_keys AS n_repeated_fact_keys",
            *(f"{or_zero(name)} AS {name}" for name in null_count_aggs),
        ),
        dimension_key_summary(products, categories, suppliers),
        aggregate_by(
            products, [], n_products_without_price=_null_count_expr("unit_price")
        ),
    )


def column_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact non-null, distinct, duplicate and true counts for every column of the tables.

    Tables are unpivoted to (table, column, string value) rows so that a single aggregation
    covers all columns.
    """

    def unpivot(name: str, table: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        structs = (
            named_struct(
                table_name=literal(name),
                column_name=literal(column),
                value=(
                    f"string({column} + 0)"
                    if data_type == "double"
                    else f"string({column})"
                ),
            )
            for column, data_type in table.dtypes
        )
        return table.selectExpr(inline_structs(structs))

    group_keys = ["table_name", "column_name"]
    unpivoted = union_all(unpivot(name, table) for name, table in tables.items())
    value_counts = aggregate_by(unpivoted, [*group_keys, "value"], n="count(*)")
    column_metadata = create_literal_df(
        value_counts.sparkSession,
        (
            {
                "table_name": name,
                "column_name": column_name,
                "is_flag": data_type == "boolean",
            }
            for name, table in tables.items()
            for column_name, data_type in table.dtypes
        ),
    )
    non_null_count_expr = or_zero("sum(n) FILTER (WHERE value IS NOT NULL)")
    true_count_expr = or_zero("sum(n) FILTER (WHERE value = 'true')")
    return aggregate_by(
        union_all([value_counts, column_metadata]),
        group_keys,
        n_rows=or_zero("sum(n)"),
        n_filled=non_null_count_expr,
        n_distinct="count(value)",
        n_repeats=f"{non_null_count_expr} - count(value)",
        n_true=f"if(bool_or(is_flag), {true_count_expr}, NULL)",
    )


def _duplicate_count_expr(column: str) -> str:
    return f"count({column}) - count(DISTINCT {column})"


def _null_count_expr(column: str) -> str:
    return f"count_if({column} IS NULL)"


def _attach_scalar_columns(df: DataFrame, *scalar_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to ``df`` using scalar subqueries."""
    subqueries = {
        f"_row_{i}": scalar_df.selectExpr("struct(*)").scalar()
        for i, scalar_df in enumerate(scalar_dfs)
    }
    return df.withColumns(subqueries).selectExpr(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )
