"""Data quality checks on the raw sources, run before any transformation."""

from pyspark.sql import DataFrame

from tillmart.errors import ValidationError
from tillmart.functions.arithmetic import or_zero
from tillmart.functions.cleaning import (
    clean_id,
    clean_number,
    clean_text,
    is_finite,
    match_key,
)
from tillmart.functions.sql import (
    with_columns,
    literal,
    named_struct,
    inline_structs,
    aggregate_by,
    union_all,
)
from tillmart.labels import BASE, OPTIMISTIC, PESSIMISTIC, SCENARIOS
from tillmart.quality.keys import (
    ForeignKey,
    count_rows_per_key,
    count_orphans,
    require_no_duplicates,
)
from tillmart.settings import Period
from tillmart.sources import schemas
from tillmart.sources.raw import Sources
from tillmart.sources.scratch import checkpoint

# (table, date column, quantity column) for each daily source.
_DAILY_SOURCES = [
    (schemas.HISTORY, "sale_date", "sales_quantity"),
    *(
        (table, "forecast_date", "y_pred_estacional")
        for table in schemas.FORECASTS.values()
    ),
]


def check_required_columns(sources: Sources) -> DataFrame:
    """Count nulls per required column before and after cleaning. Raises if a column is missing."""
    sources.require(schemas.CORE_SOURCES)

    def build_validity_expr(table: schemas.Table, column: str) -> str:
        if table.columns[column] == "double":
            return is_finite(column)
        # clean_text also covers IDs: an ID is missing if and only if its cleaned text is null.
        cleaned_expr = (
            clean_text(column) if table.columns[column] == "string" else column
        )
        return f"{cleaned_expr} IS NOT NULL"

    def count_nulls(table: schemas.Table) -> DataFrame:
        column_stats = (
            named_struct(
                table_name=literal(table.name),
                column_name=literal(column),
                n_rows="count(*)",
                n_null=f"count(*) - count({column})",
                n_missing=f"count(*) - count_if({build_validity_expr(table, column)})",
            )
            for column in table.required
        )
        return sources.read(table).selectExpr(inline_structs(column_stats))

    return union_all(map(count_nulls, schemas.CORE_SOURCES))


def check_duplicate_keys(sources: Sources, enforce: bool = False) -> DataFrame:
    """Return the duplicate (product, source date) keys in each daily source.

    ``n_quantities > 1`` means the duplicates have conflicting quantities. With ``enforce``, any
    duplicate key raises an error.
    """
    records_df = union_all(
        sources.read(table).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{clean_id('product_id')} AS product_id",
            f"{date_column} AS source_date",
            f"{clean_number(quantity_column)} AS quantity",
        )
        for table, date_column, quantity_column in _DAILY_SOURCES
    )
    duplicates_df = aggregate_by(
        records_df.filter("source_date IS NOT NULL"),
        ["table_name", "product_id", "source_date"],
        n_rows="count(product_id)",
        surplus_rows="count(product_id) - 1",
        n_quantities="count(DISTINCT quantity)",
    ).filter("n_rows > 1")
    if enforce:
        duplicates_df = checkpoint(duplicates_df)
        require_no_duplicates(duplicates_df.drop("surplus_rows"), "The daily input")
    return duplicates_df


def check_join_cardinality(sources: Sources, enforce: bool = False) -> DataFrame:
    """Report whether each lookup table's join key is unique.

    With ``enforce``, duplicate join keys raise an error.
    """
    lookups = [
        (schemas.CATALOG, [clean_id("product_id")]),
        *(
            (t, [clean_id("product_id"), "forecast_date"])
            for t in schemas.FORECASTS.values()
        ),
        (schemas.SUPPLIER_DIRECTORY, [match_key("provider_name_norm")]),
        (schemas.CATEGORY_ATTRIBUTES, ["categoria"]),
        (schemas.PRODUCT_IMAGES, ["product_id"]),
    ]

    def profile_join_key(table: schemas.Table, key_exprs: list[str]) -> DataFrame:
        key_columns = {f"key_{index}": expr for index, expr in enumerate(key_exprs)}
        counts_df = aggregate_by(
            with_columns(sources.read(table), **key_columns),
            list(key_columns),
            n_rows=f"count({', '.join(key_columns)})",
        )
        return counts_df.filter("n_rows > 0").selectExpr(
            f"{literal(table.name)} AS table_name",
            "count(*) AS n_keys",
            "count_if(n_rows > 1) AS n_repeated_keys",
            f"{or_zero('sum(n_rows - 1)')} AS surplus_rows",
            f"{or_zero('max(n_rows)')} AS max_rows_per_key",
            "count_if(n_rows > 1) = 0 AS is_unique",
        )

    report_df = union_all(
        profile_join_key(table, key_exprs) for table, key_exprs in lookups
    )
    if enforce:
        report_df = checkpoint(report_df)
        if failed_tables := [
            row.table_name for row in report_df.filter("NOT is_unique").collect()
        ]:
            raise ValidationError(
                f"The key repeats in {', '.join(sorted(failed_tables))}"
            )
    return report_df


def check_foreign_keys(sources: Sources, catalog_df: DataFrame) -> DataFrame:
    """Count the rows whose product, category or supplier is missing from the referenced table."""

    def count_references(
        df: DataFrame, column: str, key_expr: str = "key"
    ) -> DataFrame:
        # Aggregate first so each distinct raw value is cleaned once, not once per row.
        return with_columns(count_rows_per_key(df, [f"{column} AS key"]), key=key_expr)

    foreign_keys = [
        *(
            ForeignKey(
                t.name,
                "product",
                count_references(sources.read(t), "product_id", clean_id("key")),
            )
            for t, _, _ in _DAILY_SOURCES
        ),
        ForeignKey(
            "product_images",
            "product",
            count_references(sources.product_images, "product_id"),
        ),
        ForeignKey("category", "category", count_references(catalog_df, "category")),
        ForeignKey(
            "supplier",
            "supplier",
            count_references(catalog_df, "supplier", match_key("key")),
        ),
    ]
    directory_key = match_key("provider_name_norm")
    target_dfs = {
        "product": catalog_df.selectExpr("product_id AS key"),
        "category": sources.category_attributes.selectExpr("categoria AS key"),
        "supplier": sources.supplier_directory.selectExpr(f"{directory_key} AS key"),
    }
    return count_orphans(foreign_keys, target_dfs)


def check_scenarios(deduped_forecast_df: DataFrame, period: Period) -> DataFrame:
    """Count each product's days with missing or misordered scenarios, or outside the forecast year."""
    pessimistic, base, optimistic = (
        f"{s.series}.units" for s in (PESSIMISTIC, BASE, OPTIMISTIC)
    )
    return aggregate_by(
        deduped_forecast_df,
        ["product_id"],
        n_days="count(*)",
        **{f"n_without_{s.series}": f"count_if({s.series} IS NULL)" for s in SCENARIOS},
        n_out_of_order=f"count_if({pessimistic} > {base} OR {base} > {optimistic})",
        n_outside_year=f"count_if(year(forecast_date) != {period.next_year})",
    )
