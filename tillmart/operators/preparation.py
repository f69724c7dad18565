"""Clean, date-shift and deduplicate the catalog and the daily sources.

The raw data can be heavily skewed towards one product or product-day. Records are therefore first
deduplicated by product and day, with each product's weeks spread across many tasks. Joins and
partitioning by product happen only afterwards, when a product has at most one row per calendar day.
"""

from calendar import isleap
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillmart.functions.arithmetic import MONEY
from tillmart.functions.cleaning import (
    clean_code,
    clean_id,
    clean_number,
    clean_text,
    id_join_key,
    parse_number,
)
from tillmart.functions.sql import (
    with_columns,
    case_when,
    literal,
    one_of,
    aggregate_by,
    union_all,
)
from tillmart.functions.weeks import in_years
from tillmart.labels import BASE, SCENARIOS, Scenario
from tillmart.operators.lookups import is_broadcastable
from tillmart.operators.partitioning import summarize_days
from tillmart.settings import Period

Forecasts = Mapping[Scenario, DataFrame]

HISTORY_KEY = ("product_id", "sale_date")
FORECAST_KEY = ("product_id", "forecast_date")
# Snapshot versions: the data as of a cut-off, and the current data.
VERSIONS = ("before", "after")

_CATALOG_TEXT_COLUMNS = {
    "product_name": "nombre",
    "brand": "marca",
    "supplier": "proveedor",
    "category": "categoria",
    "catalog_cluster": "cluster_catalogo",
    "ean13": "ean13",
    "uom": "uom",
}


def count_id_variants(tables: Iterable[DataFrame]) -> DataFrame:
    """Return each distinct raw product id with its cleaned id and row count."""
    raw_ids = union_all(table.selectExpr("product_id AS raw_id") for table in tables)
    id_counts = aggregate_by(
        raw_ids.filter("raw_id IS NOT NULL"), ["raw_id"], n_rows="count(*)"
    )
    return id_counts.selectExpr(
        "raw_id", f"{clean_id('raw_id')} AS product_id", "n_rows"
    )


def catalog_universe(raw_catalog: DataFrame) -> DataFrame:
    """Clean the catalog and deduplicate it by product id, keeping each valid id's first line."""
    attributes = [
        *_CATALOG_TEXT_COLUMNS.values(),
        "precio_medio",
        "pack_size",
        "is_outlier",
    ]
    first_lines = aggregate_by(
        with_columns(raw_catalog, product_id=clean_id("product_id")).filter(
            "product_id IS NOT NULL"
        ),
        ["product_id"],
        **{column: f"min_by({column}, line_no)" for column in attributes},
    )
    return first_lines.selectExpr(
        "product_id",
        *(
            f"{clean_text(source)} AS {name}"
            for name, source in _CATALOG_TEXT_COLUMNS.items()
        ),
        f"CAST({clean_number('precio_medio')} AS {MONEY}) AS catalog_price",
        f"{parse_number('pack_size')} AS pack_size",
        "is_outlier",
    )


def in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter ``df`` to the products in the catalog.

    Catalog ids are unique, so an inner join cannot duplicate rows. Unlike a semi-join, it is not
    pushed down below the aggregation that has already reduced ``df``.
    """
    return df.join(catalog.select("product_id"), "product_id").selectExpr(*df.columns)


def in_history_years(period: Period) -> str:
    """Build a predicate that checks if a source ``sale_date`` is in the two years of actuals."""
    return in_years("sale_date", *_source_history_years(period))


def is_reporting_day(period: Period) -> str:
    """Build the ``in_history_years`` predicate, excluding leap days shifted to a non-leap year."""
    excluded_leap_days = [
        date(year, 2, 29)
        for year in _source_history_years(period)
        if isleap(year) and not isleap(year + period.shift_years)
    ]
    return (
        f"{in_history_years(period)} AND NOT {one_of('sale_date', excluded_leap_days)}"
    )


def clean_history_records(raw_history: DataFrame, period: Period) -> DataFrame:
    """Filter the raw history to reporting days, clean it and shift its dates. Supports streaming.

    The non-key columns are ordered by their precedence in deduplication.
    """
    return raw_history.filter(is_reporting_day(period)).selectExpr(
        f"{id_join_key('product_id')} AS product_id",
        f"{_report_date_expr('sale_date', period)} AS sale_date",
        "loaded_at",
        f"{clean_number('sales_quantity')} AS units",
        f"{clean_number('precio_medio')} AS price",
        f"{clean_code('cluster_id')} AS cluster_id",
        "is_outlier",
    )


def clean_sales_records(raw_history: DataFrame, period: Period) -> DataFrame:
    """Clean the history and drop the final tie-breakers, which cannot affect units or price."""
    return clean_history_records(raw_history, period).drop("cluster_id", "is_outlier")


def forecast_reports(raw_forecasts: Forecasts, period: Period) -> DataFrame:
    """Union, clean and date-shift all scenarios, dropping null dates. Supports streaming."""
    dated_df = union_all(
        with_columns(raw, scenario=literal(scenario.label))
        for scenario, raw in raw_forecasts.items()
    ).filter("forecast_date IS NOT NULL")
    return dated_df.selectExpr(
        f"{id_join_key('product_id')} AS product_id",
        f"{_report_date_expr('forecast_date', period)} AS forecast_date",
        "scenario",
        "loaded_at",
        f"{clean_number('y_pred_estacional')} AS units",
        f"{clean_code('cluster_id')} AS cluster_id",
    )


def get_latest_records(reports: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, with the key's input row count as ``n_reports``.

    Records are compared on the non-key columns in order, nulls lowest, and the maximum row is kept.
    """
    value_columns = ", ".join(column for column in reports.columns if column not in key)
    latest_df = summarize_days(
        reports, key, winner=f"max(struct({value_columns}))", n_reports="count(*)"
    )
    return latest_df.selectExpr(*key, "winner.*", "n_reports")


def settle_history(reports: DataFrame, cut_off: datetime | None = None) -> DataFrame:
    """Deduplicate the history, keeping the latest record for each product and day.

    With a ``cut_off``, rows have a ``version`` instead of counts: see ``deduplicate_versions``.
    """
    if cut_off:
        latest_df = deduplicate_versions(reports, HISTORY_KEY, cut_off, winner="true")
        return latest_df.selectExpr(*HISTORY_KEY, "version", "winner.*").drop(
            "loaded_at"
        )
    return get_latest_records(reports, HISTORY_KEY).drop("loaded_at")


def finalize_history(latest_df: DataFrame) -> DataFrame:
    """Select the output columns of the deduplicated history and cast the price to ``MONEY``."""
    price_expr = f"CAST(price AS {MONEY}) AS price"
    return latest_df.selectExpr(
        *HISTORY_KEY, "cluster_id", "units", price_expr, "is_outlier"
    )


def deduplicate_forecasts(reports: DataFrame) -> DataFrame:
    """Return the latest forecast record for each scenario, product and day."""
    latest_df = get_latest_records(reports, [*FORECAST_KEY, "scenario"])
    return latest_df.select("scenario", *FORECAST_KEY, "cluster_id", "units")


def deduplicate_and_pivot_scenarios(
    reports: DataFrame, cut_off: datetime | None = None
) -> DataFrame:
    """Pivot each scenario's latest record into one row per product and day.

    Each series S gets a struct ``S``, null if that scenario has no record, and a count
    ``S_reports``. A single aggregation both deduplicates and pivots, so no join is needed.
    With a ``cut_off``, rows have a ``version`` instead of counts: see ``deduplicate_versions``.
    """
    if cut_off:
        predicates = {s.series: f"scenario = {literal(s.label)}" for s in SCENARIOS}
        return deduplicate_versions(reports, FORECAST_KEY, cut_off, **predicates)
    value_columns = ", ".join(
        c for c in reports.columns if c not in (*FORECAST_KEY, "scenario")
    )
    agg_exprs = {}
    for scenario in SCENARIOS:
        scenario_filter = f"FILTER (WHERE scenario = {literal(scenario.label)})"
        agg_exprs[scenario.series] = f"max(struct({value_columns})) {scenario_filter}"
        agg_exprs[f"{scenario.series}_reports"] = f"count(*) {scenario_filter}"
    return summarize_days(reports, FORECAST_KEY, **agg_exprs)


def deduplicate_versions(
    reports: DataFrame, key: Sequence[str], cut_off: datetime, **predicates: str
) -> DataFrame:
    """Return the latest record per key and series for both ``VERSIONS``, in a single pass.

    ``predicates`` maps each series to the SQL condition that selects its records. A key whose
    records were all loaded before ``cut_off`` has one row for both, with a null ``version``.
    """
    value_columns = ", ".join(c for c in reports.columns if c not in (*key, "scenario"))
    is_before_cut_off = f"(loaded_at < TIMESTAMP_NTZ '{cut_off.isoformat()}')"
    arrival_filters = {
        "early": is_before_cut_off,
        "late": f"{is_before_cut_off} IS NOT TRUE",
    }
    agg_exprs = {
        f"{name}_{arrival}": f"max(struct({value_columns})) FILTER (WHERE {predicate} AND {arrival_filter})"
        for name, predicate in predicates.items()
        for arrival, arrival_filter in arrival_filters.items()
    }

    def all_null(arrival: str) -> str:
        return " AND ".join(f"{name}_{arrival} IS NULL" for name in predicates)

    before, after = map(literal, VERSIONS)
    versions = case_when(
        [
            (all_null("late"), "array(string(NULL))"),
            (all_null("early"), f"array({after})"),
        ],
        f"array({before}, {after})",
    )
    latest_exprs = (
        f"if(version = {after}, greatest({name}_early, {name}_late), {name}_early) AS {name}"
        for name in predicates
    )
    versioned_df = with_columns(
        summarize_days(reports, key, **agg_exprs), version=f"explode({versions})"
    )
    return versioned_df.selectExpr(*key, "version", *latest_exprs)


def combine_scenarios(
    pivoted_df: DataFrame,
    details: Sequence[str] = ("cluster_id",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select each scenario's units and the base record's ``details`` where a base record exists."""
    return pivoted_df.filter(f"{BASE.series} IS NOT NULL").selectExpr(
        *FORECAST_KEY,
        *keep,
        *(f"{BASE.series}.{field} AS {field}" for field in details),
        *(
            f"{scenario.series}.units AS {scenario.series}_units"
            for scenario in SCENARIOS
        ),
    )


def get_distinct_report_dates(
    history: DataFrame, forecasts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the prepared data's distinct ``report_date`` values without deduplicating first.

    Duplicates do not affect the dates, so each product-month is reduced to a bitmask of its days.
    """
    base_df = forecasts.filter(f"scenario = {literal(BASE.label)}").select(
        *FORECAST_KEY
    )
    product_masks = aggregate_by(
        history.selectExpr("product_id", "sale_date AS day").union(base_df),
        ["product_id", "trunc(day, 'month') AS month"],
        days="bit_or(shiftleft(1, day(day) - 1))",
    )
    month_masks = aggregate_by(
        in_catalog(product_masks, catalog), ["month"], days="bit_or(days)"
    )
    offsets = "filter(sequence(0, 30), offset -> bit_get(days, offset) = 1)"
    days_df = with_columns(month_masks, offset=f"explode({offsets})")
    return days_df.selectExpr("date_add(month, offset) AS report_date")


def excluded_products(
    raw_history: DataFrame, raw_forecasts: Forecasts, catalog: DataFrame, period: Period
) -> DataFrame:
    """Return products that have history or forecasts but no catalog row, with a flag per source."""
    sources = {"history": raw_history.filter(in_history_years(period))}
    sources |= {scenario.series: raw for scenario, raw in raw_forecasts.items()}
    # Aggregate first so that each distinct raw id is cleaned once, not once per daily row.
    raw_ids = union_all(
        raw.selectExpr("product_id", f"{literal(name)} AS source")
        for name, raw in sources.items()
    )
    source_flags = aggregate_by(
        raw_ids,
        ["product_id"],
        **{f"in_{name}": f"bool_or(source = {literal(name)})" for name in sources},
    )
    catalog_ids = catalog.selectExpr("product_id", "true AS listed")
    products = aggregate_by(
        union_all(
            [with_columns(source_flags, product_id=clean_id("product_id")), catalog_ids]
        ),
        ["product_id"],
        **{f"in_{name}": f"bool_or(in_{name})" for name in sources},
        excluded="count(listed) = 0 AND count(product_id) > 0",
    )
    return products.filter("excluded").drop("excluded")


def drop_excluded_products(
    tables: Iterable[DataFrame], catalog: DataFrame, excluded: DataFrame
) -> list[DataFrame]:
    """Filter stored daily tables to catalog products, given their ``excluded_products``.

    The excluded ids are usually small enough to broadcast even when the catalog is not, which
    avoids shuffling the daily rows. Otherwise, fall back to ``in_catalog``.
    """
    excluded_ids = excluded.select("product_id")
    if not is_broadcastable(excluded_ids):
        return [in_catalog(df, catalog) for df in tables]
    filtered_dfs = (df.filter("product_id != ''") for df in tables)
    return [
        df.join(broadcast(excluded_ids), "product_id", "left_anti")
        for df in filtered_dfs
    ]


def _source_history_years(period: Period) -> tuple[int, int]:
    return period.last_year - period.shift_years, period.this_year - period.shift_years


def _report_date_expr(date_column: str, period: Period) -> str:
    return f"add_months({date_column}, {12 * period.shift_years})"
