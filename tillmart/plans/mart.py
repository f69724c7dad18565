"""The data mart, built as layers of DataFrames over the raw sources."""

from enum import Enum, Flag, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillmart.analysis import comparisons
from tillmart.concurrency import locked_cached_property
from tillmart.functions.weeks import in_years, week_number
from tillmart.operators import calendar, dimensions, fact, metrics, preparation
from tillmart.operators.lookups import join_lookup
from tillmart.operators.partitioning import repartition_by_product
from tillmart.plans.analysis import Analysis
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources.raw import Sources
from tillmart.sources.schemas import Star
from tillmart.sources.scratch import checkpoint, stash


class Years(Enum):
    """The reporting years a mart reads, as (first, last) offsets from this year."""

    THIS = (0, 0)
    LAST_AND_THIS = (-1, 0)
    THIS_AND_NEXT = (0, 1)
    ALL = None


class Keep(Flag):
    """The large layers a mart materializes on first access for later reuse."""

    NOTHING = 0
    DAYS = auto()
    WEEKS = auto()
    BOTH = DAYS | WEEKS


class Mart(Analysis):
    """Intermediate layers shared by multiple outputs, each built on first access.

    Most layers are lazy plans. Those that compute ranks, row numbers or percentiles evaluate their
    input once and checkpoint it. ``years`` filters the daily source scans, and ``keep`` writes
    scratch tables to avoid cleaning them twice: use ``Keep.BOTH`` to run many queries on one mart.
    """

    def __init__(
        self,
        sources: Sources,
        settings: Settings = DEFAULTS,
        years: Years = Years.ALL,
        keep: Keep = Keep.NOTHING,
    ) -> None:
        super().__init__(sources.spark, settings)
        self.sources = sources
        self._years = years
        self._keep = keep

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        years: Years = Years.ALL,
        keep: Keep = Keep.NOTHING,
    ) -> "Mart":
        """Create a mart from the source tables in ``folder``."""
        return cls(Sources.in_folder(spark, folder), settings, years, keep)

    def in_catalog(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the products in the catalog."""
        return preparation.in_catalog(df, self.catalog)

    # Prepared sources

    @locked_cached_property
    def catalog(self) -> DataFrame:
        """One cleaned row per valid product. Materialized if any ``Keep`` flag is set."""
        products = preparation.catalog_universe(self.sources.catalog)
        return stash(products) if self._keep else products

    @locked_cached_property
    def history(self) -> DataFrame:
        """The latest sales record per product and day."""
        return self.in_catalog(self.history_days)

    @locked_cached_property
    def forecast(self) -> DataFrame:
        """Forecast units per product and day, with a column for each of the three scenarios."""
        return self.in_catalog(self.forecast_days)

    @locked_cached_property
    def forecast_reports(self) -> DataFrame:
        """Cleaned records of all three scenarios, including duplicates and non-catalog products."""
        raw_forecasts = {
            scenario: self._within_years(table, "forecast_date")
            for scenario, table in self.sources.forecasts.items()
        }
        return preparation.forecast_reports(raw_forecasts, self.period)

    # The next three layers still include non-catalog products. Downstream layers join the catalog
    # after aggregating anyway, which avoids a join on the daily rows.

    @locked_cached_property
    def history_days(self) -> DataFrame:
        """``history`` before the catalog join."""
        records = preparation.clean_history_records(self._raw_history, self.period)
        daily_df = preparation.settle_history(records).drop("n_reports")
        return stash(daily_df) if Keep.DAYS in self._keep else daily_df

    @locked_cached_property
    def sales_days(self) -> DataFrame:
        """``history_days`` for consumers that need only units and price, with a smaller shuffle."""
        if Keep.DAYS in self._keep:
            return self.history_days
        return preparation.settle_history(
            preparation.clean_sales_records(self._raw_history, self.period)
        )

    @locked_cached_property
    def forecast_days(self) -> DataFrame:
        """``forecast`` before the catalog join."""
        pivoted_df = preparation.deduplicate_and_pivot_scenarios(
            self.forecast_reports.drop("cluster_id")
        )
        return preparation.combine_scenarios(pivoted_df, details=())

    # Product metrics

    @locked_cached_property
    def sales_metrics(self) -> DataFrame:
        """Annual totals and weekly volatility per product."""
        rules = self.settings.profile
        return self.in_catalog(
            metrics.sales_metrics(self.sales_days, self.period, rules)
        )

    @locked_cached_property
    def annual_metrics(self) -> DataFrame:
        """``sales_metrics`` with each product's most frequent cluster in the history."""
        daily_df = self.history_days
        rules = self.settings.profile
        return self.in_catalog(
            metrics.sales_metrics(daily_df, self.period, rules, with_cluster=True)
        )

    @locked_cached_property
    def forecast_uplift(self) -> DataFrame:
        """``sales_metrics`` with forecast totals and uplift."""
        return metrics.with_forecast_uplift(
            *self.layers(Mart.sales_metrics, Mart.forecast_days)
        )

    @locked_cached_property
    def described_products(self) -> DataFrame:
        """``annual_metrics`` with each product's labels, final cluster and final price."""
        inputs = self.layers(Mart.history_days, Mart.catalog)
        return metrics.described_products(*inputs, self.settings)

    @locked_cached_property
    def product_metrics(self) -> DataFrame:
        """The input table for portfolio selection."""
        inputs = self.layers(Mart.described_products, Mart.forecast_days)
        return metrics.product_metrics(*inputs, self.settings.profile)

    @locked_cached_property
    def product_traits(self) -> DataFrame:
        """Final cluster and behaviour profile per product."""
        return metrics.product_traits(self.described_products, self.settings.profile)

    # Star schema

    @locked_cached_property
    def priced_weeks(self) -> DataFrame:
        """Units and price per product and week: the fact table without its derived columns."""
        sales, forecast, catalog = self.layers(
            Mart.sales_days, Mart.forecast_days, Mart.catalog
        )
        weekly_df = fact.with_unit_price(
            fact.weekly_units(sales, forecast), catalog, self.period
        )
        return stash(weekly_df) if Keep.WEEKS in self._keep else weekly_df

    @locked_cached_property
    def fact(self) -> DataFrame:
        """The weekly fact table with its week columns and sixteen measures."""
        return fact.weekly_fact(self.priced_weeks)

    @locked_cached_property
    def fact_by_product(self) -> DataFrame:
        """``fact`` partitioned for a join on product, shuffled before derived columns are added."""
        return self._sorted_fact(self.priced_weeks)

    @locked_cached_property
    def compared_weeks(self) -> DataFrame:
        """Weekly rows with the matching prior-year actuals."""
        return self._compared(self.priced_weeks)

    @locked_cached_property
    def actual_week_yoy(self) -> DataFrame:
        """This year's rows of ``product_week_yoy``, computed without reading later weeks."""
        weekly_df, *lookups = self.layers(
            Mart.priced_weeks, Mart.product_labels, Mart.reporting_weeks
        )
        actuals = weekly_df.filter(
            in_years("week_start", self.period.last_year, self.period.this_year)
        )
        return comparisons.product_week_yoy(self._compared(actuals), *lookups)

    @locked_cached_property
    def business_weeks(self) -> DataFrame:
        """Each report date with its business week."""
        records = preparation.clean_sales_records(self._raw_history, self.period)
        dates = preparation.get_distinct_report_dates(
            records, self.forecast_reports, self.catalog
        )
        return calendar.business_weeks(dates)

    @locked_cached_property
    def product_labels(self) -> DataFrame:
        """Name, brand, category and supplier per product."""
        return dimensions.product_labels(self.catalog)

    @locked_cached_property
    def surrogate_keys(self) -> DataFrame:
        """Surrogate keys for all categories and suppliers."""
        return dimensions.surrogate_keys(self.catalog)

    @locked_cached_property
    def category_keys(self) -> DataFrame:
        """Each category with its surrogate key."""
        return dimensions.category_keys(self.surrogate_keys)

    @locked_cached_property
    def supplier_keys(self) -> DataFrame:
        """Each supplier with its surrogate key."""
        return dimensions.supplier_keys(self.surrogate_keys)

    @locked_cached_property
    def product_suppliers(self) -> DataFrame:
        """The mapping from product id to supplier id."""
        products = self.product_labels.select("product_id", "supplier")
        return join_lookup(products, self.supplier_keys, "supplier").select(
            "product_id", "provider_id"
        )

    @locked_cached_property
    def keyed_products(self) -> DataFrame:
        """The catalog with the category and supplier foreign keys."""
        return dimensions.keyed_products(self.catalog, self.surrogate_keys)

    @locked_cached_property
    def enriched_suppliers(self) -> DataFrame:
        """Suppliers enriched with attributes from the supplier directory."""
        return dimensions.enrich_suppliers(
            self.supplier_keys,
            self.sources.supplier_directory,
            self.settings.home_country,
        )

    @locked_cached_property
    def dim_supplier(self) -> DataFrame:
        """The supplier dimension."""
        terms = self.settings.supply_terms
        return checkpoint(dimensions.dim_supplier(self.enriched_suppliers, terms))

    @locked_cached_property
    def dim_category(self) -> DataFrame:
        """The category dimension."""
        attributes = self.sources.category_attributes
        enriched_df = dimensions.enrich_categories(self.category_keys, attributes)
        return checkpoint(dimensions.dim_category(enriched_df))

    @locked_cached_property
    def dim_product(self) -> DataFrame:
        """The product dimension without prices."""
        return dimensions.dim_product(
            *self.layers(Mart.keyed_products, Mart.product_traits)
        )

    @locked_cached_property
    def priced_products(self) -> DataFrame:
        """The product dimension with each product's price from the fact table."""
        products, weekly_df = self.layers(Mart.dim_product, Mart.priced_weeks)
        return fact.priced_products(products, fact.summarize_fact_prices(weekly_df))

    @locked_cached_property
    def dim_calendar(self) -> DataFrame:
        """The calendar dimension for the weeks in the fact table."""
        return calendar.dim_calendar(self.priced_weeks, self.settings.campaigns)

    @locked_cached_property
    def star(self) -> Star:
        """The five star schema tables for the full catalog."""
        dim_tables = self.layers(
            Mart.dim_category,
            Mart.dim_supplier,
            Mart.priced_products,
            Mart.dim_calendar,
        )
        return Star(
            *dim_tables, fact.final_fact(self.fact_by_product, self.keyed_products)
        )

    def _compared(self, weekly_df: DataFrame) -> DataFrame:
        fact_df = self._sorted_fact(
            weekly_df, week_number("week_start"), "year(week_start)"
        )
        return comparisons.compared_weeks(fact_df, self.period)

    def _sorted_fact(self, weekly_df: DataFrame, *order_by: str) -> DataFrame:
        """Sort by product and ``order_by``, adding measures last to keep shuffled rows narrow."""
        partitioned_df = (
            repartition_by_product(weekly_df) if Keep.WEEKS in self._keep else weekly_df
        )
        return fact.weekly_fact(
            partitioned_df.sortWithinPartitions("product_id", *map(expr, order_by))
        )

    @property
    def _raw_history(self) -> DataFrame:
        return self._within_years(self.sources.history, "sale_date")

    def _within_years(self, raw_df: DataFrame, date_column: str) -> DataFrame:
        if self._years is Years.ALL:
            return raw_df
        source_year = self.period.this_year - self.period.shift_years
        first, last = self._years.value
        return raw_df.filter(
            in_years(date_column, source_year + first, source_year + last)
        )
