"""Rankings, comparisons and assessments shared by the reports, as layers over a star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillmart.analysis import (
    comparisons,
    details,
    forecasts,
    products,
    rankings,
    scenarios,
    suppliers,
)
from tillmart.concurrency import locked_cached_property, run_concurrently
from tillmart.operators import calendar
from tillmart.operators.dimensions import PRODUCT_LABELS
from tillmart.settings import DEFAULTS, Settings
from tillmart.sources.schemas import Star
from tillmart.sources.scratch import checkpoint

_WEEK_COLUMNS = ("year_week_key", "year_label", "week_number", "week_start")


class Analysis:
    """Intermediate layers between a star schema and its reports, each built on first access.

    Totals, ranks, classes and peer groups include only the products in the star schema.
    ``Mart`` overrides the star schema layers to derive them from the raw sources.
    """

    star: Star

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.period = settings.period

    @staticmethod
    def of(star: Star, settings: Settings = DEFAULTS) -> "Analysis":
        """Create an analysis of five existing star schema tables, without reading raw sources."""
        analysis = Analysis(star.fact.sparkSession, settings)
        analysis.star = star
        return analysis

    def layers(self, *properties: locked_cached_property) -> list[DataFrame]:
        """Build several layers concurrently, given their properties, such as ``Mart.fact``."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, prop.attrname) for prop in properties)
        )

    # Star schema

    @locked_cached_property
    def fact(self) -> DataFrame:
        """The weekly fact table with its week columns and sixteen measures."""
        weeks = self.star.calendar.select(*_WEEK_COLUMNS)
        return self.star.fact.join(broadcast(weeks), "year_week_key")

    @locked_cached_property
    def dim_category(self) -> DataFrame:
        """The category dimension."""
        return self.star.categories

    @locked_cached_property
    def dim_supplier(self) -> DataFrame:
        """The supplier dimension."""
        return self.star.suppliers

    @locked_cached_property
    def dim_calendar(self) -> DataFrame:
        """The calendar dimension for the weeks in the fact table."""
        return self.star.calendar

    @locked_cached_property
    def priced_products(self) -> DataFrame:
        """The product dimension with each product's price from the fact table."""
        return self.star.products

    @locked_cached_property
    def product_labels(self) -> DataFrame:
        """Name, brand, category and supplier per product."""
        return self.keyed_products.select("product_id", *PRODUCT_LABELS)

    @locked_cached_property
    def product_suppliers(self) -> DataFrame:
        """The mapping from product id to supplier id."""
        return self.star.products.select("product_id", "provider_id")

    @locked_cached_property
    def product_traits(self) -> DataFrame:
        """Final cluster and behaviour profile per product."""
        return self.star.products.select("product_id", "cluster_final", "profile")

    @locked_cached_property
    def keyed_products(self) -> DataFrame:
        """``product_labels`` with the category and supplier foreign keys."""
        keys = "product_id", "category_id", "provider_id"
        return self.product_attributes.select(*keys, *PRODUCT_LABELS)

    @locked_cached_property
    def supplier_keys(self) -> DataFrame:
        """Each supplier with its surrogate key."""
        return self.star.suppliers.select("provider_id", "supplier")

    @locked_cached_property
    def reporting_weeks(self) -> DataFrame:
        """All weeks of the three reporting years with their campaigns."""
        return calendar.reporting_weeks(self.spark, self.settings)

    # Analysis

    @locked_cached_property
    def scenario_weeks(self) -> DataFrame:
        """One row per product, week and scenario."""
        return scenarios.scenario_weeks(self.fact, self.period)

    @locked_cached_property
    def compared_weeks(self) -> DataFrame:
        """``scenario_weeks`` for this year and next, with prior-year actuals."""
        return comparisons.compared_weeks(self.fact, self.period)

    @locked_cached_property
    def annual_totals(self) -> DataFrame:
        """One row per product, year and scenario."""
        return scenarios.annual_totals(self.scenario_weeks)

    @locked_cached_property
    def matched_totals(self) -> DataFrame:
        """``annual_totals`` for this year and next, with prior-year totals for matching weeks."""
        return comparisons.matched_totals(self.compared_weeks)

    @locked_cached_property
    def product_ranks(self) -> DataFrame:
        """``annual_totals`` with ranks and shares."""
        return rankings.rank_by_value(self._stored_totals, "product_id")

    @locked_cached_property
    def product_ranking(self) -> DataFrame:
        """The product ranking with product labels."""
        return rankings.product_ranking(self.product_ranks, self.product_labels)

    @locked_cached_property
    def supplier_ranks(self) -> DataFrame:
        """One ranked row per supplier, year and scenario."""
        inputs = self.layers(
            Analysis._stored_totals, Analysis.product_labels, Analysis.dim_supplier
        )
        return rankings.supplier_ranks(*inputs)

    @locked_cached_property
    def supplier_ranking(self) -> DataFrame:
        """The supplier ranking in its published schema."""
        return rankings.supplier_ranking(self.supplier_ranks)

    @locked_cached_property
    def outlook(self) -> DataFrame:
        """Next year's unranked totals per product and scenario, compared with this year's."""
        return forecasts.outlook(self.annual_totals, self.period, self.settings.classes)

    @locked_cached_property
    def forecast_products(self) -> DataFrame:
        """Next year's ranked totals per product and scenario, compared with this year's."""
        return forecasts.forecast_product(
            self.product_ranks, self.period, self.settings.classes
        )

    @locked_cached_property
    def product_standings(self) -> DataFrame:
        """One row per product with its totals, ranks and class."""
        return products.product_standings(
            self.product_ranks, self.period, self.settings.classes
        )

    @locked_cached_property
    def product_classification(self) -> DataFrame:
        """The products sold this year with their strategic class."""
        return products.product_classification(self.product_standings)

    @locked_cached_property
    def product_attributes(self) -> DataFrame:
        """Each product with its price and the attributes of its category and supplier."""
        inputs = self.layers(
            Analysis.priced_products, Analysis.dim_category, Analysis.dim_supplier
        )
        return products.product_attributes(*inputs)

    @locked_cached_property
    def top_campaigns(self) -> DataFrame:
        """Each product's top campaign this year."""
        inputs = self.layers(Analysis.fact, Analysis.reporting_weeks)
        return products.top_campaign(*inputs, self.settings)

    @locked_cached_property
    def product_records(self) -> DataFrame:
        """The annual summary of each product in the fact table."""
        inputs = self.layers(
            Analysis.product_attributes,
            Analysis.product_standings,
            Analysis.top_campaigns,
        )
        return products.product_records(*inputs)

    @locked_cached_property
    def product_week_yoy(self) -> DataFrame:
        """Weekly year-over-year changes per product, with labels and campaigns."""
        inputs = self.layers(
            Analysis.compared_weeks, Analysis.product_labels, Analysis.reporting_weeks
        )
        return comparisons.product_week_yoy(*inputs)

    @locked_cached_property
    def classified_weeks(self) -> DataFrame:
        """``product_week_yoy`` with each product's class."""
        inputs = self.layers(Analysis.product_week_yoy, Analysis.product_classification)
        return details.classified_weeks(*inputs)

    @locked_cached_property
    def supplier_exposure(self) -> DataFrame:
        """Products and value at risk per supplier."""
        inputs = self.layers(
            Analysis.product_standings, Analysis.product_labels, Analysis.supplier_keys
        )
        return suppliers.supplier_exposure(*inputs)

    @locked_cached_property
    def supplier_concentration(self) -> DataFrame:
        """The top product per supplier and its share."""
        inputs = self.layers(
            Analysis._stored_totals, Analysis.product_labels, Analysis.supplier_keys
        )
        return suppliers.supplier_concentration(*inputs, self.period)

    @locked_cached_property
    def graded_suppliers(self) -> DataFrame:
        """This year's suppliers with their dependency level."""
        return suppliers.with_dependency(
            self.supplier_ranks, self.period, self.settings.risk
        )

    @locked_cached_property
    def assessed_suppliers(self) -> DataFrame:
        """``graded_suppliers`` with their exposure and review priority."""
        inputs = self.layers(Analysis.graded_suppliers, Analysis.supplier_exposure)
        return suppliers.with_priority(*inputs, self.settings.risk)

    @locked_cached_property
    def _stored_totals(self) -> DataFrame:
        return checkpoint(self.annual_totals)
