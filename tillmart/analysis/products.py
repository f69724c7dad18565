"""Annual product metrics: ranking, strategic class, top campaign and category benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillmart import labels
from tillmart.analysis.comparisons import CATEGORY_DETAIL_COLUMNS
from tillmart.analysis.rankings import SUPPLIER_DETAIL_COLUMNS
from tillmart.analysis.scenarios import this_year
from tillmart.functions.arithmetic import (
    round_for_comparison,
    money_growth,
    safe_divide,
    ceil_share_of_count,
    sum_money,
    sum_product_units,
    sum_units,
    units_growth,
)
from tillmart.functions.sql import (
    with_columns,
    case_when,
    literal,
    named_struct,
    aggregate_by,
)
from tillmart.operators.lookups import join_lookup
from tillmart.settings import ClassRules, Period, Settings
from tillmart.sources.scratch import checkpoint

# The strategic classes in display order, with their descriptions.
CLASS_DESCRIPTIONS = {
    labels.CONSOLIDATED_LEADER: "Entre los más vendidos y sin caídas relevantes",
    labels.LEADER_AT_RISK: "Entre los más vendidos, pero cae este año o en la previsión",
    labels.EMERGING: "Aún fuera de los más vendidos; crece este año y en la previsión",
    labels.LAGGING: "Fuera de los más vendidos y sin crecimiento sostenido",
}

ATTRIBUTE_COLUMNS = [
    *"product_id category_id provider_id product_name brand cluster_final profile".split(),
    "unit_price",
    *CATEGORY_DETAIL_COLUMNS,
    *SUPPLIER_DETAIL_COLUMNS,
]
_CLASSIFICATION_COLUMNS = """
    product_id value_ly value_ty base_value_ny rank_ty share_ty value_growth_ty value_growth_ny
    product_class class_order class_description
""".split()
_RECORD_METRIC_COLUMNS = """
    units_ly value_ly units_adjusted_ly value_adjusted_ly
    units_ty value_ty units_adjusted_ty value_adjusted_ty
    n_weeks_ty weekly_units_ty weekly_value_ty value_per_unit_ty units_growth_ty value_growth_ty
    rank_ty share_ty cumulative_share_ty
    base_units_ny base_value_ny optimistic_units_ny optimistic_value_ny
    pessimistic_units_ny pessimistic_value_ny rank_ny value_growth_ny
    top_campaign_name top_campaign_value product_class class_order class_description
""".split()


def product_attributes(
    products: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Enrich the priced product dimension with category and supplier attributes.

    Denormalizing the dimensions first means the fact table needs only one join, on ``product_id``.
    """
    enriched_df = join_lookup(products, categories, "category_id")
    return join_lookup(enriched_df, suppliers, "provider_id").selectExpr(
        *ATTRIBUTE_COLUMNS
    )


def product_standings(
    ranked_totals: DataFrame, period: Period, rules: ClassRules
) -> DataFrame:
    """Pivot ranked annual totals to one row per product, adding growth and strategic class.

    Metrics are null for years in which the product has no rows.
    """

    def build_pivot_exprs(condition: str, **aliases: str) -> dict[str, str]:
        return {
            alias: f"max({column}) FILTER (WHERE {condition})"
            for column, alias in aliases.items()
        }

    agg_exprs = {}
    for year, suffix in ((period.last_year, "ly"), (period.this_year, "ty")):
        agg_exprs |= build_pivot_exprs(
            f"year_label = {year}",
            units=f"units_{suffix}",
            sales_value=f"value_{suffix}",
            units_adjusted=f"units_adjusted_{suffix}",
            sales_value_adjusted=f"value_adjusted_{suffix}",
        )
    agg_exprs |= build_pivot_exprs(
        this_year(period),
        n_weeks="n_weeks_ty",
        value_rank="rank_ty",
        value_share="share_ty",
        cumulative_share="cumulative_share_ty",
        n_ranked="n_ranked_ty",
    )
    for scenario in labels.SCENARIOS:
        agg_exprs |= build_pivot_exprs(
            f"scenario = {literal(scenario.label)}",
            units=f"{scenario.series}_units_ny",
            sales_value=f"{scenario.series}_value_ny",
        )
    agg_exprs |= build_pivot_exprs(
        f"scenario = {literal(labels.BASE.label)}", value_rank="rank_ny"
    )

    product_metrics = with_columns(
        aggregate_by(ranked_totals, ["product_id"], **agg_exprs),
        weekly_units_ty=safe_divide("units_ty", "n_weeks_ty"),
        weekly_value_ty=safe_divide("value_ty", "n_weeks_ty"),
        value_per_unit_ty=safe_divide("value_ty", "units_ty"),
        units_growth_ty=units_growth("units_ty", "units_ly"),
        value_growth_ty=money_growth("value_ty", "value_ly"),
        value_growth_ny=money_growth("base_value_ny", "value_ty"),
    )
    return with_product_class(product_metrics, rules)


def with_product_class(product_metrics: DataFrame, rules: ClassRules) -> DataFrame:
    """Add the strategic class of every product that has a rank this year.

    A leader is at risk when this year's growth or the base forecast's growth is below
    ``rules.at_risk_below``. Any other product is emerging when both exceed
    ``rules.emerging_above``, and lagging otherwise.
    """
    class_structs = {
        name: named_struct(
            product_class=literal(name),
            class_order=order,
            class_description=literal(description),
        )
        for order, (name, description) in enumerate(CLASS_DESCRIPTIONS.items(), start=1)
    }
    growth_exprs = [
        round_for_comparison("value_growth_ty"),
        round_for_comparison("value_growth_ny"),
    ]
    is_leader = f"rank_ty <= {ceil_share_of_count(rules.leader_share, 'n_ranked_ty')}"
    is_declining = " OR ".join(
        f"{growth} < {literal(rules.at_risk_below)}" for growth in growth_exprs
    )
    is_growing = " AND ".join(
        f"{growth} > {literal(rules.emerging_above)}" for growth in growth_exprs
    )
    class_expr = case_when(
        [
            (f"{is_leader} AND ({is_declining})", class_structs[labels.LEADER_AT_RISK]),
            (is_leader, class_structs[labels.CONSOLIDATED_LEADER]),
            (is_growing, class_structs[labels.EMERGING]),
            ("rank_ty IS NOT NULL", class_structs[labels.LAGGING]),
        ]
    )
    return (
        with_columns(product_metrics, verdict=class_expr)
        .select("*", "verdict.*")
        .drop("verdict")
    )


def product_classification(product_metrics: DataFrame) -> DataFrame:
    """Return the products ranked this year, with their class and the metrics that determine it."""
    return product_metrics.filter("rank_ty IS NOT NULL").selectExpr(
        *_CLASSIFICATION_COLUMNS
    )


def top_campaign(
    fact: DataFrame, reporting_weeks: DataFrame, settings: Settings
) -> DataFrame:
    """Return the primary campaign with the highest sales value this year for each product."""
    eligible_weeks = reporting_weeks.filter(this_year(settings.period))
    if not settings.ordinary_weeks_compete:
        eligible_weeks = eligible_weeks.filter("is_campaign_week")
    campaign_totals = aggregate_by(
        fact.join(
            broadcast(eligible_weeks.select("week_start", "campaign_name")),
            "week_start",
        ),
        ["product_id", "campaign_name"],
        value=sum_money("actual_value"),
    )
    top_campaigns = aggregate_by(
        campaign_totals,
        ["product_id"],
        best="min(struct(-value, campaign_name, value))",
    )
    return top_campaigns.selectExpr(
        "product_id",
        "best.campaign_name AS top_campaign_name",
        "best.value AS top_campaign_value",
    )


def product_records(
    attributes: DataFrame, product_metrics: DataFrame, top_campaigns: DataFrame
) -> DataFrame:
    """Join attributes, annual metrics, class and top campaign per product in the fact table."""
    priced_products = attributes.filter("unit_price IS NOT NULL")
    joined_df = priced_products.join(product_metrics, "product_id", "left").join(
        top_campaigns, "product_id", "left"
    )
    return joined_df.selectExpr(*ATTRIBUTE_COLUMNS, *_RECORD_METRIC_COLUMNS)


def category_benchmark(
    fact: DataFrame, keyed_products: DataFrame, period: Period
) -> DataFrame:
    """Compare each product in the fact table with its category's mean, max and leader this year."""
    totals = aggregate_by(
        fact,
        ["product_id"],
        value_ty=sum_money("actual_value", this_year(period)),
        units_ty=sum_product_units("actual_units", this_year(period)),
    )
    joined_df = totals.join(keyed_products, "product_id")
    product_totals = joined_df.select(
        "product_id", "category_id", "product_name", "value_ty", "units_ty"
    )
    return with_category_benchmark(checkpoint(product_totals), "category_id").drop(
        "product_name"
    )


def with_category_benchmark(products: DataFrame, category_column: str) -> DataFrame:
    """Add category statistics and each product's ratio to the category mean and maximum.

    Categories can be heavily skewed, so the statistics are aggregated and joined back rather than
    computed with a window function. ``products`` is scanned more than once.
    """
    category_stats = aggregate_by(
        products,
        [category_column],
        n_category_products="count(*)",
        category_mean_value=safe_divide(sum_money("value_ty"), "count(value_ty)"),
        category_mean_units=safe_divide(sum_units("units_ty"), "count(units_ty)"),
        category_max_value="max(value_ty)",
        category_max_units="max(units_ty)",
        leader="min(struct(value_ty IS NULL, -value_ty, product_id, product_name, units_ty))",
    )
    return with_columns(
        join_lookup(products, category_stats, category_column),
        leader_id="leader.product_id",
        leader_name="leader.product_name",
        leader_value="category_max_value",
        leader_units="leader.units_ty",
        **{
            f"{measure}_to_{statistic}": safe_divide(
                f"{measure}_ty", f"category_{statistic}_{measure}"
            )
            for measure in ("value", "units")
            for statistic in ("mean", "max")
        },
    ).drop("leader")
