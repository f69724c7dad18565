"""Supplier risk this year: exposure, concentration, dependency and review priority."""

from pyspark.sql import DataFrame

from tillmart import labels
from tillmart.analysis.scenarios import this_year
from tillmart.functions.arithmetic import (
    round_for_comparison,
    or_zero,
    safe_divide,
    ceil_share_of_count,
    sum_money,
    sum_units,
)
from tillmart.functions.sql import (
    with_columns,
    case_when,
    literal,
    one_of,
    aggregate_by,
)
from tillmart.labels import HIGH, LOW, MEDIUM
from tillmart.settings import Period, RiskRules

GRADES = (HIGH, MEDIUM, LOW)

# The (priority, reason) pair for each rule, in rule number order.
PRIORITY_OUTCOMES = (
    (HIGH, "Dependencia alta y una parte notable del valor en líderes en riesgo"),
    (HIGH, "Dependencia alta y la mayor parte del valor en riesgo"),
    (HIGH, "Dependencia alta, entrega lenta y mucho valor en riesgo"),
    (MEDIUM, "Suministra algún líder en riesgo"),
    (MEDIUM, "Dependencia alta y parte del valor en riesgo"),
    (MEDIUM, "Dependencia media y mucho valor en riesgo"),
    (MEDIUM, "Dependencia media y entrega lenta"),
    (LOW, "No cumple ninguna regla de revisión"),
)

DEPENDENCY_COLUMNS = """
    provider_id supplier n_suppliers supplier_rank supplier_share supplier_cumulative_share
    dependency dependency_order
""".split()
PRIORITY_COLUMNS = """
    provider_id supplier dependency lead_time_days_sim lead_time_p75
    rule_number priority priority_order priority_reason needs_review
""".split()
SCORECARD_COLUMNS = """
    provider_id supplier country region_name supplier_type lead_time_days_sim min_order_sim
    supplier_value_ty supplier_share supplier_rank n_at_risk at_risk_share
    dependency priority priority_reason needs_review
""".split()


def supplier_exposure(
    product_metrics_df: DataFrame, product_labels_df: DataFrame, suppliers_df: DataFrame
) -> DataFrame:
    """Count each supplier's products by class and sum the value of at-risk leaders and laggards."""
    class_groups = {
        "consolidated": [labels.CONSOLIDATED_LEADER],
        "leader_at_risk": [labels.LEADER_AT_RISK],
        "emerging": [labels.EMERGING],
        "lagging": [labels.LAGGING],
        "at_risk": [labels.LEADER_AT_RISK, labels.LAGGING],
    }
    class_filters = {
        name: one_of("product_class", classes) for name, classes in class_groups.items()
    }
    risk_groups = ("leader_at_risk", "lagging", "at_risk")
    exposure_df = aggregate_by(
        product_metrics_df.filter("product_class IS NOT NULL").join(
            product_labels_df, "product_id"
        ),
        ["supplier"],
        n_products="count(*)",
        supplier_units_ty=sum_units("units_ty"),
        supplier_value_ty=sum_money("value_ty"),
        **{
            f"n_{name}": f"count_if({condition})"
            for name, condition in class_filters.items()
        },
        **{
            f"{name}_value": or_zero(sum_money("value_ty", class_filters[name]))
            for name in risk_groups
        },
    )
    share_exprs = {
        f"{name}_share": safe_divide(f"{name}_value", "supplier_value_ty")
        for name in risk_groups
    }
    return with_provider_id(with_columns(exposure_df, **share_exprs), suppliers_df)


def supplier_concentration(
    totals_df: DataFrame,
    product_labels_df: DataFrame,
    suppliers_df: DataFrame,
    period: Period,
) -> DataFrame:
    """Return each supplier's top product this year and its share of the supplier's value."""
    top_product_df = aggregate_by(
        totals_df.filter(this_year(period)).join(product_labels_df, "product_id"),
        ["supplier"],
        supplier_value_ty=sum_money("sales_value"),
        top="min(struct(-sales_value, product_id, product_name, category, units, sales_value))",
    )
    concentration_df = top_product_df.selectExpr(
        "supplier",
        "supplier_value_ty",
        "top.product_id AS top_product_id",
        "top.product_name AS top_product_name",
        "top.category AS top_product_category",
        "top.units AS top_product_units",
        "top.sales_value AS top_product_value",
        f"{safe_divide('top.sales_value', 'supplier_value_ty')} AS top_product_share",
    )
    return with_provider_id(concentration_df, suppliers_df)


def with_dependency(ranks_df: DataFrame, period: Period, rules: RiskRules) -> DataFrame:
    """Grade this year's suppliers on dependency by rank. Tied values always get the same grade."""
    current_year_df = ranks_df.filter(this_year(period)).withColumnsRenamed(
        {
            "n_ranked": "n_suppliers",
            "value_rank": "supplier_rank",
            "value_share": "supplier_share",
            "cumulative_share": "supplier_cumulative_share",
        }
    )
    share_thresholds = (rules.high_dependency_share, rules.medium_dependency_share)
    grade_branches = (
        (f"supplier_rank <= {ceil_share_of_count(share, 'n_suppliers')}", str(order))
        for order, share in enumerate(share_thresholds, start=1)
    )
    graded_df = with_columns(
        current_year_df, dependency_order=case_when(grade_branches, "3")
    )
    return with_columns(graded_df, dependency=_element_at("dependency_order", GRADES))


def with_priority(
    graded_df: DataFrame, exposure_df: DataFrame, rules: RiskRules
) -> DataFrame:
    """Join exposure to graded suppliers and assign a review priority by the first matching rule."""
    # Lead times have few distinct values, so the exact percentile needs very little memory.
    slow_lead_time_threshold = graded_df.selectExpr(
        f"int(percentile_disc({rules.slow_lead_time_quantile}) "
        "WITHIN GROUP (ORDER BY lead_time_days_sim))"
    ).scalar()
    joined_df = graded_df.join(
        exposure_df.drop("supplier", "n_products"), "provider_id", "left"
    )

    is_high, is_medium = (f"dependency = {literal(grade)}" for grade in (HIGH, MEDIUM))
    is_slow = "lead_time_days_sim >= lead_time_p75"
    leader_at_risk_share = round_for_comparison("leader_at_risk_share")
    at_risk_share = round_for_comparison("at_risk_share")
    rule_conditions = (
        f"{is_high} AND {leader_at_risk_share} >= {literal(rules.leaders_at_risk)}",
        f"{is_high} AND {at_risk_share} >= {literal(rules.severe_risk)}",
        f"{is_high} AND {is_slow} AND {at_risk_share} >= {literal(rules.high_risk)}",
        f"{leader_at_risk_share} > 0",
        f"{is_high} AND {at_risk_share} >= {literal(rules.notable_risk)}",
        f"{is_medium} AND {at_risk_share} >= {literal(rules.high_risk)}",
        f"{is_medium} AND {is_slow}",
    )
    rule_branches = (
        (condition, str(number))
        for number, condition in enumerate(rule_conditions, start=1)
    )
    evaluated_df = with_columns(
        joined_df.withColumn("lead_time_p75", slow_lead_time_threshold),
        rule_number=case_when(rule_branches, str(len(PRIORITY_OUTCOMES))),
    )
    priority = _element_at("rule_number", [grade for grade, _ in PRIORITY_OUTCOMES])
    return with_columns(
        evaluated_df,
        priority=priority,
        priority_order=_element_at(
            "rule_number", [GRADES.index(grade) + 1 for grade, _ in PRIORITY_OUTCOMES]
        ),
        priority_reason=_element_at(
            "rule_number", [reason for _, reason in PRIORITY_OUTCOMES]
        ),
        needs_review=f"{priority} = {literal(HIGH)}",
    )


def approximate_slow_lead_time(
    fact_df: DataFrame,
    product_labels_df: DataFrame,
    suppliers_df: DataFrame,
    period: Period,
    rules: RiskRules,
) -> DataFrame:
    """Estimate the slow lead time threshold for this year's suppliers with ``percentile_approx``."""
    sold_products_df = fact_df.filter(this_year(period)).select("product_id").distinct()
    active_suppliers_df = (
        sold_products_df.join(product_labels_df, "product_id")
        .select("supplier")
        .distinct()
    )
    return active_suppliers_df.join(suppliers_df, "supplier").selectExpr(
        "count(*) AS n_suppliers",
        f"percentile_approx(lead_time_days_sim, {rules.slow_lead_time_quantile}) AS lead_time_p75",
    )


def with_provider_id(df: DataFrame, suppliers_df: DataFrame) -> DataFrame:
    """Look up ``provider_id`` by ``supplier`` name and add it as the first column."""
    supplier_keys_df = suppliers_df.select("provider_id", "supplier")
    return df.join(supplier_keys_df, "supplier").selectExpr("provider_id", *df.columns)


def _element_at(index_expr: str, values: list | tuple) -> str:
    return f"element_at(array({', '.join(map(literal, values))}), {index_expr})"
