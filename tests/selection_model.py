"""Brute-force reference implementation of portfolio selection, checking candidates one by one."""

from collections import Counter, defaultdict
from fractions import Fraction
from math import floor, inf, nan

import numpy as np


def ratio(product, column):
    """Return a ratio rounded for comparison, mapping null to NaN so it fails every comparison."""
    return nan if product[column] is None else round(product[column], 9)


def value(product):
    return nan if product["value_ty"] is None else float(product["value_ty"])


def sort_products(products, *keys):
    def nulls_last(product):
        return [inf if np.isnan(key(product)) else key(product) for key in keys]

    return sorted(
        products, key=lambda product: (nulls_last(product), product["product_id"])
    )


def sort_by_value(products):
    return sort_products(products, lambda p: -value(p), lambda p: -p["units_ty"])


def group_values(products, column):
    """Return the total value of each group, in descending order."""
    totals = defaultdict(Fraction)
    for product in products:
        totals[product[column]] += Fraction(product["value_ty"] or 0)
    return dict(sorted(totals.items(), key=lambda item: (-item[1], item[0])))


def compute_quotas(products, config):
    values = group_values(products, "cluster_final")
    sizes = Counter(product["cluster_final"] for product in products)
    quotas = {name: min(sizes[name], config.min_per_cluster) for name in values}
    max_per_cluster = floor(config.max_cluster_share * config.target_size)
    caps = {
        name: max(quotas[name], min(sizes[name], max_per_cluster)) for name in values
    }
    unallocated = max(config.target_size - sum(quotas.values()), 0)
    target = sum(quotas.values()) + unallocated
    divisor = max(sum(values.values()), Fraction(1, 10**9))
    shares = {name: unallocated * values[name] / divisor for name in values}
    quotas = {
        name: min(quotas[name] + floor(shares[name]), caps[name]) for name in values
    }
    increments = [
        (name, 1) for name in sorted(values, key=lambda name: -(shares[name] % 1))
    ]
    for name, increment in increments + [(name, inf) for name in values]:
        quotas[name] += max(
            min(increment, caps[name] - quotas[name], target - sum(quotas.values())), 0
        )
    return quotas


def build_shortlists(products, config, forecast_by_units=True):
    values = [value(p) for p in products if p["value_ty"] is not None] or [nan]
    low, mid, stable, high = np.percentile(
        values,
        [
            config.low_value_pct,
            config.mid_value_pct,
            config.stable_value_pct,
            config.high_value_pct,
        ],
    )

    def filter_and_sort(predicate, *keys):
        return sort_products(filter(predicate, products), *keys)

    def growth(p):
        return ratio(p, "units_growth_ty")

    def forecast_growth(p):
        return ratio(p, "forecast_growth")

    def value_desc(p):
        return -value(p)

    def is_growth_candidate(p):
        has_units = min(p["units_ly"], p["units_ty"]) > 0
        return has_units and growth(p) > config.min_growth and mid <= value(p) <= high

    def is_forecast_candidate(p):
        has_units = min(p["units_ty"], p["base_units_ny"] or 0) > 0
        return (
            has_units
            and forecast_growth(p) > config.min_forecast_growth
            and value(p) >= low
        )

    def needs_review(p):
        low_growth = (
            growth(p) <= config.review_max_growth
            or forecast_growth(p) <= config.review_max_forecast_growth
        )
        return p["units_ty"] > 0 and value(p) >= mid and low_growth

    stable_candidates = filter_and_sort(
        lambda p: (p["active_weeks"] or 0) >= 40
        and value(p) >= stable
        and p["cv"] is not None,
        lambda p: ratio(p, "cv"),
        value_desc,
    )
    seasonal_candidates = filter_and_sort(
        lambda p: p["profile"] == "Estacional/Irregular" and value(p) >= low,
        lambda p: -ratio(p, "peak_share"),
        lambda p: -ratio(p, "cv"),
        value_desc,
    )
    forecast_candidates = filter_and_sort(
        is_forecast_candidate,
        lambda p: -forecast_growth(p),
        lambda p: -p["base_units_ny"] * forecast_by_units,
        value_desc,
    )
    return [
        (
            "Core valor 2025",
            sort_by_value(p for p in products if value(p) > 0),
            config.core_limit,
        ),
        (
            "Crecimiento YoY",
            filter_and_sort(is_growth_candidate, lambda p: -growth(p), value_desc),
            config.growth_limit,
        ),
        ("Oportunidad forecast 2026", forecast_candidates, config.forecast_limit),
        ("Producto estable", stable_candidates, config.stable_limit),
        ("Producto estacional/irregular", seasonal_candidates, config.seasonal_limit),
        (
            "Producto a revisar",
            filter_and_sort(needs_review, value_desc, growth, forecast_growth),
            config.review_limit,
        ),
    ]


class SelectionState:
    """Track the selected products, in order, and the steps that have evaluated each product."""

    def __init__(self, list_refusals=True):
        self.taken = []
        self.reached = defaultdict(set)
        self.list_refusals = list_refusals

    def count(self, column, group):
        return sum(product[column] == group for product in self.taken)

    def walk(self, step, reason, candidates, limit, predicate=lambda product: True):
        target_size = len(self.taken) + limit
        for position, product in enumerate(candidates, start=1):
            if len(self.taken) >= target_size:
                return
            if not self.count("product_id", product["product_id"]) and predicate(
                product
            ):
                metadata = {
                    "step_number": step,
                    "reason": reason,
                    "pool_position": position,
                }
                self.taken.append(
                    product | metadata | {"admission_number": len(self.taken) + 1}
                )
            if self.list_refusals or self.count("product_id", product["product_id"]):
                self.reached[product["product_id"]].add(reason)

    def kept(self, size):
        return [
            product
            | {"portfolio_position": position}
            | {"criteria": "; ".join(sorted(self.reached[product["product_id"]]))}
            for position, product in enumerate(
                sort_by_value(self.taken)[:size], start=1
            )
        ]


def select_with_quotas(products, config, list_refusals=True):
    state = SelectionState(list_refusals)
    quotas = compute_quotas(products, config)
    categories = list(group_values(products, "category"))
    suppliers = list(group_values(products, "supplier"))[: config.covered_suppliers]
    cap = inf if config.dominant_category_cap is None else config.dominant_category_cap

    def filter_eligible(candidates):
        return [
            p
            for p in candidates
            if p["category"] in categories[: config.eligible_categories]
        ]

    def is_within_limits(product):
        cluster = product["cluster_final"]
        category = product["category"]
        under_cap = category != categories[0] or state.count("category", category) < cap
        return under_cap and state.count("cluster_final", cluster) < quotas[cluster]

    for step, (reason, pool, limit) in enumerate(
        build_shortlists(products, config), start=1
    ):
        state.walk(
            step,
            reason,
            pool if step == 1 else filter_eligible(pool),
            limit,
            is_within_limits,
        )
    ranked = sort_by_value(products)
    for step, reason, column, groups, pool in (
        (
            7,
            "Cobertura categoría top",
            "category",
            categories[: config.covered_categories],
            ranked,
        ),
        (8, "Cobertura proveedor top", "supplier", suppliers, filter_eligible(ranked)),
    ):
        for group in groups:
            group_products = [product for product in pool if product[column] == group]
            state.walk(
                step,
                reason,
                group_products,
                1 - state.count(column, group),
                is_within_limits,
            )
    for step, reason, pool, predicate in (
        (9, "Relleno por valor controlado", filter_eligible(ranked), is_within_limits),
        (10, "Relleno por valor ampliado", ranked, is_within_limits),
        (11, "Relleno final relajado", ranked, lambda product: True),
    ):
        state.walk(step, reason, pool, config.target_size - len(state.taken), predicate)
    return state


def select_coverage_first(products, config):
    state = SelectionState()
    ranked = sort_by_value(products)
    for step, (reason, pool, limit) in enumerate(
        build_shortlists(products, config, False)[:5], start=1
    ):
        state.walk(step, reason, pool, limit)
    for step, column in ((6, "category"), (7, "cluster_final"), (8, "supplier")):
        groups = list(group_values(products, column))
        for group in (
            groups[: config.covered_suppliers] if column == "supplier" else groups
        ):
            state.walk(step, column, [p for p in ranked if p[column] == group][:1], 1)
    state.walk(9, "fill", ranked, max(config.target_size - len(state.taken), 1))
    return state
