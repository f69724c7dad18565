WITH totals AS (
    SELECT product_id, coalesce(sum(COLUMNS('_units')::DECIMAL(18, 4)), 0)
    FROM $combine_scenarios
    GROUP BY product_id
)
SELECT product_id, units_ty, base_units::DOUBLE AS base_units_ny,
       optimistic_units::DOUBLE AS optimistic_units_ny,
       pessimistic_units::DOUBLE AS pessimistic_units_ny,
       (base_units - units_ty::DECIMAL(18, 4))::DOUBLE AS forecast_change,
       forecast_change / nullif(units_ty, 0) AS forecast_growth
FROM $annual_metrics LEFT JOIN totals USING (product_id)
