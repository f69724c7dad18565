SELECT scenario, provider_id, sum(sales_value)::DECIMAL(28, 4) AS value_ny,
       sum(units::DECIMAL(18, 4))::DOUBLE AS units_ny,
       sum(sales_value_prior)::DECIMAL(28, 4) AS matched_value_ty,
       (value_ny - matched_value_ty)::DOUBLE / nullif(matched_value_ty, 0) AS value_growth_ny,
       value_ny / nullif(units_ny, 0) AS value_per_unit_ny,
       count(DISTINCT product_id) FILTER (high_potential) AS n_high_potential
FROM $supplier_weeks
JOIN (SELECT product_id, scenario, high_potential FROM $forecast_product)
    USING (product_id, scenario)
GROUP BY scenario, provider_id
