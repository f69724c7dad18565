WITH totals AS (
    SELECT scenario, product_id, CAST(sum(sales_value) AS DECIMAL(28, 4)) AS value_ny,
           sum(round(units * 1e4)) / 1e4 AS units_ny,
           CAST(sum(sales_value_prior) AS DECIMAL(28, 4)) AS matched_value_ty
    FROM $product_week_yoy
    WHERE year_label = $next_year
    GROUP BY ALL
)
SELECT scenario, product_id, product_name, provider_id, t.value_ny, t.units_ny, matched_value_ty,
       CAST(t.value_ny - matched_value_ty AS DOUBLE) / nullif(matched_value_ty, 0)
           AS matched_value_growth,
       t.value_ny / nullif(t.units_ny, 0) AS value_per_unit_ny, high_potential
FROM totals AS t
JOIN $dim_producto USING (product_id)
JOIN $forecast_product USING (scenario, product_id)
