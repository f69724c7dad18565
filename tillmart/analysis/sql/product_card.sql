WITH matched AS (
    SELECT product_id, sum(sales_value) AS value_now, sum(sales_value_prior) AS value_before,
           sum(units::DECIMAL(18, 4)) AS units_now, sum(units_prior::DECIMAL(18, 4)) AS units_before
    FROM $product_week_yoy
    WHERE scenario = 'Real'
    GROUP BY product_id
)
SELECT product_id, value_now::DECIMAL(28, 4) AS value_ty, units_now::DOUBLE AS units_ty,
       (value_now - value_before)::DOUBLE / nullif(value_before, 0) AS matched_value_growth,
       (units_now - units_before)::DOUBLE / nullif(units_before, 0) AS matched_units_growth,
       share_ty, rank_ty, weekly_value_ty, weekly_units_ty,
       category_mean_value, category_max_value, value_to_mean, value_to_max
FROM matched JOIN $product_summary USING (product_id) JOIN $category_benchmark USING (product_id)
