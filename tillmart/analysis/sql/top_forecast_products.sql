SELECT scenario, product_id, product_name, category, rank_ny, units_ny, value_ny, value_growth_ny
FROM $forecast_product JOIN $product_attributes USING (product_id)
WHERE rank_ny <= 10
