SELECT product_id, category_id, provider_id, year_week_key, unit_price, COLUMNS('_units|_value')
FROM $weekly_fact LEFT JOIN $dim_product USING (product_id)
