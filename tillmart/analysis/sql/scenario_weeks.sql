SELECT product_id, year_label, week_number, scenario, year_week_key,
       product_name, brand, category, supplier,
       units, sales_value, units_adjusted, sales_value_adjusted
FROM $long_fact JOIN $product_attributes USING (product_id)
