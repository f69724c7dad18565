SELECT year_label, scenario, product_id, product_name, brand, category, supplier,
       units, sales_value, value_rank, value_share, cumulative_share
FROM $product_ranks JOIN $product_attributes USING (product_id)
