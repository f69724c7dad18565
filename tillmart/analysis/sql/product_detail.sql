WITH products AS (
    SELECT p.*, n_category_products, category_mean_value, category_mean_units,
           category_max_value, category_max_units, leader_id, leader_name, leader_value,
           leader_units, value_to_mean, value_to_max, units_to_mean, units_to_max
    FROM $product_records AS p
    LEFT JOIN $category_benchmark AS b ON b.product_id = p.product_id
)
SELECT $_week_columns,
       $_record_columns,
       n_category_products, category_mean_value, category_mean_units,
       category_max_value, category_max_units, leader_id, leader_name, leader_value, leader_units,
       value_to_mean, value_to_max, units_to_mean, units_to_max, image_url, image_alt
FROM $compared_product_weeks AS w
LEFT JOIN products AS p ON p.product_id = w.product_id
LEFT JOIN $product_images AS i ON i.product_id = w.product_id
