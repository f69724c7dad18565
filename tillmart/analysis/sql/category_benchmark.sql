WITH products AS (
    SELECT p.product_id, p.category_id, product_name, sales_value AS value_ty, units AS units_ty
    FROM $dim_producto AS p
    LEFT JOIN $product_ranks AS t ON t.product_id = p.product_id AND year_label = $this_year
    WHERE unit_price IS NOT NULL
), peers AS (
    SELECT category_id, count(*) AS n_category_products,
           CAST(sum(value_ty) AS DOUBLE) / nullif(count(value_ty), 0) AS category_mean_value,
           sum(floor(units_ty * 1e4 + 0.5)) / 1e4 / nullif(count(units_ty), 0)
               AS category_mean_units,
           max(value_ty) AS category_max_value, max(units_ty) AS category_max_units
    FROM products
    GROUP BY category_id
), leaders AS (
    SELECT category_id, product_id AS leader_id, product_name AS leader_name,
           value_ty AS leader_value, units_ty AS leader_units,
           row_number() OVER (
               PARTITION BY category_id ORDER BY value_ty DESC NULLS LAST, product_id) AS place
    FROM products
)
SELECT product_id, category_id, value_ty, units_ty, n_category_products,
       category_mean_value, category_mean_units, category_max_value, category_max_units,
       leader_id, leader_name, leader_value, leader_units,
       value_ty / nullif(category_mean_value, 0) AS value_to_mean,
       CAST(value_ty AS DOUBLE) / nullif(category_max_value, 0) AS value_to_max,
       units_ty / nullif(category_mean_units, 0) AS units_to_mean,
       units_ty / nullif(category_max_units, 0) AS units_to_max
FROM peers JOIN leaders USING (category_id) JOIN products USING (category_id)
WHERE place = 1
